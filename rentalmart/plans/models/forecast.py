"""Forecast daily rentals per store for the coming weeks.

Store-level daily counts are too noisy to estimate seasonality, so the forecast is top-down. A Poisson regression on
chain-wide daily totals fits weekday, seasonality, trend and a holiday effect for each calendar date, and each store
is allocated its share of that forecast. The full history is used, weighted by recency. Spark aggregates the counts,
so the fit sees only one value per day.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.times import timestamp_ntz_literal
from rentalmart.sources.tables import Tables
from rentalmart.workspace import materialize

_DAYS_PER_YEAR = 365.25
_HALF_LIFE_DAYS = 1.5 * _DAYS_PER_YEAR
_FOURIER_ORDER = 3
_NUM_DATE_SLOTS = 12 * 31

# Ridge penalties for the intercept, weekdays, seasonality and trend. Short histories leave these effects near zero.
_PENALTIES = np.array([0.01] + [4.0] * 7 + [25.0] * (2 * _FOURIER_ORDER) + [25.0])
_HOLIDAY_PENALTY = 0.4
# Degrees of freedom of the Student-t loss. Lower values give outlier days less weight.
_STUDENT_T_DOF = 4.0


def forecast_rentals(tables: Tables, start: date, days: int) -> DataFrame:
    """Return one (store_id, forecast_day, actual, forecast) row per store for each of `days` days from `start`."""
    is_before_end = F.col("rental_date") < timestamp_ntz_literal(
        start + timedelta(days)
    )
    offset = F.datediff(F.col("rental_date").cast("date"), F.lit(start)).alias("offset")
    rentals = (
        tables["rental"]
        .filter(is_before_end)
        .join(tables["inventory"].dropna(subset=["store_id"]), "inventory_id")
    )
    daily_counts = materialize(
        rentals.groupBy("store_id", offset).agg(F.count("*").alias("rentals"))
    )
    history = daily_counts.filter(F.col("offset") < 0)

    weighted_sum = F.sum(
        F.col("rentals") * F.pow(2.0, F.col("offset") / _HALF_LIFE_DAYS)
    )
    store_totals = history.groupBy("store_id").agg(weighted_sum.alias("own"))
    store_share = F.zeroifnull(F.try_divide("own", history.agg(weighted_sum).scalar()))
    chain_forecast = _forecast_chain_totals(
        dict(history.groupBy("offset").sum("rentals").collect()), start, days
    )
    return (
        tables.stores()
        .join(store_totals, "store_id", "left")
        .withColumn("share", store_share)
        .select(
            "store_id",
            "share",
            F.posexplode(F.lit(chain_forecast)).alias("offset", "chain"),
        )
        .join(daily_counts, ["store_id", "offset"], "left")
        .select(
            "store_id",
            F.date_add(F.lit(start), "offset").alias("forecast_day"),
            F.zeroifnull("rentals").alias("actual"),
            (F.col("share") * F.col("chain")).alias("forecast"),
        )
    )


def _forecast_chain_totals(
    daily_totals: dict[int, int], start: date, days: int
) -> list[float]:
    """Forecast chain-wide daily rentals from `start`, given past totals keyed by day offset from `start`."""
    if not daily_totals:
        return [0.0] * days
    offsets = np.arange(min(daily_totals), 0)
    rentals = np.array(
        [daily_totals.get(offset, 0) for offset in offsets.tolist()], float
    )
    coefs, holiday_coefs = _fit_robust_regression(
        *_build_calendar_features(start, offsets),
        rentals,
        recency=2 ** (offsets / _HALF_LIFE_DAYS),
    )
    features, date_slots = _build_calendar_features(start, np.arange(days))
    return np.exp(features @ coefs + holiday_coefs[date_slots]).tolist()


def _build_calendar_features(
    start: date, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix, with columns in `_PENALTIES` order, and each day's (month, day) slot index."""
    day = np.datetime64(start) + offsets
    month = day.astype("datetime64[M]")
    weekdays = (offsets[:, None] + start.weekday()) % 7 == np.arange(7)
    angles = np.outer(offsets, np.arange(1, _FOURIER_ORDER + 1)) * (
        2 * np.pi / _DAYS_PER_YEAR
    )
    features = np.column_stack(
        [
            np.ones(len(day)),
            weekdays,
            np.sin(angles),
            np.cos(angles),
            offsets / _DAYS_PER_YEAR,
        ]
    )
    return features, month.astype(int) % 12 * 31 + (day - month).astype(int)


def _fit_robust_regression(
    features: np.ndarray,
    date_slots: np.ndarray,
    rentals: np.ndarray,
    recency: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the feature and holiday coefficients by iteratively reweighted least squares with a Student-t loss.

    Days with large residuals are downweighted, so an outlier such as a data-entry backlog barely affects the fit.
    """
    coefs = np.zeros(features.shape[1])
    holiday_coefs = np.zeros(_NUM_DATE_SLOTS)
    coefs[0] = np.average(np.log(rentals + 0.1), weights=recency)
    for _ in range(200):
        log_expected = np.clip(features @ coefs + holiday_coefs[date_slots], -50, 50)
        expected = np.exp(log_expected)
        deviance = 2 * (
            rentals * (np.log(np.maximum(rentals, 1)) - log_expected)
            - rentals
            + expected
        )
        # For pure Poisson counts, the median deviance is that of a chi-squared variable.
        dispersion = max(
            np.quantile(deviance, 0.5, weights=recency, method="inverted_cdf") / 0.455,
            1,
        )
        weights = (
            recency * (_STUDENT_T_DOF + 1) / (_STUDENT_T_DOF * dispersion + deviance)
        )
        grad, hess = weights * (rentals - expected), weights * expected

        # Each day has one date slot, so the holiday Hessian block is diagonal and can be eliminated in the Newton step.
        holiday_hess = np.bincount(date_slots, hess, _NUM_DATE_SLOTS) + _HOLIDAY_PENALTY
        holiday_grad = (
            np.bincount(date_slots, grad, _NUM_DATE_SLOTS)
            - _HOLIDAY_PENALTY * holiday_coefs
        )
        cross_hess = np.stack(
            [
                np.bincount(date_slots, hess * feature, _NUM_DATE_SLOTS)
                for feature in features.T
            ]
        )
        schur_complement = (
            (features.T * hess) @ features
            + np.diag(_PENALTIES)
            - (cross_hess / holiday_hess) @ cross_hess.T
        )
        step = np.linalg.solve(
            schur_complement,
            features.T @ grad
            - _PENALTIES * coefs
            - cross_hess @ (holiday_grad / holiday_hess),
        )
        holiday_step = (holiday_grad - step @ cross_hess) / holiday_hess
        max_step = max(np.abs(step).max(), np.abs(holiday_step).max())
        coefs = coefs + step / max(max_step, 1)
        holiday_coefs = holiday_coefs + holiday_step / max(max_step, 1)
        if max_step < 1e-6:
            break
    return coefs, holiday_coefs
