"""Predict at checkout the probability that a rental will last a week or more.

The customer, the film's categories and the weekday are target-encoded as the log-odds of a long rental and
fed to a logistic regression. The model is trained on counts per feature combination, so it iterates over
a table whose size doesn't depend on the number of rentals.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.times import timestamp_ntz_literal, whole_days
from rentalmart.operators.joins import JoinSpec, join_chain
from rentalmart.operators.skew import build_lookup_table
from rentalmart.plans.mart.dimensions import distinct_categories
from rentalmart.sources.tables import Tables
from rentalmart.workspace import checkpoint, materialize

LONG_RENTAL_DAYS = 7

_FEATURE_COLUMNS = ["customer_id", "categories", "weekday"]

# Smooth each feature value with this many pseudo-rentals at the overall rate, to avoid overfitting small samples.
_PRIOR_RENTALS = 3.0


def long_rental_chances(tables: Tables, start: str) -> DataFrame:
    """Return (rental_id, kept_long, probability) for each rental from `start` on, training on earlier rentals."""
    rentals = _build_labeled_rentals(tables)
    should_score = F.col("rental_date") >= timestamp_ntz_literal(start)
    training_rentals = rentals.filter(~should_score & F.col("kept_long").isNotNull())
    history = materialize(
        training_rentals.groupBy(
            *_FEATURE_COLUMNS, F.col("kept_long").cast("int").alias("label")
        ).count()
    )
    total_count, long_count = history.agg(*_history_aggregates()).first()
    scoring_rentals = rentals.filter(should_score)
    if not long_count or long_count == total_count:
        # With at most one class in the training data, fall back to the Laplace-smoothed base rate.
        base_rate = ((long_count or 0) + 1) / ((total_count or 0) + 2)
        return scoring_rentals.select(
            "rental_id", "kept_long", F.lit(base_rate).alias("probability")
        )

    # Use leave-one-out encoding to avoid target leakage: scored rentals aren't in their own counts either.
    features = [
        F.round(
            _log_odds(feature, long_count / total_count, without=F.col("label")), 1
        ).alias(feature)
        for feature in _FEATURE_COLUMNS
    ]
    feature_counts = (
        _with_history_counts(history, history)
        .groupBy(*features, "label")
        .agg(F.sum("count").alias("weight"))
    )
    training_data = checkpoint(
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
            feature_counts
        )
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        training_data
    )

    logit_terms = [
        _log_odds(feature, long_count / total_count) * float(coef)
        for feature, coef in zip(_FEATURE_COLUMNS, model.coefficients)
    ]
    probability = 1 / (1 + F.exp(-sum(logit_terms, F.lit(model.intercept))))
    return _with_history_counts(scoring_rentals, history).select(
        "rental_id", "kept_long", probability.alias("probability")
    )


def _build_labeled_rentals(tables: Tables) -> DataFrame:
    categories = tables["film"].select(
        "film_id", F.sort_array(distinct_categories()).alias("categories")
    )
    join_specs = [
        JoinSpec("inventory_id", tables["inventory"]),
        JoinSpec("film_id", categories),
    ]
    return join_chain(tables["rental"], join_specs, "left").withColumns(
        {
            "weekday": F.weekday("rental_date"),
            "kept_long": whole_days(F.col("rental_date"), F.col("return_date"))
            >= LONG_RENTAL_DAYS,
        }
    )


def _history_aggregates(prefix: str = "") -> list[Column]:
    return [
        F.sum("count").alias(f"{prefix}_rentals"),
        F.sum(F.col("count") * F.col("label")).alias(f"{prefix}_long"),
    ]


def _with_history_counts(rentals: DataFrame, history: DataFrame) -> DataFrame:
    """Add the historical counts of all rentals and of long rentals for each feature value.

    Category counts are averaged over all of a film's categories.
    """
    exploded = build_lookup_table(
        history, ["categories"], *_history_aggregates()
    ).withColumn("category", F.explode("categories"))
    category_counts = build_lookup_table(
        exploded,
        ["category"],
        F.sum("_rentals").alias("rentals"),
        F.sum("_long").alias("long"),
    )
    mean_exprs = [
        F.avg(metric).alias(f"categories_{metric}") for metric in ("rentals", "long")
    ]
    category_means = build_lookup_table(
        exploded.join(category_counts, "category"), ["categories"], *mean_exprs
    )
    for feature in _FEATURE_COLUMNS:
        counts = (
            category_means
            if feature == "categories"
            else build_lookup_table(history, [feature], *_history_aggregates(feature))
        )
        rentals = rentals.join(counts, feature, "left")
    return rentals


def _log_odds(
    feature: str, overall_rate: float, without: Column | None = None
) -> Column:
    total_count = F.col(f"{feature}_rentals")
    long_count = F.col(f"{feature}_long")
    if without is not None:
        total_count = total_count - 1
        long_count = long_count - without
    rate = (F.zeroifnull(long_count) + _PRIOR_RENTALS * overall_rate) / (
        F.zeroifnull(total_count) + _PRIOR_RENTALS
    )
    return F.log(rate / (1 - rate))
