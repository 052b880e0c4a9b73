"""Revenue trends. Window functions run on daily or monthly aggregates, so their size is independent of fact volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.functions.times import date_sequence, first_of_month, month_number
from rentalmart.plans.mart.star import Star
from rentalmart.plans.reports.totals import compute_totals
from rentalmart.workspace import materialize


def pivot_by_month(star: Star, attribute: str) -> DataFrame:
    """Count rentals per year and attribute value, with one column per month and a total."""
    monthly_counts = [
        F.count_if(F.col("month") == month).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    return (
        star.facts("year", "month", attribute)
        .groupBy("year", attribute)
        .agg(*monthly_counts, F.count("*").alias("total"))
    )


def compute_daily_trend(star: Star) -> DataFrame:
    """Compute revenue for every day in the facts' date range, with rolling and running totals."""
    date_window = Window.orderBy("rental_day")
    daily_totals = compute_totals(
        star.facts("year", "month", "day"),
        F.make_date("year", "month", "day").alias("busy_day"),
    )
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("busy_day").over(Window.orderBy("busy_day")), 1), "busy_day"
    )
    has_rentals = F.col("rental_day") == F.col("busy_day")
    gap_filled_totals = (
        daily_totals.withColumn("until", fill_end_date)
        .withColumn(
            "rental_day", F.explode(date_sequence(F.col("busy_day"), F.col("until")))
        )
        .select(
            "rental_day",
            *(
                F.when(has_rentals, F.col(c)).otherwise(0).alias(c)
                for c in ("rentals", "revenue")
            ),
        )
    )
    frame_starts = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "running_revenue": Window.unboundedPreceding,
    }
    return gap_filled_totals.withColumns(
        {
            name: F.sum("revenue").over(date_window.rowsBetween(start, 0))
            for name, start in frame_starts.items()
        }
    )


def compute_store_growth(star: Star) -> DataFrame:
    """Compute each store's revenue for every month in the facts' date range, with prior-period comparisons."""
    month_index = month_number(F.col("year"), F.col("month")).alias("number")
    monthly_totals = materialize(
        compute_totals(star.facts("store_id", "year", "month"), "store_id", month_index)
    )
    months = monthly_totals.agg(F.sequence(F.min("number"), F.max("number"))).scalar()
    store_months = (
        star.stores()
        .withColumn("months", months)
        .select("store_id", F.explode("months").alias("number"))
    )

    month_start = first_of_month(F.col("number"))
    store_window = Window.partitionBy("store_id").orderBy("number")
    previous_month = F.lag("revenue", 1).over(store_window)
    return (
        store_months.join(monthly_totals, ["store_id", "number"], "left")
        .fillna({"revenue": 0})
        .withColumns({"year": F.year(month_start), "month": F.month(month_start)})
        .select(
            "store_id",
            "year",
            "month",
            "revenue",
            previous_month.alias("previous_month"),
            F.lag("revenue", 12).over(store_window).alias("previous_year"),
            (F.try_divide("revenue", previous_month) - 1).alias("growth"),
            F.sum("revenue")
            .over(Window.partitionBy("store_id", "year").orderBy("month"))
            .alias("year_to_date"),
        )
    )
