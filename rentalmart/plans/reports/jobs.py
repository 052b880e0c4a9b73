"""Entry points for the reporting jobs.

Reports read the mart published at `mart` or, if none is given, derive the facts from the operational tables.
`where` is a SQL predicate on any fact attributes: country, city, address, store_id, category, title,
year, month and day. A rental of a film in two categories produces two fact rows, each with the full fee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.functions.pricing import DAILY_RATE
from rentalmart.operators.numbering import top_n_per_group
from rentalmart.plans.mart.star import open_star
from rentalmart.plans.reports import estimates, trends
from rentalmart.plans.reports.totals import (
    FilteredStar,
    compute_actor_totals,
    cube,
    compute_revenue_shares,
    compute_subtotals,
    compute_totals,
)
from rentalmart.sources.tables import Tables


def _open_filtered_star(
    spark: SparkSession, data_dir: str, mart: str | None, where: str | None
) -> FilteredStar:
    return FilteredStar(open_star(spark, data_dir, mart), where)


def rentals_by_place(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Roll up rentals and revenue by the customer's country, city and address.

    `level` is 3 for an address, 2 for a city, 1 for a country and 0 for the grand total.
    """
    return compute_subtotals(
        _open_filtered_star(spark, data_dir, mart, where), "country", "city", "address"
    )


def rentals_by_date(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Roll up rentals and revenue by rental year, month and day.

    `level` is 3 for a day, 2 for a month, 1 for a year and 0 for the grand total. The full fee is attributed
    to the rental's start date.
    """
    return compute_subtotals(
        _open_filtered_star(spark, data_dir, mart, where), "year", "month", "day"
    )


def rentals_by_film(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Roll up rentals and revenue by category and title, combining films with the same title.

    `level` is 2 for a title, 1 for a category and 0 for the grand total.
    """
    return compute_subtotals(
        _open_filtered_star(spark, data_dir, mart, where), "category", "title"
    )


def rentals_by_store(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Aggregate rentals and revenue by the store that owns the rented copy."""
    return compute_totals(
        _open_filtered_star(spark, data_dir, mart, where).facts("store_id"), "store_id"
    )


def rentals_by_actor(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Aggregate rentals and revenue by actor name. Actors share fact rows, so there is no grand total."""
    return compute_actor_totals(_open_filtered_star(spark, data_dir, mart, where))


def rentals_by_duration(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Aggregate rentals and revenue by category and billed days, separating open rentals from one-day rentals."""
    billed_days = (F.col("fee") / DAILY_RATE).cast("int").alias("billed_days")
    return compute_totals(
        _open_filtered_star(spark, data_dir, mart, where).facts("category"),
        "category",
        "returned",
        billed_days,
    )


def rentals_cube(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Pre-aggregate all 16 grouping sets of year, category, store and country for dashboard lookups.

    Columns outside a row's grouping set are null. `distinct_rentals` counts a rental once across its categories.
    """
    return cube(
        _open_filtered_star(spark, data_dir, mart, where),
        "year",
        "category",
        "store_id",
        "country",
    )


def dashboard_filtered(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = "year = 2024 AND category IN ('Caper', 'Melodrama', 'Niños')",
    actor: str | None = "vel",
    by: Sequence[str] = ("country", "month"),
) -> DataFrame:
    """Aggregate the facts that match the dashboard filters, grouped by the attributes in `by`.

    `actor` is a case-insensitive substring of a name. A fact with several matching actors is counted once.
    """
    return compute_totals(
        FilteredStar(open_star(spark, data_dir, mart), where, actor).facts(*by), *by
    )


def category_by_month(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Pivot rental counts to show seasonality: one row per year and category, and one column per month."""
    return trends.pivot_by_month(
        _open_filtered_star(spark, data_dir, mart, where), "category"
    )


def category_share_by_country(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Compute each category's share of a country's revenue and its lift over the category's overall share."""
    return compute_revenue_shares(
        _open_filtered_star(spark, data_dir, mart, where), "country", "category"
    )


def top_actors_by_year(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the top `count` actors by revenue for each year, breaking ties by name."""
    actor_totals = compute_actor_totals(
        _open_filtered_star(spark, data_dir, mart, where), "year"
    )
    return top_n_per_group(actor_totals, ["year"], [F.desc("revenue"), "actor"], count)


def top_films_by_store(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
    count: int = 5,
) -> DataFrame:
    """Return the `count` most rented titles per store and year, counting each rental once across its categories."""
    group_columns = ["store_id", "year", "title"]
    title_totals = compute_totals(
        _open_filtered_star(spark, data_dir, mart, where)
        .facts(*group_columns)
        .filter("is_primary"),
        *group_columns,
    )
    return top_n_per_group(
        title_totals,
        ["store_id", "year"],
        [F.desc("rentals"), F.desc("revenue"), "title"],
        count,
    )


def store_monthly_growth(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Compute monthly revenue per store, with previous-month, previous-year and year-to-date values.

    Months with no rentals are zero-filled so that the lagged values always refer to the correct month.
    """
    return trends.compute_store_growth(
        _open_filtered_star(spark, data_dir, mart, where)
    )


def daily_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    mart: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Compute daily revenue with rolling 7-day, rolling 28-day and running totals, including days with no rentals."""
    return trends.compute_daily_trend(_open_filtered_star(spark, data_dir, mart, where))


def approx_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct customers per month, per year and overall, with an error of about 1%.

    Distinct counts aren't additive across months or stores, so subtotals are also estimated rather than summed.
    """
    return estimates.estimate_distinct_customers(Tables(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of rental duration in seconds for each category."""
    return estimates.estimate_duration_quantiles(Tables(spark, data_dir))
