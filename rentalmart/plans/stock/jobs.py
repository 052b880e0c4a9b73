"""Entry points for the inventory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.functions.pricing import DAILY_RATE
from rentalmart.functions.times import timestamp_ntz_literal, whole_days
from rentalmart.plans.stock import copies
from rentalmart.sources.tables import Tables


def copy_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy's availability and open rental count. A count above one indicates a booking error."""
    tables = Tables(spark, data_dir)
    return copies.compute_availability(tables["inventory"], tables["rental"])


def available_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies that have no open rentals."""
    tables = Tables(spark, data_dir)
    return tables["inventory"].join(
        copies.count_open_rentals_per_copy(tables["rental"]),
        "inventory_id",
        "left_anti",
    )


def film_stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and available copies per film and store, and return the lowest available `inventory_id`."""
    tables = Tables(spark, data_dir)
    stock = (
        copies.compute_availability(tables["inventory"].dropna(), tables["rental"])
        .groupBy("film_id", "store_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if("available").alias("available_copies"),
            F.min(F.when(F.col("available"), F.col("inventory_id"))).alias(
                "first_available_id"
            ),
        )
    )
    return stock.join(tables["film"], "film_id").select(
        "film_id",
        "store_id",
        "title",
        "copies",
        "available_copies",
        "first_available_id",
    )


def copies_out_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's copies, and those rented out at midnight, for every day of the rental history."""
    return copies.compute_daily_stock(Tables(spark, data_dir))


def copy_utilization(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Compute the fraction of `year` that each copy was rented out, to guide purchasing and sell-off decisions.

    Time covered by overlapping rentals is counted once.
    """
    return copies.compute_utilization(Tables(spark, data_dir), year)


def double_booked_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booking errors: pairs of overlapping rentals of the same copy, with their overlap interval."""
    return copies.find_double_bookings(Tables(spark, data_dir)["rental"])


def open_rental_aging(
    spark: SparkSession, data_dir: str, as_of: str = "2025-01-01"
) -> DataFrame:
    """List open rentals started before `as_of`, with the customer's email and accrued fee, for sending reminders.

    The mart records one day's fee for an open rental; `unbilled_fee` is the remainder.
    """
    tables = Tables(spark, data_dir)
    as_of_ts = timestamp_ntz_literal(as_of)
    days_out = whole_days(F.col("rental_date"), as_of_ts)
    accrued_fee = F.greatest(days_out, F.lit(1)).cast("long") * DAILY_RATE
    return (
        tables["rental"]
        .filter(F.col("return_date").isNull() & (F.col("rental_date") < as_of_ts))
        .join(
            tables["inventory"].select("inventory_id", "store_id"),
            "inventory_id",
            "left",
        )
        .join(
            tables["rental_customer"].select("customer_id", "email"),
            "customer_id",
            "left",
        )
        .withColumns(
            {
                "days_out": days_out,
                "accrued_fee": accrued_fee,
                "unbilled_fee": accrued_fee - DAILY_RATE,
            }
        )
        .select(
            "rental_id",
            "customer_id",
            "email",
            "store_id",
            "days_out",
            "accrued_fee",
            "unbilled_fee",
        )
    )
