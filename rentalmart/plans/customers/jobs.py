"""Entry points for the customer and staff jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalmart.functions.pricing import total_amount
from rentalmart.functions.times import date_parts
from rentalmart.plans.customers import activity
from rentalmart.plans.customers.duplicates import group_duplicate_accounts
from rentalmart.sources.tables import Tables


def addresses_in_city(
    spark: SparkSession, data_dir: str, city_id: int = 300
) -> DataFrame:
    """Return all addresses with the given `city_id`, including unreferenced ones."""
    return Tables(spark, data_dir)["address"].filter(F.col("city_id") == city_id)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by total fees incurred, alongside their rental and payment totals.

    Customers with no rentals are included, with missing totals filled with zero.
    """
    return activity.lifetime_value(Tables(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by first rental month and count each cohort's active customers per month."""
    return activity.cohort_retention(Tables(spark, data_dir))


def films_rented_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-sell candidates: film pairs rented together in at least two visits, with their lift."""
    return activity.film_affinities(Tables(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared `group_id` to likely duplicate accounts so they can be merged or counted once.

    Accounts match on email, or on full name and phone, either directly or transitively.
    """
    return group_duplicate_accounts(Tables(spark, data_dir))


def staff_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payments collected by each staff member per month and rank the totals within each store."""
    tables = Tables(spark, data_dir)
    payments = (
        tables["payment"]
        .dropna(subset=["payment_date"])
        .select("*", *date_parts("payment_date"))
    )
    store_month_window = Window.partitionBy("store_id", "year", "month").orderBy(
        F.desc("takings")
    )
    return (
        payments.groupBy("staff_id", "year", "month")
        .agg(F.count("*").alias("payments"), total_amount().alias("takings"))
        .join(tables["staff"], "staff_id")
        .select("staff_id", "year", "month", "store_id", "payments", "takings")
        .withColumn("store_rank", F.rank().over(store_month_window))
    )
