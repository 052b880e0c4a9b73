"""Customer rental and payment metrics.

Rentals are heavily skewed toward one account, the walk-in customer, so they are always aggregated per
customer before joining on `customer_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.functions.pricing import fee, total_amount
from rentalmart.functions.times import first_of_month, month_number
from rentalmart.operators.baskets import find_frequent_pairs
from rentalmart.operators.running import running_sum, with_running_aggregates
from rentalmart.operators.skew import build_lookup_table
from rentalmart.sources.tables import Tables
from rentalmart.workspace import materialize


def lifetime_value(tables: Tables) -> DataFrame:
    """Return rental, fee and payment totals and a `fee_rank` for every customer. Ties share a rank."""
    rental_totals = (
        tables["rental"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
            F.min("rental_date").alias("first_rental"),
            F.max("rental_date").alias("last_rental"),
            F.sum(fee()).alias("fees"),
        )
    )
    payment_totals = (
        tables["payment"].groupBy("customer_id").agg(total_amount().alias("paid"))
    )
    customers = tables["rental_customer"].select("customer_id")
    metrics = materialize(
        customers.join(rental_totals, "customer_id", "left")
        .join(payment_totals, "customer_id", "left")
        .fillna(0)
    )

    fee_counts = with_running_aggregates(
        metrics.groupBy("fees").count(),
        [],
        [F.desc("fees")],
        ahead=running_sum(F.col("count")),
    )
    return metrics.join(fee_counts, "fees").select(
        *metrics.columns, (F.col("ahead") + 1).alias("fee_rank")
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of first rental."""
    dated_rentals = tables["rental"].dropna(subset=["rental_date"])
    month = month_number(F.year("rental_date"), F.month("rental_date"))
    # The collected set stays small: one entry per calendar month, regardless of the customer's rental count.
    active_months = dated_rentals.groupBy("customer_id").agg(
        F.collect_set(month).alias("months")
    )
    cohort_counts = (
        active_months.join(tables["rental_customer"], "customer_id", "left_semi")
        .withColumn("first", F.array_min("months"))
        .select("first", F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count("*").alias("customers"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("first"))
    return cohort_counts.select(
        first_of_month(F.col("first")).alias("cohort"),
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        (F.col("customers") / cohort_size).alias("retention"),
    )


def film_affinities(tables: Tables) -> DataFrame:
    """Return film pairs rented together in at least two visits, with their `lift`.

    A visit is the basket of rentals that share a `customer_id` and `rental_date`.
    """
    visit_keys = ["customer_id", "rental_date"]
    rented_films = (
        tables["rental"]
        .join(tables["inventory"], "inventory_id")
        .select(*visit_keys, "film_id")
    )
    basket_items = materialize(rented_films.dropna().distinct())
    total_visits = basket_items.agg(F.count_distinct(*visit_keys)).scalar()
    film_visits = build_lookup_table(basket_items, ["film_id"], F.count("*"))

    lift = (
        F.col("visits").cast("double")
        * total_visits
        / (F.col("visits_a").cast("double") * F.col("visits_b"))
    )
    return (
        find_frequent_pairs(basket_items, visit_keys, "film_id")
        .toDF("film_a", "film_b", "visits")
        .join(film_visits.toDF("film_a", "visits_a"), "film_a")
        .join(film_visits.toDF("film_b", "visits_b"), "film_b")
        .select("film_a", "film_b", "visits", lift.alias("lift"))
    )
