"""Approximate distinct counts and quantiles using sketches, which shuffle a few kilobytes per group and task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.times import date_parts
from rentalmart.operators.joins import JoinSpec, join_chain
from rentalmart.plans.mart.dimensions import explode_film_categories
from rentalmart.sources.tables import Tables

# 2^14 HyperLogLog registers give a standard error of about 0.8%, and small counts are nearly exact.
_SKETCH_BITS = 14

# Maximum rank error of a quantile, as a fraction of the row count.
_RANK_ERROR = 1 / 2000


def estimate_distinct_customers(tables: Tables) -> DataFrame:
    """Count rentals and estimate distinct customers by store, year and month, merging sketches for subtotals."""
    hierarchy = ["store_id", "year", "month"]
    inventory = tables["inventory"].dropna(subset=["store_id"])
    rentals = (
        tables["rental"]
        .dropna(subset=["rental_date", "customer_id"])
        .join(inventory, "inventory_id")
    )
    monthly_sketches = (
        rentals.select("store_id", "customer_id", *date_parts("rental_date"))
        .groupBy(*hierarchy)
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    subtotals = monthly_sketches.rollup(*hierarchy).agg(
        (len(hierarchy) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("rentals").alias("rentals"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
    return subtotals.select("level", *hierarchy, "rentals", "customers")


def estimate_duration_quantiles(
    tables: Tables, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Count rentals with a valid return date per category and estimate their duration quantiles in seconds."""
    returned_rentals = tables["rental"].filter(
        F.col("return_date") >= F.col("rental_date")
    )
    durations = returned_rentals.select(
        "inventory_id",
        (F.col("return_date") - F.col("rental_date")).cast("long").alias("seconds"),
    )
    inventory = tables["inventory"]
    film = tables["film"]
    join_specs = [
        JoinSpec("inventory_id", inventory),
        JoinSpec("film_id", explode_film_categories(film)),
    ]
    quantiles = F.percentile_approx(
        "seconds",
        [percentile / 100 for percentile in percentiles],
        round(1 / _RANK_ERROR),
    )
    return (
        join_chain(durations, join_specs)
        .groupBy("category")
        .agg(F.count("*").alias("rentals"), quantiles.alias("quantiles"))
        .select(
            "category",
            "rentals",
            *(
                F.col("quantiles")[i].alias(f"p{p}_seconds")
                for i, p in enumerate(percentiles)
            ),
        )
    )
