"""Inventory metrics. A copy is unavailable while any of its rentals is open, even if a later one was returned."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.functions.times import (
    date_sequence,
    interval_to_microseconds,
    ceil_to_date,
    timestamp_ntz_literal,
)
from rentalmart.operators.frames import union_all
from rentalmart.operators.periods import find_overlapping_pairs, remove_overlaps
from rentalmart.sources.tables import Tables

_MAX_TIMESTAMP = datetime.max


def filter_open_rentals(rental: DataFrame) -> DataFrame:
    """Return rentals that have an `inventory_id` and no return date."""
    return rental.filter(
        F.col("return_date").isNull() & F.col("inventory_id").isNotNull()
    )


def count_open_rentals_per_copy(rental: DataFrame) -> DataFrame:
    """Return one (inventory_id, open_rentals) row for each copy that is rented out."""
    return (
        filter_open_rentals(rental)
        .groupBy("inventory_id")
        .agg(F.count("*").alias("open_rentals"))
    )


def compute_availability(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Add an `open_rentals` count and an `available` flag to every copy."""
    inventory_with_counts = inventory.join(
        count_open_rentals_per_copy(rental), "inventory_id", "left"
    ).fillna({"open_rentals": 0})
    return inventory_with_counts.withColumn("available", F.col("open_rentals") == 0)


def get_rental_intervals(rental: DataFrame) -> DataFrame:
    """Return the `start` and `end` of each valid rental interval. Open rentals end at the maximum timestamp."""
    end = F.coalesce("return_date", timestamp_ntz_literal(_MAX_TIMESTAMP))
    intervals = rental.select(
        "rental_id",
        "inventory_id",
        F.col("rental_date").alias("start"),
        end.alias("end"),
    )
    return intervals.filter(
        F.col("inventory_id").isNotNull() & (F.col("start") < F.col("end"))
    )


def find_double_bookings(rental: DataFrame) -> DataFrame:
    """Find pairs of rentals of the same copy and their overlap interval. `overlap_to` is null if both are open."""
    id_columns = ["earlier.rental_id", "later.rental_id"]
    return find_overlapping_pairs(
        get_rental_intervals(rental), "inventory_id", "rental_id"
    ).select(
        F.least(*id_columns).alias("first_rental_id"),
        F.greatest(*id_columns).alias("second_rental_id"),
        "inventory_id",
        F.col("later.start").alias("overlap_from"),
        F.nullif(
            F.least("earlier.end", "later.end"), timestamp_ntz_literal(_MAX_TIMESTAMP)
        ).alias("overlap_to"),
    )


def compute_utilization(tables: Tables, year: int) -> DataFrame:
    """Compute each copy's rentals started in `year`, and the time and fraction of the year it was rented out."""
    year_start = date(year, 1, 1)
    next_year_start = date(year + 1, 1, 1)
    clipped_intervals = get_rental_intervals(tables["rental"]).withColumns(
        {
            "start": F.greatest("start", timestamp_ntz_literal(year_start)),
            "end": F.least("end", timestamp_ntz_literal(next_year_start)),
        }
    )
    disjoint_intervals = remove_overlaps(
        clipped_intervals.filter(F.col("start") < F.col("end")),
        "inventory_id",
        "rental_id",
    )
    started_in_year = (F.col("rental_date") >= timestamp_ntz_literal(year_start)) & (
        F.col("rental_date") < timestamp_ntz_literal(next_year_start)
    )
    usage = union_all(
        [
            disjoint_intervals.select(
                "inventory_id", (F.col("end") - F.col("start")).alias("out")
            ),
            tables["rental"]
            .filter(started_in_year)
            .select("inventory_id", "rental_date"),
        ]
    )
    usage_per_copy = usage.groupBy("inventory_id").agg(
        F.count("rental_date").alias("rentals"),
        interval_to_microseconds(F.sum("out")).alias("out_us"),
    )
    inventory_usage = (
        tables["inventory"]
        .select("inventory_id")
        .join(usage_per_copy, "inventory_id", "left")
        .fillna(0)
    )
    return inventory_usage.withColumn(
        "utilization",
        F.col("out_us") / ((next_year_start - year_start) // timedelta(microseconds=1)),
    )


def compute_daily_stock(tables: Tables) -> DataFrame:
    """Count each store's copies, and those rented out at 00:00, for every day from the first rental to the last.

    Each interval emits +1 at its start and -1 at its end, both rounded up to midnight, so processing cost
    is independent of rental duration. The running sum operates on one row per store and day.
    """
    rental = tables["rental"]
    inventory = tables["inventory"]
    boundary_events = [
        F.struct(
            ceil_to_date(F.col(boundary)).alias("stock_day"), F.lit(delta).alias("step")
        )
        for boundary, delta in (("start", 1), ("end", -1))
    ]
    disjoint_intervals = remove_overlaps(
        get_rental_intervals(rental), "inventory_id", "rental_id"
    ).join(inventory, "inventory_id")
    daily_deltas = (
        disjoint_intervals.select("store_id", F.inline(F.array(*boundary_events)))
        .groupBy("store_id", "stock_day")
        .agg(F.sum("step").alias("step"))
    )

    rental_day = F.col("rental_date").cast("date")
    date_range = rental.agg(
        date_sequence(F.min(rental_day), F.max(rental_day))
    ).scalar()
    stores = tables.stores().join(
        inventory.groupBy("store_id").agg(F.count("*").alias("copies")),
        "store_id",
        "left",
    )
    store_days = stores.withColumn("days", date_range).select(
        "store_id", F.explode("days").alias("stock_day"), "copies"
    )
    copies_out = F.sum("step").over(Window.partitionBy("store_id").orderBy("stock_day"))
    return (
        store_days.join(daily_deltas, ["store_id", "stock_day"], "left")
        .fillna(0)
        .select("store_id", "stock_day", copies_out.alias("copies_out"), "copies")
    )
