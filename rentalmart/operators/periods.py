"""Operators on half-open [`start`, `end`) periods, grouped by key. Every period must have a positive length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from rentalmart.operators.skew import explode_range
from rentalmart.workspace import checkpoint


def remove_overlaps(periods: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return (key, start, end) intervals that cover the same time as the periods, with no overlap within a key."""
    # Ordering by id as well lets a large group of periods with the same start be split across partitions.
    with_max_end = with_running_aggregates(
        periods, [key], ["start", id_col], covered=running_max(F.col("end"))
    )
    trimmed = with_max_end.select(
        key, F.greatest("start", "covered").alias("start"), "end"
    )
    return trimmed.filter(F.col("start") < F.col("end"))


def find_overlapping_pairs(periods: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return each pair of overlapping periods within a key, as `earlier` and `later` structs ordered by start.

    When a key's periods are numbered by start, the later periods that overlap a given one are exactly those that
    start before it ends, and their numbers are consecutive. The cost is therefore a sort plus the output size;
    periods that don't overlap are never compared.
    """
    period = F.struct(id_col, "start", "end").alias("period")
    events = periods.select(
        key, period, F.posexplode(F.array("end", "start")).alias("starts", "at")
    )
    is_start = F.col("starts")
    event_counts = with_running_aggregates(
        events,
        [key],
        ["at", "starts", f"period.{id_col}"],
        started=running_sum(is_start),
        ended=running_sum(1 - is_start),
    )
    numbered = event_counts.groupBy(key, "period").agg(
        F.min("started").alias("number"),
        F.max("started").alias("beyond"),
        F.min("ended").alias("over"),
    )
    # Keep only periods with an overlap: another period starts before this one ends, and ends after it starts.
    numbered = checkpoint(numbered.filter(F.col("beyond") - F.col("over") > 1))
    exploded = explode_range(
        numbered, F.col("number") + 1, F.col("beyond") - 1, "partner"
    )
    earlier = exploded.select(
        key, F.col("partner").alias("number"), F.col("period").alias("earlier")
    )
    later = numbered.select(key, "number", F.col("period").alias("later"))
    return earlier.join(later, [key, "number"]).drop("number")
