"""Build the SCD Type 2 history of a single column from a snapshot and subsequent change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.changes import is_delete
from rentalmart.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from rentalmart.workspace import materialize


def build_column_history(
    snapshot: DataFrame, changes: DataFrame, key: str, column: str
) -> DataFrame:
    """Return one (key, version, column, valid_from, valid_to) row per interval in which a key's value was unchanged.

    `changes` must have seq, op and ts columns. A delete closes an interval, but changes to other columns don't.
    `valid_from` is null for the snapshot value, and `valid_to` is null for the current value.
    """
    snapshot_states = snapshot.select(key, column, F.lit(True).alias("present"))
    change_states = changes.select(
        key, "seq", "ts", column, (~is_delete()).alias("present")
    ).distinct()
    states = materialize(
        change_states.unionByName(snapshot_states, allowMissingColumns=True)
    )

    state = F.when(F.col("present"), F.struct(column))
    previous = running_max(F.struct("seq", state.alias("state")))
    states_with_previous = with_running_aggregates(
        states, [key], ["seq"], previous=previous
    )
    transitions = materialize(
        states_with_previous.filter(~state.eqNullSafe(F.col("previous.state")))
    )

    # A transition closes the previous version if the row existed before, and opens a new one if it exists now.
    numbered_transitions = with_running_aggregates(
        transitions, [key], ["seq"], begun=running_sum(F.col("present").cast("int"))
    )
    versions = F.array(
        F.when(F.col("previous.state").isNotNull(), F.col("begun")),
        F.when(F.col("present"), F.col("begun") + 1),
    )
    is_version_start = F.col("version") > F.col("begun")
    return (
        numbered_transitions.withColumn(
            "version", F.explode(versions.cast("array<int>"))
        )
        .dropna(subset=["version"])
        .groupBy(key, "version")
        .agg(
            F.max(F.when(is_version_start, F.col(column))).alias(column),
            F.max(F.when(is_version_start, F.col("ts"))).alias("valid_from"),
            F.max(F.when(~is_version_start, F.col("ts"))).alias("valid_to"),
        )
    )
