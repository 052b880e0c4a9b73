"""Resolve conflicting claims on resources, with the same result as processing them sequentially."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.running import (
    running_max,
    running_min,
    with_running_aggregates,
)
from rentalmart.operators.skew import split_hot_keys
from rentalmart.workspace import materialize

# Sentinel values that sort before and after every valid seq.
ALWAYS, NEVER = -(2**63), 2**63 - 1

# Sequential resolution copies the accumulated result array at each step, so it only suits small groups.
_MAX_SEQUENTIAL_CLAIMS = 500


def resolve_claims(claims: DataFrame, resource_col: str) -> DataFrame:
    """Add a `busy` column indicating whether the resource is already held when each claim is made.

    Each claim must have a non-null `resource_col`, a `seq` that is unique per resource, an `eligible` flag, and
    a `released` value greater than `seq`. An eligible claim on a free resource holds it until `released`.
    """
    regular_claims, hot_claims = split_hot_keys(
        claims, [resource_col], _MAX_SEQUENTIAL_CLAIMS
    )
    resolved = _resolve_sequentially(regular_claims, resource_col)
    return (
        resolved
        if hot_claims is None
        else resolved.unionByName(_resolve_with_joins(hot_claims, resource_col))
    )


def _resolve_sequentially(claims: DataFrame, resource_col: str) -> DataFrame:
    """Resolve small groups by collecting each resource's claims and folding over them in `seq` order."""

    def apply_claim(state: Column, claim: Column) -> Column:
        busy = claim["seq"] < state["held_until"]
        held_until = F.when(claim["eligible"] & ~busy, claim["released"]).otherwise(
            state["held_until"]
        )
        return F.struct(
            held_until.alias("held_until"),
            F.concat(state["busy"], F.array(busy)).alias("busy"),
        )

    payload_cols = [
        column for column in claims.columns if column not in (resource_col, "seq")
    ]
    initial_state = F.struct(
        F.lit(ALWAYS).alias("held_until"),
        F.array().cast("array<boolean>").alias("busy"),
    )
    return (
        claims.groupBy(resource_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", *payload_cols))).alias("claim")
        )
        .withColumn("busy", F.aggregate("claim", initial_state, apply_claim)["busy"])
        .select(resource_col, F.inline(F.arrays_zip("claim", "busy")))
        .select(resource_col, "claim.*", "busy")
    )


def _resolve_with_joins(claims: DataFrame, resource_col: str) -> DataFrame:
    """Resolve claims on hot keys using join-based pointer jumping.

    A claim's successor is the first eligible claim at or after its release. The granted claims form the
    successor path starting at the first eligible claim. Each iteration doubles both the known part of the
    path and the jump length, so a path of n claims takes log2(n) iterations.
    """
    claims = materialize(claims)
    eligible = claims.filter("eligible")
    jumps = materialize(_find_successors(eligible, resource_col))
    granted = materialize(eligible.groupBy(resource_col).agg(F.min("seq").alias("seq")))
    while True:
        newly_granted = materialize(
            jumps.join(granted, [resource_col, "seq"]).select(
                resource_col, F.col("to").alias("seq")
            )
        )
        if newly_granted.isEmpty():
            break
        granted = granted.unionByName(newly_granted)
        next_jumps = jumps.select(resource_col, F.col("seq").alias("via"), "to")
        jumps = materialize(
            jumps.withColumnRenamed("to", "via")
            .join(next_jumps, [resource_col, "via"])
            .drop("via")
        )

    flagged = claims.join(
        granted.withColumn("granted", F.lit(True)), [resource_col, "seq"], "left"
    )
    held_until = running_max(F.when(F.col("granted"), F.col("released")))
    with_held_until = with_running_aggregates(
        flagged, [resource_col], ["seq"], held_until=held_until
    )
    return with_held_until.select(
        *claims.columns,
        (F.col("seq") < F.coalesce("held_until", F.lit(ALWAYS))).alias("busy"),
    )


def _find_successors(eligible: DataFrame, resource_col: str) -> DataFrame:
    """Map each claim to the seq (`to`) of the first claim at or after its release, omitting claims with none."""
    events = eligible.select(
        resource_col,
        "seq",
        F.posexplode(F.array("released", "seq")).alias("claims", "at"),
    )
    latest_first = [F.desc("at"), F.desc("claims")]
    next_claim = running_min(F.when(F.col("claims") == 1, F.col("seq")))
    with_successor = with_running_aggregates(
        events, [resource_col], latest_first, to=next_claim
    )
    return with_successor.filter(
        (F.col("claims") == 0) & F.col("to").isNotNull()
    ).select(resource_col, "seq", "to")
