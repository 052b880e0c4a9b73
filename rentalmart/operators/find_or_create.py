"""Bulk find-or-create, with the same result as processing the requests sequentially."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.numbering import with_row_number

EXISTING = "EXISTING"
CREATED = "CREATED"
REJECTED = "REJECTED"


class Resolution(NamedTuple):
    """`outcomes` holds every request; `created` holds the requests that insert a row, with its `new_id`."""

    outcomes: DataFrame
    created: DataFrame


def find_or_create(
    requests: DataFrame, key_cols: Sequence[str], first_id: int
) -> Resolution:
    """Create a row from the first eligible request for each new natural key, and resolve later requests to it.

    Each request has a unique `seq`, a `found_id` if it matches an existing row, and an `eligible` flag that allows
    it to create one. A key containing a null matches no other key. New ids start at `first_id`, in `seq` order.
    Outcomes add the columns `status`, `resolved_id` and `creator` (the request that created the row, if any).
    """
    has_null_key = reduce(or_, (F.col(column).isNull() for column in key_cols))
    keyed = requests.withColumn(
        "_identity",
        F.struct(*key_cols, F.when(has_null_key, F.col("seq")).alias("own")),
    )
    first_requests = (
        keyed.filter(F.col("found_id").isNull() & F.col("eligible"))
        .groupBy("_identity")
        .agg(F.min_by(F.struct(*requests.columns), "seq").alias("creator"))
    )
    creators = with_row_number(first_requests, "new_id", ["creator.seq"], first_id)

    seq = F.col("seq")
    creator_seq = F.col("creator.seq")
    outcomes = keyed.join(creators, "_identity", "left").select(
        *requests.columns,
        F.when(F.col("found_id").isNotNull() | (seq > creator_seq), EXISTING)
        .when(seq == creator_seq, CREATED)
        .otherwise(REJECTED)
        .alias("status"),
        F.coalesce("found_id", F.when(seq >= creator_seq, F.col("new_id"))).alias(
            "resolved_id"
        ),
        F.when(seq >= creator_seq, F.col("creator")).alias("creator"),
    )
    return Resolution(outcomes, creators.select("new_id", "creator.*"))
