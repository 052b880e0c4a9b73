"""Helpers for joining a large table along a chain of foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class JoinSpec(NamedTuple):
    """A lookup table (`rows`) and its join key (`on`)."""

    on: str | list[str]
    rows: DataFrame


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df`, including all columns, is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_chain(
    rows: DataFrame, links: Sequence[JoinSpec], how: str = "inner"
) -> DataFrame:
    """Join `rows` to the first lookup in `links`, then to each remaining lookup on a key from an earlier one.

    If Spark will broadcast every lookup, `rows` is joined without a shuffle. Otherwise the lookups are joined
    to each other first, so `rows` is shuffled once rather than once per lookup. This only chooses the join
    order, which Spark can't do without table statistics; it never forces a broadcast.
    """
    if all(fits_broadcast(link.rows) for link in links):
        for link in links:
            rows = rows.join(link.rows, link.on, how)
        return rows

    lookup = links[0].rows
    for link in links[1:]:
        lookup = lookup.join(link.rows, link.on, how)
    return rows.join(lookup, links[0].on, how)
