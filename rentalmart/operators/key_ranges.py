"""Selective key lookups that use predicate pushdown to avoid a full table scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 8
_MAX_BLOCKS = 20_000
_MAX_RANGES = 32


def key_ranges(wanted: DataFrame, key: str) -> Column:
    """Build a predicate on the integer column `key` that matches a superset of its values in `wanted`.

    The predicate is a few ranges, which Parquet checks against file, row group and page statistics, so a table
    sorted by key is only read around those values. If the values are too scattered, it matches every row.
    """
    blocks_df = (
        wanted.select(F.shiftright(F.col(key).cast("long"), _BLOCK_BITS).alias("block"))
        .dropna()
        .distinct()
    )
    blocks = (
        blocks_df.orderBy("block").limit(_MAX_BLOCKS + 1).toArrow()["block"].to_pylist()
    )
    if not blocks or len(blocks) > _MAX_BLOCKS:
        return F.lit(bool(blocks))
    gaps = [i for i in range(1, len(blocks)) if blocks[i] > blocks[i - 1] + 1]
    split_points = sorted(
        sorted(gaps, key=lambda i: blocks[i - 1] - blocks[i])[: _MAX_RANGES - 1]
    )
    ranges = (
        f"{key} BETWEEN {blocks[start] << _BLOCK_BITS}L AND {((blocks[stop - 1] + 1) << _BLOCK_BITS) - 1}L"
        for start, stop in zip([0, *split_points], [*split_points, len(blocks)])
    )
    return F.expr(" OR ".join(ranges))


def filter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `wanted`. Evaluates `wanted` twice."""
    return (
        df.filter(key_ranges(wanted, key))
        .join(wanted, key, "left_semi")
        .select(*df.columns)
    )
