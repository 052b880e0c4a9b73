"""Gapless row numbering without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.workspace import checkpoint

# `monotonically_increasing_id` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
) -> DataFrame:
    """Prepend an `output_col` column that numbers the rows from `start`, sorted by `order_by`.

    Rows are range-partitioned and sorted, and each partition is offset by the number of rows before it. Without
    `order_by` there is no shuffle and the numbering order is arbitrary. Range bounds are sampled, so the rows
    are checkpointed first: a retried task must see them in the same partitions in which they were counted.
    """
    partitioned = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    checkpointed = checkpoint(
        partitioned.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    position = F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)

    num_partitions = checkpointed.rdd.getNumPartitions()
    row_counts = (
        dict(checkpointed.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(num_partitions - 1)),
            initial=start,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    return checkpointed.select((offset + position).alias(output_col), *df.columns)


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the highest id in use, or 0 if there is none. New ids continue after it."""
    return df.agg(F.max(id_col)).first()[0] or 0


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their `position`. Tasks drop the rest before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in group_cols]
    return df.select(*group_cols, position.alias("position"), *other_cols).filter(
        F.col("position") <= n
    )
