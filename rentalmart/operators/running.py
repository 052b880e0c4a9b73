"""Running aggregates per key that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentalmart.operators.skew import get_shuffle_partitions, split_hot_keys
from rentalmart.workspace import checkpoint


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be merged with `combine`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of `value`, which is 0 when there are no values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_count() -> RunningAggregate:
    """Return a running row count."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum of `value`, which is null when there are no values."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum of `value`, which is null when there are no values."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the strictly preceding rows of the same key, sorted by `order_by`.

    Regular keys use a plain window. Hot keys, or the whole table if there are no keys, are range-partitioned
    on `order_by`; each range has its own window and is combined with the aggregates of the preceding ranges.
    Keys must not be null.
    """
    if not keys:
        return _aggregate_by_ranges(df, keys, order_by, aggregates)
    regular_df, hot_df = split_hot_keys(df, keys)
    windowed = _aggregate_by_window(regular_df, keys, order_by, aggregates)
    return (
        windowed
        if hot_df is None
        else windowed.unionByName(
            _aggregate_by_ranges(hot_df, keys, order_by, aggregates)
        )
    )


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_window(keys, order_by)
    return df.withColumns(
        {
            name: agg.combine(agg.aggregate(agg.value).over(window), F.lit(None))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_by_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = checkpoint(
        partitioned.withColumns({"_table": F.lit(0), "_range": F.spark_partition_id()})
    )
    group_cols = list(keys) or ["_table"]
    range_cols = [*group_cols, "_range"]
    windowed = _aggregate_by_window(
        partitioned.repartitionById(get_shuffle_partitions(df.sparkSession), "_range"),
        range_cols,
        order_by,
        aggregates,
    )

    window = _preceding_window(group_cols, ["_range"])
    prefix_aggregates = (
        partitioned.groupBy(*range_cols)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            *range_cols,
            F.count("*").over(window).alias("_ranges_before"),
            F.struct(
                *(
                    agg.aggregate(F.col(name)).over(window).alias(name)
                    for name, agg in aggregates.items()
                )
            ).alias("_carried"),
        )
        .filter(F.col("_ranges_before") > 0)
    )
    # Only one key can span each range boundary, so `prefix_aggregates` has at most one row per partition.
    joined = windowed.join(F.broadcast(prefix_aggregates), range_cols, "left")
    return joined.select(
        *df.columns,
        *(
            agg.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name, agg in aggregates.items()
        ),
    )
