"""Helpers for handling data skew by spreading hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.workspace import checkpoint, materialize

GROUP_LIMIT_SETTING = "spark.rentalmart.maxGroupRows"
DEFAULT_GROUP_LIMIT = 50_000

_MAX_BROADCAST_KEYS = 200_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key that an operator sends to one task. This setting never affects results."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys. The latter is None if no key is hot.

    A key is hot if its row count exceeds the session's group limit, or `limit` if that is lower.
    Keys must not be null. Evaluates `df` more than once.
    """
    group_limit = get_group_limit(df.sparkSession)
    hot_keys = checkpoint(
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > min(group_limit, limit or group_limit))
        .drop("count")
    )
    num_hot_keys = hot_keys.count()
    if num_hot_keys == 0:
        return df, None
    if num_hot_keys <= _MAX_BROADCAST_KEYS:
        hot_keys = F.broadcast(hot_keys)
    return reset_partitioning(
        df.join(hot_keys, list(keys), "left_anti"), keys
    ), df.join(hot_keys, list(keys), "left_semi")


def reset_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows, with their partitioning by `keys` hidden from Spark's planner.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. Apply this after an aggregation that feeds such a join, or after such a join that
    feeds an aggregation.
    """
    return df.withColumns({key: F.coalesce(key, key) for key in keys})


def build_lookup_table(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with any aggregates, prepared for a join with `reset_partitioning`."""
    return reset_partitioning(
        (
            df.groupBy(*keys).agg(*aggregates)
            if aggregates
            else df.select(*keys).distinct()
        ),
        keys,
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a small input across all shuffle partitions before an expensive operation."""
    # Hash the keys, as Spark would skip the shuffle if the rows were already grouped by them, even in few partitions.
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*keys))


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for data that takes far more memory than Spark estimates.

    Spark estimates a table by its compressed size, and an exploded table by its size before the explode.
    """
    return df.hint("merge")


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, salting keys with more pairs than the group limit into a grid of cells of that size.

    Adaptive execution splits a join by input size, so it misses keys with few input rows but many output pairs.
    Evaluates both sides twice.
    """
    counts = [
        build_lookup_table(df, [key], F.count("*").alias(name))
        for df, name in ((left, "_left"), (right, "_right"))
    ]
    num_rows = F.col("_left").cast("double"), F.col("_right").cast("double")
    num_cells = F.ceil(num_rows[0] * num_rows[1] / get_group_limit(left.sparkSession))
    left_buckets = F.least(
        F.ceil(F.sqrt(num_cells * num_rows[0] / num_rows[1])), num_cells
    )
    hot_keys = counts[0].join(counts[1], key).filter(num_cells > 1)
    grid_sizes = materialize(
        hot_keys.select(
            key,
            left_buckets.alias("_lefts"),
            F.ceil(num_cells / left_buckets).alias("_rights"),
        )
    )
    if grid_sizes.isEmpty():
        return hint_sort_merge_join(left).join(right, key)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(grid_sizes, key, "left").fillna({"_lefts": 1, "_rights": 1})
        salted = salted.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), f"{salt_col}s")
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        # An explicit partition count prevents Spark from coalescing the partitions again.
        return replicated.drop("_lefts", "_rights").repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    join_keys = [key, "_left", "_right"]
    joined = hint_sort_merge_join(salt_and_replicate(left, "_left", "_right")).join(
        salt_and_replicate(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left", "_right")


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last` inclusive, splitting long ranges across tasks."""
    chunk_size = get_group_limit(df.sparkSession)
    chunks = df.filter(first <= last).withColumn(
        "_from", F.explode(F.sequence(first, last, F.lit(chunk_size)))
    )
    numbers = F.sequence("_from", F.least(F.col("_from") + (chunk_size - 1), last))
    return hint_sort_merge_join(
        repartition_for_parallelism(chunks, *chunks.columns)
        .withColumn(output_col, F.explode(numbers))
        .drop("_from")
    )
