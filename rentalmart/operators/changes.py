"""Change data capture (CDC) operators. Each change has a commit order `seq`, an `op`, and the new row or its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.numbering import top_n_per_group

INSERT, UPDATE, DELETE = "I", "U", "D"


def is_delete() -> Column:
    """Return whether a change is a delete. Any other op is treated as a full-row upsert."""
    return F.col("op") == DELETE


def get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change with the highest `seq` per key, including deletes. Changes with a null key are ignored."""
    return top_n_per_group(
        changes_df.dropna(subset=list(keys)), keys, [F.desc("seq")], 1
    ).select(*changes_df.columns)


def get_newer_changes(
    changes_df: DataFrame, applied_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest change per key, unless `applied_df` (one row per key) has an equal or higher `seq`."""
    applied_seq_df = applied_df.select(*keys, F.col("seq").alias("_reached"))
    joined_df = get_latest_changes(changes_df, keys).join(
        applied_seq_df, list(keys), "left"
    )
    return joined_df.filter(
        F.col("_reached").isNull() | (F.col("seq") > F.col("_reached"))
    ).drop("_reached")


def merge_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge a change log into the snapshot, handling out-of-order and duplicate changes."""
    return apply_latest_changes(snapshot_df, get_latest_changes(changes_df, keys), keys)


def apply_latest_changes(
    snapshot_df: DataFrame, latest_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to the snapshot. `latest_df` must have at most one change per key."""
    unchanged_df = snapshot_df.join(latest_df, list(keys), "left_anti").select(
        *snapshot_df.columns
    )
    return unchanged_df.unionByName(
        latest_df.filter(~is_delete()).select(*snapshot_df.columns)
    )


def filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not already in `existing_df`.

    Keys are mostly increasing, so filtering on the minimum incoming key lets Parquet predicate pushdown skip nearly
    all of `existing_df`, regardless of its size.
    """
    min_key = df.agg(F.min(key)).first()[0]
    return df.join(
        existing_df.filter(F.col(key) >= F.lit(min_key)).select(key), key, "left_anti"
    )
