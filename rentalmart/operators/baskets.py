"""Market basket analysis: find item pairs that co-occur in multiple baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.running import running_count, with_running_aggregates
from rentalmart.operators.skew import explode_range, build_lookup_table, split_hot_keys
from rentalmart.workspace import materialize

# Enumerate all pairs only for baskets up to this size, to bound the number of pairs per input row.
_MAX_SMALL_BASKET_SIZE = 32

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame, basket_keys: Sequence[str], item_col: str
) -> DataFrame:
    """Return (item_a, item_b, baskets) for each item pair that shares at least two baskets, with item_a < item_b.

    `df` must have one row per basket and item. Counts are exact for any basket size. Instead of enumerating all
    their pairs, large baskets are only checked for candidate pairs that may also share another basket.
    """
    df = df.select(*basket_keys, F.col(item_col).alias("item"))
    small_df, large_df = split_hot_keys(df, basket_keys, _MAX_SMALL_BASKET_SIZE)
    counts_df = (
        _enumerate_pairs(small_df, basket_keys)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("baskets"))
    )
    if large_df is not None:
        counts_df = materialize(counts_df)
        large_df = materialize(large_df)
        candidates_df = (
            counts_df.select(*_PAIR_COLUMNS)
            .union(_find_large_basket_candidates(large_df, basket_keys))
            .distinct()
        )
        combined_df = counts_df.unionByName(
            _match_pairs_to_large_baskets(
                candidates_df, large_df, basket_keys
            ).withColumn("baskets", F.lit(1))
        )
        counts_df = combined_df.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("baskets").alias("baskets")
        )
    return counts_df.filter(F.col("baskets") > 1)


def _enumerate_pairs(df: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    baskets_df = df.groupBy(*basket_keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded_df = baskets_df.select(
        "items", F.posexplode("items").alias("lower_items", "item_b")
    )
    return exploded_df.select(
        F.explode(F.slice("items", 1, "lower_items")).alias("item_a"), "item_b"
    )


def _match_pairs_to_large_baskets(
    pairs_df: DataFrame, large_df: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    """Return each pair once per large basket containing both items, checking only the less frequent item's baskets."""
    item_counts_df = build_lookup_table(large_df, ["item"], F.count("*"))
    joined_df = pairs_df.join(item_counts_df.toDF("item_a", "of_a"), "item_a").join(
        item_counts_df.toDF("item_b", "of_b"), "item_b"
    )
    items_by_frequency = F.when(
        F.col("of_a") <= F.col("of_b"), F.array(*_PAIR_COLUMNS)
    ).otherwise(F.array(*reversed(_PAIR_COLUMNS)))
    return (
        joined_df.withColumns(
            {"item": items_by_frequency[0], "other": items_by_frequency[1]}
        )
        .join(large_df, "item")
        .join(
            large_df.withColumnRenamed("item", "other"),
            [*basket_keys, "other"],
            "left_semi",
        )
        .select(*_PAIR_COLUMNS)
    )


def _find_large_basket_candidates(
    large_df: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the pairs that co-occur in at least two large baskets.

    The smaller of two shared baskets cannot be either item's largest, so each item can be pruned from its
    largest basket before generating pairs. This eliminates any basket that doesn't overlap a larger one.
    """
    sized_df = large_df.join(
        build_lookup_table(large_df, basket_keys, F.count("*").alias("size")),
        list(basket_keys),
    )
    ranked_df = sized_df.withColumn("rank", F.struct("size", *basket_keys))
    max_rank_df = build_lookup_table(
        ranked_df, ["item"], F.max("rank").alias("largest")
    )
    pruned_df = (
        ranked_df.join(max_rank_df, "item")
        .filter(F.col("rank") < F.col("largest"))
        .select(*basket_keys, "item")
    )

    numbered_df = materialize(
        with_running_aggregates(
            materialize(pruned_df), basket_keys, ["item"], place=running_count()
        )
    )
    exploded_df = explode_range(
        numbered_df, F.lit(0), F.col("place") - 1, "lower_place"
    )
    exploded_df = exploded_df.select(
        *basket_keys, F.col("lower_place").alias("place"), F.col("item").alias("item_b")
    )
    return (
        numbered_df.withColumnRenamed("item", "item_a")
        .join(exploded_df, [*basket_keys, "place"])
        .select(*_PAIR_COLUMNS)
    )
