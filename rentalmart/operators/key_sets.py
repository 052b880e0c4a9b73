"""Semi and anti joins on many scattered keys that avoid shuffling the large table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rentalmart.functions.bits import bit_mask
from rentalmart.operators.joins import get_broadcast_threshold, fits_broadcast
from rentalmart.operators.skew import build_lookup_table
from rentalmart.workspace import materialize

# A bitmap has 64 words of 64 bits, so it takes 512 bytes and covers 4,096 consecutive keys.
_WORD_BITS, _BITMAP_BITS = 6, 12
_WORD_INDEX_MASK = (1 << (_BITMAP_BITS - _WORD_BITS)) - 1

# 64 MB of bitmaps.
_MAX_BITMAPS = 1 << 17


def key_filter(wanted: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows whose integer `key` occurs in `wanted`.

    Key sets too large to broadcast as rows are broadcast as exact bitmaps. If those are also too large, it falls
    back to a shuffle join with the same result. Evaluates `wanted` several times.
    """
    keys_df = wanted.select(key)
    if not _should_use_bitmaps(keys_df, key):
        return lambda df: df.join(keys_df, key, "left_semi").select(*df.columns)
    bitmaps = F.broadcast(materialize(_build_bitmaps(keys_df, key)))
    return lambda df: df.join(bitmaps, _bitmap_contains(key), "left_semi")


def filter_by_any_key(df: DataFrame, wanted: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that `key_filter` would keep for any of the key columns, in a single pass over `df`."""
    flagged_df = df.withColumn("_wanted", F.lit(False))
    for key, wanted_df in wanted.items():
        keys_df = wanted_df.select(key)
        if _should_use_bitmaps(keys_df, key):
            joined = flagged_df.join(
                F.broadcast(_build_bitmaps(keys_df, key)), _bitmap_contains(key), "left"
            )
            match = F.col("_block")
        else:
            match = F.col("_key")
            joined = flagged_df.join(
                build_lookup_table(keys_df.toDF("_key"), ["_key"]),
                F.col(key) == match,
                "left",
            )
        flagged_df = joined.select(
            *df.columns, (F.col("_wanted") | match.isNotNull()).alias("_wanted")
        )
    return flagged_df.filter("_wanted").drop("_wanted")


def exclude_keys(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` doesn't occur in `excluded_df`. May evaluate `excluded_df` twice.

    Integer keys are broadcast as in `key_filter`, unless broadcasting is disabled for the session.
    """
    keys_df = excluded_df.select(key)
    is_integer = isinstance(keys_df.schema[key].dataType, IntegralType)
    if (
        is_integer
        and get_broadcast_threshold(keys_df.sparkSession) > 0
        and _should_use_bitmaps(keys_df, key)
    ):
        return df.join(
            F.broadcast(_build_bitmaps(keys_df, key)),
            _bitmap_contains(key),
            "left_anti",
        )
    return df.join(keys_df, key, "left_anti").select(*df.columns)


def _block_and_word(key: str) -> tuple[Column, Column]:
    value = F.col(key).cast("long")
    return F.shiftright(value, _BITMAP_BITS), F.shiftright(
        value, _WORD_BITS
    ).bitwiseAND(_WORD_INDEX_MASK).cast("int")


def _should_use_bitmaps(keys_df: DataFrame, key: str) -> bool:
    block, _ = _block_and_word(key)
    return (
        not fits_broadcast(keys_df)
        and keys_df.select(block).distinct().count() <= _MAX_BITMAPS
    )


def _build_bitmaps(keys_df: DataFrame, key: str) -> DataFrame:
    block, word = _block_and_word(key)
    words = keys_df.dropna().groupBy(block.alias("_block"), word.alias("word"))
    words = words.agg(F.bit_or(bit_mask(F.col(key).cast("long"))).alias("bits"))
    blocks = words.groupBy("_block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    bitmap = F.transform(
        F.sequence(F.lit(0), F.lit(_WORD_INDEX_MASK)),
        lambda i: F.zeroifnull(F.col("words")[i]),
    )
    return blocks.select("_block", bitmap.alias("_bitmap"))


def _bitmap_contains(key: str) -> Column:
    block, word = _block_and_word(key)
    return (block == F.col("_block")) & (
        F.get("_bitmap", word).bitwiseAND(bit_mask(F.col(key).cast("long"))) != 0
    )
