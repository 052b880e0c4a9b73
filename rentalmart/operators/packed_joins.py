"""Broadcast joins to packed lookup tables on an integer key, which avoid shuffling the large table.

An unpacked broadcast lookup has about 64 bytes of overhead per key. When packed, 64 consecutive keys share one row:
a bitmap marks which of them exist, and an array per column stores their values in the narrowest type that fits. A
lookup that is still too large falls back to a regular join with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.functions.bits import shift_bits_right, bit_mask
from rentalmart.operators.joins import (
    JoinSpec,
    get_broadcast_threshold,
    fits_broadcast,
    join_chain,
)
from rentalmart.workspace import run_concurrently

JoinFunction = Callable[[DataFrame], DataFrame]

# Spark compares its broadcast threshold to compressed file sizes. Narrow rows are about this many times larger in
# memory, which sets the budget for a packed lookup: 160 MB by default, and zero if broadcasting is disabled.
_BROADCAST_MEMORY_FACTOR = 16

_ROW_BYTES, _ARRAY_BYTES, _TEXT_BYTES = 64, 24, 12
_INTEGER_BYTES = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}

# Each duplicate of a key may add a row to its block, and every key in the block has to probe that row.
_MAX_ROWS_PER_KEY = 1024


def make_packed_join(lookup: DataFrame, key: str) -> JoinFunction | None:
    """Return a function that performs `df.join(lookup, key)` without shuffling `df`, or None if packing isn't possible.

    Evaluates the lookup twice. Only integer, boolean and string columns can be packed.
    """
    dtypes = dict(lookup.dtypes)
    max_bytes = get_broadcast_threshold(lookup.sparkSession) * _BROADCAST_MEMORY_FACTOR
    if (
        max_bytes <= 0
        or dtypes.pop(key) not in _INTEGER_BYTES
        or {*dtypes.values()} - {*_INTEGER_BYTES, "boolean", "string"}
    ):
        return None
    keyed = lookup.dropna(subset=[key]).withColumn("_block", _block_id(key))
    if (packed_types := _infer_packed_types(keyed, key, dtypes, max_bytes)) is None:
        return None

    occurrence = F.row_number().over(Window.partitionBy("_block", key).orderBy(key))
    entry = F.struct(
        key,
        *(F.col(name).cast(dtype).alias(name) for name, dtype in packed_types.items()),
    )
    blocks = (
        keyed.repartition("_block")
        .withColumn("_repeat", occurrence)
        .groupBy("_block", "_repeat")
        .agg(
            _key_bitmap(key),
            F.sort_array(F.collect_list(entry), asc=False).alias("entries"),
        )
        .select(
            "_block",
            "_keys",
            *(F.col("entries")[name].alias(f"_all_{name}") for name in dtypes),
        )
    )
    contains_key = (_block_id(key) == F.col("_block")) & (
        F.col("_keys").bitwiseAND(bit_mask(F.col(key))) != 0
    )
    position = F.bit_count(shift_bits_right(F.col("_keys"), F.col(key))) - 1
    values = [
        F.get(f"_all_{name}", position).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    return lambda df: df.join(F.broadcast(blocks), contains_key).select(
        key, *df.drop(key).columns, *values
    )


def packed_join_chain(rows: DataFrame, links: Sequence[JoinSpec]) -> DataFrame:
    """Like `join_chain` for single-column keys, but pack the lookups too large to broadcast if all can be packed."""

    def make_broadcast_join(link: JoinSpec) -> JoinFunction | None:
        if fits_broadcast(link.rows):
            return lambda df: df.join(link.rows, link.on)
        return make_packed_join(link.rows, link.on)

    joins = run_concurrently(
        rows.sparkSession, *(partial(make_broadcast_join, link) for link in links)
    )
    return (
        reduce(lambda df, join: join(df), joins, rows)
        if all(joins)
        else join_chain(rows, links)
    )


def _block_id(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), 6)


def _key_bitmap(key: str) -> Column:
    return F.bit_or(bit_mask(F.col(key))).alias("_keys")


def _infer_packed_types(
    keyed: DataFrame, key: str, dtypes: dict[str, str], max_bytes: int
) -> dict[str, str] | None:
    """Return the narrowest type for each column, or None if `max_bytes` or the duplicate key limit would be exceeded."""

    def get_byte_width(name: str, dtype: str) -> Column:
        value = F.col(name)
        if dtype == "string":
            return F.zeroifnull(F.octet_length(value)) + _TEXT_BYTES
        overflows = {
            size: ~F.shiftright(value.cast("long"), 8 * size - 1).isin(-1, 0)
            for size in (4, 2, 1)
        }
        return F.coalesce(
            *(F.when(is_wider, 2 * size) for size, is_wider in overflows.items()),
            F.lit(1),
        )

    # Strings are variable-width, so their sizes are summed. An integer column uses the width of its widest value.
    size_aggs = {
        name: F.sum if dtype == "string" else F.max for name, dtype in dtypes.items()
    }
    widths = (
        size_aggs[name](get_byte_width(name, dtype)).alias(name)
        for name, dtype in dtypes.items()
    )
    blocks = keyed.groupBy("_block").agg(
        _key_bitmap(key), F.count("*").alias("_entries"), *widths
    )
    num_duplicates = F.col("_entries") - F.bit_count("_keys")
    stats = [
        F.sum("_entries"),
        F.sum(num_duplicates + 1),
        F.max(num_duplicates),
        *(size_aggs[name](name) for name in dtypes),
    ]
    num_entries, num_packed_rows, max_duplicates, *sizes = blocks.agg(
        *map(F.zeroifnull, stats)
    ).first()

    total_bytes = num_packed_rows * (_ROW_BYTES + _ARRAY_BYTES * len(dtypes))
    packed_types = dict(dtypes)
    for (name, dtype), size in zip(dtypes.items(), sizes, strict=True):
        total_bytes += size if dtype == "string" else size * num_entries
        if dtype in _INTEGER_BYTES:
            packed_types[name] = next(
                int_type for int_type, width in _INTEGER_BYTES.items() if width >= size
            )
    return (
        packed_types
        if total_bytes <= max_bytes and max_duplicates <= _MAX_ROWS_PER_KEY
        else None
    )
