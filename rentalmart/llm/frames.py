"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalmart.llm.arrays import run_offsets
from rentalmart.sources import files
from rentalmart.workspace import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(files.literal(f"{data_dir}/{name}.parquet"))


def pack_row(without: str | None = None) -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with an operator's intermediate columns.

    `without` names a text column that is carried separately. Its field keeps its position but holds an empty string.
    """
    row = F.struct("*")
    return (row.withField(without, F.lit("")) if without else row).alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the struct from `pack_row` and add the `results` columns, replacing input columns of the same name."""
    columns = {
        name.lower(): F.col("row").getField(name).alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): result.alias(name) for name, result in results.items()}
    )
    return df.select(*columns.values())


def row_key(id_col: str, content_col: str) -> Column:
    """Build a non-null join key named `key` that distinguishes rows with the same id but different content."""
    parts = [
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)),
        F.xxhash64(id_col, content_col),
    ]
    return F.struct(parts[0].alias("id"), parts[1].alias("content")).alias("key")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so that retried tasks produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def store(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Call `materialize` and clean up the shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, lasting)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func(rows, offsets)` to batches of complete groups. Groups must have bounded size and integer keys.

    `applyInArrow` sends each group to Python separately, which is slow when most groups have only two or three rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            rows = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
            pending_group = rows[offsets[-1] :]
            if offsets[-1]:
                yield from func(rows[: offsets[-1]], offsets)
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
