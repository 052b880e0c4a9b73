"""Per-file schema validation for Parquet tables.

Spark infers a directory's schema from one file, and silently reads columns missing from other files as null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rentalmart.operators.frames import create_small_df
from rentalmart.sources import files
from rentalmart.sources.schemas import SchemaError, check_schema

_MAX_SEQUENTIAL_FILE_CHECKS = 8


def check_files(
    spark: SparkSession, table_name: str, table_path: str, uris: Sequence[str]
) -> None:
    """Validate each file against the table's schema. On a mismatch, raise `SchemaError` naming the file and column."""
    if len(uris) > _MAX_SEQUENTIAL_FILE_CHECKS:
        uris = _deduplicate_files_by_schema(spark, uris)
    for path in (files.uri_to_path(spark, uri) for uri in uris):
        # Set basePath to the table root so that partition columns are included in the schema.
        reader = (
            spark.read
            if path == files.qualify_path(spark, table_path)
            else spark.read.option("basePath", table_path)
        )
        try:
            check_schema(table_name, reader.parquet(files.literal(path)).schema)
        except SchemaError as error:
            raise SchemaError(f"{error} in {path}") from None


def _deduplicate_files_by_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one URI per distinct schema, reading footers on the executors. Files PyArrow can't open are all kept."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_schema_fingerprint(uri: str) -> str:
            try:
                filesystem, path = FileSystem.from_uri(uri)
                schema = pq.read_metadata(path, filesystem=filesystem).schema
            except (OSError, pa.ArrowException):
                return uri
            return "; ".join(
                f"{column.path} {column.physical_type} {column.logical_type}"
                for column in schema
            )

        for batch in batches:
            yield batch.append_column(
                "schema",
                pa.array(
                    map(get_schema_fingerprint, batch["uri"].to_pylist()), pa.string()
                ),
            )

    schemas_df = create_small_df(spark, zip(uris), "uri string").mapInArrow(
        read_footers, "uri string, schema string"
    )
    return [
        row.uri
        for row in schemas_df.groupBy("schema").agg(F.min("uri").alias("uri")).collect()
    ]
