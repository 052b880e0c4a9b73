"""Read the operational tables from a directory containing one `<table>.parquet` per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators.skew import build_lookup_table
from rentalmart.sources import files
from rentalmart.sources.footers import check_files
from rentalmart.sources.schemas import SCHEMAS

# Reading a file's schema triggers a Spark job, so single-file tables are revalidated only after they are modified.
_checked_at: dict[str, int] = {}

# Metadata column that identifies the source file of each streamed row.
_ORIGIN_COLUMN = "_origin"


class Tables:
    """Access to tables by name, read with their declared schemas: `tables["rental"]`.

    A table is a Parquet file, or a directory of files that each match its schema. `frames` overrides stored tables
    by name, which lets the same jobs run on data from a catalog, a replica or a ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = None if data_dir is None else str(data_dir)
        self._given = dict(frames or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def path(self, name: str) -> str | None:
        """Return the table's storage path, or None if it is supplied as a DataFrame."""
        if self.folder is None or name in self._given:
            return None
        return f"{self.folder}/{name}.parquet"

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(self.spark, self.folder, {**self._given, **frames})

    def stores(self) -> DataFrame:
        """Return the distinct `store_id` values from `staff` and, if supplied, the `store` DataFrame."""
        store_ids_df = self["staff"].select("store_id")
        return build_lookup_table(
            (
                store_ids_df.unionByName(self["store"])
                if "store" in self._given
                else store_ids_df
            ),
            ["store_id"],
        )

    def requests(self, kind: str) -> DataFrame:
        """Return the logged requests of the given kind, including duplicate deliveries."""
        return self["desk_request"].filter(F.col("kind") == kind)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and future files as a stream, oldest first.

        Each micro-batch must be passed through `validate_micro_batch`.
        """
        files.get_modification_time(self.spark, self._stored_path(name))
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a directory.
        stream_df = reader.parquet(f"{files.literal(self.folder)}/{{{name}.parquet}}")
        return stream_df.withColumn(
            _ORIGIN_COLUMN,
            F.array(F.lit(name), F.lit(self.path(name)), "_metadata.file_path"),
        )

    def _stored_path(self, name: str) -> str:
        path = self.path(name)
        if path is None or name not in SCHEMAS:
            raise KeyError(f"No stored table is named {name}")
        return path

    def _open(self, name: str) -> DataFrame:
        path = self._stored_path(name)
        modified_at = files.get_modification_time(self.spark, path)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(files.literal(path))
        if _checked_at.get(path) != modified_at:
            uris = df.inputFiles()
            check_files(self.spark, name, path, uris)
            if len(uris) == 1 and files.uri_to_path(
                self.spark, uris[0]
            ) == files.qualify_path(self.spark, path):
                _checked_at[path] = modified_at
        return df


def validate_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Validate source file schemas if the batch is from `Tables.stream`, and return it without the origin column."""
    if _ORIGIN_COLUMN in batch_df.columns and (
        origins := [
            row[0] for row in batch_df.select(_ORIGIN_COLUMN).distinct().collect()
        ]
    ):
        table_name, table_path, _ = origins[0]
        check_files(
            batch_df.sparkSession, table_name, table_path, [uri for *_, uri in origins]
        )
    return batch_df.drop(_ORIGIN_COLUMN)
