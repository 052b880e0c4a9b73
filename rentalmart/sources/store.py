"""Versioned Parquet storage with atomic multi-table publishing.

Parquet can't be updated in place, and overwriting a directory exposes partial data to readers if the
job fails. Jobs therefore only write new directories, then commit by adding a small manifest that lists
the directories of each table. Readers use the latest manifest::

    <location>/<table>/<random name>/part-*.parquet
    <location>/_versions/000000000042.json

Keyed changes are stored separately and merged on read, until there are too many to merge cheaply.
Compaction then applies them by rewriting the data files that contain the affected keys.

Files are never deleted: readers get snapshot isolation, and a failed job leaves only orphan directories
that no manifest references.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, fields
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalmart.operators.changes import (
    DELETE,
    UPDATE,
    is_delete,
    get_latest_changes,
    get_newer_changes,
)
from rentalmart.operators.frames import create_empty_df, union_all
from rentalmart.operators.joins import fits_broadcast
from rentalmart.operators.key_ranges import filter_by_keys, key_ranges
from rentalmart.operators.key_sets import exclude_keys
from rentalmart.sources import files
from rentalmart.sources.schemas import BIGINT, TEXT, columns
from rentalmart.workspace import run_concurrently, new_scratch_path

logger = logging.getLogger(__name__)

# Streams add one directory per micro-batch. This many directories of one generation are compacted into one
# of the next, so both read and write amplification grow logarithmically with the number of batches.
FOLDERS_PER_GENERATION = 16

# Maps each directory to its generation. The initial load has None: it may be huge, so it is never merged with others.
Folders = dict[str, int | None]

# Compacted rows keep the seq and op of the change applied to them. Deleted rows do too, and remain as tombstones.
METADATA_COLUMNS = {"_seq": "seq", "_op": "op"}

# Sorted tables use small Parquet pages, because a key lookup has to read at least one whole page.
_ROWS_PER_PAGE = 1024


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has published to the same location since this draft was started."""


@dataclass
class TableEntry:
    """Manifest metadata for one table. Changes are merged using the first column as the key.

    `retired` maps directories in `rows` to their files that have been superseded by compaction.
    """

    schema_json: dict[str, Any]
    rows: Folders = field(default_factory=dict)
    changes: Folders = field(default_factory=dict)
    partition_by: str | None = None
    sort_by: str | None = None
    compacted: bool = False
    retired: dict[str, list[str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json).toNullable()

    @property
    def key(self) -> list[str]:
        return self.schema.names[:1]


class Version:
    """A point-in-time snapshot of the tables in a store."""

    def __init__(self, store: TableStore, manifest: dict[str, Any]) -> None:
        self.store = store
        self.spark = store.spark
        self.number: int = manifest.get("number", 0)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self.tables = {
            name: TableEntry(
                **{f.name: entry[f.name] for f in fields(TableEntry) if f.name in entry}
            )
            for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, seq_column: str | None = None) -> DataFrame:
        """Return a table's current rows, optionally with the seq of each row's latest change in `seq_column`."""
        if name not in self:
            raise FileNotFoundError(
                f"There is no table {name} at {self.store.location}"
            )
        table = self.tables[name]
        base_df = self._rows_in(table, table.rows)
        if table.compacted:
            base_df = base_df.filter(~F.col("_op").eqNullSafe(DELETE))
        seq_expr = (
            F.col("_seq") if table.compacted else F.lit(None).cast(BIGINT)
        ).alias(seq_column or "")
        base_df = base_df.select(
            *table.schema.names, *([seq_expr] if seq_column else [])
        )
        if not table.changes:
            return base_df
        pending_df = self._changes_in(table, table.changes)
        upserts_df = (
            pending_df.withColumn(seq_column, F.col("seq"))
            if seq_column
            else pending_df
        ).filter(~is_delete())
        return exclude_keys(base_df, pending_df, *table.key).unionByName(
            upserts_df.select(*base_df.columns)
        )

    def read_later_rows(self, name: str) -> DataFrame:
        """Return the current rows inserted or updated since the last full load, without scanning that load's files.

        Unchanged rows are also included if compaction has rewritten their file.
        """
        table = self.tables[name]
        incremental_paths = {
            path: generation
            for path, generation in table.rows.items()
            if generation is not None
        }
        return Version(
            self.store, {"tables": {name: asdict(table) | {"rows": incremental_paths}}}
        ).read(name)

    def changes(self, name: str) -> DataFrame:
        """Return the latest change per key since the table's last full load, including deletes."""
        table = self.tables[name]
        pending_df = self._changes_in(table, table.changes)
        return (
            get_latest_changes(pending_df.unionByName(self._built_in(table)), table.key)
            if table.compacted
            else pending_df
        )

    def _built_in(self, table: TableEntry) -> DataFrame:
        return (
            self._rows_in(table, table.rows)
            .filter(F.col("_seq").isNotNull())
            .withColumnsRenamed(METADATA_COLUMNS)
        )

    def _rows_in(
        self, table: TableEntry, dirs: Iterable[str], *extra_columns: Column
    ) -> DataFrame:
        schema = (
            StructType([*table.schema, *columns(_seq=BIGINT, _op=TEXT)])
            if table.compacted
            else table.schema
        )

        def read_paths(*paths: str) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(*map(files.literal, paths))
            if superseded_files := [
                file for path in paths for file in table.retired.get(path, ())
            ]:
                df = df.filter(~F.col("_metadata.file_path").isin(superseded_files))
            return df.select(*schema.names, *extra_columns)

        # Spark's partition discovery supports only one root directory per read.
        return (
            union_all(map(read_paths, dirs))
            if table.partition_by
            else read_paths(*dirs)
        )

    def _changes_in(self, table: TableEntry, dirs: Iterable[str]) -> DataFrame:
        schema = StructType([*columns(seq=BIGINT, op=TEXT), *table.schema])
        paths = list(map(files.literal, dirs))
        if not paths:
            return create_empty_df(self.spark, schema)
        changes_df = self.spark.read.schema(schema).parquet(*paths)
        return (
            get_latest_changes(changes_df, table.key) if len(paths) > 1 else changes_df
        )


class Draft(Version):
    """An uncommitted version, visible only to its writer until `publish` is called."""

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for new files under `name`."""
        return f"{self.store.location}/{name}/{uuid.uuid4().hex}"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        existing_path: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        """Create or overwrite a table, sorting each file by `sort_by`.

        If the rows are already stored as immutable Parquet, pass `existing_path` to reference them without copying.
        """
        table = TableEntry(rows.schema.jsonValue(), sort_by=sort_by)
        table.rows[
            (
                files.qualify_path(self.spark, existing_path)
                if existing_path
                else self._write(name, rows, table)
            )
        ] = None
        self.tables[name] = table

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Append rows and return them as written. Their keys must never have been used before.

        Columns are matched by name: extra columns are dropped and missing ones are filled with null.
        The table is created if it doesn't exist, optionally sorted and partitioned by its last column.
        """
        new_table = TableEntry(
            rows.schema.jsonValue(), partition_by=partition_by, sort_by=sort_by
        )
        table = self.tables.setdefault(name, new_table)
        path = self._write(name, rows.to(table.schema), table)
        self._add_rows(name, path)
        return self._rows_in(table, [path]).select(*table.schema.names)

    def merge(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Apply inserts, updates and deletes by key. Only the latest change per key is written and returned.

        `changes_df` must have `seq`, `op` and the table's columns. The highest seq ever merged for a key wins, so
        late or duplicate changes can't overwrite newer ones or restore deleted rows.
        """
        table = self.tables[name]
        if table.compacted:
            changes_df = get_newer_changes(
                changes_df,
                self._built_in(table).filter(key_ranges(changes_df, *table.key)),
                table.key,
            )
        return self._add_changes(name, changes_df)

    def upsert(
        self, name: str, rows: DataFrame, delete: Column | None = None
    ) -> DataFrame:
        """Upsert into a table with no change log, overriding earlier versions. Rows matching `delete` are deleted."""
        op = (
            F.lit(UPDATE)
            if delete is None
            else F.when(delete, DELETE).otherwise(UPDATE)
        )
        return self._add_changes(
            name,
            rows.withColumns({"seq": F.lit(self.number + 1).cast("long"), "op": op}),
        )

    def compact(self, name: str) -> None:
        """Apply pending changes to the data files containing their keys, so they no longer need merging on read.

        Other files aren't rewritten. Rows keep the seq of their change, so late changes still resolve correctly.
        """
        table = self.tables[name]
        table.compacted = True
        pending_df = self._changes_in(table, table.changes)
        file_expr = F.col("_metadata.file_path").alias("_file")
        base_df = union_all(
            self._rows_in(table, [path], file_expr, F.lit(path).alias("_folder"))
            for path in table.rows
        )
        has_bigint_key = table.schema[0].dataType == BIGINT
        matched_df = (
            filter_by_keys(base_df, pending_df, *table.key)
            if has_bigint_key
            else base_df.join(pending_df, table.key, "left_semi")
        )
        affected_files = dict(
            matched_df.select("_file", "_folder").distinct().collect()
        )

        unchanged_df = base_df.filter(F.col("_file").isin(*affected_files)).join(
            pending_df, table.key, "left_anti"
        )
        changed_df = pending_df.withColumnsRenamed(
            {change_col: meta_col for meta_col, change_col in METADATA_COLUMNS.items()}
        )
        compacted_df = unchanged_df.drop("_file", "_folder").unionByName(changed_df)
        table.sort_by = table.sort_by or table.key[0]
        output_dir = self._write(
            name, compacted_df.repartitionByRange(table.sort_by), table
        )
        for file_path, source_dir in affected_files.items():
            table.retired.setdefault(source_dir, []).append(file_path)
        table.changes = {}
        self._add_rows(name, output_dir)

    def withdraw(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self.tables.pop(name, None)

    def publish(self) -> None:
        """Compact tables as needed, then atomically make all writes visible to readers."""
        tables_to_compact = [
            name for name, table in self.tables.items() if self._needs_compaction(table)
        ]
        run_concurrently(
            self.spark, *(partial(self.compact, name) for name in tables_to_compact)
        )
        manifest = {
            "number": self.number + 1,
            "properties": self.properties,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        try:
            files.create_text_file(
                self.spark,
                self.store.manifest_path(self.number + 1),
                json.dumps(manifest),
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.store.location} has changed; run the job again"
            ) from error
        self.number += 1

    def refuse(self, reason: str) -> None:
        """Log an error explaining why this version can't be published."""
        logger.error("Nothing was published at %s: %s", self.store.location, reason)

    def _add_rows(self, name: str, path: str) -> None:
        table = self.tables[name]
        table.rows[path] = 0 if table.rows else None
        _compact_folders(
            table.rows,
            lambda dirs: self._write(name, self._rows_in(table, dirs), table),
        )
        table.retired = {
            source_dir: paths
            for source_dir, paths in table.retired.items()
            if source_dir in table.rows
        }

    def _add_changes(self, name: str, changes_df: DataFrame) -> DataFrame:
        table = self.tables[name]
        path = self.new_folder(name)
        get_latest_changes(
            changes_df.select("seq", "op", *table.schema.names), table.key
        ).write.parquet(path)
        table.changes[path] = 0
        return self._changes_in(table, [path])

    def _needs_compaction(self, table: TableEntry) -> bool:
        """Return whether changes span too many directories, or are too big to broadcast and would force a shuffle on read."""
        if len(table.changes) >= FOLDERS_PER_GENERATION:
            return True
        return len(table.changes) > 1 and not fits_broadcast(
            self._changes_in(table, table.changes)
        )

    def _write(self, name: str, rows: DataFrame, table: TableEntry) -> str:
        path, options = self.new_folder(name), {}
        if table.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [table.partition_by, table.sort_by])
            )
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        rows.write.options(**options).parquet(path, partitionBy=table.partition_by)
        return path


def _compact_folders(generations: Folders, rewrite: Callable[[list[str]], str]) -> None:
    """Use `rewrite` to compact each full generation of directories into one, updating `generations` in place."""
    generation = 0
    while (
        len(paths := [path for path in generations if generations[path] == generation])
        >= FOLDERS_PER_GENERATION
    ):
        generation += 1
        generations[rewrite(paths)] = generation
        for path in paths:
            del generations[path]


class TableStore:
    """A versioned table store that supports one writer at a time and any number of readers.

    `location` defaults to a new path in the session's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = files.qualify_path(
            spark, str(location or new_scratch_path(spark, "store"))
        )

    def manifest_path(self, number: int) -> str:
        """Return the manifest path for a version number."""
        return f"{self.location}/_versions/{number:012d}.json"

    def current(self) -> Version:
        """Return the latest published version, or an empty version if nothing has been published."""
        return Version(self, self._newest_manifest())

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        return Version(
            self, json.loads(files.read_text(self.spark, self.manifest_path(number)))
        )

    def begin(self) -> Draft:
        """Start a draft based on the current version."""
        return Draft(self, self._newest_manifest())

    def publish_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically overwrite one table and return its new contents. The old version stays readable throughout."""
        draft = self.begin()
        draft.replace(name, rows)
        draft.publish()
        return draft.read(name)

    def _newest_manifest(self) -> dict[str, Any]:
        path = files.find_last_glob_match(
            self.spark, f"{files.literal(self.location)}/_versions/*.json"
        )
        return json.loads(files.read_text(self.spark, path)) if path else {}
