"""Replication of selected operational tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.times import timestamp_ntz_literal
from rentalmart.operators.comparison import compare_copies
from rentalmart.operators.frames import create_small_df, union_all
from rentalmart.plans.replication.feed import FED_TABLES, table_changes
from rentalmart.sources.schemas import get_key_column
from rentalmart.sources.store import Draft, TableStore, Version
from rentalmart.sources.tables import Tables
from rentalmart.workspace import run_concurrently

# Property that stores the watermark: changes committed before this time have been applied.
_APPLIED_BEFORE = "applied_before"


class Replica:
    """Table replicas kept in sync from the change feed. The manifest lists the replicated tables.

    Each write operation publishes once, at the end, so readers never see a partially written table or a
    batch of changes applied to only some of the tables.
    """

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.spark = store.spark

    def tables(self) -> Tables:
        """Return the published tables as a source for other jobs."""
        version = self.store.current()
        return Tables(
            self.spark, frames={name: version.read(name) for name in version.tables}
        )

    def copy(self, source: Tables, table_names: Sequence[str]) -> DataFrame:
        """Run a full load and reconcile each table with its source. Publish only if all tables match."""
        draft = self.store.begin()

        def copy_table(name: str) -> tuple[str, int, int, int]:
            draft.replace(name, source[name])
            return name, *compare_copies(source[name], draft.read(name))

        report = run_concurrently(
            self.spark, *(partial(copy_table, name) for name in table_names)
        )
        if mismatched_tables := [
            name for name, *_, differing_rows in report if differing_rows
        ]:
            draft.refuse(
                f"the copies of {', '.join(mismatched_tables)} differ from their sources"
            )
        else:
            draft.publish()
        schema = "table_name string, source_rows bigint, replica_rows bigint, differing_rows bigint"
        return create_small_df(self.spark, report, schema)

    def extend(self, source: Tables, table_names: Sequence[str]) -> None:
        """Load the tables that aren't replicated yet and apply their changes up to the current watermark."""
        draft = self.store.begin()
        new_tables = [name for name in table_names if name not in draft]
        if not new_tables:
            return
        run_concurrently(
            self.spark,
            *(
                partial(draft.replace, name, source[name], None, get_key_column(name))
                for name in new_tables
            ),
        )
        if _APPLIED_BEFORE in draft.properties:
            self._merge(draft, new_tables, source["change_log"])
        draft.publish()

    def apply(self, change_log: DataFrame, before: str | None = None) -> None:
        """Merge the change log into all replicated tables, up to `before` if given. The watermark never decreases."""
        draft = self.store.begin()
        cutoff = str(datetime.fromisoformat(before) if before else datetime.max)
        draft.properties[_APPLIED_BEFORE] = max(
            cutoff, draft.properties.get(_APPLIED_BEFORE, cutoff)
        )
        self._merge(draft, list(draft.tables), change_log)
        draft.publish()

    def _merge(
        self, draft: Draft, table_names: Sequence[str], change_log: DataFrame
    ) -> None:
        change_log = change_log.filter(
            F.col("ts") < timestamp_ntz_literal(draft.properties[_APPLIED_BEFORE])
        )
        cdc_tables = [name for name in table_names if name in FED_TABLES]
        run_concurrently(
            self.spark,
            *(
                partial(draft.merge, name, table_changes(change_log, name))
                for name in cdc_tables
            ),
        )


def get_replica_status(version: Version) -> DataFrame:
    """Return each table's `row_count`, its `changed_rows` from the change feed, and the `last_seq` applied."""

    def get_table_stats(name: str) -> tuple[str, int, int, int | None]:
        rows = version.read(name, seq_column="from_seq").select(
            F.lit(1).alias("row"), "from_seq"
        )
        rows_and_changes = union_all([rows, version.changes(name).select("seq")])
        return (
            name,
            *rows_and_changes.agg(
                F.count("row"), F.count("from_seq"), F.max("seq")
            ).first(),
        )

    table_stats = run_concurrently(
        version.spark, *(partial(get_table_stats, name) for name in version.tables)
    )
    schema = "table_name string, row_count bigint, changed_rows bigint, last_seq bigint"
    return create_small_df(version.spark, table_stats, schema)
