"""Transactional storage for the rental desk's tables and request outcomes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, wraps

from pyspark.sql import DataFrame

from rentalmart.operators.changes import filter_new_rows
from rentalmart.operators.numbering import get_max_id
from rentalmart.sources.schemas import SNAPSHOT_TABLES, get_key_column
from rentalmart.sources.store import Draft, TableStore, Version
from rentalmart.sources.tables import Tables
from rentalmart.workspace import run_concurrently, short_lived_tables


class Ledger:
    """A snapshot of the operational tables, plus all changes applied by later requests.

    A batch publishes its outcomes and rows atomically, and skips requests that already have an
    outcome. Submission is therefore idempotent: all requests can be replayed after an interruption.

    Only new and changed rows are written, and the snapshot is read in place. With `copy_source`,
    a table is copied before its first change, so it no longer depends on the snapshot's files.
    """

    def __init__(
        self, source: Tables, store: TableStore, copy_source: bool = False
    ) -> None:
        self.source = source
        self.store = store
        self.copy_source = copy_source
        self.draft: Draft | None = None

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Open or join a transaction. All writes are published as one version when the outermost block exits."""
        if self.draft is not None:
            yield self.draft
            return
        self.draft = self.store.begin()
        try:
            with short_lived_tables(self.store.spark):
                yield self.draft
            self.draft.publish()
        finally:
            self.draft = None

    def tables(self, version: Version | None = None) -> Tables:
        """Return the operational tables as of `version`, defaulting to the latest published version."""
        version = version or self.store.current()
        return self.source.replacing(
            **{name: version.read(name) for name in SNAPSHOT_TABLES if name in version}
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest published version."""
        return self.store.current().read(name)

    def added(self, table: str) -> DataFrame:
        """Return the published rows inserted into `table` since the snapshot."""
        version = self.store.current()
        df = version.read(table)
        return df.filter(
            df[get_key_column(table)] > version.properties["last_stored_id"][table]
        )


type Submit = Callable[[Ledger, DataFrame], None]


def transactional(submit: Submit) -> Submit:
    """Decorate a submit function so that it runs inside `Ledger.transaction`."""

    @wraps(submit)
    def wrapper(ledger: Ledger, requests: DataFrame) -> None:
        with ledger.transaction():
            submit(ledger, requests)

    return wrapper


class Batch:
    """A batch of requests within a ledger transaction. `tables` holds the state at the start of the batch."""

    def __init__(
        self, ledger: Ledger, outcomes_table: str, writes: Sequence[str]
    ) -> None:
        self.spark = ledger.store.spark
        self.draft = ledger.draft
        self._outcomes = outcomes_table
        self._writes = writes
        self._last_stored_id: dict[str, int] = self.draft.properties.setdefault(
            "last_stored_id", {}
        )
        self._rows_added: dict[str, int] = self.draft.properties.setdefault(
            "rows_added", {}
        )

        def initialize_table(name: str) -> None:
            source_df = ledger.source[name]
            self.draft.replace(
                name,
                source_df,
                None if ledger.copy_source else ledger.source.path(name),
                get_key_column(name),
            )
            self._last_stored_id[name], self._rows_added[name] = (
                get_max_id(source_df, get_key_column(name)),
                0,
            )

        run_concurrently(
            self.spark,
            *(
                partial(initialize_table, name)
                for name in writes
                if name not in self.draft
            ),
        )
        self.tables = ledger.tables(self.draft)

    def earlier_outcomes(self) -> DataFrame | None:
        """Return the outcomes of previous batches, or None if this is the first batch."""
        return self.draft.read(self._outcomes) if self._outcomes in self.draft else None

    def pending(self, requests: DataFrame) -> DataFrame:
        """Return the deduplicated requests that have no outcome yet."""
        previous_outcomes = self.earlier_outcomes()
        return (
            requests
            if previous_outcomes is None
            else filter_new_rows(requests, previous_outcomes, "seq")
        ).distinct()

    def last_stored_id(self, table: str) -> int:
        """Return the table's maximum id in the snapshot."""
        return self._last_stored_id[table]

    def next_id(self, table: str) -> int:
        """Return the table's next available id."""
        return self._last_stored_id[table] + self._rows_added[table] + 1

    def commit(
        self,
        outcomes: DataFrame,
        new_rows: DataFrame | None = None,
        upserts: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append the outcomes and new rows, and upsert the changed rows.

        `new_rows` is appended to every table the batch writes. Its ids must be consecutive, starting at `next_id`.
        """
        tasks = [partial(self.draft.append, self._outcomes, outcomes, sort_by="seq")]
        tasks += [
            partial(self.draft.upsert, name, df) for name, df in (upserts or {}).items()
        ]
        if new_rows is not None:
            tasks += [
                partial(self.draft.append, name, new_rows) for name in self._writes
            ]
            tasks += [partial(self._use_up_ids, new_rows)]
        run_concurrently(self.spark, *tasks)

    def _use_up_ids(self, new_rows: DataFrame) -> None:
        row_count = new_rows.count()
        for name in self._writes:
            self._rows_added[name] += row_count
