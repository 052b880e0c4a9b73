"""A staging mart that is updated incrementally and published whenever it satisfies its constraints."""

from __future__ import annotations

from collections.abc import Mapping

from rentalmart.plans.mart.loading import (
    FACT_GENERATION,
    FACT_KEYS_ISSUED,
    LOOKUP_TABLES,
    report_violations,
)
from rentalmart.plans.mart.sql_names import publish_mart
from rentalmart.plans.mart.star import MART_SCHEMAS, Mart
from rentalmart.sources.store import ConcurrentPublishError, Draft, TableStore, Version

_VIOLATIONS = "violations"


class WorkingMart:
    """A job's private version history of a mart, staged in a `store` under the mart's location.

    Every update is committed, even if invalid, so a later one can fix it. Publishing only copies the directory list.
    The store is scoped to one fact generation: after a refresh or a dimension reload, the job gets a new, empty
    store with no streaming checkpoints and restarts from the published mart.
    """

    def __init__(self, serving_store: TableStore, job_name: str) -> None:
        self._served = serving_store
        self._generation = serving_store.current().properties.get(FACT_GENERATION)
        self.store = TableStore(
            serving_store.spark,
            f"{serving_store.location}/_working/{job_name}-{self._generation or 'first'}",
        )

    @property
    def mart(self) -> Mart:
        """The mart as of the latest commit, whether or not it has been published."""
        return Mart(self.store.current())

    @property
    def published(self) -> bool:
        """Whether the latest commit is publishable, meaning it has no constraint violations."""
        return not any(self.violations(self.store.current()).values())

    @staticmethod
    def violations(version: Version) -> dict[str, int]:
        """Return the last recorded number of rows violating a constraint, per table."""
        return version.properties.get(_VIOLATIONS, {})

    def begin(self) -> Draft:
        """Begin a new draft. The first draft is initialized from the published mart."""
        draft = self.store.begin()
        if not draft.number:
            _sync_mart_tables(self._served.current(), draft)
        return draft

    def commit(self, draft: Draft, violations: Mapping[str, int]) -> None:
        """Commit a draft with the violation counts of the tables it validated, and publish the mart if it is valid."""
        draft.properties[_VIOLATIONS] = {**self.violations(draft), **violations}
        draft.publish()
        self.publish()

    def publish(self) -> None:
        """Publish the latest commit to the serving store, unless it is already published or invalid."""
        latest = self.store.current()
        draft = self._served.begin()
        if draft.properties.get(FACT_GENERATION) != self._generation:
            raise ConcurrentPublishError(
                f"The mart at {self._served.location} was reloaded; run the job again"
            )
        if not report_violations(draft, self.violations(latest)) and _sync_mart_tables(
            latest, draft
        ):
            publish_mart(draft)


def _sync_mart_tables(source: Version, target: Draft) -> bool:
    """Copy the mart's table entries from `source` to `target` and return whether any changed."""
    entries = {
        name: source.tables[name]
        for name in (*MART_SCHEMAS, *LOOKUP_TABLES)
        if name in source
    }
    has_changes = any(
        target.tables.get(name) != entry for name, entry in entries.items()
    )
    target.tables.update(entries)
    target.properties[FACT_KEYS_ISSUED] = source.properties.get(FACT_KEYS_ISSUED, 0)
    return has_changes
