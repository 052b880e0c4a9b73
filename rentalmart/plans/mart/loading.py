"""Write the mart, validate the written tables, and publish them only if they pass (write-audit-publish)."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rentalmart.operators.constraints import ConstrainedTable, count_violations
from rentalmart.operators.frames import create_small_df
from rentalmart.operators.numbering import get_max_id, with_row_number
from rentalmart.plans.mart.dimensions import DIMENSIONS
from rentalmart.plans.mart.facts import KeyLookups, build_keyed_facts
from rentalmart.plans.mart.sql_names import publish_mart
from rentalmart.plans.mart.star import FACT_TABLE, MART_SCHEMAS, Mart
from rentalmart.sources.store import Draft, TableStore
from rentalmart.sources.tables import Tables
from rentalmart.workspace import run_concurrently

# Valid ranges for the date dimension columns.
DATE_RULES = (
    "year BETWEEN 0 AND 10000",
    "month BETWEEN 1 AND 12",
    "day BETWEEN 1 AND 31",
)

# Tables that persist `KeyLookups`, so later fact loads avoid joining on string columns.
LOOKUP_TABLES = ("_place_keys", "_film_keys")

FACT_KEYS_ISSUED = "fact_keys_issued"

# This property changes whenever the fact table is invalidated, signaling incremental jobs to reinitialize.
FACT_GENERATION = "fact_generation"


class TableCheck(NamedTuple):
    """Validation metrics for one written table. `violations` is the number of rows that violate a constraint."""

    table_name: str
    row_count: int
    max_key: int | None
    total_fee: int | None
    violations: int


@dataclass(frozen=True)
class LoadResult:
    """The tables and checks from a load. Unpublished tables are accessible only through this object, for debugging."""

    mart: Mart
    checks: list[TableCheck]

    @property
    def published(self) -> bool:
        """Whether these tables were published to readers of the location."""
        return not any(check.violations for check in self.checks)

    def report(self) -> DataFrame:
        """Return a validation report with one row per checked table."""
        return create_small_df(
            self.mart.version.spark,
            [(*check, self.published) for check in self.checks],
            "table_name string, row_count bigint, max_key bigint, total_fee bigint, violations bigint,"
            " published boolean",
        )


def refresh(tables: Tables, store: TableStore) -> LoadResult:
    """Rebuild all five tables. Readers see the previous version until the new one is complete and valid."""
    draft = store.begin()
    write_mart(tables, draft)
    return publish_if_valid(tables, draft)


def write_mart(tables: Tables, draft: Draft, **members: DataFrame) -> None:
    """Write the dimensions and then the facts to a draft. `members` overrides the rows of the named dimensions."""
    write_dimensions(tables, draft, DIMENSIONS, **members)
    append_facts(
        draft, build_keyed_facts(tables, draft, get_or_create_lookups(tables, draft))
    )


def reload_dimension(
    tables: Tables, store: TableStore, name: str, members: DataFrame | None = None
) -> LoadResult:
    """Rebuild one dimension, using `members` if provided."""
    draft = store.begin()
    write_dimension(
        draft, name, DIMENSIONS[name].members(tables) if members is None else members
    )
    return publish_if_valid(tables, draft, [name])


def write_dimension(draft: Draft, name: str, members: DataFrame) -> None:
    """Write a dimension with new surrogate keys in natural key order, dropping the now-stale fact and lookup tables."""
    key, natural_key, _ = DIMENSIONS[name]
    draft.replace(name, with_row_number(members, key, natural_key), sort_by=key)
    draft.properties[FACT_GENERATION] = uuid.uuid4().hex
    for dependent in (FACT_TABLE, *LOOKUP_TABLES):
        draft.withdraw(dependent)


def write_dimensions(
    tables: Tables, draft: Draft, names: Iterable[str], **members: DataFrame
) -> None:
    """Write several dimensions concurrently. `members` overrides the rows of the named dimensions."""

    def write(name: str) -> None:
        write_dimension(
            draft,
            name,
            members[name] if name in members else DIMENSIONS[name].members(tables),
        )

    run_concurrently(draft.spark, *(partial(write, name) for name in names))


def get_or_create_lookups(tables: Tables, draft: Draft) -> KeyLookups:
    """Return the surrogate key lookups for a draft's dimensions, writing them on first use."""
    if not all(name in draft for name in LOOKUP_TABLES):
        lookups = zip(
            LOOKUP_TABLES,
            KeyLookups.of(tables, draft),
            ("address_id", "film_id"),
            strict=True,
        )
        run_concurrently(
            draft.spark,
            *(
                partial(draft.replace, name, df, sort_by=key)
                for name, df, key in lookups
            ),
        )
    return KeyLookups(*map(draft.read, LOOKUP_TABLES))


def build_new_members(draft: Draft, name: str, members: DataFrame) -> DataFrame:
    """Return the members missing from a stored dimension, with surrogate keys starting after its max key."""
    key, natural_key, _ = DIMENSIONS[name]
    existing = Mart(draft).table(name)
    return with_row_number(
        members.join(existing, natural_key, "left_anti"),
        key,
        natural_key,
        get_max_id(existing, key) + 1,
    )


def append_facts(draft: Draft, facts: DataFrame) -> DataFrame:
    """Append facts with the next available surrogate keys and return the written rows.

    Keys start at 1 in a new fact table and are never reused.
    """
    last_issued_key = draft.properties[FACT_KEYS_ISSUED] if FACT_TABLE in draft else 0
    observation = Observation()
    numbered = with_row_number(facts, "fact_key", start=last_issued_key + 1).observe(
        observation, F.max("fact_key").alias("last_key")
    )
    written_facts = draft.append(
        FACT_TABLE, numbered, partition_by="year", sort_by="rental_id"
    )
    draft.properties[FACT_KEYS_ISSUED] = observation.get["last_key"] or last_issued_key
    return written_facts


def find_violations(
    tables: Tables, mart: Mart, names: Sequence[str], **overrides: DataFrame
) -> dict[str, int]:
    """Count the rows violating a constraint in each named table. `overrides` are subsets used instead of full tables."""

    @cache
    def get_table(name: str) -> DataFrame:
        return overrides[name] if name in overrides else mart.table(name)

    def build_constrained_table(name: str) -> ConstrainedTable:
        key, *attributes = MART_SCHEMAS[name].names
        if name == FACT_TABLE:
            parents = {
                dimension.key: get_table(parent)
                for parent, dimension in DIMENSIONS.items()
            }
            return ConstrainedTable(
                get_table(name), key, rules=["rental_count = 1"], parents=parents
            )
        rules = DATE_RULES if name == "dim_date" else ()
        parents = {"store_id": tables.stores()} if name == "dim_store" else {}
        return ConstrainedTable(
            get_table(name),
            key,
            required=attributes,
            unique=[attributes],
            rules=rules,
            parents=parents,
        )

    return dict(
        zip(
            names,
            count_violations(list(map(build_constrained_table, names))),
            strict=True,
        )
    )


def report_violations(draft: Draft, violations: Mapping[str, int]) -> bool:
    """Report any constraint violations and return whether there were any."""
    if failures := {name: count for name, count in violations.items() if count}:
        draft.refuse(f"rows that break constraints: {failures}")
    return bool(failures)


def publish_if_valid(
    tables: Tables, draft: Draft, names: Sequence[str] = tuple(MART_SCHEMAS)
) -> LoadResult:
    """Validate the named tables as written and publish the draft if there are no violations."""
    mart = Mart(draft)
    table_stats, violations = run_concurrently(
        draft.spark,
        lambda: {row.table_name: row for row in mart.sizes(names).collect()},
        lambda: find_violations(tables, mart, names),
    )
    if not report_violations(draft, violations):
        publish_mart(draft)
    return LoadResult(
        mart, [TableCheck(*table_stats[name], violations[name]) for name in names]
    )
