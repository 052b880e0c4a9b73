"""Update the mart incrementally from the change feed, reading and writing only the affected data.

The job maintains replicas of the CDC tables, sorted by key, and commits them together with the mart. The replicas
therefore always match the state the mart was built from, and a small batch reads only the relevant key ranges. Only
a customer address change, an inventory transfer or a store opening or closing requires scanning rentals for the
affected ids. A large batch filters the affected rentals and facts in one scan per table and shuffles only those rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.times import date_parts
from rentalmart.operators.changes import apply_latest_changes
from rentalmart.operators.frames import union_all
from rentalmart.operators.key_ranges import filter_by_keys, key_ranges
from rentalmart.operators.key_sets import filter_by_any_key, key_filter
from rentalmart.operators.skew import build_lookup_table
from rentalmart.plans.mart.dimensions import DIMENSIONS, date_members
from rentalmart.plans.mart.facts import KeyLookups, build_keyed_facts
from rentalmart.plans.mart.loading import (
    append_facts,
    find_violations,
    build_new_members,
    get_or_create_lookups,
    write_mart,
)
from rentalmart.plans.mart.star import FACT_TABLE, MART_SCHEMAS, Mart
from rentalmart.plans.mart.working import WorkingMart
from rentalmart.plans.replication.feed import Transition, advance
from rentalmart.sources.schemas import SCHEMAS, get_key_column
from rentalmart.sources.store import Draft, TableStore, Version
from rentalmart.sources.tables import Tables
from rentalmart.workspace import (
    run_concurrently,
    materialize,
    materialize_by,
    short_lived_tables,
)

# Addresses, cities and films aren't in the change feed, so their dimensions are static.
_CDC_TABLES = ("rental", "inventory", "staff", "rental_customer")
_RENTALS_PER_DAY = "rentals_per_day"

# Above this many rentals, customer and inventory keys are too scattered for key range pruning to be worthwhile.
_SMALL_BATCH_THRESHOLD = 1000


def init_incremental_mart(source: Tables, store: TableStore) -> WorkingMart:
    """Initialize incremental updates for the mart built from `source`, running a full load if no mart exists."""
    working_mart = WorkingMart(store, "changes")
    draft = working_mart.begin()
    if draft.number:
        working_mart.publish()
        return working_mart

    def write_daily_counts_and_mart() -> dict[str, int]:
        draft.replace(_RENTALS_PER_DAY, _count_rentals_per_day(source["rental"]))
        if FACT_TABLE in draft:
            return {}
        # The daily counts cover every date, so build the date dimension from them to avoid rescanning rentals.
        dates = draft.read(_RENTALS_PER_DAY).withColumnRenamed(
            "rented_on", "rental_date"
        )
        write_mart(source, draft, dim_date=date_members(source.replacing(rental=dates)))
        return find_violations(source, Mart(draft), list(MART_SCHEMAS))

    violations, *_ = run_concurrently(
        store.spark,
        write_daily_counts_and_mart,
        *(
            partial(draft.replace, table, source[table], sort_by=get_key_column(table))
            for table in _CDC_TABLES
        ),
    )
    working_mart.commit(draft, violations)
    return working_mart


def apply_changes(
    source: Tables, working_mart: WorkingMart, change_log: DataFrame
) -> None:
    """Apply a change log, skipping changes already applied. Remaining facts and dimension members keep their keys."""
    draft = working_mart.begin()
    before = _with_replica_tables(source, draft)
    with short_lived_tables(draft.spark):
        if not (transitions := _merge_change_log(draft, change_log)):
            return
        after = _with_replica_tables(source, draft)
        rentals = materialize(_find_affected_rentals(before, after, transitions))
        filter_affected, is_small_batch = _build_rental_filter(
            rentals, transitions.get("rental")
        )
        dim_updaters = {
            "dim_date": lambda: _update_date_dimension(
                draft, Transition.of(rentals, transitions["rental"].changes)
            ),
            "dim_store": lambda: _update_dimension(draft, "dim_store", after.stores()),
        }
        affected_dims = [
            name
            for name, table in (("dim_date", "rental"), ("dim_store", "staff"))
            if table in transitions
        ]
        facts, *_ = run_concurrently(
            draft.spark,
            partial(materialize, filter_affected(draft.read(FACT_TABLE))),
            *map(dim_updaters.get, affected_dims),
        )
        updated_rentals = (
            apply_latest_changes(rentals, transitions["rental"].changes, ["rental_id"])
            if "rental" in transitions
            else rentals
        )
        written_subsets = _update_facts(
            draft, after.replacing(rental=updated_rentals), facts, is_small_batch
        )
        # An earlier violation could be in any fact row, so validate the whole table until it is fixed.
        overrides = (
            {} if working_mart.violations(draft).get(FACT_TABLE) else written_subsets
        )
        working_mart.commit(
            draft,
            find_violations(
                after, Mart(draft), [*affected_dims, FACT_TABLE], **overrides
            ),
        )


def update_mart_incrementally(
    source: Tables, change_log: DataFrame, store: TableStore
) -> WorkingMart:
    """Initialize the incremental mart if needed, then apply the change log."""
    working_mart = init_incremental_mart(source, store)
    apply_changes(source, working_mart, change_log)
    return working_mart


def _with_replica_tables(source: Tables, version: Version) -> Tables:
    return source.replacing(**{table: version.read(table) for table in _CDC_TABLES})


def _merge_change_log(draft: Draft, change_log: DataFrame) -> dict[str, Transition]:
    """Merge the change log into the replicas and return a transition for each table that changed."""
    columns = dict.fromkeys(
        column for table in _CDC_TABLES for column in SCHEMAS[table].names
    )
    # Spark decodes the whole micro-batch on every action, so split the log by table first.
    logs_by_table = materialize_by(
        change_log.select("seq", "op", *columns, "source_table"),
        "source_table",
        _CDC_TABLES,
    )

    def merge_table(table: str) -> Transition | None:
        transition = advance(draft, table, logs_by_table[table])
        return None if transition.changes.isEmpty() else transition

    transitions = run_concurrently(
        draft.spark, *(partial(merge_table, table) for table in logs_by_table)
    )
    return {
        table: transition
        for table, transition in zip(logs_by_table, transitions, strict=True)
        if transition
    }


def _find_affected_rentals(
    before: Tables, after: Tables, transitions: dict[str, Transition]
) -> DataFrame:
    """Return stored rentals affected by a rental, customer address or inventory change, or a store opening or closing."""

    def diff_table(table: str, *columns: str) -> DataFrame:
        return _symmetric_difference(
            transitions[table].before.select(*columns),
            transitions[table].after.select(*columns),
        )

    def materialize_ids(key: str, dfs: list[DataFrame]) -> tuple[str, DataFrame]:
        return key, materialize(union_all(df.select(key) for df in dfs))

    changes_by_key = {"inventory_id": [], "customer_id": []}
    if "rental_customer" in transitions:
        changes_by_key["customer_id"].append(
            diff_table("rental_customer", "customer_id", "address_id")
        )
    if "inventory" in transitions:
        changes_by_key["inventory_id"].append(
            diff_table("inventory", "inventory_id", "film_id", "store_id")
        )
    if (
        "staff" in transitions
        and not (
            changed_stores := _symmetric_difference(before.stores(), after.stores())
        ).isEmpty()
    ):
        changes_by_key["inventory_id"].append(
            before["inventory"].join(changed_stores, "store_id", "left_semi")
        )
    results = run_concurrently(
        before.spark,
        *(
            partial(materialize_ids, key, dfs)
            for key, dfs in changes_by_key.items()
            if dfs
        ),
    )
    affected_ids = {key: ids for key, ids in results if not ids.isEmpty()}

    rentals = before["rental"].drop("staff_id", "last_update")
    if "rental" in transitions:
        if not affected_ids:
            rentals = rentals.filter(
                key_ranges(transitions["rental"].changes, "rental_id")
            )
        affected_ids["rental_id"] = transitions["rental"].changes
    return filter_by_any_key(rentals, affected_ids)


def _build_rental_filter(
    stored_rentals: DataFrame, transition: Transition | None
) -> tuple[Callable[[DataFrame], DataFrame], bool]:
    """Return a function that filters a table to the given stored or changed rentals, and whether the batch is small."""
    ids = union_all(
        [stored_rentals, transition.changes] if transition else [stored_rentals]
    ).select("rental_id")
    tasks = (
        partial(build_filter, ids, "rental_id")
        for build_filter in (key_ranges, key_filter)
    )
    # A rental id can appear twice: once in the stored rows and once in the changes.
    range_predicate, filter_by_ids, sample_ids = run_concurrently(
        ids.sparkSession, *tasks, partial(ids.take, 2 * _SMALL_BATCH_THRESHOLD + 1)
    )
    return (
        lambda df: filter_by_ids(df.filter(range_predicate)),
        len(set(sample_ids)) <= _SMALL_BATCH_THRESHOLD,
    )


def _symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    return build_lookup_table(
        old.union(new), old.columns, F.count("*").alias("sides")
    ).filter("sides = 1")


def _count_rentals_per_day(rentals: DataFrame, sign: int = 1) -> DataFrame:
    dates = rentals.select(
        F.col("rental_date").cast("date").alias("rented_on")
    ).dropna()
    return dates.groupBy("rented_on").agg((F.count("*") * sign).alias("rentals"))


def _update_date_dimension(draft: Draft, transition: Transition) -> None:
    counts = union_all(
        [
            draft.read(_RENTALS_PER_DAY),
            _count_rentals_per_day(transition.before, -1),
            _count_rentals_per_day(transition.after),
        ]
    )
    draft.replace(
        _RENTALS_PER_DAY,
        counts.groupBy("rented_on").agg(F.sum("rentals").alias("rentals")),
    )
    dates = (
        draft.read(_RENTALS_PER_DAY)
        .filter("rentals > 0")
        .select(*date_parts("rented_on"))
    )
    _update_dimension(draft, "dim_date", dates)


def _update_dimension(draft: Draft, name: str, members: DataFrame) -> None:
    stored_members = draft.read(name)
    if not _symmetric_difference(
        stored_members.select(*members.columns), members
    ).isEmpty():
        retained_members = stored_members.join(
            members, DIMENSIONS[name].natural_key, "left_semi"
        )
        draft.replace(
            name, build_new_members(draft, name, members).unionByName(retained_members)
        )


def _update_facts(
    draft: Draft, tables: Tables, stored_facts: DataFrame, is_small_batch: bool
) -> dict[str, DataFrame]:
    """Recompute facts from `tables` and write the inserts, updates and deletes relative to `stored_facts`.

    Both inputs cover only the affected rentals. Returns the table subsets needed for validation, read back from disk.
    """
    lookups = get_or_create_lookups(tables, draft)
    if is_small_batch:
        tables, lookups = _prune_fact_sources(tables, lookups)
    new_facts = build_keyed_facts(tables, draft, lookups)
    grain = ["rental_id", "film_key"]
    values = F.struct(*(column for column in new_facts.columns if column not in grain))
    old_facts = stored_facts.select("fact_key", *grain, values.alias("old"))
    joined = old_facts.join(
        new_facts.select(*grain, values.alias("new")), grain, "full"
    )
    diff = materialize(joined.filter(~F.col("old").eqNullSafe(F.col("new"))))

    is_stored = F.col("fact_key").isNotNull()
    modified_count, insert_count = diff.agg(
        F.count_if(is_stored), F.count_if(~is_stored)
    ).first()
    modified_facts = (
        diff.filter(is_stored)
        .withColumn("latest", F.coalesce("new", "old"))
        .select("*", "latest.*")
    )
    written_changes, inserted_facts = run_concurrently(
        draft.spark,
        lambda: modified_count
        and draft.upsert(FACT_TABLE, modified_facts, delete=F.col("new").isNull()),
        lambda: insert_count
        and append_facts(draft, diff.filter(~is_stored).select(*grain, "new.*")),
    )
    written_facts = (
        apply_latest_changes(stored_facts, written_changes, ["fact_key"])
        if modified_count
        else stored_facts
    )
    if insert_count:
        written_facts = written_facts.unionByName(inserted_facts)
    return (
        _with_referenced_dimensions(draft, materialize(written_facts))
        if is_small_batch
        else {FACT_TABLE: written_facts}
    )


def _prune_fact_sources(
    tables: Tables, lookups: KeyLookups
) -> tuple[Tables, KeyLookups]:
    """Prune the source tables and lookups to the key ranges referenced by the preceding table in the join chain."""
    rentals = materialize(tables["rental"])

    def prune_table_and_lookup(
        table: str, lookup: DataFrame, join_key: str
    ) -> tuple[DataFrame, DataFrame]:
        referenced_rows = materialize(
            filter_by_keys(tables[table], rentals, get_key_column(table))
        )
        return referenced_rows, lookup.filter(key_ranges(referenced_rows, join_key))

    (customers, places), (inventory, films) = run_concurrently(
        tables.spark,
        partial(
            prune_table_and_lookup, "rental_customer", lookups.places, "address_id"
        ),
        partial(prune_table_and_lookup, "inventory", lookups.films, "film_id"),
    )
    return tables.replacing(
        rental=rentals, rental_customer=customers, inventory=inventory
    ), KeyLookups(places, films)


def _with_referenced_dimensions(draft: Draft, facts: DataFrame) -> dict[str, DataFrame]:
    """Return `facts` and the two large dimensions, pruned to the key ranges needed to validate those facts."""
    names = ("dim_place", "dim_film")
    predicates = run_concurrently(
        draft.spark,
        *(partial(key_ranges, facts, DIMENSIONS[name].key) for name in names),
    )
    return {
        FACT_TABLE: facts,
        **{
            name: draft.read(name).filter(predicate)
            for name, predicate in zip(names, predicates, strict=True)
        },
    }
