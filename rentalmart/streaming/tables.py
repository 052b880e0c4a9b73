"""Streaming queries that incrementally update replicas, the mart and its fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentalmart.operators.changes import filter_new_rows
from rentalmart.plans.mart.dimensions import date_members
from rentalmart.plans.mart.facts import build_keyed_facts
from rentalmart.plans.mart.incremental import apply_changes
from rentalmart.plans.mart.loading import (
    append_facts,
    find_violations,
    build_new_members,
    get_or_create_lookups,
    write_dimensions,
)
from rentalmart.plans.mart.star import FACT_TABLE, Mart
from rentalmart.plans.mart.working import WorkingMart
from rentalmart.plans.replication.replica import Replica
from rentalmart.sources.tables import Tables
from rentalmart.streaming.runner import start
from rentalmart.workspace import run_concurrently


def stream_changes_to_replica(
    changes_df: DataFrame, replica: Replica, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge a change stream into a replica's tables. Changes may arrive out of order."""
    return start("replica", changes_df, replica.store, replica.apply, trigger_interval)


def stream_changes_to_mart(
    changes_df: DataFrame,
    source: Tables,
    working_mart: WorkingMart,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a change stream to a mart from `init_incremental_mart`. Readers always see the last valid version."""
    return start(
        "mart",
        changes_df,
        working_mart.store,
        partial(apply_changes, source, working_mart),
        trigger_interval,
    )


def load_facts(
    rentals_df: DataFrame,
    tables: Tables,
    working_mart: WorkingMart,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append facts from a rental stream to the mart, adding new dates to the date dimension.

    The other tables are static, so their dimensions are loaded and validated once, before the first batch. Dates are
    validated on every batch, and facts get their surrogate keys from these dimensions. Redelivered rentals are skipped.
    """
    setup_draft = working_mart.begin()
    missing_dims = [
        name
        for name in ("dim_place", "dim_store", "dim_film")
        if name not in setup_draft
    ]
    if missing_dims:
        write_dimensions(tables, setup_draft, missing_dims)
    if missing_dims or not setup_draft.number:
        working_mart.commit(
            setup_draft,
            (
                find_violations(tables, Mart(setup_draft), missing_dims)
                if missing_dims
                else {}
            ),
        )
    else:
        working_mart.publish()

    def process_batch(batch_df: DataFrame) -> None:
        draft = working_mart.begin()
        if FACT_TABLE in draft:
            batch_df = filter_new_rows(batch_df, draft.read(FACT_TABLE), "rental_id")
        batch_tables = tables.replacing(rental=batch_df)
        lookups, _ = run_concurrently(
            draft.spark,
            lambda: get_or_create_lookups(tables, draft),
            lambda: draft.append(
                "dim_date",
                build_new_members(draft, "dim_date", date_members(batch_tables)),
            ),
        )
        violations, _ = run_concurrently(
            draft.spark,
            lambda: find_violations(tables, Mart(draft), ["dim_date"]),
            lambda: append_facts(
                draft, build_keyed_facts(batch_tables, draft, lookups)
            ),
        )
        working_mart.commit(draft, violations)

    return start(
        "facts", rentals_df, working_mart.store, process_batch, trigger_interval
    )
