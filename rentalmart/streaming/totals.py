"""Streaming aggregations. Each micro-batch applies deltas to the stored totals instead of recomputing them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentalmart.functions.pricing import fee
from rentalmart.functions.times import hour_start
from rentalmart.operators.changes import filter_new_rows
from rentalmart.operators.frames import union_all
from rentalmart.operators.key_ranges import key_ranges
from rentalmart.plans.access.grants import resolve_permissions, with_allowed
from rentalmart.plans.replication.feed import advance
from rentalmart.plans.stock.copies import count_open_rentals_per_copy
from rentalmart.sources.schemas import get_key_column
from rentalmart.sources.store import Draft, TableStore
from rentalmart.sources.tables import Tables
from rentalmart.streaming.runner import start
from rentalmart.workspace import run_concurrently, materialize

DAILY_REVENUE = "daily_revenue"
STORE_STOCK = "store_stock"
HOURLY_REQUESTS = "hourly_requests"

# State tables. Each stream has its own replicas because it tracks its own offset in the change log.
_REVENUE_RENTALS = "daily_revenue_rental"
_STOCK_REPLICAS = {"rental": "store_stock_rental", "inventory": "store_stock_inventory"}
_OPEN_RENTALS = "open_rentals_per_copy"
_AUDITED = "audited_request"


def _sum_by_keys(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    combined = union_all(dfs)
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in combined.columns if name not in keys)
    )


def _upsert_counts(
    draft: Draft, name: str, deltas: DataFrame, drop_when: Column | None = None
) -> DataFrame:
    """Add deltas to a large count table keyed by its first column. Only affected keys are upserted and returned."""
    counts = draft.read(name)
    key = counts.columns[0]
    return draft.upsert(
        name,
        _sum_by_keys([counts.join(deltas, key, "left_semi"), deltas], key),
        drop_when,
    )


def _compute_revenue_deltas(rentals: DataFrame, sign: int = 1) -> DataFrame:
    return rentals.dropna(subset=["rental_date"]).select(
        F.col("rental_date").cast("date").alias("rental_day"),
        F.lit(sign).alias("rentals"),
        (F.col("return_date").isNull().cast("int") * sign).alias("open_rentals"),
        (fee() * sign).alias("revenue"),
    )


def track_daily_revenue(
    changes: DataFrame, source: Tables, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain daily rental counts and revenue by subtracting each change's before image and adding its after image."""
    initial_draft = store.begin()
    if DAILY_REVENUE not in initial_draft:
        initial_draft.replace(_REVENUE_RENTALS, source["rental"], sort_by="rental_id")
        initial_draft.replace(
            DAILY_REVENUE,
            _sum_by_keys([_compute_revenue_deltas(source["rental"])], "rental_day"),
        )
        initial_draft.publish()

    def process_batch(batch: DataFrame) -> None:
        draft = store.begin()
        rentals = advance(draft, "rental", batch, _REVENUE_RENTALS)
        dfs = [
            draft.read(DAILY_REVENUE),
            _compute_revenue_deltas(rentals.before, -1),
            _compute_revenue_deltas(rentals.after),
        ]
        draft.replace(
            DAILY_REVENUE, _sum_by_keys(dfs, "rental_day").filter("rentals > 0")
        )
        draft.publish()

    return start(DAILY_REVENUE, changes, store, process_batch, every)


def _compute_stock_deltas(
    inventory: DataFrame, open_rentals: DataFrame, sign: int = 1
) -> DataFrame:
    is_rented = F.col("open_rentals").isNotNull().cast("int")
    return (
        inventory.dropna(subset=["store_id"])
        .join(open_rentals, "inventory_id", "left")
        .select(
            "store_id",
            F.lit(sign).alias("copies"),
            (is_rented * sign).alias("copies_out"),
        )
        .withColumn("available", F.col("copies") - F.col("copies_out"))
    )


def track_store_stock(
    changes: DataFrame, source: Tables, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain total, rented and available copy counts per store from rental and inventory changes.

    Open rentals are counted even for copies missing from inventory, since a rental can arrive before its copy.
    """
    initial_draft = store.begin()
    if STORE_STOCK not in initial_draft:
        for table, name in _STOCK_REPLICAS.items():
            initial_draft.replace(name, source[table], sort_by=get_key_column(table))
        initial_draft.replace(
            _OPEN_RENTALS,
            count_open_rentals_per_copy(source["rental"]),
            sort_by="inventory_id",
        )
        initial_draft.replace(
            STORE_STOCK,
            _sum_by_keys(
                [
                    _compute_stock_deltas(
                        source["inventory"], initial_draft.read(_OPEN_RENTALS)
                    )
                ],
                "store_id",
            ),
        )
        initial_draft.publish()

    return start(STORE_STOCK, changes, store, partial(_update_stock, store), every)


def _update_stock(store: TableStore, batch: DataFrame) -> None:
    """Update store totals by subtracting the old state and adding the new state of each copy the batch affects."""
    draft = store.begin()
    old_state = draft.read(_STOCK_REPLICAS["inventory"]), draft.read(_OPEN_RENTALS)
    rentals, inventory = run_concurrently(
        store.spark,
        *(
            partial(advance, draft, table, batch, name)
            for table, name in _STOCK_REPLICAS.items()
        ),
    )
    retractions = count_open_rentals_per_copy(rentals.before).withColumn(
        "open_rentals", -F.col("open_rentals")
    )
    count_deltas = materialize(
        retractions.union(count_open_rentals_per_copy(rentals.after))
    )
    updated_counts = _upsert_counts(
        draft, _OPEN_RENTALS, count_deltas, drop_when=F.col("open_rentals") == 0
    )
    new_state = draft.read(_STOCK_REPLICAS["inventory"]), draft.read(_OPEN_RENTALS)

    affected_ids = inventory.changes.select("inventory_id").union(
        updated_counts.select("inventory_id")
    )
    range_filter = key_ranges(affected_ids, "inventory_id")
    stock_deltas = [
        _compute_stock_deltas(
            *(
                df.filter(range_filter).join(affected_ids, "inventory_id", "left_semi")
                for df in state
            ),
            sign,
        )
        for state, sign in ((old_state, -1), (new_state, 1))
    ]
    draft.replace(
        STORE_STOCK,
        _sum_by_keys([draft.read(STORE_STOCK), *stock_deltas], "store_id").filter(
            "copies > 0"
        ),
    )
    draft.publish()


def track_denied_requests(
    requests: DataFrame, grants: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain total and denied request counts per user and clock hour. Read them with `read_hourly_requests`."""
    permissions = materialize(resolve_permissions(grants))

    def process_batch(batch: DataFrame) -> None:
        draft = store.begin()
        batch = batch.select("seq", "ts", "username", "kind")
        if _AUDITED in draft:
            batch = filter_new_rows(batch, draft.read(_AUDITED), "seq")
        audited = draft.append(_AUDITED, with_allowed(batch.distinct(), permissions))
        login_hour = F.struct("username", hour_start("ts").alias("hour_start")).alias(
            "login_hour"
        )
        counts = audited.groupBy(login_hour).agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("allowed")).alias("denied"),
        )
        if HOURLY_REQUESTS in draft:
            _upsert_counts(draft, HOURLY_REQUESTS, counts)
        else:
            draft.replace(HOURLY_REQUESTS, counts)
        draft.publish()

    return start(HOURLY_REQUESTS, requests, store, process_batch, every)


def read_hourly_requests(store: TableStore) -> DataFrame:
    """Read the published hourly counts as (username, hour_start, requests, denied)."""
    return (
        store.current()
        .read(HOURLY_REQUESTS)
        .select("login_hour.*", "requests", "denied")
    )
