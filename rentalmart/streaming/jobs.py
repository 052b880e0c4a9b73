"""Entry points for the streaming jobs.

Each job reads a table's files as a stream, processes all available data, and returns the published result.
Rerunning with the same `location` resumes from the checkpoint. `files_per_batch` splits a backlog into multiple
micro-batches. `every` sets a trigger interval, such as "1 minute", and keeps the job running until it is stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators.frames import union_with_label
from rentalmart.plans.desk.ledger import Ledger
from rentalmart.plans.mart.incremental import init_incremental_mart
from rentalmart.plans.mart.star import ATTRIBUTES
from rentalmart.plans.mart.working import WorkingMart
from rentalmart.plans.replication.replica import Replica
from rentalmart.sources.schemas import get_key_column
from rentalmart.sources.store import TableStore
from rentalmart.sources.tables import Tables
from rentalmart.streaming import totals
from rentalmart.streaming.requests import RequestQueue
from rentalmart.streaming.tables import (
    stream_changes_to_mart,
    stream_changes_to_replica,
    load_facts,
)

# Default allowed lateness for out-of-order requests in a long-running stream.
DEFAULT_LATENESS_HOURS = 72.0


def stream_changes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load an initial snapshot of payment, staff and inventory, then merge their changes as they arrive.

    Return all rows of the three replicas, each with the seq of its latest change.
    """
    source = Tables(spark, data_dir)
    replica = Replica(TableStore(spark, location))
    table_names = ["payment", "staff", "inventory"]
    replica.extend(source, table_names)
    stream_changes_to_replica(
        source.stream("change_log", files_per_batch), replica, every
    ).awaitTermination()

    version = replica.store.current()
    replica_dfs = {
        name: version.read(name, "last_seq").withColumn(
            "row_id", F.col(get_key_column(name))
        )
        for name in table_names
    }
    return union_with_label("table_name", replica_dfs).select(
        "table_name",
        "row_id",
        "last_seq",
        "customer_id",
        "staff_id",
        "rental_id",
        "amount",
        "payment_date",
        "store_id",
        "film_id",
        "username",
    )


def _served(
    queue: RequestQueue,
    files_per_batch: int | None,
    every: str | None,
    lateness_hours: float | None,
) -> DataFrame:
    hours = (
        DEFAULT_LATENESS_HOURS if every and lateness_hours is None else lateness_hours
    )
    requests_df = queue.ledger.source.stream("desk_request", files_per_batch)
    queue.follow(
        requests_df, None if hours is None else timedelta(hours=hours), every
    ).awaitTermination()
    if hours is None or queue.outcomes not in queue.ledger.store.current():
        queue.decide(F.lit(hours is None))
    return queue.ledger.read(queue.outcomes)


def stream_rental_desk(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    lateness_hours: float | None = None,
) -> DataFrame:
    """Process rent and return requests in seq order, publishing outcomes, rentals and payments atomically.

    A request is buffered until the latest event time is `lateness_hours` past its own; use 0 for an ordered feed.
    By default, a one-off run processes all requests after ingesting its backlog, and a long-running one allows three
    days of lateness. A request that is still too late fails the stream; `process_desk_log` can process it out of order.
    """
    ledger = Ledger(
        Tables(spark, data_dir), TableStore(spark, location), copy_source=True
    )
    outcomes_df = _served(
        RequestQueue.of_desk(ledger), files_per_batch, every, lateness_hours
    )
    return outcomes_df.select("seq", "kind", "status", "rental_id")


def stream_onboard_customers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    lateness_hours: float | None = None,
) -> DataFrame:
    """Process sign-up requests in seq order. Redelivered requests keep their original outcome.

    Out-of-order requests are handled as in `stream_rental_desk`.
    """
    ledger = Ledger(Tables(spark, data_dir), TableStore(spark, location))
    return _served(
        RequestQueue.of_signups(ledger), files_per_batch, every, lateness_hours
    )


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load the mart from a rental stream. Each new date gets the next date key; existing keys are stable.

    After a dimension reload, the stream starts over and rebuilds the facts. An invalid mart isn't published.
    """
    source = Tables(spark, data_dir)
    working_mart = WorkingMart(TableStore(spark, location), "arrivals")
    load_facts(
        source.stream("rental", files_per_batch), source, working_mart, every
    ).awaitTermination()
    return working_mart.mart.facts().select("rental_id", *ATTRIBUTES, "date_key", "fee")


def stream_mart_changes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    feed_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the mart from the change feed and return its facts. The result matches a full refresh.

    The feed is the `change_log` table in `feed_dir`, which defaults to `data_dir`. An initial load runs if the location
    has no mart. If a batch leaves the mart invalid, it is reported and not published, and the stream continues.
    """
    source = Tables(spark, data_dir)
    working_mart = init_incremental_mart(source, TableStore(spark, location))
    changes_df = Tables(spark, feed_dir or data_dir).stream(
        "change_log", files_per_batch
    )
    stream_changes_to_mart(changes_df, source, working_mart, every).awaitTermination()
    return working_mart.mart.facts().select("rental_id", *ATTRIBUTES, "fee")


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish daily rental counts, open rental counts and revenue, updating past days when their rentals change."""
    source = Tables(spark, data_dir)
    store = TableStore(spark, location)
    totals.track_daily_revenue(
        source.stream("change_log", files_per_batch), source, store, every
    ).awaitTermination()
    return store.current().read(totals.DAILY_REVENUE)


def stream_store_stock(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish total, rented and available copies per store, updated from the feed's rentals, returns and transfers."""
    source = Tables(spark, data_dir)
    store = TableStore(spark, location)
    totals.track_store_stock(
        source.stream("change_log", files_per_batch), source, store, every
    ).awaitTermination()
    return store.current().read(totals.STORE_STOCK)


def stream_denied_requests(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count incoming requests per user and hour, and return the rows with at least one denied request."""
    source = Tables(spark, data_dir)
    store = TableStore(spark, location)
    requests_df = source.stream("desk_request", files_per_batch)
    totals.track_denied_requests(
        requests_df, source["role_grant"], store, every
    ).awaitTermination()
    return totals.read_hourly_requests(store).filter("denied > 0")
