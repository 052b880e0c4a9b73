"""Run a batch function on a stream using `foreachBatch`.

Spark may replay the last micro-batch after a restart. Every batch function publishes its tables atomically
and detects already processed rows by seq or id, which gives exactly-once semantics. Neither Spark's
state store nor its watermarks are used, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentalmart.sources.store import TableStore
from rentalmart.sources.tables import validate_micro_batch
from rentalmart.workspace import short_lived_tables


def start(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from the store's checkpoint for `name`.

    With a `trigger_interval`, such as "1 minute", it keeps running. Otherwise it processes available data and stops.
    """

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with short_lived_tables(store.spark):
            process_batch(validate_micro_batch(batch_df))

    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.location}/_streams/{name}"
    ).start()
