"""Publish the rental desk's writes as a change feed that replicas can consume like the database's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalmart.operators.changes import INSERT, UPDATE, filter_new_rows
from rentalmart.operators.find_or_create import CREATED
from rentalmart.operators.frames import union_all
from rentalmart.operators.key_ranges import key_ranges
from rentalmart.operators.numbering import with_row_number
from rentalmart.plans.desk.ledger import Ledger
from rentalmart.plans.desk.rentals import DESK_OUTCOMES, REGISTERED, RETURNED
from rentalmart.plans.desk.signups import SIGNUP_OUTCOMES
from rentalmart.sources.schemas import BIGINT, SCHEMAS, columns
from rentalmart.sources.store import TableStore
from rentalmart.workspace import materialize, short_lived_tables

DESK_FEED = "desk_change"

# The change log columns populated by the desk, plus the address columns.
FEED_SCHEMA = StructType(
    [
        *columns(seq=BIGINT, request_seq=BIGINT),
        *(
            field
            for field in SCHEMAS["change_log"]
            if field.name not in ("seq", "received_ts", "film_id", "username")
        ),
        *(
            field
            for field in SCHEMAS["address"]
            if field.name not in ("address_id", "last_update")
        ),
    ]
)


def emit_changes(desk_ledger: Ledger, signup_ledger: Ledger, store: TableStore) -> None:
    """Append the changes from both ledgers that are not yet in the feed, and publish them atomically.

    Changes get gapless sequence numbers in request order. Each holds the row's state right after its request.
    """
    draft = store.begin()
    outcomes = union_all(
        [desk_ledger.read(DESK_OUTCOMES), signup_ledger.read(SIGNUP_OUTCOMES)]
    )
    writes = outcomes.filter(
        F.col("status").isin(REGISTERED, RETURNED, CREATED)
    ).withColumnRenamed("seq", "request_seq")
    emitted_count = draft.read(DESK_FEED).count() if DESK_FEED in draft else 0

    with short_lived_tables(store.spark):
        writes = materialize(
            filter_new_rows(writes, draft.read(DESK_FEED), "request_seq")
            if emitted_count
            else writes
        )

        def build_changes(
            statuses: list[str],
            ledger: Ledger,
            table: str,
            join_key: str,
            step: int = 0,
        ) -> DataFrame:
            is_return = (F.col("status") == RETURNED).alias("is_return")
            requests = writes.filter(F.col("status").isin(statuses)).select(
                "request_seq", join_key, is_return
            )
            df = ledger.store.current().read_later_rows(table)
            # The initial load reads everything the ledger has written, so it skips key range pruning.
            df = requests.join(
                df.filter(key_ranges(requests, join_key)) if emitted_count else df,
                join_key,
            )
            op = F.when(F.col("is_return"), UPDATE).otherwise(INSERT)
            return df.withColumns(
                {"source_table": F.lit(table), "op": op, "step": F.lit(step)}
            ).drop("is_return")

        is_update = F.col("op") == UPDATE
        after_image_columns = {
            "return_date": F.when(is_update, F.col("return_date")),
            "last_update": F.when(is_update, F.col("last_update")).otherwise(
                F.col("rental_date")
            ),
        }
        feed = union_all(
            [
                build_changes(
                    [REGISTERED, RETURNED], desk_ledger, "rental", "rental_id"
                ).withColumns(after_image_columns),
                build_changes(
                    [REGISTERED], desk_ledger, "payment", "rental_id", step=1
                ),
                build_changes([CREATED], signup_ledger, "address", "address_id"),
                build_changes(
                    [CREATED], signup_ledger, "rental_customer", "customer_id", step=1
                ),
            ]
        )
        feed = materialize(
            feed.withColumn("ts", F.coalesce("last_update", "payment_date"))
        )
        draft.append(
            DESK_FEED,
            with_row_number(feed, "seq", ["request_seq", "step"], emitted_count + 1).to(
                FEED_SCHEMA
            ),
        )
    draft.publish()
