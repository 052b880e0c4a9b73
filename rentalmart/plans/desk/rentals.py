"""Process rent and return requests.

A rent is UNAVAILABLE if its copy has an open rental, otherwise REJECTED if its copy, customer or staff member
is unknown, otherwise REGISTERED, which inserts a rental and its payment. A return is NOT_FOUND,
ALREADY_RETURNED or RETURNED. Row timestamps come from the request's `ts`, so replays are deterministic.

All three submit functions share one outcomes table, so no request is processed twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.frames import union_with_label, union_all
from rentalmart.operators.key_ranges import key_ranges
from rentalmart.operators.numbering import with_row_number
from rentalmart.operators.skew import build_lookup_table
from rentalmart.operators.turns import ALWAYS, NEVER, resolve_claims
from rentalmart.plans.desk.ledger import Batch, Ledger, transactional
from rentalmart.plans.stock.copies import filter_open_rentals
from rentalmart.sources.schemas import BIGINT, TEXT, TIME, columns, get_key_column
from rentalmart.sources.tables import Tables
from rentalmart.workspace import run_concurrently, materialize

UNAVAILABLE = "UNAVAILABLE"
REJECTED = "REJECTED"
REGISTERED = "REGISTERED"
NOT_FOUND = "NOT_FOUND"
ALREADY_RETURNED = "ALREADY_RETURNED"
RETURNED = "RETURNED"

DESK_OUTCOMES = "desk_outcome"

# From the second batch on, open rentals are maintained in a separate table to avoid a full scan of rentals.
_OPEN_RENTALS_TABLE = "open_rental"

# `rental_id` is the rental created or matched. `named_id` is the id given in a return request, matched or not.
_OUTCOME_SCHEMA = columns(
    seq=BIGINT,
    kind=TEXT,
    status=TEXT,
    rental_id=BIGINT,
    inventory_id=BIGINT,
    named_id=BIGINT,
    return_date=TIME,
)

_MESSAGES = {
    UNAVAILABLE: "This copy is out at the moment.",
    REJECTED: "The copy, the customer or the staff member is unknown.",
    REGISTERED: "Rental %s is registered.",
    NOT_FOUND: "There is no such rental.",
    ALREADY_RETURNED: "Rental %s was returned before.",
    RETURNED: "Rental %s is returned.",
}

_RENT_COLUMNS = ["seq", "ts", "inventory_id", "customer_id", "staff_id", "amount"]


@transactional
def submit_rents(ledger: Ledger, requests: DataFrame) -> None:
    """Process a batch of rent requests. With no returns, each available copy goes to its first valid request."""
    batch = Batch(ledger, DESK_OUTCOMES, writes=["rental", "payment"])
    rents = materialize(
        _with_eligibility(batch.pending(requests.select(*_RENT_COLUMNS)), batch.tables)
    )
    existing_claims = _get_open_rentals(batch).select(
        "inventory_id", F.lit(ALWAYS).alias("seq")
    )
    claims = (
        rents.filter("eligible").select("inventory_id", "seq").union(existing_claims)
    )
    first_claims = build_lookup_table(
        claims, ["inventory_id"], F.min("seq").alias("taken_at")
    )
    flagged_rents = rents.join(first_claims, "inventory_id", "left").withColumn(
        "busy", F.col("seq") > F.col("taken_at")
    )

    rents = _with_rental_ids(flagged_rents, batch).withColumn(
        "returned_at", F.lit(None).cast(TIME)
    )
    _commit(
        batch,
        _outcomes({"rent": rents}),
        opened=_build_rentals_and_payments(rents, batch),
    )


@transactional
def submit_returns(ledger: Ledger, requests: DataFrame) -> None:
    """Process a batch of return requests, each of which may reference any existing rental by `rental_id`."""
    batch = Batch(ledger, DESK_OUTCOMES, writes=["rental"])
    returns = batch.pending(requests.select("seq", "ts", "rental_id"))
    referenced_rentals = materialize(_get_referenced_rentals(returns, batch.tables))
    return_requests = returns.withColumnRenamed("rental_id", "named_id")
    outcomes = _with_return_status(
        return_requests.join(
            referenced_rentals, F.col("named_id") == F.col("rental_id"), "left"
        )
    )
    _commit(
        batch,
        _outcomes({"return": outcomes}),
        closed=_close_open_rentals(referenced_rentals),
    )


@transactional
def submit_desk_log(ledger: Ledger, requests: DataFrame) -> None:
    """Process rents and returns in `seq` order. A copy can be rented and returned any number of times.

    A return references a snapshot rental by `rental_id`, and a newer rental by `rent_seq`, the seq of the
    earlier request that created it. Requests of other kinds are ignored.

    A rent's return time does not depend on whether the rent is accepted. Each rent is therefore joined to its
    return first, which gives every copy a queue of claims with known release points.
    """
    batch = Batch(ledger, DESK_OUTCOMES, writes=["rental", "payment"])
    requests = materialize(batch.pending(select_desk_requests(requests)))
    returns = _resolve_return_targets(requests.filter(F.col("kind") == "return"), batch)
    rents, referenced_rentals = _resolve_availability(
        requests, returns, _prune_tables(requests, batch), _get_open_rentals(batch)
    )

    rents = _with_rental_ids(rents, batch)
    returns = _with_return_status(
        _join_returns_to_rentals(returns, referenced_rentals, rents)
    )
    _commit(
        batch,
        _outcomes({"rent": rents, "return": returns}),
        _build_rentals_and_payments(rents, batch),
        _close_open_rentals(referenced_rentals),
    )


def preview_rent_statuses(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each rent with the `status` that `submit_desk_log` would assign, without allocating ids or publishing."""
    requests = materialize(select_desk_requests(requests).distinct())
    returns = _resolve_snapshot_targets(
        requests.filter(F.col("kind") == "return"), is_stored=F.lit(True)
    )
    rents, _ = _resolve_availability(
        requests, returns, tables, filter_open_rentals(tables["rental"])
    )
    return _with_rent_status(rents).select(*_RENT_COLUMNS, "status")


def select_desk_requests(requests: DataFrame) -> DataFrame:
    """Filter a request log to rents and returns, and select the columns they use."""
    return requests.filter(F.col("kind").isin("rent", "return")).select(
        *_RENT_COLUMNS, "kind", "rental_id", "rent_seq"
    )


def outcome_message() -> Column:
    """Build a human-readable `message` column from an outcome's status and rental id."""
    messages = {
        status: F.format_string(template, "rental_id")
        for status, template in _MESSAGES.items()
    }
    return F.coalesce(
        *(
            F.when(F.col("status") == status, message)
            for status, message in messages.items()
        )
    ).alias("message")


def _prune_tables(requests: DataFrame, batch: Batch) -> Tables:
    """Prune inventory and customers to the requested key ranges for incremental batches, which are usually small."""
    table_names = (
        ["inventory", "rental_customer"] if DESK_OUTCOMES in batch.draft else []
    )
    predicates = run_concurrently(
        batch.spark,
        *(partial(key_ranges, requests, get_key_column(name)) for name in table_names),
    )
    return batch.tables.replacing(
        **{
            name: batch.tables[name].filter(predicate)
            for name, predicate in zip(table_names, predicates)
        }
    )


def _get_open_rentals(batch: Batch) -> DataFrame:
    """Return (rental_id, inventory_id) for the rentals that are open at the start of the batch."""
    if _OPEN_RENTALS_TABLE in batch.draft:
        return batch.draft.read(_OPEN_RENTALS_TABLE)
    return filter_open_rentals(batch.tables["rental"]).select(
        "rental_id", "inventory_id"
    )


def _commit(
    batch: Batch,
    outcomes: DataFrame,
    opened: DataFrame | None = None,
    closed: DataFrame | None = None,
) -> None:
    tasks = [
        partial(
            batch.commit,
            outcomes,
            opened,
            None if closed is None else {"rental": closed},
        )
    ]
    if DESK_OUTCOMES in batch.draft:
        open_rentals = (
            _get_open_rentals(batch)
            if closed is None
            else _get_open_rentals(batch).join(closed, "rental_id", "left_anti")
        )
        open_rentals = (
            open_rentals
            if opened is None
            else open_rentals.unionByName(
                filter_open_rentals(opened).select(*open_rentals.columns)
            )
        )
        tasks.append(
            partial(
                batch.draft.replace, _OPEN_RENTALS_TABLE, open_rentals.hint("rebalance")
            )
        )
    run_concurrently(batch.spark, *tasks)


def _resolve_availability(
    requests: DataFrame, returns: DataFrame, tables: Tables, open_rentals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rents with their first return and `eligible` and `busy` flags, and the rentals `returns` references."""
    validated_rents = _with_eligibility(
        requests.filter(F.col("kind") == "rent").select(*_RENT_COLUMNS), tables
    )
    first_returns = _get_first_returns(returns, "rent_seq").withColumnRenamed(
        "rent_seq", "seq"
    )
    rents, referenced_rentals = run_concurrently(
        tables.spark,
        lambda: materialize(validated_rents.join(first_returns, "seq", "left")),
        lambda: materialize(_get_referenced_rentals(returns, tables)),
    )
    return _with_busy_flag(rents, referenced_rentals, open_rentals), referenced_rentals


def _with_eligibility(rents: DataFrame, tables: Tables) -> DataFrame:
    """Add `eligible`: whether the rent's copy, customer and staff member all exist."""
    foreign_keys = {
        "staff_id": "staff",
        "inventory_id": "inventory",
        "customer_id": "rental_customer",
    }
    validated_rents = rents.withColumn("eligible", F.lit(True))
    for key, table in foreign_keys.items():
        joined = validated_rents.join(
            tables[table].select(key, F.lit(True).alias("known")), key, "left"
        )
        validated_rents = joined.withColumn(
            "eligible", F.col("eligible") & F.col("known").isNotNull()
        ).drop("known")
    return validated_rents


def _with_busy_flag(
    rents: DataFrame, referenced_rentals: DataFrame, open_rentals: DataFrame
) -> DataFrame:
    """Add `busy`: whether the requested copy is already rented out. `rents` must have a `return_seq` column.

    A copy rented out at the start of the batch gets a claim that precedes all others and lasts until its last
    open rental is returned.
    """
    release_seq = F.coalesce("return_seq", F.lit(NEVER))
    existing_claims = (
        open_rentals.join(
            referenced_rentals.select("rental_id", "return_seq"), "rental_id", "left"
        )
        .groupBy("inventory_id")
        .agg(
            F.lit(ALWAYS).alias("seq"),
            F.lit(True).alias("eligible"),
            F.max(release_seq).alias("released"),
        )
    )
    has_inventory_id = F.col("inventory_id").isNotNull()
    resolved_claims = resolve_claims(
        union_all(
            [
                rents.filter(has_inventory_id).withColumn("released", release_seq),
                existing_claims,
            ]
        ),
        "inventory_id",
    )
    return union_all(
        [
            resolved_claims.filter(F.col("seq") != ALWAYS),
            rents.filter(~has_inventory_id),
        ]
    )


def _with_rent_status(rents: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("busy"), UNAVAILABLE)
        .when(F.col("eligible"), REGISTERED)
        .otherwise(REJECTED)
    )
    return rents.withColumn("status", status)


def _with_rental_ids(rents: DataFrame, batch: Batch) -> DataFrame:
    """Add `status` to each rent and assign a `rental_id` to the registered ones."""
    is_declined = F.col("status") != REGISTERED
    # Sort declined rents last so that registered rents get consecutive ids without an extra join.
    numbered = with_row_number(
        _with_rent_status(rents),
        "rental_id",
        [is_declined, "seq"],
        batch.next_id("rental"),
    )
    return numbered.withColumn("rental_id", F.when(~is_declined, F.col("rental_id")))


def _resolve_snapshot_targets(returns: DataFrame, is_stored: Column) -> DataFrame:
    """Resolve each return to the `rent_seq` of an earlier request or, if it has no `rent_seq`, a snapshot `rental_id`."""
    rent_seq = F.col("rent_seq")
    rental_id = F.col("rental_id")
    return returns.select(
        "seq",
        "ts",
        rental_id.alias("named_id"),
        F.when(rent_seq < F.col("seq"), rent_seq).alias("rent_seq"),
        F.when(rent_seq.isNull() & is_stored, rental_id).alias("rental_id"),
    )


def _resolve_return_targets(returns: DataFrame, batch: Batch) -> DataFrame:
    """Resolve each return to a `rental_id` that predates this batch, or else to a `rent_seq` to look up within it."""
    rental_id = F.col("rental_id")
    targets = _resolve_snapshot_targets(
        returns, is_stored=rental_id <= batch.last_stored_id("rental")
    )
    previous_outcomes = batch.earlier_outcomes()
    if previous_outcomes is None:
        return targets
    opened = (
        previous_outcomes.filter(F.col("status") == REGISTERED)
        .select("seq", "rental_id")
        .toDF("rent_seq", "opened")
    )
    joined = targets.join(
        opened.filter(key_ranges(targets, "rent_seq")), "rent_seq", "left"
    )
    return materialize(
        joined.withColumn("rental_id", F.coalesce(rental_id, "opened")).drop("opened")
    )


def _get_first_returns(returns: DataFrame, group_key: str) -> DataFrame:
    aggregations = [
        F.min("seq").alias("return_seq"),
        F.min_by("ts", "seq").alias("returned_at"),
    ]
    return (
        returns.filter(F.col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(*aggregations)
    )


def _get_referenced_rentals(returns: DataFrame, tables: Tables) -> DataFrame:
    """Return the existing rentals referenced by `returns`, each joined to its first return request."""
    pruned_rentals = tables["rental"].filter(key_ranges(returns, "rental_id"))
    return pruned_rentals.join(_get_first_returns(returns, "rental_id"), "rental_id")


def _join_returns_to_rentals(
    returns: DataFrame, referenced_rentals: DataFrame, rents: DataFrame
) -> DataFrame:
    """Join each return to its rental, whether the rental predates the batch or was created in it."""

    def build_join_key(is_existing: Column, id_or_seq: Column | str) -> Column:
        return (
            F.struct(is_existing, id_or_seq)
            .cast("struct<is_older: boolean, number: bigint>")
            .alias("target")
        )

    rental_columns = ["rental_id", "inventory_id", "return_seq", "returned_at"]
    existing_rentals = referenced_rentals.select(
        build_join_key(F.lit(True), "rental_id"), *rental_columns, "return_date"
    )
    new_rentals = rents.filter(F.col("status") == REGISTERED).select(
        build_join_key(F.lit(False), "seq"), *rental_columns
    )
    join_key = build_join_key(
        F.col("rental_id").isNotNull(), F.coalesce("rental_id", "rent_seq")
    )
    return returns.select("seq", "named_id", join_key).join(
        union_all([existing_rentals, new_rentals]), "target", "left"
    )


def _with_return_status(returns: DataFrame) -> DataFrame:
    """Add `status` and the resulting `return_date` to returns that are already joined to their rentals."""
    is_already_returned = F.col("return_date").isNotNull() | (
        F.col("seq") > F.col("return_seq")
    )
    status = (
        F.when(F.col("rental_id").isNull(), NOT_FOUND)
        .when(is_already_returned, ALREADY_RETURNED)
        .otherwise(RETURNED)
    )
    return returns.withColumns(
        {"status": status, "return_date": F.coalesce("return_date", "returned_at")}
    )


def _outcomes(outcomes_by_kind: dict[str, DataFrame]) -> DataFrame:
    return union_with_label("kind", outcomes_by_kind).to(_OUTCOME_SCHEMA)


def _build_rentals_and_payments(rents: DataFrame, batch: Batch) -> DataFrame:
    """Build the rental and payment columns for each registered rent. The two ids differ by a constant offset."""
    return rents.filter(F.col("status") == REGISTERED).withColumns(
        {
            "rental_date": F.col("ts"),
            "return_date": F.col("returned_at"),
            "last_update": F.coalesce("returned_at", "ts"),
            "payment_id": F.col("rental_id")
            + (batch.next_id("payment") - batch.next_id("rental")),
            "payment_date": F.col("ts"),
        }
    )


def _close_open_rentals(referenced_rentals: DataFrame) -> DataFrame:
    """Select the referenced rentals that are still open and set `return_date` and `last_update` to the return time."""
    timestamp_updates = {
        "return_date": F.col("returned_at"),
        "last_update": F.col("returned_at"),
    }
    return referenced_rentals.filter(F.col("return_date").isNull()).withColumns(
        timestamp_updates
    )
