"""Entry points for the rental desk jobs.

`location` is the ledger's storage path. It defaults to a new directory under the session's shared directory.
Rerunning a job on the same location processes only new requests, but returns the results for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators.frames import union_with_label
from rentalmart.plans.desk import counter, outbox, rentals, signups
from rentalmart.plans.desk.ledger import Ledger
from rentalmart.plans.mart.facts import build_denormalized_facts
from rentalmart.plans.mart.loading import refresh
from rentalmart.sources.store import TableStore
from rentalmart.sources.tables import Tables
from rentalmart.workspace import run_concurrently, new_scratch_path


def _open_ledger(
    spark: SparkSession, data_dir: str, location: str | None, copy_source: bool = False
) -> Ledger:
    return Ledger(Tables(spark, data_dir), TableStore(spark, location), copy_source)


def _returns_by_id(source: Tables) -> DataFrame:
    return source.requests("return").filter(F.col("rent_seq").isNull())


def register_rentals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process rent requests and return the outcome of each.

    An accepted request inserts an open rental and its payment. Returns are ignored, so a copy is rented at most once.
    """
    ledger = _open_ledger(spark, data_dir, location)
    rentals.submit_rents(ledger, ledger.source.requests("rent"))
    outcomes = ledger.read(rentals.DESK_OUTCOMES).filter(F.col("kind") == "rent")
    return outcomes.select(
        "seq", "inventory_id", "status", "rental_id", rentals.outcome_message()
    )


def rental_payments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the full rental and payment tables with rent requests applied, and return the new rental-payment pairs."""
    ledger = _open_ledger(spark, data_dir, location, copy_source=True)
    rentals.submit_rents(ledger, ledger.source.requests("rent"))
    payments = ledger.added("payment").select(
        "rental_id", "payment_id", "amount", "payment_date"
    )
    return ledger.added("rental").join(payments, "rental_id")


def register_returns(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process return requests that specify a rental id and report the outcome of each.

    The first return of an open rental closes it at the request timestamp. No fee is charged.
    """
    ledger = _open_ledger(spark, data_dir, location)
    rentals.submit_returns(ledger, _returns_by_id(ledger.source))
    outcomes = ledger.read(rentals.DESK_OUTCOMES).filter(F.col("kind") == "return")
    return outcomes.select(
        "seq",
        F.col("named_id").alias("rental_id"),
        "status",
        "return_date",
        rentals.outcome_message(),
    )


def rentals_after_returns(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the full rental table with return requests applied."""
    ledger = _open_ledger(spark, data_dir, location, copy_source=True)
    rentals.submit_returns(ledger, _returns_by_id(ledger.source))
    return ledger.read("rental")


def process_desk_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process rent and return requests together in `seq` order, so that a returned copy can be rented again.

    Returns each request's status and the id of the rental it created or matched.
    """
    ledger = _open_ledger(spark, data_dir, location)
    rentals.submit_desk_log(ledger, ledger.source["desk_request"])
    return ledger.read(rentals.DESK_OUTCOMES).select(
        "seq", "kind", "status", "rental_id"
    )


def serve_desk_requests(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process all sign-up, rent, return and search requests, denying unauthorized ones.

    Returns each request's status and the resulting rental id, customer id or film count. The outcomes are
    committed together with the rentals, payments, customers and addresses.
    """
    ledger = _open_ledger(spark, data_dir, location)
    counter.submit_requests(ledger, ledger.source["desk_request"])
    return ledger.read(counter.REQUEST_OUTCOMES)


def capture_desk_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process rent, return and sign-up requests, and write a CDC feed in commit order for replicas.

    Desk requests and sign-ups each start from the source tables, with separate ledgers in `<location>/desk` and
    `<location>/signups`. The feed is published to `<location>/feed` and returned in full.
    """
    location = location or new_scratch_path(spark, "outbox")
    desk_ledger, signup_ledger = (
        _open_ledger(spark, data_dir, f"{location}/{name}")
        for name in ("desk", "signups")
    )
    run_concurrently(
        spark,
        lambda: rentals.submit_desk_log(
            desk_ledger, desk_ledger.source["desk_request"]
        ),
        lambda: signups.submit_signups(
            signup_ledger, signup_ledger.source.requests("onboard")
        ),
    )
    feed_store = TableStore(spark, f"{location}/feed")
    outbox.emit_changes(desk_ledger, signup_ledger, feed_store)
    return feed_store.current().read(outbox.DESK_FEED)


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rent requests with inventory for each film and store that had a stockout, to guide purchasing.

    The desk log is replayed as a dry run, so a request counts as unmet only if the copy was rented out at the time.
    """
    source = Tables(spark, data_dir)
    group_keys = ["film_id", "store_id"]
    inventory = source["inventory"].dropna()
    is_unavailable = F.col("status") == rentals.UNAVAILABLE
    demand = (
        rentals.preview_rent_statuses(source, source["desk_request"])
        .join(inventory, "inventory_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") == rentals.REGISTERED).alias("registered"),
            F.count_if(is_unavailable).alias("unavailable"),
            F.count_distinct(F.when(is_unavailable, F.col("customer_id"))).alias(
                "customers_refused"
            ),
        )
    )
    return (
        inventory.groupBy(*group_keys)
        .agg(F.count("*").alias("copies"))
        .join(demand.filter("unavailable > 0"), group_keys)
    )


def desk_to_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process the desk log, refresh the mart, and return each store's totals before and after.

    The ledger is stored in `<location>/ledger` and the mart in `<location>/mart`.
    """
    location = location or new_scratch_path(spark, "cycle")
    ledger = _open_ledger(spark, data_dir, f"{location}/ledger")
    rentals.submit_desk_log(ledger, ledger.source["desk_request"])
    mart = refresh(ledger.tables(), TableStore(spark, f"{location}/mart")).mart

    phases = {
        "before": build_denormalized_facts(ledger.source),
        "after": mart.facts("store_id"),
    }
    facts = union_with_label(
        "phase",
        {
            name: df.select("store_id", "rental_count", "fee")
            for name, df in phases.items()
        },
    )
    totals = [
        F.sum(F.when(F.col("phase") == phase, F.col(value_col))).alias(
            f"{measure}_{phase}"
        )
        for measure, value_col in (("rentals", "rental_count"), ("revenue", "fee"))
        for phase in phases
    ]
    return (
        mart.stores()
        .join(facts.groupBy("store_id").agg(*totals), "store_id", "left")
        .fillna(0)
    )


def match_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sign-up against existing accounts without writing any changes.

    Accounts match on store, full name and email (case-insensitive). The lowest matching id is returned.
    """
    source = Tables(spark, data_dir)
    requests = (
        source.requests("onboard")
        .select("seq", "store_id", "first_name", "last_name", "email")
        .distinct()
    )
    matched = signups.with_matching_accounts(requests, source)
    return matched.select("seq", F.col("found_id").alias("customer_id"), "matches")


def onboard_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process sign-ups, deduplicating them to one account per person and store.

    Returns each request's status, customer id and, for new customers, address id.
    """
    ledger = _open_ledger(spark, data_dir, location)
    signups.submit_signups(ledger, ledger.source.requests("onboard"))
    return ledger.read(signups.SIGNUP_OUTCOMES)


def onboarded_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the full customer and address tables with sign-ups applied, and return the inserted rows."""
    ledger = _open_ledger(spark, data_dir, location, copy_source=True)
    signups.submit_signups(ledger, ledger.source.requests("onboard"))
    addresses = ledger.added("address").drop("last_update")
    return (
        ledger.added("rental_customer")
        .join(addresses, "address_id")
        .select(
            "customer_id",
            "store_id",
            "first_name",
            "last_name",
            "email",
            "activebool",
            "active",
            "create_date",
            "last_update",
            *addresses.columns,
        )
    )


def resolve_addresses(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Resolve each sign-up's street address and city name to an address id, inserting only new addresses."""
    ledger = _open_ledger(spark, data_dir, location)
    signups.submit_addresses(ledger, ledger.source.requests("onboard"))
    return ledger.read(signups.ADDRESS_OUTCOMES)


def suggest_cities(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest known city for sign-ups with a misspelled one, within an edit distance of `max_distance`."""
    source = Tables(spark, data_dir)
    return signups.find_closest_cities(
        source.requests("onboard"), source["city"], max_distance
    )
