"""Process all kinds of desk requests in `seq` order, enforcing role-based permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.changes import filter_new_rows
from rentalmart.operators.find_or_create import CREATED
from rentalmart.operators.frames import union_all
from rentalmart.operators.key_ranges import key_ranges
from rentalmart.plans.access.grants import resolve_permissions, with_allowed
from rentalmart.plans.catalog.search import run_searches
from rentalmart.plans.desk.ledger import Ledger, transactional
from rentalmart.plans.desk.rentals import DESK_OUTCOMES, REJECTED, submit_desk_log
from rentalmart.plans.desk.signups import SIGNUP_OUTCOMES, submit_signups
from rentalmart.workspace import run_concurrently, materialize

DENIED, ANSWERED = "DENIED", "ANSWERED"

REQUEST_OUTCOMES = "request_outcome"


@transactional
def submit_requests(ledger: Ledger, requests: DataFrame) -> None:
    """Process authorized requests and mark the rest DENIED. Denied requests do not affect other outcomes.

    Sign-ups don't depend on rent requests, so they are all processed first. A rent request can only reference
    customers created before it. An authorized request of an unknown kind is REJECTED.
    """
    draft, kind = ledger.draft, F.col("kind")
    if REQUEST_OUTCOMES in draft:
        requests = filter_new_rows(requests, draft.read(REQUEST_OUTCOMES), "seq")
    checked_requests = materialize(
        with_allowed(
            requests.distinct(), resolve_permissions(ledger.source["role_grant"])
        )
    )
    allowed_requests = checked_requests.filter("allowed")

    def process_writes() -> DataFrame:
        batch_filter = key_ranges(allowed_requests, "seq")
        submit_signups(ledger, allowed_requests.filter(kind == "onboard"))
        signup_outcomes = draft.read(SIGNUP_OUTCOMES).filter(batch_filter)
        rent_requests = _nullify_future_customers(
            allowed_requests.filter(kind == "rent"), signup_outcomes
        )
        submit_desk_log(
            ledger, rent_requests.unionByName(allowed_requests.filter(kind == "return"))
        )
        return union_all(
            [
                signup_outcomes,
                draft.read(DESK_OUTCOMES)
                .filter(batch_filter)
                .select("seq", "status", "rental_id"),
            ]
        )

    def process_searches() -> DataFrame:
        search_results = run_searches(
            allowed_requests.filter(kind == "search"), ledger.source["film"]
        )
        return materialize(
            search_results.select("seq", F.lit(ANSWERED).alias("status"), "films")
        )

    processed = union_all(
        run_concurrently(draft.spark, process_writes, process_searches)
    ).withColumn("allowed", F.lit(True))
    status = (
        F.when(F.col("allowed"), F.coalesce("status", F.lit(REJECTED)))
        .otherwise(DENIED)
        .alias("status")
    )
    outcomes = checked_requests.select("seq", "kind", "allowed").join(
        processed, ["seq", "allowed"], "left"
    )
    outcomes = outcomes.select(
        "seq", "kind", status, "rental_id", "customer_id", "films"
    )
    draft.append(REQUEST_OUTCOMES, outcomes, sort_by="seq")


def _nullify_future_customers(
    rent_requests: DataFrame, signup_outcomes: DataFrame
) -> DataFrame:
    """Set `customer_id` to null on rent requests that reference a customer created by a later sign-up."""
    new_customers = signup_outcomes.filter(F.col("status") == CREATED).select(
        "customer_id", F.col("seq").alias("created_at")
    )
    is_future_customer = F.col("created_at") > F.col("seq")
    customer_id = F.when(is_future_customer, None).otherwise(F.col("customer_id"))
    return (
        rent_requests.join(new_customers, "customer_id", "left")
        .withColumn("customer_id", customer_id)
        .drop("created_at")
    )
