"""Process sign-up requests: find or create customer accounts and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.text import capitalize_words, fold_case, lower_case
from rentalmart.operators.find_or_create import CREATED, find_or_create
from rentalmart.operators.skew import build_lookup_table
from rentalmart.operators.text_joins import edit_distance_join
from rentalmart.plans.desk.ledger import Batch, Ledger, transactional
from rentalmart.sources.tables import Tables
from rentalmart.workspace import materialize

SIGNUP_OUTCOMES = "signup_outcome"
ADDRESS_OUTCOMES = "address_outcome"

_NAME_COLUMNS = ["first_name", "last_name", "email"]
_ADDRESS_COLUMNS = ["address", "address2", "district", "city", "postal_code", "phone"]

# Two accounts match if all of these columns are equal. Nulls never match.
_CUSTOMER_MATCH_KEYS = ["store_id", *(f"folded_{column}" for column in _NAME_COLUMNS)]


def _with_case_folded_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({f"folded_{column}": fold_case(column) for column in columns})


def with_matching_accounts(requests: DataFrame, tables: Tables) -> DataFrame:
    """Add `matches`, the number of matching existing customers, and `found_id`, their lowest customer id.

    Both active and inactive customers can match, but only if their address and its city exist.
    """
    valid_addresses = tables["address"].join(tables["city"], "city_id", "left_semi")
    customers = _with_case_folded_columns(
        tables["rental_customer"].join(valid_addresses, "address_id", "left_semi"),
        *_NAME_COLUMNS,
    )
    account_lookup = build_lookup_table(
        customers,
        _CUSTOMER_MATCH_KEYS,
        F.min("customer_id").alias("found_id"),
        F.count("*").alias("matches"),
    )
    return (
        _with_case_folded_columns(requests, *_NAME_COLUMNS)
        .join(account_lookup, _CUSTOMER_MATCH_KEYS, "left")
        .fillna({"matches": 0})
    )


def _with_city_id(requests: DataFrame, tables: Tables) -> DataFrame:
    """Replace `city` with the lowest `city_id` matching that name case-insensitively, or null if none matches."""
    city_lookup = build_lookup_table(
        _with_case_folded_columns(tables["city"], "city"),
        ["folded_city"],
        F.min("city_id").alias("city_id"),
    )
    return (
        _with_case_folded_columns(requests, "city")
        .join(city_lookup, "folded_city", "left")
        .drop("folded_city", "city")
    )


@transactional
def submit_signups(ledger: Ledger, requests: DataFrame) -> None:
    """Match each request to an account (EXISTING), or create one with its own address row (CREATED).

    An unmatched request is REJECTED if its store or city is unknown. Matched accounts are not updated.
    """
    batch = Batch(ledger, SIGNUP_OUTCOMES, writes=["rental_customer", "address"])
    requests = batch.pending(
        requests.select("seq", "ts", "store_id", *_NAME_COLUMNS, *_ADDRESS_COLUMNS)
    )
    stores = batch.tables.stores().withColumn("known_store", F.lit(True))
    enriched = _with_city_id(requests, batch.tables).join(stores, "store_id", "left")
    validated = enriched.withColumn(
        "eligible", F.col("known_store").isNotNull() & F.col("city_id").isNotNull()
    )
    matched = materialize(
        with_matching_accounts(
            validated,
            batch.tables.replacing(
                rental_customer=_exclude_address_id_conflicts(batch)
            ),
        )
    )
    outcomes, created = find_or_create(
        matched, _CUSTOMER_MATCH_KEYS, batch.next_id("rental_customer")
    )

    address_id_offset = batch.next_id("address") - batch.next_id("rental_customer")
    columns_to_capitalize = [
        "first_name",
        "last_name",
        "address",
        "address2",
        "district",
    ]
    new_rows = created.withColumns(
        {
            **{column: capitalize_words(column) for column in columns_to_capitalize},
            "email": lower_case("email"),
            "customer_id": F.col("new_id"),
            "address_id": F.col("new_id") + address_id_offset,
            "activebool": F.lit(True),
            "active": F.lit(1),
            "create_date": F.col("ts").cast("date"),
            "last_update": F.col("ts"),
        }
    )
    new_address_id = F.when(
        F.col("status") == CREATED, F.col("resolved_id") + address_id_offset
    )
    outcomes = outcomes.select("seq", "status", "resolved_id", new_address_id)
    batch.commit(outcomes.toDF("seq", "status", "customer_id", "address_id"), new_rows)


def _exclude_address_id_conflicts(batch: Batch) -> DataFrame:
    """Return the customers, excluding snapshot rows whose dangling `address_id` could collide with a new address."""
    is_new_customer = F.col("customer_id") > batch.last_stored_id("rental_customer")
    has_snapshot_address_id = F.col("address_id") <= batch.last_stored_id("address")
    return batch.tables["rental_customer"].filter(
        is_new_customer | has_snapshot_address_id
    )


@transactional
def submit_addresses(ledger: Ledger, requests: DataFrame) -> None:
    """Find or create each request's address, deduplicating on city and case-insensitive street address."""
    batch = Batch(ledger, ADDRESS_OUTCOMES, writes=["address"])
    match_keys = ["city_id", "folded_address"]
    requests = _with_city_id(
        batch.pending(requests.select("seq", "ts", "address", "city")), batch.tables
    )
    address_lookup = build_lookup_table(
        _with_case_folded_columns(batch.tables["address"], "address"),
        match_keys,
        F.min("address_id").alias("found_id"),
        F.min_by("address", "address_id").alias("found_text"),
    )
    matched = _with_case_folded_columns(requests, "address").join(
        address_lookup, match_keys, "left"
    )
    matched = matched.withColumn(
        "eligible", F.col("city_id").isNotNull() & F.col("address").isNotNull()
    )
    outcomes, created = find_or_create(
        materialize(matched), match_keys, batch.next_id("address")
    )

    new_rows = created.withColumns(
        {
            "address_id": F.col("new_id"),
            "address": capitalize_words("address"),
            "last_update": F.col("ts"),
        }
    )
    resolved_address = F.coalesce(
        "found_text", capitalize_words("creator.address")
    ).alias("address")
    batch.commit(
        outcomes.select(
            "seq",
            "status",
            "city_id",
            F.col("resolved_id").alias("address_id"),
            resolved_address,
        ),
        new_rows,
    )


def find_closest_cities(
    requests: DataFrame, city: DataFrame, max_distance: int
) -> DataFrame:
    """For each request with an unknown city, suggest the closest known city within edit distance `max_distance`."""
    requests = requests.select("seq", F.col("city").alias("requested_city")).dropna()
    requests = requests.withColumn("left", lower_case("requested_city"))
    cities = city.groupBy(lower_case("city").alias("right")).agg(
        F.min("city_id").alias("city_id"),
        F.min_by("city", "city_id").alias("suggested_city"),
    )
    candidates = edit_distance_join(
        requests.select("left").distinct().toDF("text"),
        cities.select("right").toDF("text"),
        max_distance,
    )
    best_match = F.min(F.struct("distance", "city_id", "suggested_city")).alias("best")
    return (
        requests.distinct()
        .join(
            build_lookup_table(candidates.join(cities, "right"), ["left"], best_match),
            "left",
            "left",
        )
        .filter(~F.col("best.distance").eqNullSafe(0))
        .select(
            "seq",
            "requested_city",
            "best.city_id",
            "best.suggested_city",
            "best.distance",
        )
    )
