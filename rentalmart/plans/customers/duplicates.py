"""Duplicate account detection. Sign-up creates a new account per store, and whenever the email is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.text import fold_case
from rentalmart.operators.graphs import connected_components
from rentalmart.operators.skew import build_lookup_table
from rentalmart.sources.tables import Tables


def _match_key(*parts: Column) -> Column:
    """Build a composite key identifying a person, or null if any part is null or empty."""
    values = F.array(*parts)
    return F.when(F.forall(values, lambda value: value != ""), values)


def group_duplicate_accounts(tables: Tables) -> DataFrame:
    """Return every customer with the `group_id` and `group_size` of their connected component of matching accounts.

    Accounts match on email, or on full name and phone, ignoring case. Each account is linked only to the
    lowest customer id with the same match key, so a key shared by n accounts produces just n edges.
    """
    customers = tables["rental_customer"]
    match_keys = F.array(
        _match_key(fold_case("email")),
        _match_key(fold_case("first_name"), fold_case("last_name"), F.col("phone")),
    )
    account_keys = (
        customers.join(
            tables["address"].select("address_id", "phone"), "address_id", "left"
        )
        .select(
            F.col("customer_id").alias("source"), F.explode(match_keys).alias("clue")
        )
        .dropna()
    )
    key_stats = build_lookup_table(
        account_keys,
        ["clue"],
        F.min("source").alias("target"),
        F.count("*").alias("accounts"),
    )
    edges = account_keys.join(key_stats.filter("accounts > 1"), "clue").select(
        "source", "target"
    )

    groups = connected_components(edges).toDF("customer_id", "group_id", "group_size")
    return customers.join(groups, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
