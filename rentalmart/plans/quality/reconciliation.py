"""Reconcile rentals against the mart and against payments."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.pricing import fee, total_amount
from rentalmart.functions.times import date_parts
from rentalmart.operators.joins import JoinSpec, join_chain
from rentalmart.operators.skew import build_lookup_table
from rentalmart.plans.mart.dimensions import distinct_categories
from rentalmart.plans.mart.facts import (
    get_inventory_links,
    get_listings_with_cast,
    get_customer_links,
)
from rentalmart.sources.tables import Tables


def _select_with_flag(df: DataFrame, flag: str, *columns: Column | str) -> DataFrame:
    return df.select(*columns, F.lit(True).alias(flag))


def get_rental_load_outcomes(tables: Tables) -> DataFrame:
    """Return every rental with its `fee`, its fact row count (`facts`) and, if that is 0, the first failure `reason`."""
    category_counts = tables["film"].select(
        "film_id", F.size(distinct_categories()).alias("listed")
    )
    films = build_lookup_table(
        category_counts.unionByName(
            get_listings_with_cast(tables), allowMissingColumns=True
        ),
        ["film_id"],
        F.lit(True).alias("has_film"),
        F.max("listed").alias("listed"),
        F.count("category").alias("credited"),
    )
    stores = _select_with_flag(tables.stores(), "has_store", "store_id")
    cities = _select_with_flag(tables["city"], "has_city", "city_id")
    addresses = _select_with_flag(
        tables["address"], "has_address", "address_id", "city_id"
    )

    reason = F.when(F.col("rental_date").isNull(), "no_date")
    for entity in ("copy", "film", "store", "customer", "address", "city"):
        reason = reason.when(F.col(f"has_{entity}").isNull(), f"no_{entity}")
    reason = reason.when(F.zeroifnull("listed") <= 0, "no_category").when(
        F.col("credited") == 0, "no_cast"
    )

    rental = tables["rental"]
    return (
        rental.transform(join_chain, get_inventory_links(tables, stores, films), "left")
        .transform(
            join_chain,
            [*get_customer_links(tables, addresses), JoinSpec("city_id", cities)],
            "left",
        )
        .withColumns({"reason": reason, "fee": fee()})
        .select(
            *rental.columns,
            "reason",
            "fee",
            F.nvl2("reason", F.lit(0), "credited").alias("facts"),
        )
    )


def reconcile_monthly_totals(load_outcomes: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and fees between source and mart: source - dropped + extra = fact."""
    fact_count = F.col("facts")
    components = {
        ("source_rentals", "source_fee"): F.lit(1),
        ("dropped_rentals", "dropped_fee"): (fact_count == 0).cast("int"),
        ("extra_rows", "extra_fee"): F.greatest(fact_count - 1, F.lit(0)),
        ("fact_rows", "fact_fee"): fact_count,
    }
    aggregates = []
    for (count_alias, fee_alias), row_count in components.items():
        aggregates += [
            F.sum(row_count).alias(count_alias),
            F.sum(row_count * F.col("fee")).alias(fee_alias),
        ]
    return (
        load_outcomes.select("*", *date_parts("rental_date"))
        .groupBy("year", "month")
        .agg(*aggregates)
    )


def find_payment_discrepancies(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Return rental ids without exactly one payment matching the rental's customer, staff member and timestamp."""
    column_mapping = {
        "customer_id": "customer_id",
        "staff_id": "staff_id",
        "rental_date": "payment_date",
    }
    # max() returns the value of a single payment. With multiple payments, these values are ignored.
    payment_summary = payment.groupBy("rental_id").agg(
        F.count("*").alias("payments"),
        total_amount().alias("paid"),
        *(
            F.max(payment_col).alias(f"paid_{rental_col}")
            for rental_col, payment_col in column_mapping.items()
        ),
    )
    is_match = reduce(
        and_,
        (
            F.col(rental_col).eqNullSafe(F.col(f"paid_{rental_col}"))
            for rental_col in column_mapping
        ),
    )
    problem = (
        F.when(F.col("is_rental").isNull(), "no_rental")
        .when(F.col("payments").isNull(), "unpaid")
        .when(F.col("payments") > 1, "several")
        .when(~is_match, "mismatch")
    )
    return (
        _select_with_flag(rental, "is_rental", "rental_id", *column_mapping)
        .join(payment_summary, "rental_id", "full")
        .select("rental_id", problem.alias("problem"), "payments", "paid")
        .filter(F.col("problem").isNotNull())
        .fillna(0, ["payments", "paid"])
    )
