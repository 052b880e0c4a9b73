"""Build fact rows from rentals.

The grain is one row per rental with a non-null date and film category, and each row carries the full rental fee. The
place is the customer's current address, and the store is the inventory item's. A rental produces no facts if its
inventory item, film, store, customer, address or city is missing, or if no film with that title and category has a cast.

Rentals are shuffled at most twice: once for the customer join and once for the inventory join. Stored facts need only
keys from those tables, so they avoid both shuffles as long as the packed keys are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.functions.pricing import fee
from rentalmart.functions.times import date_parts
from rentalmart.operators.joins import JoinSpec, fits_broadcast, join_chain
from rentalmart.operators.packed_joins import packed_join_chain
from rentalmart.operators.skew import build_lookup_table, reset_partitioning
from rentalmart.plans.mart.dimensions import (
    DIMENSIONS,
    FILM_NATURAL_KEY,
    get_address_places,
    explode_film_categories,
    film_members,
)
from rentalmart.sources.store import Version
from rentalmart.sources.tables import Tables

DIMENSION_KEYS = [dimension.key for dimension in DIMENSIONS.values()]

# `is_primary` flags one fact row per rental, so rentals can be counted without a distinct count.
# `year` is denormalized from the date dimension as the partition column, so single-year reports get partition pruning.
FACT_VALUES = ["rental_count", "fee", "rental_id", "returned", "is_primary", "year"]


def get_listings_with_cast(tables: Tables) -> DataFrame:
    """Return the listings (film-category rows) whose title and category match at least one film with a cast."""
    listings = explode_film_categories(tables["film"])
    with_cast = listings.join(
        tables["film_actor"].select("film_id").distinct(), "film_id", "left_semi"
    )
    return listings.join(
        build_lookup_table(with_cast, FILM_NATURAL_KEY), FILM_NATURAL_KEY, "left_semi"
    )


def build_denormalized_facts(
    tables: Tables, attributes: Collection[str] = ()
) -> DataFrame:
    """Build facts with their dimensions' natural keys directly from the operational tables.

    `attributes` lists the columns the caller will use and determines the join order. `actors` is added only if listed.
    """
    addresses = tables["address"].select("address_id", "address", "city_id")
    customer_joins = [
        *get_customer_links(tables, addresses),
        JoinSpec("city_id", tables["city"].drop("country_id")),
    ]
    inventory_joins = get_inventory_links(
        tables, tables.stores(), _with_primary_flag(get_listings_with_cast(tables))
    )
    if "actors" in attributes:
        inventory_joins.append(
            JoinSpec(
                FILM_NATURAL_KEY,
                reset_partitioning(film_members(tables), FILM_NATURAL_KEY),
            )
        )
    # Join the side with long string columns last, so those columns are never shuffled with the rentals.
    first_joins, last_joins = (
        (customer_joins, inventory_joins)
        if "title" in attributes
        else (inventory_joins, customer_joins)
    )
    return join_chain(
        join_chain(_compute_rental_measures(tables["rental"]), first_joins), last_joins
    ).select("*", *date_parts("rented_on"))


class KeyLookups(NamedTuple):
    """Surrogate key lookups: address to `place_key`, and film to its `film_key`s, one of them flagged `is_primary`."""

    places: DataFrame
    films: DataFrame

    @classmethod
    def of(cls, tables: Tables, dimensions: Version) -> KeyLookups:
        """Build the lookups from stored dimension tables."""

        def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
            key, natural_key, _ = DIMENSIONS[name]
            return df.join(
                dimensions.read(name).select(key, *natural_key), natural_key
            ).drop(*natural_key)

        films = _with_primary_flag(
            with_surrogate_key(explode_film_categories(tables["film"]), "dim_film")
        )
        return cls(with_surrogate_key(get_address_places(tables), "dim_place"), films)


def build_keyed_facts(
    tables: Tables, dimensions: Version, lookups: KeyLookups
) -> DataFrame:
    """Build fact table rows with surrogate keys from the stored dimensions."""
    dates = dimensions.read("dim_date").withColumn(
        "rented_on", F.make_date("year", "month", "day")
    )
    rentals = _compute_rental_measures(tables["rental"])
    stores = dimensions.read("dim_store")
    customer_joins = get_customer_links(tables, lookups.places)
    inventory_joins = get_inventory_links(tables, stores, lookups.films)
    facts = rentals.join(dates, "rented_on")
    if all(
        fits_broadcast(spec.rows) for spec in (*customer_joins, *inventory_joins)
    ) or fits_broadcast(rentals):
        facts = join_chain(join_chain(facts, customer_joins), inventory_joins)
    else:
        customers = tables["rental_customer"].select("customer_id", "address_id")
        inventory = (
            tables["inventory"]
            .join(stores, "store_id")
            .select("inventory_id", "film_id", "store_key")
        )
        facts = packed_join_chain(
            facts,
            [
                JoinSpec("customer_id", customers),
                JoinSpec("address_id", lookups.places),
            ],
        )
        facts = packed_join_chain(
            facts,
            [JoinSpec("inventory_id", inventory), JoinSpec("film_id", lookups.films)],
        )
    return facts.select(*DIMENSION_KEYS, *FACT_VALUES)


def get_customer_links(tables: Tables, places: DataFrame) -> list[JoinSpec]:
    """Return the join specs from rental to customer, then to `places` (at most one row per address)."""
    customers = tables["rental_customer"].select(
        "customer_id", "address_id", F.lit(True).alias("has_customer")
    )
    return [JoinSpec("customer_id", customers), JoinSpec("address_id", places)]


def get_inventory_links(
    tables: Tables, stores: DataFrame, films: DataFrame
) -> list[JoinSpec]:
    """Return the join specs from rental to inventory, then to `stores` and `films` (at most one row per listing)."""
    inventory = tables["inventory"].withColumn("has_copy", F.lit(True))
    return [
        JoinSpec("inventory_id", inventory),
        JoinSpec("store_id", stores),
        JoinSpec("film_id", films),
    ]


def _compute_rental_measures(rentals: DataFrame) -> DataFrame:
    return rentals.filter(F.col("rental_date").isNotNull()).select(
        "rental_id",
        "inventory_id",
        "customer_id",
        F.col("rental_date").cast("date").alias("rented_on"),
        F.lit(1).alias("rental_count"),
        fee().alias("fee"),
        F.col("return_date").isNotNull().alias("returned"),
    )


def _with_primary_flag(listings: DataFrame) -> DataFrame:
    is_primary = (
        F.row_number().over(Window.partitionBy("film_id").orderBy(*listings.columns))
        == 1
    )
    return reset_partitioning(
        listings.withColumn("is_primary", is_primary), ["film_id"]
    )
