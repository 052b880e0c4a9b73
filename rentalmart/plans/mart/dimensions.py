"""Derive the members of the four dimensions from the operational tables. Strings are matched exactly."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.text import collation_key
from rentalmart.functions.times import date_parts
from rentalmart.sources.tables import Tables

# Films with the same category and title map to a single dimension member.
FILM_NATURAL_KEY = ["category", "title"]


def get_address_places(tables: Tables) -> DataFrame:
    """Return the country, city and street address for every address with a known city."""
    return (
        tables["address"]
        .join(tables["city"], "city_id")
        .select("address_id", "country", "city", "address")
    )


def distinct_categories() -> Column:
    """Return a film's categories with nulls and duplicates removed."""
    return F.array_distinct(F.array_compact("categories"))


def explode_film_categories(film: DataFrame) -> DataFrame:
    """Return one (film_id, category, title) row per distinct category of each film."""
    return film.select(
        "film_id", F.explode(distinct_categories()).alias("category"), "title"
    )


def get_film_credits(tables: Tables) -> DataFrame:
    """Return one row per film, category and actor. `name` is null if the first or last name is null."""
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    return (
        explode_film_categories(tables["film"])
        .join(tables["film_actor"], "film_id")
        .withColumn("name", full_name)
    )


def place_members(tables: Tables) -> DataFrame:
    """Return the distinct (country, city, address) rows, including those with no rentals."""
    return get_address_places(tables).drop("address_id").distinct()


def film_members(tables: Tables, collation: str | None = None) -> DataFrame:
    """Return each category and title that has actors, with their names comma-separated and sorted by first and last name.

    Films with the same category and title are merged, and an actor in two of them is listed twice. Names
    are sorted by code point unless `collation` is given.
    """
    sort_keys = [
        collation_key(column, collation).alias(column)
        for column in ("first_name", "last_name")
    ]
    sorted_names = F.sort_array(F.collect_list(F.struct(*sort_keys, "name")))["name"]
    actors = F.nullif(F.array_join(sorted_names, ", "), F.lit(""))
    members = (
        get_film_credits(tables).groupBy(*FILM_NATURAL_KEY).agg(actors.alias("actors"))
    )
    return members.select("category", "actors", "title")


def date_members(tables: Tables) -> DataFrame:
    """Return the date parts of each distinct rental date."""
    rental_dates = (
        tables["rental"]
        .select(F.col("rental_date").cast("date").alias("rented_on"))
        .dropna()
        .distinct()
    )
    return rental_dates.select(*date_parts("rented_on"))


class Dimension(NamedTuple):
    """A dimension's surrogate key, its natural key columns, and the function that builds its members."""

    key: str
    natural_key: list[str]
    members: Callable[[Tables], DataFrame]


DIMENSIONS = {
    "dim_place": Dimension("place_key", ["country", "city", "address"], place_members),
    "dim_store": Dimension("store_key", ["store_id"], Tables.stores),
    "dim_film": Dimension("film_key", FILM_NATURAL_KEY, film_members),
    "dim_date": Dimension("date_key", ["year", "month", "day"], date_members),
}
