"""Read the star schema, either from a loaded mart or derived from the operational tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import methodcaller
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators.frames import create_empty_df, union_with_label
from rentalmart.operators.joins import fits_broadcast
from rentalmart.operators.packed_joins import make_packed_join
from rentalmart.plans.mart.dimensions import get_film_credits
from rentalmart.plans.mart.facts import DIMENSION_KEYS, build_denormalized_facts
from rentalmart.sources.schemas import BIGINT, FLAG, INT, TEXT, columns
from rentalmart.sources.store import TableStore, Version
from rentalmart.sources.tables import Tables

FACT_TABLE = "fact_rental"
ACTOR_VIEW = "fact_by_actor"

MART_SCHEMAS = {
    "dim_place": columns(place_key=BIGINT, country=TEXT, city=TEXT, address=TEXT),
    "dim_store": columns(store_key=BIGINT, store_id=BIGINT),
    "dim_film": columns(film_key=BIGINT, category=TEXT, actors=TEXT, title=TEXT),
    "dim_date": columns(date_key=BIGINT, year=INT, month=INT, day=INT),
    FACT_TABLE: columns(
        fact_key=BIGINT,
        place_key=BIGINT,
        store_key=BIGINT,
        film_key=BIGINT,
        date_key=BIGINT,
        rental_count=INT,
        fee=INT,
        rental_id=BIGINT,
        returned=FLAG,
        is_primary=FLAG,
        year=INT,
    ),
}

ATTRIBUTES = [
    "category",
    "title",
    "country",
    "city",
    "address",
    "store_id",
    "year",
    "month",
    "day",
]


class Star(Protocol):
    """The star schema interface used by reports."""

    def facts(self, *attributes: str) -> DataFrame:
        """Return all facts with their measures and at least the requested `ATTRIBUTES` (default: all) or `actors`."""

    def stores(self) -> DataFrame:
        """Return every store_id, including stores with no facts."""

    def actors(self) -> DataFrame:
        """Return one (category, title, actor) row per name in each film's cast, including duplicates."""


def _explode_actor_names(df: DataFrame, names_column: str) -> DataFrame:
    """Explode comma-separated names into one row per actor. A name containing a comma counts as two actors."""
    return df.withColumn("actor", F.explode(F.split(names_column, ","))).withColumn(
        "actor", F.trim("actor")
    )


class LiveStar(Star):
    """A star schema derived from the current operational tables, with no load step or surrogate keys."""

    def __init__(self, tables: Tables) -> None:
        self.tables = tables

    def facts(self, *attributes: str) -> DataFrame:
        return build_denormalized_facts(self.tables, attributes or ATTRIBUTES)

    def stores(self) -> DataFrame:
        return self.tables.stores()

    def actors(self) -> DataFrame:
        return _explode_actor_names(get_film_credits(self.tables), "name").select(
            "category", "title", "actor"
        )


class Mart(Star):
    """A persisted version of the star schema."""

    def __init__(self, version: Version) -> None:
        self.version = version

    def table(self, name: str) -> DataFrame:
        """Read a mart table, or return an empty DataFrame if it is missing from this version."""
        if name in self.version:
            return self.version.read(name)
        return create_empty_df(self.version.spark, MART_SCHEMAS[name])

    def facts(self, *attributes: str) -> DataFrame:
        facts = self.table(FACT_TABLE)
        required_columns = set(attributes or ATTRIBUTES) - set(facts.columns)
        names = ("dim_date", "dim_store", "dim_film", "dim_place")
        dimensions = [
            self.table(name)
            for name in names
            if required_columns.intersection(MART_SCHEMAS[name].names)
        ]

        def is_broadcastable(dimension: DataFrame) -> bool:
            key, *attribute_columns = dimension.columns
            return fits_broadcast(
                dimension.select(key, *required_columns.intersection(attribute_columns))
            )

        shuffle_joins, broadcast_joins = [], []
        for dimension in dimensions:
            join_keys = [
                column for column in dimension.columns if column in facts.columns
            ]
            plain_join = methodcaller("join", dimension, join_keys)
            if is_broadcastable(dimension):
                broadcast_joins.append(plain_join)
            elif len(join_keys) == 1 and (
                packed_join := make_packed_join(
                    dimension.drop(*{"actors"} - required_columns), *join_keys
                )
            ):
                broadcast_joins.append(packed_join)
            else:
                shuffle_joins.append(plain_join)
        # Apply broadcast joins last so that their dimension columns are never shuffled with the facts.
        return reduce(
            lambda df, join: join(df), [*shuffle_joins, *broadcast_joins], facts
        )

    def stores(self) -> DataFrame:
        return self.table("dim_store").select("store_id")

    def actors(self) -> DataFrame:
        return _explode_actor_names(self.table("dim_film"), "actors").select(
            "category", "title", "actor"
        )

    def facts_by_actor(self) -> DataFrame:
        """Return one row per fact and actor name. Each row carries the full fee, so never sum across actors."""
        actors = _explode_actor_names(self.table("dim_film"), "actors").select(
            "film_key", "category", "actor"
        )
        return (
            self.table(FACT_TABLE)
            .join(actors, "film_key")
            .select(
                "fact_key",
                *DIMENSION_KEYS,
                "rental_id",
                "category",
                "actor",
                "rental_count",
                "fee",
            )
        )

    def sizes(self, table_names: Iterable[str] = tuple(MART_SCHEMAS)) -> DataFrame:
        """Return `row_count` and `max_key` for each table, plus `total_fee` for the fact table."""

        def compute_table_stats(name: str) -> DataFrame:
            key = MART_SCHEMAS[name].names[0]
            fee_expr = "zeroifnull(sum(fee))" if name == FACT_TABLE else "bigint(NULL)"
            return self.table(name).selectExpr(
                "count(*) row_count", f"max({key}) max_key", f"{fee_expr} total_fee"
            )

        return union_with_label(
            "table_name", {name: compute_table_stats(name) for name in table_names}
        )

    def register_views(self) -> None:
        """Register the mart tables and the per-actor facts as temporary views for Spark SQL."""
        for name in MART_SCHEMAS:
            self.table(name).createOrReplaceTempView(name)
        self.facts_by_actor().createOrReplaceTempView(ACTOR_VIEW)


def open_mart(spark: SparkSession, location: str) -> Mart:
    """Open the mart currently published at `location`."""
    return Mart(TableStore(spark, location).current())


def open_star(
    spark: SparkSession, data_dir: str, mart_location: str | None = None
) -> Star:
    """Open the mart published at `mart_location` if given, otherwise a `LiveStar` over the tables in `data_dir`."""
    if mart_location is None:
        return LiveStar(Tables(spark, data_dir))
    mart = open_mart(spark, mart_location)
    if FACT_TABLE not in mart.version:
        raise FileNotFoundError(f"No mart is published at {mart_location}")
    return mart
