"""Entry points for the mart jobs.

`location` is the mart's storage path and defaults to a new directory under the session's shared directory. A
load that violates a constraint publishes nothing and logs an error, but still returns the data it wrote.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentalmart.functions.pricing import DAILY_RATE, billed_days, fee
from rentalmart.operators.changes import merge_changes
from rentalmart.operators.frames import create_small_df
from rentalmart.operators.numbering import with_row_number
from rentalmart.plans.catalog.search import SEARCH_FUNCTION, register_persistent_search
from rentalmart.plans.mart.dimensions import film_members
from rentalmart.plans.mart.incremental import update_mart_incrementally
from rentalmart.plans.mart.loading import refresh, reload_dimension
from rentalmart.plans.mart.sql_names import register_views
from rentalmart.plans.mart.star import (
    ACTOR_VIEW,
    ATTRIBUTES,
    FACT_TABLE,
    MART_SCHEMAS,
    open_mart,
    open_star,
)
from rentalmart.plans.replication.feed import table_changes
from rentalmart.sources.flat_files import read_csv, replace_csv
from rentalmart.sources.schemas import get_key_column
from rentalmart.sources.sql_text import quote_identifier
from rentalmart.sources.store import TableStore
from rentalmart.sources.tables import Tables
from rentalmart.workspace import run_concurrently


def rental_fee(
    spark: SparkSession, data_dir: str, daily_rate: int = DAILY_RATE
) -> DataFrame:
    """Calculate each rental's fee: the daily rate for every full 24 hours, with a one-day minimum.

    Returns one row per rental, including open, undated and orphaned rentals.
    """
    pricing_columns = [
        billed_days().alias("billed_days"),
        fee(daily_rate=daily_rate).alias("fee"),
    ]
    return Tables(spark, data_dir)["rental"].select("rental_id", *pricing_columns)


def surrogate_keys(
    spark: SparkSession, data_dir: str, table: str = "rental"
) -> DataFrame:
    """Assign surrogate keys 1 to n in id order, for systems that require contiguous ids.

    The keys are deterministic, regardless of the table's physical layout.
    """
    key = get_key_column(table)
    numbered = with_row_number(
        Tables(spark, data_dir)[table].select(key), "surrogate_key", [key]
    )
    return numbered.select(key, "surrogate_key")


def _reload_and_read_dimension(
    spark: SparkSession, data_dir: str, location: str | None, name: str
) -> DataFrame:
    return reload_dimension(
        Tables(spark, data_dir), TableStore(spark, location), name
    ).mart.table(name)


def load_dim_place(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the place dimension: one row per country, city and street address. Invalidates the fact table."""
    return _reload_and_read_dimension(spark, data_dir, location, "dim_place")


def load_dim_store(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the store dimension: one row per store. Invalidates the fact table."""
    return _reload_and_read_dimension(spark, data_dir, location, "dim_store")


def load_dim_date(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the date dimension: one row per distinct rental date. Invalidates the fact table."""
    return _reload_and_read_dimension(spark, data_dir, location, "dim_date")


def load_dim_film(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Load the film dimension: one row per category and title, with its cast. Invalidates the fact table.

    Actor names are sorted by code point, or by `collation` (e.g. "es") if given.
    """
    tables = Tables(spark, data_dir)
    result = reload_dimension(
        tables, TableStore(spark, location), "dim_film", film_members(tables, collation)
    )
    return result.mart.table("dim_film")


def load_fact_rental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the dimensions, then the fact table, and return the facts joined to their dimension attributes."""
    facts = refresh(Tables(spark, data_dir), TableStore(spark, location)).mart.facts()
    return facts.select("fact_key", "rental_id", *ATTRIBUTES, "rental_count", "fee")


def refresh_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run a full refresh of all five tables and publish them if they pass validation.

    Returns one row per table with its row count, max key and violation count, read back from disk. The session's SQL
    views then point to the published mart: the new version if it is valid, otherwise the previous one.
    """
    store = TableStore(spark, location)
    result = refresh(Tables(spark, data_dir), store)
    open_mart(spark, store.location).register_views()
    return result.report()


def refresh_mart_from_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the mart incrementally from the change log and return its facts.

    A customer address change or an inventory transfer rewrites all related facts, so the result matches a full
    refresh. Runs an initial load first if there is no mart at the location.
    """
    tables = Tables(spark, data_dir)
    working_mart = update_mart_incrementally(
        tables, tables["change_log"], TableStore(spark, location)
    )
    return working_mart.mart.facts().select("rental_id", *ATTRIBUTES, "fee")


def fact_by_actor(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Query the per-actor SQL view of the mart at `mart`, or of a newly loaded mart if no path is given."""
    star = (
        open_star(spark, data_dir, mart)
        if mart
        else refresh(Tables(spark, data_dir), TableStore(spark)).mart
    )
    star.register_views()
    return spark.table(ACTOR_VIEW)


def export_bi_extract(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Export the facts as CSV partitioned by year, and return the extract read back from disk.

    The output path is always `<location>/extract`. The previous extract is replaced only after the write completes,
    so reporting tools never read a partial extract.
    """
    attributes = [
        "category",
        "title",
        "actors",
        "country",
        "city",
        "address",
        "store_id",
        "year",
        "month",
        "day",
    ]
    extract = (
        open_star(spark, data_dir, mart)
        .facts(*attributes)
        .select("rental_id", *attributes, "fee")
    )

    output_dir = f"{TableStore(spark, location).location}/extract"
    replace_csv(extract, output_dir, partition_by="year")
    return read_csv(spark, output_dir, extract.schema)


def publish_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    namespace: str | None = None,
    fragment: str = "matrix",
) -> DataFrame:
    """Register the mart tables, per-actor view and title search as persistent catalog objects for reporting tools.

    The mart is then refreshed twice: from the stored tables (`loaded`), and with the change log applied to the
    rentals (`reloaded`). Returns each object's row count and total fee as seen by a separate session after each
    refresh, using `fragment` as the search term. A new namespace is created if `namespace` is omitted.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, location)
    namespace = namespace or f"mart_{uuid.uuid4().hex}"
    register_views(store, namespace)
    register_persistent_search(tables, namespace)
    reader_session = spark.newSession()
    reader_session.sql(f"USE {quote_identifier(namespace)}")

    def query_stats(phase: str, name: str) -> tuple[str, str, int, int | None]:
        total_fee_expr = (
            "zeroifnull(sum(fee))" if name in (FACT_TABLE, ACTOR_VIEW) else "NULL"
        )
        source = f"{name}(:fragment)" if name == SEARCH_FUNCTION else name
        return (
            phase,
            name,
            *reader_session.sql(
                f"SELECT count(*), {total_fee_expr} FROM {source}",
                {"fragment": fragment},
            ).first(),
        )

    updated_rentals = merge_changes(
        tables["rental"], table_changes(tables["change_log"], "rental"), ["rental_id"]
    )
    stats = []
    for phase, source in {
        "loaded": tables,
        "reloaded": tables.replacing(rental=updated_rentals),
    }.items():
        refresh(source, store)
        tasks = (
            partial(query_stats, phase, name)
            for name in (*MART_SCHEMAS, ACTOR_VIEW, SEARCH_FUNCTION)
        )
        stats += run_concurrently(spark, *tasks)
    return create_small_df(
        spark,
        stats,
        "phase string, object_name string, row_count bigint, total_fee bigint",
    )
