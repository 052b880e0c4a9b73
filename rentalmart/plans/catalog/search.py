"""Single and batch title search. Matching is case-insensitive but sensitive to accents and whitespace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.patterns import (
    ESCAPE_PATTERN,
    ESCAPE_REPLACEMENT,
    search_pattern,
)
from rentalmart.functions.text import collation_key, fold_case, fold_case_sql
from rentalmart.operators.numbering import with_row_number
from rentalmart.operators.skew import build_lookup_table
from rentalmart.operators.text_joins import like_join
from rentalmart.plans.mart.dimensions import distinct_categories
from rentalmart.sources import files
from rentalmart.sources.sql_text import parquet_table, quote_identifier
from rentalmart.sources.tables import Tables

SEARCH_FUNCTION = "search_films"
_CATALOG_VIEW = "film_catalog"


def _build_listing(film: DataFrame) -> DataFrame:
    category = F.explode_outer(distinct_categories()).alias("category")
    return film.select("film_id", "title", "description", "release_year", category)


def search(
    film: DataFrame, fragment: str | None, collation: str | None = None
) -> DataFrame:
    """Return films whose title contains `fragment` (all films if None), one row per category, sorted by title."""
    if fragment is not None:
        film = film.filter(F.like(fold_case("title"), search_pattern(F.lit(fragment))))
    return _build_listing(film).orderBy(collation_key("title", collation))


def register_search_function(film: DataFrame) -> None:
    """Register the search as a temporary SQL table function: `SELECT * FROM search_films('matrix')`."""
    _build_listing(film).createOrReplaceTempView(_CATALOG_VIEW)
    film.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SEARCH_FUNCTION}{_build_function_sql(_CATALOG_VIEW)}"
    )


def register_persistent_search(tables: Tables, namespace: str) -> None:
    """Create a persistent film view and search function in an existing namespace, available to all sessions.

    Spark does not support namespace-qualified table function calls, so a session must `USE` the namespace first.
    """
    spark = tables.spark
    quoted_namespace = quote_identifier(namespace)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quoted_namespace}.{_CATALOG_VIEW} AS
        SELECT {', '.join(tables["film"].drop("categories").columns)},
               explode_outer(array_distinct(array_compact(categories))) AS category
        FROM {parquet_table(files.qualify_path(spark, tables.path("film")))}
    """)
    spark.sql(
        f"CREATE FUNCTION IF NOT EXISTS {quoted_namespace}.{SEARCH_FUNCTION}{_build_function_sql(f'{quoted_namespace}.{_CATALOG_VIEW}')}"
    )


def _build_function_sql(view_name: str) -> str:
    pattern = f"regexp_replace(concat_ws('', '%', {fold_case_sql('fragment')}, '%'), r'{ESCAPE_PATTERN}', '{ESCAPE_REPLACEMENT}')"
    return f"""(fragment STRING)
        RETURNS TABLE (film_id BIGINT, title STRING, description STRING, release_year INT, category STRING)
        RETURN SELECT * FROM {view_name} WHERE {fold_case_sql('title')} LIKE {pattern} ORDER BY title
    """


def run_searches(requests: DataFrame, film: DataFrame) -> DataFrame:
    """Return the match count (`films`) and first match by title (`first_film_id`) for each (seq, fragment).

    Patterns and titles are deduplicated before matching to avoid repeated comparisons.
    """
    request_patterns = requests.select(
        "seq", search_pattern("fragment").alias("pattern")
    )
    patterns = request_patterns.select("pattern").distinct()
    titles = film.groupBy(fold_case("title").alias("text")).agg(
        F.count("*").alias("films"), F.min(F.struct("title", "film_id")).alias("first")
    )
    # Rank titles up front so the large set of matches can be aggregated on numeric columns, avoiding a sort.
    titles = with_row_number(titles, "rank", ["first.title"]).select(
        "text", "films", "rank", "first.film_id"
    )
    matches = (
        like_join(patterns, titles)
        .drop("text")
        .unionByName(_match_wildcard_patterns(patterns, titles))
    )
    return (
        request_patterns.distinct()
        .join(
            build_lookup_table(matches, ["pattern"], *_match_aggregates()),
            "pattern",
            "left",
        )
        .select(
            "seq",
            F.zeroifnull("films").alias("films"),
            F.col("film_id").alias("first_film_id"),
        )
    )


def _match_aggregates() -> list[Column]:
    return [
        F.sum("films").alias("films"),
        F.min("rank").alias("rank"),
        F.min_by("film_id", "rank").alias("film_id"),
    ]


def _match_wildcard_patterns(patterns: DataFrame, titles: DataFrame) -> DataFrame:
    """Match wildcard-only patterns. These only impose a minimum length, so titles are pre-aggregated by length."""
    wildcard_patterns = patterns.filter(F.col("pattern").rlike(r"\A[%_]*\z"))
    min_lengths = wildcard_patterns.withColumn(
        "least", F.length(F.replace("pattern", F.lit("%")))
    )
    stats_by_length = titles.groupBy(F.length("text").alias("length")).agg(
        *_match_aggregates()
    )
    stats_by_min_length = stats_by_length.withColumn(
        "least", F.explode(F.sequence(F.lit(0), "length"))
    )
    return min_lengths.join(stats_by_min_length, "least").drop("least", "length")
