"""Entry points for the catalog jobs.

Search fragments use LIKE syntax: `%` matches any sequence of characters, `_` matches one character, and a
backslash escapes the next character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.functions.text import collation_key, lower_case
from rentalmart.operators.frames import union_with_label
from rentalmart.operators.numbering import with_row_number
from rentalmart.operators.text_joins import trigram_join
from rentalmart.plans.catalog.search import (
    SEARCH_FUNCTION,
    run_searches,
    register_search_function,
    search,
)
from rentalmart.sources.tables import Tables

# Sample fragments covering wildcards, escaping and quoting.
SAMPLE_FRAGMENTS = ("matrix", "m_trix", "100%", "100\\%", "'s ")


def search_films(
    spark: SparkSession,
    data_dir: str,
    fragment: str | None = "matrix",
    collation: str | None = None,
) -> DataFrame:
    """Return films whose title contains `fragment` (case-insensitive), sorted by title.

    Each film has one row per category, or a single row with a null category if it has none.
    """
    return search(Tables(spark, data_dir)["film"], fragment, collation)


def search_films_all(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Return the full catalog sorted by title, with one row per film and category (one row if uncategorized)."""
    return search(Tables(spark, data_dir)["film"], None, collation)


def search_films_sql(
    spark: SparkSession, data_dir: str, fragments: Sequence[str] = SAMPLE_FRAGMENTS
) -> DataFrame:
    """Register the SQL table function `search_films(fragment)` and query it with each of `fragments`.

    Fragments are bound as parameters, so quotes need no escaping. Add ORDER BY to sort the results.
    """
    register_search_function(Tables(spark, data_dir)["film"])
    query = f"SELECT * FROM {SEARCH_FUNCTION}(:fragment)"
    return union_with_label(
        "fragment",
        {fragment: spark.sql(query, {"fragment": fragment}) for fragment in fragments},
    )


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all logged searches against the catalog and return the match count and first film for each."""
    tables = Tables(spark, data_dir)
    return run_searches(tables.requests("search"), tables["film"])


def catalog_spanish_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number films by title using Spanish collation, where n-tilde sorts after n and accents break ties."""
    films = Tables(spark, data_dir)["film"].select("film_id", "title")
    return with_row_number(
        films, "position", [collation_key("title", "es"), "film_id"]
    ).select(*films.columns, "position")


def suggest_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match search terms to film titles for "did you mean" suggestions.

    Returns every pair whose trigram Jaccard similarity is at least `threshold`.
    """
    tables = Tables(spark, data_dir)
    terms = (
        tables.requests("search")
        .select(lower_case("fragment").alias("text"))
        .dropna()
        .distinct()
    )
    films = tables["film"].select("film_id", lower_case("title").alias("text"))
    matches = trigram_join(terms, films.select("text").distinct(), threshold).toDF(
        "term", "text", "similarity"
    )
    return matches.join(films, "text").select("term", "film_id", "similarity")


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Estimate which search terms have a relative frequency of at least `min_support`.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total. It is sized to keep the
    error within 10% of `min_support`, and the cutoff is 75% of `min_support`, so terms with a true frequency
    below half of `min_support` are never returned.
    """
    requests = Tables(spark, data_dir).requests("search")
    terms = (
        requests.select("seq", F.trim(lower_case("fragment")).alias("term"))
        .filter("term != ''")
        .distinct()
    )
    top_terms = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(round(2 / min_support)),
        F.lit(round(35 / min_support)),
    )
    return (
        terms.agg(top_terms.alias("frequent"), F.count("*").alias("total"))
        .select("total", F.inline("frequent").alias("term", "searches"))
        .filter(F.col("searches") >= F.col("total") * (0.75 * min_support))
        .drop("total")
    )
