"""Popularity-based film recommendations for each customer.

Customers mostly rent from one store and one category, so rentals form candidate groups (the `shelf` column) at three
levels: store and category, store, and the whole chain. A film's score in a group is the probability that the customer
rents from that group times the film's share of its rentals. The final score is the maximum over the groups that the
customer has rented from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.times import timestamp_ntz_literal
from rentalmart.operators.frames import union_all
from rentalmart.operators.numbering import top_n_per_group
from rentalmart.operators.running import running_count, with_running_aggregates
from rentalmart.operators.skew import explode_range, build_lookup_table
from rentalmart.plans.mart.dimensions import distinct_categories
from rentalmart.sources.tables import Tables
from rentalmart.workspace import run_concurrently, materialize

_CHAIN, _STORE, _STORE_AND_CATEGORY = range(3)


def recommend(tables: Tables, before: str, count: int) -> DataFrame:
    """For each customer with rentals before the cutoff, return the top `count` films only others had rented by then."""
    history = materialize(_get_rental_history(tables, before))
    group_rentals = history.select(
        "customer_id", "film_id", F.inline(_candidate_groups())
    )
    rental_counts = group_rentals.groupBy("customer_id", "kind", "shelf").agg(
        F.count("*").alias("visits")
    )
    customer_groups, ranking = run_concurrently(
        tables.spark,
        lambda: materialize(rental_counts),
        lambda: _rank_films_by_group(group_rentals),
    )

    candidate_ranks = explode_range(
        _select_candidate_groups(customer_groups, ranking, count),
        F.lit(0),
        F.col("depth") - 1,
        "rank",
    )
    candidates = candidate_ranks.join(ranking, ["shelf", "rank"]).withColumn(
        "score", F.col("weight") * F.col("count")
    )
    scored = (
        union_all(
            [
                candidates.filter("score >= floor"),
                history.withColumn("seen", F.lit(True)),
            ]
        )
        .groupBy("customer_id", "film_id")
        .agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
    )
    return top_n_per_group(
        scored.filter(F.col("seen").isNull()).drop("seen"),
        ["customer_id"],
        [F.desc("score"), "film_id"],
        count,
    )


def _get_rental_history(tables: Tables, before: str) -> DataFrame:
    """Return past rentals deduplicated by customer, film and store, so no single account can inflate popularity."""
    films = tables["film"].select("film_id", distinct_categories().alias("categories"))
    return (
        tables["rental"]
        .filter(F.col("rental_date") < timestamp_ntz_literal(before))
        .join(tables["inventory"], "inventory_id")
        .select("customer_id", "film_id", "store_id")
        .distinct()
        .join(tables["rental_customer"].select("customer_id"), "customer_id")
        .join(films, "film_id")
    )


def _candidate_groups() -> Column:
    """Return an array of a rental's candidate groups, each with its `kind` and a hashed group key (`shelf`)."""

    def build_group(kind: int, *keys: Column | str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *keys).alias("shelf")
        )

    category_groups = F.transform(
        F.coalesce("categories", F.array()),
        lambda category: build_group(_STORE_AND_CATEGORY, "store_id", category),
    )
    return F.concat(
        F.array(build_group(_CHAIN), build_group(_STORE, "store_id")), category_groups
    )


def _rank_films_by_group(group_rentals: DataFrame) -> DataFrame:
    """Return each film's rental `count` and zero-based `rank` within each candidate group."""
    popularity = materialize(group_rentals.groupBy("shelf", "film_id").count())
    return materialize(
        with_running_aggregates(
            popularity, ["shelf"], [F.desc("count"), "film_id"], rank=running_count()
        )
    )


def _select_candidate_groups(
    customer_groups: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Return each customer's candidate groups with the score `weight` per rental and the `depth` to search.

    For a customer who rented n films, a group's top n + `count` include at least `count` new ones, so lower ranks can
    be skipped. The score at that depth is a lower bound (`floor`) for all of the customer's recommendations, and
    groups that can't reach it are pruned.
    """
    group_aggregates = (
        F.count("*").alias("films"),
        F.sum("count").alias("rentals"),
        F.max("count").alias("most"),
    )
    customer_totals = customer_groups.filter(F.col("kind") == _CHAIN).select(
        "customer_id", F.col("visits").alias("rented")
    )
    weight = F.col("visits") / F.col("rented") / F.col("rentals")
    weighted_groups = materialize(
        customer_groups.join(customer_totals, "customer_id")
        .join(build_lookup_table(ranking, ["shelf"], *group_aggregates), "shelf")
        .withColumns({"weight": weight, "rank": F.col("rented") + (count - 1)})
        .join(ranking.drop("film_id"), ["shelf", "rank"], "left")
    )
    score_threshold = F.zeroifnull(F.max(F.col("weight") * F.col("count"))).alias(
        "floor"
    )
    return (
        weighted_groups.join(
            build_lookup_table(weighted_groups, ["customer_id"], score_threshold),
            "customer_id",
        )
        .filter("weight * most >= floor")
        .select(
            "customer_id",
            "shelf",
            "weight",
            "floor",
            F.least(F.col("rank") + 1, "films").alias("depth"),
        )
    )
