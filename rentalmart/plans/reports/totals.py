"""Rental and revenue aggregations over any fact attributes.

Each report first aggregates the facts at its finest grain. Subtotals, shares, ranks and actor totals are
derived from those aggregates, which avoids fanning out fact rows or scanning them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.functions.text import fold_case
from rentalmart.operators.skew import build_lookup_table, reset_partitioning
from rentalmart.plans.mart.dimensions import FILM_NATURAL_KEY
from rentalmart.plans.mart.star import Star
from rentalmart.workspace import materialize


class FilteredStar(Star):
    """A view of a star schema with dashboard filters applied.

    `where` is a predicate on any attributes. `actor` keeps the facts with an actor whose name contains it,
    ignoring case; a fact is not duplicated when several actors match.
    """

    def __init__(
        self, star: Star, where: Column | str | None = None, actor: str | None = None
    ) -> None:
        self.star = star
        self.where = where
        self.actor = actor

    def facts(self, *attributes: str) -> DataFrame:
        if self.where is None and self.actor is None:
            return self.star.facts(*attributes)
        facts = (
            self.star.facts()
            if self.where is None
            else self.star.facts().filter(self.where)
        )
        if self.actor is not None:
            matching_actors = self.actors().filter(
                F.contains(fold_case("actor"), fold_case(F.lit(self.actor)))
            )
            facts = facts.join(
                build_lookup_table(matching_actors, FILM_NATURAL_KEY),
                FILM_NATURAL_KEY,
                "left_semi",
            )
        # A filter may have removed a rental's primary fact, so recompute the flag. Spark prunes the window if unused.
        is_primary = (
            F.row_number().over(Window.partitionBy("rental_id").orderBy("category"))
            == 1
        )
        return facts.withColumn("is_primary", is_primary)

    def stores(self) -> DataFrame:
        return self.star.stores()

    def actors(self) -> DataFrame:
        return self.star.actors()


def _fact_aggregates() -> list[Column]:
    return [F.sum("rental_count").alias("rentals"), F.sum("fee").alias("revenue")]


def _rollup_aggregates() -> list[Column]:
    return [F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue")]


def compute_totals(facts: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Aggregate `rentals` and `revenue` for each group present in the facts."""
    return facts.groupBy(*group_columns).agg(*_fact_aggregates())


def compute_subtotals(star: Star, *hierarchy: str) -> DataFrame:
    """Roll up totals at every `level` of a hierarchy, from 0 (the grand total) to its full depth."""
    level = len(hierarchy) - F.bit_count(F.grouping_id())
    subtotals = (
        compute_totals(star.facts(*hierarchy), *hierarchy)
        .rollup(*hierarchy)
        .agg(level.alias("level"), *_rollup_aggregates())
    )
    return subtotals.select("level", *hierarchy, "rentals", "revenue")


def cube(star: Star, *attributes: str) -> DataFrame:
    """Compute totals and `distinct_rentals` for every subset of the attributes.

    A rental's fact rows differ only in category, so the distinct rental count is the number of facts when
    grouping by category and the number of primary facts otherwise.
    """
    base_totals = (
        star.facts(*attributes)
        .groupBy(*attributes)
        .agg(*_fact_aggregates(), F.count_if("is_primary").alias("primary"))
    )
    is_grouped_by_category = (
        F.grouping("category") == 0 if "category" in attributes else F.lit(False)
    )
    distinct_rentals = F.when(is_grouped_by_category, F.sum("rentals")).otherwise(
        F.sum("primary")
    )
    return base_totals.cube(*attributes).agg(
        *_rollup_aggregates(), distinct_rentals.alias("distinct_rentals")
    )


def compute_actor_totals(star: Star, *group_columns: str) -> DataFrame:
    """Compute totals per actor name, attributing a film's full revenue to each of its actors."""
    film_totals = reset_partitioning(
        compute_totals(
            star.facts(*FILM_NATURAL_KEY, *group_columns),
            *FILM_NATURAL_KEY,
            *group_columns,
        ),
        FILM_NATURAL_KEY,
    )
    return (
        film_totals.join(star.actors(), FILM_NATURAL_KEY)
        .groupBy(*group_columns, "actor")
        .agg(*_rollup_aggregates())
    )


def compute_revenue_shares(
    star: Star, group_column: str, item_column: str
) -> DataFrame:
    """Compute each item's `share` of its group's revenue and its `lift` over the item's share of total revenue."""
    totals = materialize(
        compute_totals(star.facts(group_column, item_column), group_column, item_column)
    )
    share = F.col("revenue") / F.sum("revenue").over(Window.partitionBy(group_column))
    overall_share = (
        F.sum("revenue").over(Window.partitionBy(item_column))
        / totals.agg(F.sum("revenue")).scalar()
    )
    return totals.withColumns({"share": share, "lift": share / overall_share})
