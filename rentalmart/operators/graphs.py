"""Graph algorithms on (source, target) edge lists. Both take a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.skew import build_lookup_table
from rentalmart.workspace import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (source, target, depth) for the shortest path from each node to every other reachable node.

    Once all paths of up to n edges are known, any longer path of up to 2n edges is a path of exactly n followed
    by a known path. Each iteration therefore doubles the depth and extends only the longest paths.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    paths = materialize(
        edges.filter(is_not_self_loop).distinct().withColumn("depth", F.lit(1))
    )
    max_depth = 1
    while not (frontier := paths.filter(F.col("depth") == max_depth)).isEmpty():
        prefixes = frontier.select(
            "source", F.col("target").alias("via"), F.col("depth").alias("head_depth")
        )
        extended = prefixes.join(
            paths.withColumnRenamed("source", "via"), "via"
        ).filter(is_not_self_loop)
        candidates = extended.select(
            "source", "target", (F.col("head_depth") + F.col("depth")).alias("depth")
        )
        shortest = (
            paths.unionByName(candidates)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        paths = materialize(shortest)
        max_depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each node connected to another. A component's id is its lowest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node is labelled with the lowest-hash
    node in its neighbourhood, and nodes with the same label are merged. Each iteration shrinks the graph by a
    constant factor, whether it is a chain or a star, so the total cost is a small multiple of the first iteration.
    """
    levels: list[DataFrame] = []
    edges = materialize(_to_undirected(edges))
    while not levels or not edges.isEmpty():
        labels = materialize(_neighbourhood_labels(edges, seed=len(levels)))
        levels.append(labels)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(labels.toDF(endpoint, "label"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = materialize(_to_undirected(edges))

    final_labels = levels.pop()
    for labels in reversed(levels):
        relabelled = labels.join(final_labels.toDF("label", "merged"), "label", "left")
        final_labels = relabelled.select(
            "node", F.coalesce("merged", "label").alias("label")
        )
    final_labels = materialize(final_labels)
    components = build_lookup_table(
        final_labels,
        ["label"],
        F.min("node").alias("component"),
        F.count("*").alias("size"),
    )
    return final_labels.join(components, "label").drop("label")


def _to_undirected(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return normalized.filter(F.col("source") != F.col("target")).distinct()


def _neighbourhood_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    ranked = [
        F.struct(
            F.xxhash64(F.lit(str(seed)), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    ]
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(*ranked).alias("best"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("best.node", "best.rank").alias("label")
    )
