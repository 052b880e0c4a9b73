"""Connected components of the near-duplicate graph."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.arrays import mix_bits
from rentalmart.llm.frames import store
from rentalmart.operators.skew import get_group_limit, build_lookup_table


def local_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the smallest node in their component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[sources] != roots[targets]
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
    return roots


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Return one (node, label) row per node in the (source, target) edges, labelled by its component's representative.

    Each iteration hash-partitions the edges into even blocks sized by the session's group limit, regardless of node
    degree. Each block contracts its local components into their lowest-hash node, and the next iteration processes only
    edges between contracted nodes. As in randomized contraction, each removes at least a constant fraction of nodes.
    """
    edges_df = store(_to_undirected(edges_df))
    levels = []
    while n_edges := edges_df.count():
        n_blocks = math.ceil(n_edges / get_group_limit(edges_df.sparkSession))
        blocks = edges_df.withColumn(
            "block", F.pmod(F.xxhash64("source", "target"), F.lit(n_blocks))
        ).groupBy("block")
        local_labels_df = blocks.applyInArrow(
            _make_block_merger(seed=len(levels)), "node long, label long, rank long"
        )
        levels.append(
            store(
                local_labels_df.groupBy("node").agg(
                    F.min_by("label", "rank").alias("label")
                )
            )
        )
        if n_blocks == 1:
            break
        for end in ("source", "target"):
            edges_df = (
                edges_df.join(levels[-1].toDF(end, "label"), end)
                .drop(end)
                .withColumnRenamed("label", end)
            )
        edges_df = store(_to_undirected(edges_df))

    labels_df = levels.pop() if levels else edges_df.toDF("node", "label")
    for level_df in reversed(levels):
        labels_df = store(relabel(level_df, labels_df))
    return labels_df


def relabel(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Remap the `label` column using the (node, label) mapping in `labels_df`. Unmatched labels are unchanged."""
    joined_df = df.join(labels_df.toDF("label", "merged"), "label", "left")
    return joined_df.withColumn("label", F.coalesce("merged", "label")).select(
        *df.columns
    )


def with_component_id(df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `id` per `label`, and `kept`, which flags the rows with that id."""
    min_ids_df = build_lookup_table(df, ["label"], F.min("id").alias("component_id"))
    return df.join(min_ids_df, "label").withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )


def _to_undirected(df: DataFrame) -> DataFrame:
    edges_df = df.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return edges_df.filter(F.col("source") != F.col("target")).distinct()


def _make_block_merger(seed: int) -> Callable[[pa.Table], pa.Table]:
    def merge_block(edges: pa.Table) -> pa.Table:
        nodes = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
        hashes = mix_bits(nodes.view(np.uint64) + np.uint64(seed)).view(np.int64)
        ranks, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = local_components(len(ranks), *local_ids.reshape(2, -1))
        return pa.table(
            {
                "node": nodes[first_indices],
                "label": nodes[first_indices[roots]],
                "rank": ranks[roots],
            }
        )

    return merge_block
