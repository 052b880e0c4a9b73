"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, STOC 2002).

In each hash table, a vector's bucket is the sign pattern of its random projections. Identical vectors are deduplicated
first, and vectors are shuffled only to buckets with more than one member. Within a bucket, exact cosine similarities
are computed in tiles of bounded size. A pair is counted only in the first table where it collides, and each tile emits
one row per linked vector rather than one per pair.

A large cluster of nearly identical vectors would still have quadratic cost. However, by the triangle inequality, all
vectors within half the threshold angle of a centroid are linked to each other. Links within such a dense core are
therefore counted without pairwise comparisons, and its members are compared only with other vectors in their buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalmart.llm.arrays import list_array, iter_chunks
from rentalmart.llm.components import (
    component_labels,
    local_components,
    relabel,
    with_component_id,
)
from rentalmart.llm.frames import map_groups, store
from rentalmart.llm.tiles import TILE_KEYS, assign_tiles
from rentalmart.llm.vectors import (
    inner_product,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from rentalmart.operators.frames import create_empty_df
from rentalmart.operators.skew import (
    build_lookup_table,
    hint_sort_merge_join,
    reset_partitioning,
)
from rentalmart.workspace import short_lived_tables

_CHUNK_COMPONENTS = 1 << 17
_ROUNDING_TOLERANCE = 1e-9
# Break-even point: finding cores takes about as many shuffles as tiling a bucket of this many blocks makes row copies.
_MAX_BLOCKS_WITHOUT_CORES = 8
# One row per core member, with the core's minimum node id and the number of input rows in its other members.
_CORE_SCHEMA = "node long, label long, links long"
# The core with the most nodes in each oversized bucket, and its node count in that bucket.
_SETTLED_SCHEMA = "bucket long, settled long, settled_size long"


@dataclass(frozen=True)
class HyperplaneLSH:
    """Hyperplanes of shape (dimensions, tables, bits) and the minimum cosine similarity for linking two vectors."""

    planes: np.ndarray
    threshold: float

    @classmethod
    def sized_for(
        cls, rows: int, dimensions: int, threshold: float, miss_rate: float, seed: int
    ) -> HyperplaneLSH:
        """Create an LSH with enough bits for about one bucket per row and enough tables to meet `miss_rate`."""
        num_bits = rows.bit_length()
        collision_probability = (1 - math.acos(threshold) / math.pi) ** num_bits
        num_tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
        return cls(
            np.random.default_rng(seed).standard_normal(
                (dimensions, num_tables, num_bits)
            ),
            threshold,
        )

    def codes(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's hash code (sign pattern) in each table."""
        codes = self._codes(normalize_rows(to_matrix(vectors, len(self.planes))))
        return list_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])

    def units(self, vectors: pa.Array) -> pa.Array:
        """Zero-pad each vector to the full dimension and normalize it to unit length."""
        units = normalize_rows(to_matrix(vectors, len(self.planes)))
        return list_array(units.ravel(), np.arange(len(units) + 1) * len(self.planes))

    def verify(
        self, rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidate pairs, yielding each linked node's linked row count and local component `root`.

        Pairs of nodes with the same `label` are skipped.
        """
        label = pc.coalesce(rows["label"], rows["node"]).to_numpy()
        node, copies, side, table = (
            rows[name].to_numpy() for name in ("node", "copies", "side", "table")
        )
        units = normalize_rows(to_matrix(rows["vector"], len(self.planes)))
        link_counts = np.zeros(len(rows), np.int64)
        root = node.copy()
        for start, stop in pairwise(offsets.tolist()):
            tile = slice(start, stop)
            left, right = self._close_pairs(units[tile], side[tile], label[tile])
            if not len(left):
                continue
            for earlier_codes in self._codes(units[tile]).T[: table[start]]:
                no_collision = earlier_codes[left] != earlier_codes[right]
                left = left[no_collision]
                right = right[no_collision]
                if not len(left):
                    break
            np.add.at(link_counts[tile], left, copies[tile][right])
            np.add.at(link_counts[tile], right, copies[tile][left])
            root[tile] = node[tile][local_components(stop - start, left, right)]
        yield pa.record_batch(
            {"node": node, "links": link_counts, "root": root}
        ).filter(link_counts > 0)

    def _close_pairs(
        self, units: np.ndarray, sides: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not sides[0]:
            return np.nonzero(
                (units @ units.T >= self.threshold) & (labels[:, None] < labels)
            )
        left_rows = np.flatnonzero(sides < 0)
        right_rows = np.flatnonzero(sides > 0)
        left, right = np.nonzero(
            (units[left_rows] @ units[right_rows].T >= self.threshold)
            & (labels[left_rows, None] != labels[right_rows])
        )
        return left_rows[left], right_rows[right]

    def _codes(self, units: np.ndarray) -> np.ndarray:
        return (np.tensordot(units, self.planes, axes=1) > 0) @ (
            1 << np.arange(self.planes.shape[2])
        )


def near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    miss_rate: float = 1e-4,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning the id, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`. If `within` names a column,
    they must also match on it, and nulls never match. A pair exactly at the threshold is missed with probability
    `miss_rate`, regardless of input size. `n_links` counts the other rows that are directly linked, `component_id` is
    the minimum id in the connected component, and `kept` marks the rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Short vectors are
    zero-padded. Rows with duplicate or null ids still count; a component with only null ids has a null `component_id`.
    Other columns are ignored, and empty input gives empty output. `block_rows` affects only performance.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    scope = F.col(within) if within else F.lit(0)
    rows = embeddings.select(
        F.col(id_col).alias("id"),
        scope.alias("scope"),
        F.col(vector_col).alias("vector"),
    )
    is_eligible = is_valid_vector(F.col("vector")) & F.col("scope").isNotNull()
    digest = F.struct(
        F.xxhash64("scope", "vector").alias("high"),
        F.xxhash64(F.lit(1), "vector", "scope").alias("low"),
    )

    with short_lived_tables(embeddings.sparkSession):
        rows = store(
            rows.withColumns(
                {
                    "digest": F.when(is_eligible, digest),
                    "own": F.monotonically_increasing_id(),
                }
            )
        )
        digest_groups = build_lookup_table(
            rows.dropna(subset="digest"),
            ["digest"],
            F.min("own").alias("node"),
            F.count("*").alias("copies"),
        )
        nodes = rows.join(digest_groups, "digest").filter(F.col("own") == F.col("node"))
        num_rows, dimensions = (
            rows.dropna(subset="digest")
            .agg(F.count("*"), F.max(F.size("vector")))
            .first()
        )
        lsh = HyperplaneLSH.sized_for(
            max(num_rows, 1), dimensions or 1, threshold, miss_rate, seed
        )
        edges = store(
            _find_verified_edges(
                nodes.select("node", "copies", "scope", "vector"), lsh, block_rows
            )
        )
        labels = component_labels(
            edges.select(F.col("node").alias("source"), F.col("root").alias("target"))
        )

        link_counts = digest_groups.join(
            build_lookup_table(edges, ["node"], F.sum("links").alias("links")),
            "node",
            "left",
        )
        labelled = rows.join(link_counts, "digest", "left").select(
            "id",
            F.coalesce("node", "own").alias("label"),
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
        )
        result = with_component_id(store(relabel(labelled, labels)))
        return store(
            result.select(F.col("id").alias(id_col), "n_links", "component_id", "kept"),
            lasting=True,
        )


def _find_verified_edges(
    nodes: DataFrame, lsh: HyperplaneLSH, block_rows: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield from map(lsh.codes, iter_chunks(vectors, _CHUNK_COMPONENTS))

    nodes = store(nodes.withColumn("codes", hash_vectors("vector")))
    members = nodes.select(
        "node", "scope", F.posexplode("codes").alias("table", "code")
    )
    members = members.select(
        "node", "table", F.xxhash64("scope", "table", "code").alias("bucket")
    )
    buckets = store(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    if buckets.filter(F.col("size") > _MAX_BLOCKS_WITHOUT_CORES * block_rows).isEmpty():
        cores, largest_cores = (
            create_empty_df(nodes.sparkSession, StructType.fromDDL(ddl))
            for ddl in (_CORE_SCHEMA, _SETTLED_SCHEMA)
        )
    else:
        oversized_bucket_members = members.join(
            store(buckets.filter(F.col("size") > block_rows)), "bucket"
        )
        cores, largest_cores = _find_dense_cores(
            store(oversized_bucket_members.select("bucket", "node")), nodes, lsh
        )

    node_details = nodes.select("node", "copies", "vector").join(
        cores.drop("links"), "node", "left"
    )
    members = hint_sort_merge_join(members).join(
        reset_partitioning(buckets.join(largest_cores, "bucket", "left"), ["bucket"]),
        "bucket",
    )
    members = (
        hint_sort_merge_join(members)
        .join(node_details, "node")
        .withColumns(
            {
                "blocks": F.ceil(
                    (F.col("size") - F.zeroifnull("settled_size")) / block_rows
                ),
                "settled_blocks": F.ceil(F.zeroifnull("settled_size") / block_rows),
            }
        )
    )
    tiled = assign_tiles(members).select(
        *TILE_KEYS, "side", "table", "node", "label", "copies", "vector"
    )
    verified_edges = map_groups(
        tiled, TILE_KEYS, lsh.verify, "node long, links long, root long"
    )
    return verified_edges.unionByName(cores.withColumnRenamed("label", "root"))


def _find_dense_cores(
    members: DataFrame, nodes: DataFrame, lsh: HyperplaneLSH
) -> tuple[DataFrame, DataFrame]:
    """Find dense cores among members of oversized buckets, returning `_CORE_SCHEMA` and `_SETTLED_SCHEMA` DataFrames.

    A node's `leader` is the minimum node hash across its buckets, so a dense cluster shares one leader. Its core is the
    nodes close enough to the cluster's centroid. The choice of leaders and centroids affects only performance.
    """

    @F.arrow_udf("array<double>")
    def normalize_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield from map(lsh.units, iter_chunks(vectors, _CHUNK_COMPONENTS))

    leaders = build_lookup_table(
        members, ["bucket"], F.min(F.xxhash64("node")).alias("leader")
    )
    candidates = (
        members.join(leaders, "bucket")
        .groupBy("node")
        .agg(F.min("leader").alias("leader"))
    )
    candidates = hint_sort_merge_join(candidates).join(nodes, "node")
    candidates = store(
        candidates.select(
            "node", "copies", "leader", normalize_vectors("vector").alias("unit")
        )
    )

    sums = (
        candidates.select("leader", F.posexplode("unit"))
        .groupBy("leader", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroid = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    half_angle_cosine = math.sqrt((1 + lsh.threshold) / 2) + _ROUNDING_TOLERANCE
    min_inner_product = half_angle_cosine * F.aggregate(centroid, F.lit(0.0), F.hypot)
    centroids = build_lookup_table(
        sums, ["leader"], centroid.alias("centre"), min_inner_product.alias("least")
    )
    core_members = candidates.join(centroids, "leader").filter(
        inner_product("unit", "centre") > F.col("least")
    )
    core_members = store(core_members.select("node", "copies", "leader"))

    core_totals = build_lookup_table(
        core_members,
        ["leader"],
        F.min("node").alias("label"),
        F.sum("copies").alias("rows"),
    )
    cores = store(
        core_members.join(core_totals, "leader").selectExpr(
            "node", "label", "rows - copies AS links"
        )
    )
    bucket_core_sizes = members.join(cores, "node").groupBy("bucket", "label").count()
    largest_cores = bucket_core_sizes.groupBy("bucket").agg(
        F.max_by("label", "count"), F.max("count")
    )
    return cores, store(largest_cores.toDF("bucket", "settled", "settled_size"))
