"""Approximate nearest neighbour search over multiprobe hash tables partitioned by bucket.

Buckets are hash-partitioned into cells. Each corpus row is sent to the cell of its bucket in every table, and each
query to the cells of the buckets it probes. Cells with too many rows or queries are split into tiles. Each tile
computes exact scores for the rows in the probed buckets and emits a top k per query, which is merged across tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.arrays import (
    to_contiguous_array,
    list_array,
    list_lengths,
    iter_chunks,
    run_offsets,
    span_indices,
)
from rentalmart.llm.frames import store
from rentalmart.llm.probing import SLOT_COLLISION_PROBABILITY, HashTables
from rentalmart.llm.vectors import is_valid_vector, to_matrix
from rentalmart.operators.skew import build_lookup_table, repartition_for_parallelism
from rentalmart.workspace import short_lived_tables

_BUCKET_ROWS = 64
_CHUNK_COMPONENTS = 1 << 12
_SCORES_PER_BATCH = 1 << 20
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class SearchConfig:
    """Settings for approximate nearest neighbour search.

    `metric` is "inner_product" (largest first) or "euclidean" (smallest first). The hashes per table and the number
    of probes are tuned on at most `sample_queries` queries, against ground truth from an exhaustive search. The tables
    are made as selective as possible while still reaching the target `recall` within `most_probes` probes per table.
    `tile_components` limits the total vector components in a task's corpus rows and affects only performance.
    """

    count: int = 20
    metric: str = "inner_product"
    recall: float = 0.96
    tables: int = 16
    most_probes: int = 128
    sample_queries: int = 256
    tile_components: int = 1 << 21
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.metric not in ("inner_product", "euclidean")
            or self.count < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(f"Invalid settings: {self}")


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    config: SearchConfig = SearchConfig(),
    vector_col: str = "embedding",
    id_col: str = "vec_id",
) -> DataFrame:
    """Return each query's approximate nearest neighbours: `query_id`, one-based `rank`, integer id and `score`.

    Scores are computed on the original vectors in double precision, and ties go to the smaller id. A query never
    matches the row with its own id, and has fewer than `config.count` results only if the corpus has no more rows.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    component. Short vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    with short_lived_tables(corpus.sparkSession):
        queries, corpus = (
            store(_get_valid_vectors(df, vector_col, id_col))
            for df in (queries, corpus)
        )
        exhaustive = _build_exhaustive_tables(queries, corpus, config)
        results = store(
            _probe_hash_tables(
                queries,
                corpus,
                _fit_hash_tables(queries, corpus, exhaustive, config),
                config,
            )
        )
        complete = results.filter(F.size("best") == config.count)
        # Fall back to exhaustive search for queries whose buckets held too few rows.
        incomplete_queries = queries.join(complete, "id", "left_anti")
        if complete.count() < queries.count():
            complete = complete.unionByName(
                _probe_hash_tables(incomplete_queries, corpus, exhaustive, config)
            )
        ranked = complete.select(
            F.col("id").alias("query_id"),
            F.posexplode("best").alias("position", "entry"),
        )
        score = (
            F.lit(0.0) - F.col("entry.cost")
            if exhaustive.inner_product
            else F.sqrt("entry.cost")
        )
        columns = (
            (F.col("position") + 1).alias("rank"),
            F.col("entry.id").alias(id_col),
            score.alias("score"),
        )
        return store(ranked.select("query_id", *columns), lasting=True)


def _get_valid_vectors(df: DataFrame, vector_col: str, id_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _build_exhaustive_tables(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig
) -> HashTables:
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    vector_stats = corpus.select(F.size("vector"), norm).union(
        queries.select(F.size("vector"), F.lit(None))
    )
    dimensions, radius = (
        vector_stats.toDF("size", "length").agg(F.max("size"), F.max("length")).first()
    )
    inner_product = config.metric == "inner_product"
    return HashTables.draw(
        inner_product,
        radius or 1.0,
        dimensions or 1,
        tables=1,
        hashes=0,
        probes=1,
        seed=0,
    )


def _fit_hash_tables(
    queries: DataFrame, corpus: DataFrame, exhaustive: HashTables, config: SearchConfig
) -> HashTables:
    sample = store(
        queries.orderBy(F.xxhash64("id", F.lit(config.seed))).limit(
            config.sample_queries
        )
    )
    ground_truth = _probe_hash_tables(sample, corpus, exhaustive, config).join(
        F.broadcast(sample), "id"
    )
    ground_truth = ground_truth.select(
        F.col("vector").alias("query"), F.explode("best.id").alias("id")
    )
    pairs = corpus.join(F.broadcast(ground_truth), "id").toArrow()
    if not len(pairs):
        return exhaustive
    unique_queries, query_idx = np.unique(
        to_matrix(pairs["query"], exhaustive.dimensions), axis=0, return_inverse=True
    )
    neighbours = to_matrix(pairs["vector"], exhaustive.dimensions)

    build_tables = partial(
        HashTables.draw,
        exhaustive.inner_product,
        exhaustive.radius,
        exhaustive.dimensions,
        config.tables,
    )
    for num_hashes in range(
        math.ceil(
            math.log(corpus.count() / _BUCKET_ROWS + 1, 1 / SLOT_COLLISION_PROBABILITY)
        ),
        0,
        -1,
    ):
        tables = build_tables(num_hashes, config.most_probes, config.seed)
        neighbour_buckets = tables.buckets(neighbours)
        is_retrieved = np.zeros(len(pairs), bool)
        for num_probes, probed_buckets in enumerate(
            np.moveaxis(tables.visits(unique_queries), 2, 0), start=1
        ):
            is_retrieved |= (probed_buckets[query_idx] == neighbour_buckets).any(axis=1)
            if is_retrieved.mean() >= config.recall:
                return replace(tables, probes=num_probes)
    return exhaustive


def _probe_hash_tables(
    queries: DataFrame, corpus: DataFrame, tables: HashTables, config: SearchConfig
) -> DataFrame:
    """Return one (id, best) row per query with any match, where `best` lists the top-k (cost, id) in ascending order."""
    rows_per_tile = max(config.tile_components // tables.dimensions, 1)
    num_cells = tables.tables * (corpus.count() // rows_per_tile + 1)

    @F.arrow_udf("array<long>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = tables.buckets(to_matrix(vectors, tables.dimensions))
        return list_array(
            bucket_ids.ravel(), np.arange(len(bucket_ids) + 1) * tables.tables
        )

    @F.arrow_udf("array<struct<cell: long, buckets: array<long>>>")
    def generate_probes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for chunk in iter_chunks(vectors, _CHUNK_COMPONENTS):
                yield _group_buckets_by_cell(
                    tables.visits(to_matrix(chunk, tables.dimensions)).reshape(
                        len(chunk), -1
                    ),
                    num_cells,
                )

    members = store(corpus.withColumn("buckets", assign_buckets("vector")))
    members = members.select("id", "vector", F.explode("buckets").alias("bucket"))
    members = members.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))
    probes = store(
        repartition_for_parallelism(queries, "id").withColumn(
            "visits", generate_probes("vector")
        )
    )
    probes = probes.select("id", "vector", F.inline("visits"))

    row_parts = build_lookup_table(
        members, ["cell"], F.ceil(F.count("*") / rows_per_tile).alias("row_parts")
    )
    query_parts = build_lookup_table(
        probes, ["cell"], F.ceil(F.count("*") * 4 / rows_per_tile).alias("query_parts")
    )
    part_counts = store(row_parts.join(query_parts, "cell"))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(part_counts, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64("id"), f"{salt_col}s")
        )
        salted = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return salted.drop("row_parts", "query_parts")

    tile_keys = ("cell", "row_part", "query_part")
    tiles = assign_tiles(probes, "query_part", "row_part").groupBy(*tile_keys)
    tiles = tiles.cogroup(
        assign_tiles(members, "row_part", "query_part").groupBy(*tile_keys)
    )
    tile_results = tiles.applyInArrow(
        lambda probes, members: _TileSearcher(
            probes, members, tables, config.count
        ).best(),
        "id long, row_part long, best array<struct<cost: double, id: long>>",
    )
    # A hot bucket can have arbitrarily many parts, so merge them in two stages.
    merged = tile_results.groupBy("id", F.pmod("row_part", F.lit(_MERGE_FAN_IN))).agg(
        _merge_top_k(config.count)
    )
    return merged.groupBy("id").agg(_merge_top_k(config.count))


def _merge_top_k(count: int) -> Column:
    entries = F.sort_array(F.flatten(F.collect_list("best")))
    # A row found in several tables has the same cost in each, so its duplicates are adjacent after sorting.
    distinct = F.transform(
        F.array(entries),
        lambda ordered: F.filter(
            ordered, lambda entry, i: ~entry.eqNullSafe(F.get(ordered, i - 1))
        ),
    )
    return F.slice(distinct[0], 1, count).alias("best")


def _group_buckets_by_cell(probed_buckets: np.ndarray, num_cells: int) -> pa.Array:
    """Group each query's probed buckets by cell."""
    buckets = np.take_along_axis(
        probed_buckets,
        np.argsort(probed_buckets % num_cells, axis=1, kind="stable"),
        axis=1,
    ).ravel()
    query_idx = np.repeat(np.arange(len(probed_buckets)), probed_buckets.shape[1])
    offsets = run_offsets(query_idx, buckets % num_cells)
    probes = pa.StructArray.from_arrays(
        [buckets[offsets[:-1]] % num_cells, list_array(buckets, offsets)],
        ["cell", "buckets"],
    )
    return list_array(
        probes,
        np.searchsorted(query_idx[offsets[:-1]], np.arange(len(probed_buckets) + 1)),
    )


class _TileSearcher:
    """Top-k search within one tile. Cost is the squared distance or negated inner product, so lower is nearer.

    Matrix products prefilter a bucket's members against each query's current cost threshold. Their rounding depends
    on the matrix shapes, so the remaining candidates are rescored pair by pair to get identical costs in every tile.
    """

    def __init__(
        self, probes: pa.Table, members: pa.Table, tables: HashTables, count: int
    ) -> None:
        self._visitors = probes
        self._members = members.sort_by("bucket")
        self._count = count
        self._inner_product = tables.inner_product
        self._queries = to_matrix(probes["vector"], tables.dimensions)
        self._points = to_matrix(self._members["vector"], tables.dimensions)
        self._query_ids, self._ids = (
            probes["id"].to_numpy(),
            self._members["id"].to_numpy(),
        )
        norms = np.linalg.norm(self._queries, axis=1)
        self._rounding = 1e-12 * (
            norms * tables.radius
            if tables.inner_product
            else (norms + tables.radius) ** 2
        )
        self._accepted = np.full(len(probes), np.inf)
        self._held = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    def best(self) -> pa.Table:
        """Return the top-k members of the probed buckets for each query that has any candidates."""
        candidates, num_pending = [], 0
        for query_batch, start, stop in self._meetings():
            costs = self._rough_costs(
                self._queries[query_batch], self._points[start:stop]
            )
            if stop - start > self._count:
                # Keep k + 1 candidates because one may be the query's own row.
                thresholds = (
                    np.partition(costs, self._count, axis=1)[:, self._count]
                    + self._rounding[query_batch]
                )
                self._accepted[query_batch] = np.minimum(
                    self._accepted[query_batch], thresholds
                )
            query_idx, point_idx = np.divmod(
                np.flatnonzero(costs <= self._accepted[query_batch, None]), stop - start
            )
            query_idx = query_batch[query_idx]
            point_idx = point_idx + start
            not_self_match = self._query_ids[query_idx] != self._ids[point_idx]
            candidates.append((query_idx[not_self_match], point_idx[not_self_match]))
            num_pending += len(query_idx)
            if num_pending > len(self._queries) * self._count:
                self._rerank(candidates)
                candidates, num_pending = [], 0
        self._rerank(candidates)

        query_idx, point_idx, cost = self._held
        offsets = run_offsets(query_idx)
        top_k = list_array(
            pa.StructArray.from_arrays([cost, self._ids[point_idx]], ["cost", "id"]),
            offsets,
        )
        return (
            self._visitors.select(["id", "row_part"])
            .take(query_idx[offsets[:-1]])
            .append_column("best", top_k)
        )

    def _meetings(self) -> Iterator[tuple[np.ndarray, int, int]]:
        """Yield bounded batches of the query indices that probe each bucket, with the bucket's member range."""
        probe_lists = to_contiguous_array(self._visitors["buckets"])
        buckets = self._members["bucket"].to_numpy()
        probed_buckets = probe_lists.flatten().to_numpy()
        order = np.argsort(probed_buckets)
        probed_buckets, query_idx = (
            probed_buckets[order],
            np.repeat(np.arange(len(probe_lists)), list_lengths(probe_lists))[order],
        )
        offsets = run_offsets(buckets)
        probe_starts, probe_stops = (
            np.searchsorted(probed_buckets, buckets[offsets[:-1]], side).tolist()
            for side in ("left", "right")
        )
        # Process the largest buckets first because they tighten the cost thresholds fastest.
        bucket_ranges = sorted(
            zip(pairwise(offsets.tolist()), probe_starts, probe_stops),
            key=lambda x: x[0][0] - x[0][1],
        )
        for (start, stop), probe_start, probe_stop in bucket_ranges:
            batch_size = max(_SCORES_PER_BATCH // (stop - start), 1)
            for i in range(probe_start, probe_stop, batch_size):
                yield query_idx[i : min(i + batch_size, probe_stop)], start, stop

    def _rough_costs(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        products = queries @ -points.T
        return (
            products
            if self._inner_product
            else 2 * products + (points**2).sum(1) + (queries**2).sum(1)[:, None]
        )

    def _rerank(self, candidates: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Compute exact costs for the candidate (query, member) pairs and keep the top k per query."""
        query_idx, point_idx = (
            np.concatenate(parts) for parts in zip(self._held[:2], *candidates)
        )
        cost_batches = [self._held[2]]
        batch_size = _SCORES_PER_BATCH // (16 * self._points.shape[1]) + 1
        for i in range(len(self._held[2]), len(query_idx), batch_size):
            left = self._queries[query_idx[i : i + batch_size]]
            right = self._points[point_idx[i : i + batch_size]]
            cost_batches.append(
                -(left * right).sum(axis=1)
                if self._inner_product
                else ((left - right) ** 2).sum(axis=1)
            )
        cost = np.concatenate(cost_batches)
        order = np.lexsort((self._ids[point_idx], cost, query_idx))
        offsets = run_offsets(query_idx[order])
        top_k_idx = order[
            span_indices(offsets[:-1], np.minimum(np.diff(offsets), self._count))
        ]
        kth_idx = order[offsets[:-1][np.diff(offsets) >= self._count] + self._count - 1]
        self._accepted[query_idx[kth_idx]] = (
            cost[kth_idx] + self._rounding[query_idx[kth_idx]]
        )
        self._held = query_idx[top_k_idx], point_idx[top_k_idx], cost[top_k_idx]
