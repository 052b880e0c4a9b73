"""Tests comparing near-duplicate embedding detection with brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np

from rentalmart.llm import embedding_duplicates, jobs
from rentalmart.llm.embedding_duplicates import near_duplicate_embeddings
from rentalmart.llm.frames import map_groups, store
from rentalmart.operators.frames import create_small_df
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    compute_component_ids,
    read_sample_rows,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicate_groups(embeddings):
    ids, vectors, labels = zip(*embeddings)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = compute_component_ids(ids, np.argwhere(adjacency))
    return Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        )
    )


def test_groups_clusters_exact_duplicates_and_chains_in_multi_block_buckets(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(4, 16))[rng.integers(4, size=300)]
    points = centroids + rng.normal(size=(300, 16)) * rng.choice(
        [0, 0.1, 0.3], (300, 1)
    )
    arc_points = [
        [math.cos(step / 4), math.sin(step / 4)] + [0.0] * 14 for step in range(20)
    ]
    embeddings = [
        (n, vector, n % 2 * (n < 300))
        for n, vector in enumerate(points.tolist() + arc_points)
    ]
    embeddings_df = create_small_df(spark, embeddings, EMBEDDINGS_SCHEMA)
    result = near_duplicate_embeddings(
        embeddings_df, within="label", miss_rate=1e-8, block_rows=16
    )
    assert collect_multiset(result) == brute_force_duplicate_groups(embeddings)


def test_large_near_identical_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(1)
    noise = np.repeat([0, 1e-3, 0.3, 100], [5, 1500, 10, 20])[:, None] * rng.normal(
        size=(1535, 16)
    )
    embeddings = [
        (n, vector, 0)
        for n, vector in enumerate((rng.normal(size=16) + noise).tolist())
    ]
    rows_per_table = []

    def spy_map_groups(tiled_df, *args):
        tiled_df = store(tiled_df)
        rows_per_table.extend(
            count for _, count in tiled_df.groupBy("table").count().collect()
        )
        return map_groups(tiled_df, *args)

    monkeypatch.setattr(embedding_duplicates, "map_groups", spy_map_groups)
    result = near_duplicate_embeddings(
        create_small_df(spark, embeddings, EMBEDDINGS_SCHEMA),
        miss_rate=1e-7,
        block_rows=64,
    )
    assert collect_multiset(result) == brute_force_duplicate_groups(embeddings)
    assert max(rows_per_table) < 2 * len(embeddings)


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    embeddings = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    embeddings += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None)]
    embeddings += [
        (20, [1e-300, 0.0], 1),
        (21, [1e300], 1),
        (22, [1.0, 0.1], 1),
        (22, [1.0, 0.1], 1),
    ]
    embeddings += [(None, [2.0, 0.0], 1), (22, [0.0, 1.0], 1), (None, [1.0, 0.0], 2)]
    embeddings_df = with_conflicting_columns(
        create_small_df(spark, embeddings, EMBEDDINGS_SCHEMA)
    )
    result = near_duplicate_embeddings(embeddings_df, within="label")
    expected = [(n, 0, n, True) for n in (*range(14), 22, None)] + [
        (n, 4, 20, n == 20) for n in (20, 21, 22, 22, None)
    ]
    assert collect_multiset(result) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_embeddings(
        create_small_df(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()


def test_sample_groups_match_brute_force(spark, small_sample):
    expected = brute_force_duplicate_groups(
        read_sample_rows(small_sample, "embeddings", "vec_id", "embedding", "label")
    )
    assert (
        collect_multiset(jobs.group_similar_embeddings(spark, small_sample)) == expected
    )
