"""Tests for approximate nearest neighbour search against a brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from rentalmart.llm import jobs
from rentalmart.llm.neighbours import SearchConfig, nearest_neighbours
from rentalmart.llm.probing import HashTables, generate_perturbations
from rentalmart.operators.frames import create_small_df
from tests.helpers import rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    result_df, vectors, query_ids, count, cost=lambda query, vector: -query @ vector
):
    """Validate the ranks, order and scores of the results, then return mean recall at k = ``count``."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(rows(result_df)):
        neighbours_by_query[query_id].append(vec_id)
        assert rank == len(neighbours_by_query[query_id])
        assert abs(score) == pytest.approx(
            abs(cost(vectors[query_id], vectors[vec_id])), abs=1e-12
        )
    assert neighbours_by_query.keys() == set(query_ids)
    recall_sum = 0
    for query_id, ids in neighbours_by_query.items():
        exact_ranking = sorted(
            vectors.keys() - {query_id},
            key=lambda other_id: (cost(vectors[query_id], vectors[other_id]), other_id),
        )
        assert ids == [
            other_id for other_id in exact_ranking if other_id in ids
        ] and len(ids) == min(count, len(exact_ranking))
        recall_sum += len(set(ids) & set(exact_ranking[:count])) / len(ids)
    return recall_sum / len(neighbours_by_query)


def test_meets_recall_target_on_sample(spark, large_sample):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in read_sample_rows(
            large_sample, "embeddings", "vec_id", "embedding"
        )
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        recall(jobs.search_neighbours(spark, large_sample), vectors, query_ids, 20)
        >= 0.9
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_recall_generalizes_beyond_tuning_queries_with_varied_norms_and_hot_vector(
    spark, metric
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8)) * rng.lognormal(0, 0.4, size=(900, 1))
    vectors[::3] = vectors[0]
    embeddings_df = create_small_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    config = SearchConfig(
        count=5, metric=metric, tables=4, sample_queries=80, tile_components=8 * 250
    )
    recall_kwargs = {"cost": math.dist} if metric == "euclidean" else {}
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 4 = 0"), embeddings_df, config
    )
    assert (
        recall(
            result_df, dict(enumerate(vectors)), range(0, 900, 4), 5, **recall_kwargs
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
        (4, [-3.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings_df = with_conflicting_columns(
        create_small_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])],
            EMBEDDINGS_SCHEMA,
        )
    )
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id NOT IN (2, 3, 4)"), embeddings_df
    )
    assert sorted(rows(result_df)) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_small_df(spark, [], EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).isEmpty()


def test_probes_each_adjacent_bucket_once():
    perturbations = generate_perturbations(hashes=4, count=1000)
    assert len(np.unique(perturbations, axis=0)) == len(perturbations) == 3**4


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(500, 16)) / 4
    tables = HashTables.draw(
        inner_product=False,
        radius=1,
        dimensions=16,
        tables=8,
        hashes=8,
        probes=64,
        seed=0,
    )
    neighbour_buckets = tables.buckets(queries + rng.normal(size=queries.shape) / 8)
    hits = (tables.visits(queries) == neighbour_buckets[:, :, None]).sum(axis=(0, 1))
    assert hits[0] > hits[1:4].mean() > hits[4:16].mean() > hits[16:].mean() > 0
