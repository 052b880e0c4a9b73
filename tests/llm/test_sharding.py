"""Tests for shard assignment against a sequential consistent hashing reference."""

from bisect import bisect_left
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from rentalmart.llm import jobs
from rentalmart.llm.sharding import (
    HashRing,
    assign_shards,
    shard_capacities,
    write_shards,
)
from tests.helpers import collect_multiset, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = rows(sharded_df.select("shard", "slot"))
    sizes = shard_capacities(len(assignments), num_shards, slack=0)
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assigns_key_to_first_clockwise_shard_with_capacity(spark, as_if_large, slack):
    keys_df = spark.range(1003).toDF("doc_id")
    ring = HashRing(7, 3)
    capacities = shard_capacities(1003, 7, slack)
    loads = Counter()
    expected = []
    for position, key in sorted(rows(keys_df.select(F.xxhash64("doc_id"), "doc_id"))):
        clockwise_shards = (
            ring.owners[node % 21]
            for node in count(bisect_left(ring.positions, position))
        )
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    assert collect_multiset(
        assign_shards(keys_df, 7, slack=slack, virtual_nodes=3)
    ) == Counter(expected)


def test_adding_shard_causes_bounded_data_movement(spark):
    before, after = (
        collect_multiset(
            assign_shards(spark.range(20_000), num_shards, key="id").drop("slot")
        )
        for num_shards in (16, 17)
    )
    assert (after - before).total() < 1.7 * 20_000 / 17


def test_assigns_all_edge_case_and_hot_key_rows(spark, either_size):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + [(7, "hot")] * 40)
    ).withColumn("SHARD", F.lit("old"))
    sharded_df = assign_shards(docs_df, 16)
    assert_balanced_and_contiguous(sharded_df, 16)
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        docs_df.drop("shard")
    )


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()


def test_shards_and_writes_sample(spark, small_sample, location):
    sharded_df = jobs.shard_documents(spark, small_sample)
    expected_sizes = {
        doc_id: len(text.encode()) + 1
        for doc_id, text in read_sample_rows(
            small_sample, "documents", "doc_id", "text"
        )
    }
    assert dict(rows(sharded_df.select("doc_id", "size"))) == expected_sizes
    write_shards(sharded_df, location)
    assert_balanced_and_contiguous(spark.read.parquet(location), 16)
