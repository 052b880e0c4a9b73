"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rentalmart.llm import jobs
from rentalmart.llm.minhash import (
    LSHForest,
    drop_near_duplicates,
    near_duplicate_groups,
    deduplicate_hot_keys,
)
from rentalmart.operators.skew import GROUP_LIMIT_SETTING
from tests.helpers import collect_multiset, settings
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_duplicate_groups(docs, shingle_size):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[offset : offset + shingle_size])
            for offset in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [get_shingles(text) for _, text in docs]
    edges = [
        (left, right)
        for (left, left_shingles), (right, right_shingles) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left_shingles & right_shingles))
        and 100 * overlap >= 80 * (len(left_shingles) + len(right_shingles) - overlap)
    ]
    component_ids = compute_component_ids(ids, edges)
    return Counter(
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for doc_id, shingles, group_id in zip(ids, shingle_sets, component_ids)
    )


def test_groups_edge_cases_transitive_chains_and_threshold_pairs(spark):
    words = generate_text(1, 400).split()
    long_text = dict(make_edge_case_rows())[910]
    docs = make_edge_case_rows() + [
        (911, replace_words(long_text, 59_000)),
        (912, generate_text(-6, 60)),
        (913, generate_text(-1, 60)),
    ]
    docs += [(n, " ".join(words[5 * n : 5 * n + 100])) for n in range(40)]
    docs += [
        (100, generate_text(2, 103)),
        (101, generate_text(2, 83).upper()),
        (102, generate_text(3, 103)),
        (103, generate_text(3, 82)),
    ]
    groups = collect_multiset(
        near_duplicate_groups(
            with_conflicting_columns(make_documents_df(spark, docs)),
            LSHForest(shingle_words=4),
        )
    )
    assert groups == brute_force_duplicate_groups(docs, 4)
    assert {
        (39, 97, 0, False),
        (101, 80, 100, False),
        (103, 79, 103, True),
        (905, 1, 904, False),
    } <= groups.keys()


def test_small_leaf_size_preserves_groups_in_dense_regions(spark):
    rng = random.Random(0)
    template = generate_text(4, 150)
    docs = [
        (
            n,
            replace_words(
                template, *rng.sample(range(150), rng.choice([0, 1, 1, 3, 4, 5]))
            ),
        )
        for n in range(240)
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with settings(spark, small_batch_conf):
        groups = collect_multiset(
            near_duplicate_groups(
                make_documents_df(spark, docs), LSHForest(leaf_size=12)
            )
        )
    assert groups == brute_force_duplicate_groups(docs, 5)
    assert 20 < sum(is_representative for *_, is_representative in groups) < 120


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            make_edge_case_rows()
            + [(1, generate_text(1, 90)), (2, replace_words(generate_text(1, 90), 4))],
        )
    )
    assert collect_multiset(drop_near_duplicates(docs_df)) == collect_multiset(
        docs_df.filter("NOT (doc_id <=> 2 OR doc_id <=> 905)").distinct()
    )


def test_deduplicates_hot_key_and_drops_its_near_duplicates(spark):
    duplicates = [(1, generate_text(1, 90))] * 40 + [(None, None)] * 40
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            duplicates
            + [(2, replace_words(generate_text(1, 90), 4)), (3, generate_text(3, 90))],
        )
    )
    with settings(spark, {GROUP_LIMIT_SETTING: "10"}):
        assert collect_multiset(drop_near_duplicates(docs_df)) == collect_multiset(
            docs_df.filter("NOT doc_id <=> 2").distinct()
        )


def test_deduplicates_hot_keys_before_shuffle(spark):
    df = spark.range(60, numPartitions=3).withColumn("key", F.greatest("id", F.lit(57)))
    assert deduplicate_hot_keys(df, df, F.col("id")) is df
    with settings(spark, {GROUP_LIMIT_SETTING: "10"}):
        deduplicated_df = deduplicate_hot_keys(df, df, F.col("id"))
    assert (
        "WindowGroupLimit"
        in deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange")[1]
    )
    assert collect_multiset(deduplicated_df.select("id")) == Counter(
        [(0,), (58,), (59,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        LSHForest(threshold=0)


def test_sample_groups_match_brute_force(spark, small_sample):
    expected = brute_force_duplicate_groups(
        read_sample_rows(small_sample, "documents", "doc_id", "text"), 4
    )
    assert collect_multiset(jobs.group_near_duplicates(spark, small_sample)) == expected
