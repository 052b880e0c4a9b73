"""Tests for calibrating sampling probabilities to target shares and sampling documents with them."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalmart.llm import jobs
from rentalmart.llm.mixing import (
    Margin,
    balanced_sample,
    calibrate,
    estimated_tokens,
    sample_mixture,
)
from rentalmart.llm.topics import classify_topic
from rentalmart.operators.frames import create_small_df
from tests.helpers import collect_multiset, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

CELLS_SCHEMA = "source string, lang string, topic string, tokens long"


def expected_tokens(cells, margin_index):
    totals = Counter()
    for row in cells:
        totals[row.cell[margin_index]] += row.tokens * row.probability
    return dict(totals)


def test_raking_matches_dense_iterative_proportional_fitting(spark):
    tokens = np.random.default_rng(0).integers(100, 1000, size=(3, 2, 2))
    target_shares = [
        np.array([0.2, 0.3, 0.5]),
        np.array([0.7, 0.3]),
        np.array([0.5, 0.5]),
    ]
    fitted = tokens / tokens.sum()
    for axis in [0, 1, 2] * 50:
        axis_view = np.moveaxis(fitted, axis, 0)
        axis_view *= (target_shares[axis] / axis_view.sum(axis=(1, 2)))[:, None, None]

    cells_df = create_small_df(
        spark,
        [(*map(str, cell), int(count)) for cell, count in np.ndenumerate(tokens)],
        CELLS_SCHEMA,
    )
    margins = [
        Margin("source", {"0": 2, "1": 3, "2": 5}),
        Margin("lang", {"0": 7, "1": 3}),
        Margin("topic", power=0),
    ]
    for row in calibrate(
        cells_df, margins, F.col("tokens"), fraction=0.1, tolerance=1e-7
    ).collect():
        expected = 0.1 * tokens.sum() * fitted[tuple(map(int, row.cell))]
        assert row.probability * row.tokens == pytest.approx(expected, rel=1e-5)


def test_fully_samples_scarce_values_and_excludes_unlisted_values(spark, either_size):
    source_tokens = {"hot": 4000, None: 800, "scarce": 100, "unlisted": 100}
    cells_df = create_small_df(
        spark,
        [(s, lang, None, source_tokens[s]) for s, lang in product(source_tokens, "ab")],
        CELLS_SCHEMA,
    )
    margins = [Margin("source", {"hot": 2, None: 1, "scarce": 1, "absent": 5})]
    cells = calibrate(cells_df, margins, F.col("tokens"), fraction=0.32).collect()
    assert expected_tokens(cells, 0) == pytest.approx(
        {"hot": 2000, None: 1000, "scarce": 200, "unlisted": 0}
    )


def test_last_margin_takes_precedence_on_conflict(spark):
    cells_df = create_small_df(
        spark, [("a", "a", None, 100), ("b", "b", None, 100)], CELLS_SCHEMA
    )
    margins = [Margin("source", {"a": 1, "b": 3}), Margin("lang", {"a": 3, "b": 1})]
    cells = calibrate(
        cells_df, margins, F.col("tokens"), fraction=0.4, most_sweeps=4
    ).collect()
    assert expected_tokens(cells, 1) == pytest.approx({"a": 60, "b": 20})
    assert [row.miss for row in cells] == pytest.approx([0.5, 0.5])


def test_sampled_tokens_match_target_shares(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id doc_id", "repeat('four', int(id % 9)) text", "least(id % 10, 2) source"
    )
    sampled_df = sample_mixture(
        docs_df,
        [Margin("source", power=0)],
        estimated_tokens(F.col("text")),
        fraction=0.24,
    )
    totals = dict(
        rows(sampled_df.groupBy("source").agg(F.sum(estimated_tokens(F.col("text")))))
    )
    assert totals == pytest.approx({source: 9600 for source in range(3)}, rel=0.06)
    assert "Python" not in sampled_df._jdf.queryExecution().executedPlan().toString()


def test_full_fraction_keeps_all_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, make_edge_case_rows() + [(1, "", "en", "only empty texts")]
        )
    )
    assert collect_multiset(
        balanced_sample(docs_df, fraction=1).drop("probability")
    ) == collect_multiset(docs_df)


def test_empty_input_returns_empty_sample(spark):
    assert balanced_sample(make_documents_df(spark, [])).isEmpty()


def test_assigns_topic_with_most_cue_matches(spark):
    expected_topics = {
        None: "general",
        "a": "general",
        "a | b": "navigation",
        "a | b ©": "legal",
        "a | b » c ©": "navigation",
    }
    texts_df = create_small_df(
        spark, [(text,) for text in expected_topics], "text string"
    )
    assert (
        dict(rows(texts_df.select("text", classify_topic(F.col("text")))))
        == expected_topics
    )


def test_most_common_language_has_lowest_sampling_probability(spark, sample):
    median_probabilities = dict(
        rows(
            jobs.mix_sources(spark, sample).groupBy("lang").agg(F.median("probability"))
        )
    )
    assert min(median_probabilities, key=median_probabilities.get) == "en"
