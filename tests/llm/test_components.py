"""Tests for connected components on graphs that require multiple iterations."""

import random

from rentalmart.llm.components import component_labels
from rentalmart.operators.frames import create_small_df
from rentalmart.operators.skew import GROUP_LIMIT_SETTING
from tests.helpers import rows, settings
from tests.llm.corpus import compute_component_ids


def test_labels_chain_star_and_random_graphs_exceeding_block_size(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(401, 700)]
    edges += [tuple(rng.sample(range(700, 1000), 2)) for _ in range(100)]
    with settings(spark, {GROUP_LIMIT_SETTING: "100"}):
        labels = dict(
            rows(
                component_labels(
                    create_small_df(spark, edges, "source long, target long")
                )
            )
        )
    expected = compute_component_ids(range(1000), edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[label] and label == labels[expected[node]]
        for node, label in labels.items()
    )
