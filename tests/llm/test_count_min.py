"""Tests comparing the distributed count-min sketch with locally computed counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rentalmart.llm.count_min import MESSAGE_SCHEMA, CountMinSketch


@pytest.mark.parametrize("most_messages, relays", [(23, 0), (5, 1), (3, 2)])
def test_estimates_are_independent_of_relay_count(spark, most_messages, relays):
    sketch = CountMinSketch.of_width(
        23_000, least_slices=23, most_messages=most_messages
    )
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=(2, 30_000), dtype=np.uint64)
    blocks = [
        fingerprints[:, rng.integers(30_000, size=size)] for size in [0, 1, *[500] * 18]
    ]
    messages = [
        sketch.messages(block, pa.scalar(block_id))
        for block_id, block in enumerate(blocks)
    ]
    assert sketch.relays == relays and max(map(len, messages)) <= 2 * most_messages

    responses = sketch.answers(
        spark.createDataFrame(
            pa.concat_tables(messages).combine_chunks(), MESSAGE_SCHEMA
        )
    ).toArrow()
    estimates = [
        sketch.estimated_to_repeat(
            block, responses.filter(pc.field("block") == block_id)
        )
        for block_id, block in enumerate(blocks)
    ]
    first_mask, second_mask = (
        np.bincount(buckets)[buckets] > 1
        for buckets in (np.hstack(blocks) % 23_000).astype(np.int64)
    )
    assert np.array_equal(np.concatenate(estimates), first_mask & second_mask)


def test_message_count_and_overhead_are_bounded_at_100_tb_scale():
    sketch = CountMinSketch.of_width(2 * 10**14, least_slices=10_000, most_messages=512)
    fingerprints = np.random.default_rng(1).integers(
        2**64, size=(2, 700_000), dtype=np.uint64
    )
    messages = sketch.messages(fingerprints, pa.scalar(0))
    assert sketch.relays == 2 and len(messages) < 300
    assert messages.nbytes < 5.1 * fingerprints.size


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="two messages"):
        CountMinSketch.of_width(100, least_slices=4, most_messages=1)
