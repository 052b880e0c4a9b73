"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose counters saturate at two.

The sketch is too wide for one machine, so it is partitioned into slices. Each block of a corpus counts its fingerprints
locally and sends its nonzero counters in one message per slice. A single task aggregates each slice and responds to
every message with one bit per counter.

The numbers of blocks and slices both grow with the corpus, so direct messages would shrink to single counters. Above a
fan-out limit, messages go through a tree of relays instead. A relay pre-aggregates the messages from a few blocks over
a wide counter range, then forwards the sums to narrower ranges as if it were a single block. This keeps message and
task sizes stable at any sketch width.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.arrays import lengths_to_offsets, run_offsets

MESSAGE_SCHEMA = "slice long, block long, counters binary"

_RESPONSE_SCHEMA = "block long, slice long, repeated binary"
_MAX_COUNTERS_PER_SLICE = 1 << 26


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with two rows of `slices` slices, one row for each half of a 128-bit fingerprint.

    Messages pass through `relays` relay levels. Each block or relay sends at most `fan_out` messages per sketch row.
    """

    slices: int
    per_slice: int
    fan_out: int
    relays: int

    @classmethod
    def of_width(
        cls, width: int, least_slices: int, most_messages: int
    ) -> CountMinSketch:
        """Create a sketch with at least `width` counters per row and the fewest relays that `most_messages` allows."""
        if most_messages < 2:
            raise ValueError("A block must be allowed at least two messages.")
        slices = max(math.ceil(width / _MAX_COUNTERS_PER_SLICE), least_slices)
        hops = next(hops for hops in count(1) if most_messages**hops >= slices)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= slices)
        return cls(slices, math.ceil(width / slices), fan_out, relays=hops - 1)

    def messages(self, fingerprints: np.ndarray, block_id: pa.Scalar) -> pa.Table:
        """Build a block's local sketch as `MESSAGE_SCHEMA` rows."""
        message_tables = []
        for cells in self._cells(fingerprints):
            cells.sort()
            offsets = run_offsets(cells)
            message_tables.append(
                _build_messages(
                    cells[offsets[:-1]],
                    np.diff(offsets) > 1,
                    self._span(self.relays),
                    block_id,
                )
            )
        return pa.concat_tables(message_tables)

    def answers(self, messages: DataFrame) -> DataFrame:
        """Aggregate all blocks' messages and return one response per message, flagging counters that reached two."""
        return self._answers(messages, self.relays)

    def estimated_to_repeat(
        self, fingerprints: np.ndarray, responses: pa.Table
    ) -> np.ndarray:
        """Flag a block's fingerprints whose counters both reached two. True duplicates are always flagged."""
        maybe_repeated = np.ones(fingerprints.shape[1], bool)
        for cells in self._cells(fingerprints):
            unique_cells, inverse = np.unique(cells, return_inverse=True)
            maybe_repeated &= _decode_repeat_flags(
                unique_cells, self._span(self.relays), responses
            )[inverse]
        return maybe_repeated

    def _span(self, remaining_relays: int) -> int:
        """Return the number of counters a message covers with `remaining_relays` relay levels to go."""
        return self.per_slice * self.fan_out**remaining_relays

    def _cells(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Return each fingerprint's global counter index per sketch row. Rows are offset to never share a message."""
        width = np.uint64(self.slices * self.per_slice)
        stride = self._span(self.relays + 1)
        return [
            (hashes % width).view(np.int64) + row * stride
            for row, hashes in enumerate(fingerprints)
        ]

    def _answers(self, messages: DataFrame, remaining_relays: int) -> DataFrame:
        if not remaining_relays:
            return messages.groupBy("slice").applyInArrow(
                lambda group: self._add_up(group), _RESPONSE_SCHEMA
            )
        relay = _Relay(self._span(remaining_relays), self._span(remaining_relays - 1))
        grouped_messages = messages.withColumn(
            "team", F.expr(f"block DIV {self.fan_out}")
        ).groupBy("slice", "team")
        responses = self._answers(
            grouped_messages.applyInArrow(
                lambda group: relay.pass_on(group), MESSAGE_SCHEMA
            ),
            remaining_relays - 1,
        )
        grouped_responses = responses.withColumn(
            "wider", F.expr(f"slice DIV {self.fan_out}")
        ).groupBy("wider", "block")
        return grouped_messages.cogroup(grouped_responses).applyInArrow(
            lambda left, right: relay.pass_back(left, right), _RESPONSE_SCHEMA
        )

    def _add_up(self, messages: pa.Table) -> pa.Table:
        totals = np.zeros(self.per_slice, np.uint8)
        for counters, counts in map(_unpack_counters, messages["counters"]):
            totals[counters] = np.minimum(totals[counters] + counts, 2)
        return _build_responses(
            messages,
            [
                totals[counters] == 2
                for counters, _ in map(_unpack_counters, messages["counters"])
            ],
        )


@dataclass(frozen=True)
class _Relay:
    """Pre-aggregates a group of blocks (`team`) over one `wide` counter range and fans out to `narrow` subranges."""

    wide: int
    narrow: int

    def pass_on(self, messages: pa.Table) -> pa.Table:
        cells, counts, _ = self._contents(messages)
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        return _build_messages(
            unique_cells,
            np.bincount(inverse, counts) > 1,
            self.narrow,
            messages["team"][0],
        )

    def pass_back(self, messages: pa.Table, responses: pa.Table) -> pa.Table:
        cells, _, offsets = self._contents(messages)
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        return _build_responses(
            messages,
            np.split(
                _decode_repeat_flags(unique_cells, self.narrow, responses)[inverse],
                offsets[1:-1],
            ),
        )

    def _contents(
        self, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode the messages into concatenated cell indices and counts, plus per-message offsets."""
        counters, counts = zip(*map(_unpack_counters, messages["counters"]))
        first_cell = messages["slice"][0].as_py() * self.wide
        return (
            np.concatenate(counters) + first_cell,
            np.concatenate(counts),
            lengths_to_offsets(list(map(len, counts))),
        )


def _build_messages(
    cells: np.ndarray, is_repeated: np.ndarray, span: int, block_id: pa.Scalar
) -> pa.Table:
    """Build one message per non-empty range of `span` counters. `cells` must be sorted in ascending order."""
    slices, counters = np.divmod(cells, span)
    offsets = run_offsets(slices)
    packed = pa.array(
        [
            _pack_counters(counters[start:stop], is_repeated[start:stop])
            for start, stop in pairwise(offsets)
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "slice": slices[offsets[:-1]],
            "block": pa.repeat(block_id, len(packed)),
            "counters": packed,
        }
    )


def _build_responses(messages: pa.Table, repeat_flags: list[np.ndarray]) -> pa.Table:
    bitmaps = [np.packbits(bits).tobytes() for bits in repeat_flags]
    return pa.table(
        {"block": messages["block"], "slice": messages["slice"], "repeated": bitmaps}
    )


def _decode_repeat_flags(
    cells: np.ndarray, span: int, responses: pa.Table
) -> np.ndarray:
    """Decode the response bitmaps into one flag per cell, given the same cells that `_build_messages` encoded."""
    bitmaps = dict(
        zip(responses["slice"].to_pylist(), responses["repeated"].to_pylist())
    )
    slices = cells // span
    is_repeated = np.empty(len(cells), bool)
    for start, stop in pairwise(run_offsets(slices)):
        is_repeated[start:stop] = np.unpackbits(
            np.frombuffer(bitmaps[slices[start]], np.uint8), count=stop - start
        )
    return is_repeated


def _pack_counters(counters: np.ndarray, is_repeated: np.ndarray) -> bytes:
    """Delta-encode ascending counter indices and their repeat flags as a byte-width header followed by byte planes."""
    deltas = (np.diff(counters, prepend=0) * 2 + is_repeated).astype("<i8")
    num_planes = max(math.ceil(int(deltas.max()).bit_length() / 8), 1)
    return (
        bytes([num_planes])
        + deltas.view(np.uint8).reshape(-1, 8).T[:num_planes].tobytes()
    )


def _unpack_counters(message: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    packed = message.as_py()
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    deltas = sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )
    return np.cumsum(deltas >> 1), (planes[0] & 1) + 1
