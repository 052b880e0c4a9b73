"""Substring deduplication with a count-min sketch prefilter.

Documents are partitioned into blocks of bounded size, which are read three times from the same shuffle:

1. Each block counts its windows in a local sketch. The sketches are merged, and each block receives bitmaps of its
   counters that reached two. A sketch never underestimates, so every repeated window becomes a candidate.
2. Only the candidates are grouped by 128-bit fingerprint, to identify false positives that occur just once.
3. Each block removes the candidates confirmed as duplicates.

The sketch width grows with the corpus, so the sketch stays distributed (see `count_min`). Blocks pre-aggregate before
the shuffle, so a passage costs one row per block regardless of how often it occurs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalmart.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from rentalmart.llm.count_min import MESSAGE_SCHEMA, CountMinSketch
from rentalmart.llm.frames import store, unpack_row, pack_row
from rentalmart.llm.words import WordSpans, window_hashes, window_starts
from rentalmart.operators.skew import get_shuffle_partitions

_BYTES_PER_WORD = 6
# Per-row overhead excluding the text, so that blocks of empty texts are also bounded in size.
_BYTES_PER_ROW = 32
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<first_word: long, n_words: long>>"


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 50,
    text_col: str = "text",
    id_col: str = "doc_id",
    counters_per_window: float = 12.0,
    block_bytes: int = 4 << 20,
    most_messages: int = 512,
) -> DataFrame:
    """Remove from `text_col` every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all occurrences are removed, including repeats within a document. The remaining text keeps its
    formatting. All rows and columns are retained, and `n_words`, `n_removed` and `removed` (the removed word spans)
    are added or replaced.

    Null, empty and short texts are unchanged. Each row is a separate document, so passages in duplicate rows count as
    repeats. IDs are only used to distribute copies across blocks and may be null or non-unique. Texts are never split,
    so task memory scales with the longest text. The last three arguments only affect performance.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    packed_df, text_bytes = partition_into_blocks(
        docs_df, text_col, id_col, block_bytes
    )
    width = max(1, math.ceil(text_bytes / _BYTES_PER_WORD * counters_per_window))
    sketch = CountMinSketch.of_width(
        width,
        math.ceil(get_shuffle_partitions(docs_df.sparkSession) / 2),
        most_messages,
    )
    processor = _BlockProcessor(window, sketch)
    blocks = packed_df.groupBy("block")

    bitmaps_df = sketch.answers(
        blocks.applyInArrow(lambda block: processor.count(block), MESSAGE_SCHEMA)
    )
    candidates_df = blocks.cogroup(bitmaps_df.groupBy("block")).applyInArrow(
        lambda block, bitmaps: processor.suspects(block, bitmaps),
        "high long, low long, only_in long",
    )
    false_positives_df = (
        candidates_df.groupBy("high", "low")
        .agg(F.count("*").alias("blocks"), F.min("only_in").alias("block"))
        .filter((F.col("blocks") == 1) & F.col("block").isNotNull())
        .drop("blocks")
    )
    filters_df = bitmaps_df.unionByName(false_positives_df, allowMissingColumns=True)
    schema = StructType([packed_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    deduped_df = blocks.cogroup(filters_df.groupBy("block")).applyInArrow(
        lambda block, filters: processor.cut(block, filters), schema
    )
    stats_columns = {name: F.col(name) for name in ("n_words", "n_removed", "removed")}
    return unpack_row(deduped_df, **{text_col: F.col("text")}, **stats_columns)


def partition_into_blocks(
    docs_df: DataFrame, text_col: str, id_col: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of `block`, `text` and `row` (the remaining columns), and the total text size in bytes.

    Blocks are assigned by hashing the ID and text. If rows sharing both would exceed the block size, all rows are
    hashed on a generated unique ID instead. That result is materialized so task retries get the same assignment.
    """
    hashed_df = docs_df.select(
        F.xxhash64(id_col, text_col).alias("lot"),
        F.col(text_col).alias("text"),
        pack_row(without=text_col),
    )
    group_sizes_df = hashed_df.groupBy("lot").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    group_bytes = F.zeroifnull("bytes") + F.col("rows") * _BYTES_PER_ROW
    aggregates = (
        F.sum("bytes"),
        F.sum(group_bytes),
        F.max(F.when(F.col("rows") > 1, group_bytes)),
    )
    text_bytes, total_bytes, max_duplicate_bytes = group_sizes_df.agg(
        *map(F.zeroifnull, aggregates)
    ).first()
    if max_duplicate_bytes > block_bytes:
        hashed_df = store(
            hashed_df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
        )
    return (
        hashed_df.select(
            F.pmod("lot", F.lit(total_bytes // block_bytes + 1)).alias("block"),
            "text",
            "row",
        ),
        text_bytes,
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Implements the three deduplication passes over a block."""

    window: int
    sketch: CountMinSketch

    def count(self, block: pa.Table) -> pa.Table:
        """Build the block's local count-min sketch."""
        return self.sketch.messages(
            self._windows(WordSpans(block["text"]))[1], block["block"][0]
        )

    def suspects(self, block: pa.Table, bitmaps: pa.Table) -> pa.Table:
        """Return distinct candidate duplicate fingerprints. `only_in` is the block ID if it has just one occurrence."""
        _, fingerprints = self._windows(WordSpans(block["text"]))
        high, low = fingerprints[
            :, self.sketch.estimated_to_repeat(fingerprints, bitmaps)
        ].view(np.int64)
        order = np.lexsort((low, high))
        runs = run_offsets(high[order], low[order])
        first_indices = order[runs[:-1]]
        only_in = pa.array(
            np.full(len(first_indices), block["block"][0].as_py()),
            mask=np.diff(runs) > 1,
        )
        return pa.table(
            {"high": high[first_indices], "low": low[first_indices], "only_in": only_in}
        )

    def cut(self, block: pa.Table, filters: pa.Table) -> pa.Table:
        """Remove repeated windows from the block's documents. `filters` holds sketch bitmaps and false positives."""
        words = WordSpans(block["text"])
        starts, fingerprints = self._windows(words)
        candidates = self.sketch.estimated_to_repeat(
            fingerprints, filters.select(["slice", "repeated"]).drop_null()
        )
        high, low = fingerprints[:, candidates].view(np.int64)
        duplicates = pa.table(
            {"high": high, "low": low, "start": starts[candidates]}
        ).join(
            filters.select(["high", "low"]).drop_null(),
            ["high", "low"],
            join_type="left anti",
            use_threads=False,
        )
        return _remove_windows(
            block, words, np.sort(duplicates["start"].to_numpy()), self.window
        )

    def _windows(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        starts = window_starts(words.counts, self.window)
        return starts, np.stack(
            [window_hashes(half, self.window)[starts] for half in words.hashes()]
        )


def _remove_windows(
    block: pa.Table, words: WordSpans, starts: np.ndarray, window: int
) -> pa.Table:
    """Merge the windows at `starts` (sorted ascending) into spans, and remove each span and its trailing whitespace."""
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    runs = run_offsets(doc_indices, np.cumsum(np.diff(starts, prepend=0) > window))
    doc_indices = doc_indices[runs[:-1]]
    span_starts = starts[runs[:-1]]
    span_stops = starts[runs[1:] - 1] + window
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[span_starts]
    byte_stops = np.minimum(
        word_starts[span_stops], words.text_offsets[doc_indices + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    texts = binary_array(
        retained_bytes,
        words.text_offsets - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
    ).cast(pa.string())

    removed_spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[doc_indices], span_stops - span_starts],
        ["first_word", "n_words"],
    )
    return pa.table(
        {
            "row": block["row"],
            "text": texts.take(
                pa.array(np.arange(len(block)), mask=block["text"].is_null().to_numpy())
            ),
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(span_stops - span_starts)[span_offsets]
            ),
            "removed": list_array(removed_spans, span_offsets),
        }
    )
