"""Near-duplicate detection with an LSH forest (Bawa, Condie and Ganesan, WWW 2005) over MinHash signatures.

Each tree sorts the documents by eight MinHash values. Documents that share the first four form a region. A region too
large to compare at once is split into leaves where adjacent entries have the shortest common prefix, so dense regions
are searched at a greater depth than sparse ones.

1. Collapse documents with identical shingle sets into one node.
2. Compare each node with its neighbours in its two largest leaves. This connects groups of any size at linear cost.
3. Search regions that still span several components exhaustively, in tiles, for edges between those components. As a
   result, leaf size never affects recall.

Every edge is verified against the full shingle sets, and tasks emit only enough edges to span their components. With
24 trees, two documents with a similarity of 0.8 fail to share a region with a probability of about 3e-6.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunks,
    run_offsets,
    mix_bits,
    span_indices,
)
from rentalmart.llm.components import component_labels, relabel, with_component_id
from rentalmart.llm.frames import map_groups, row_key, store, unpack_row, pack_row
from rentalmart.llm.tiles import TILE_KEYS, assign_tiles, candidate_pair_mask
from rentalmart.llm.words import WordSpans, window_hashes, window_starts
from rentalmart.operators.numbering import top_n_per_group
from rentalmart.operators.skew import (
    get_group_limit,
    build_lookup_table,
    hint_sort_merge_join,
)
from rentalmart.workspace import short_lived_tables

# A signature keeps 16 bits of each MinHash value, so a tree's eight values fit in two longs: `head` and `tail`.
_TREE_DEPTH = 8
_LEAVES_PER_NODE = 2
# A document occupies one leaf or block slot per this many shingles, which bounds task memory.
_SHINGLES_PER_SLOT = 4096
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class LSHForest:
    """Similarity settings and search operations for near-duplicate detection.

    Each document is represented by its distinct shingles of `shingle_words` words, after lowercasing A-Z. A shorter
    document becomes a single shingle. Two documents are connected if their Jaccard similarity is at least `threshold`.
    `miss_rate` is the false negative rate for pairs exactly at the threshold. `leaf_size` affects only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 4e-6
    leaf_size: int = 128

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and self.leaf_size > 1
        ):
            raise ValueError(f"Invalid settings: {self}")

    @property
    def trees(self) -> int:
        """The number of trees required to achieve `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold ** (_TREE_DEPTH // 2))
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
        words = WordSpans(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(words.hashes()[0], np.repeat(words.offsets[1:], padding), 0)
        counts = words.counts + padding
        shingles = window_hashes(hashes, self.shingle_words)[
            window_starts(counts, self.shingle_words)
        ]
        offsets = lengths_to_offsets(np.maximum(counts - self.shingle_words + 1, 0))
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        unique_indices = run_offsets(
            shingles, np.repeat(np.arange(len(texts)), np.diff(offsets))
        )[:-1]
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, digest and MinHash signature of each text's shingle set. Empty sets have a null digest."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None
            for a, b in pairwise(offsets.tolist())
        ]
        # Shingle hashes are already uniform, so multiplying by an odd number is a sufficient permutation.
        multipliers = (
            mix_bits(
                np.arange(1, self.trees * _TREE_DEPTH + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(texts), len(multipliers)), ">u2")
        signatures[sizes > 0] = np.stack(minhashes, axis=1)
        packed = binary_array(
            signatures.view(np.uint8).ravel(),
            np.arange(len(texts) + 1) * 2 * len(multipliers),
        )
        fields = [sizes, pa.array(digests, pa.binary()), packed]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "signature"])

    def leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split sorted tree entries into leaves, dropping only entries known to be in singleton regions."""
        for entries in batches:
            tree, head, tail, node, slots = (
                entries[name].to_numpy() for name in entries.schema.names
            )
            region_offsets = run_offsets(tree, head)
            slot_offsets = lengths_to_offsets(slots)
            # The higher the first differing bit of two tails, the shorter their common prefix.
            divergence = (tail ^ np.roll(tail, 1)).view(np.uint64)
            split_points = []
            for region in np.flatnonzero(
                np.diff(slot_offsets[region_offsets]) > self.leaf_size
            ):
                start = region_offsets[region]
                stop = region_offsets[region + 1]
                while (
                    slot_offsets[stop] - slot_offsets[start] > self.leaf_size
                    and stop - start > 2
                ):
                    last = max(
                        np.searchsorted(
                            slot_offsets,
                            slot_offsets[start] + self.leaf_size,
                            side="right",
                        )
                        - 1,
                        start + 2,
                    )
                    first = max((start + last) // 2, start + 2)
                    start = last - np.argmax(divergence[first : last + 1][::-1])
                    split_points.append(start)
            leaf_offsets = np.sort(
                np.append(region_offsets, np.array(split_points, np.int64))
            )
            sizes = np.diff(leaf_offsets)
            # Derive the leaf id from its members so the same documents aren't compared again in another tree.
            leaf_ids = np.add.reduceat(
                mix_bits(~node.view(np.uint64)), leaf_offsets[:-1]
            ).view(np.int64)
            may_share_region = np.repeat(
                np.diff(region_offsets) > 1, np.diff(region_offsets)
            )
            may_share_region[[0, -1]] = True
            leaf_entries = entries.drop_columns("tail").append_column(
                "leaf", pa.array(np.repeat(leaf_ids, sizes))
            )
            yield leaf_entries.append_column(
                "neighbours", pa.array(np.repeat(sizes - 1, sizes))
            ).filter(may_share_region)

    def screen(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the rows that have a candidate match in their tile, so text is fetched only for those rows."""
        has_candidate = np.zeros(len(batch), bool)
        for members, _ in self._candidates(batch, offsets):
            has_candidate[members] = True
        yield batch.filter(has_candidate)

    def confirm(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidate pairs and yield spanning edges between labels. Skip pairs already connected."""
        labels = batch["label"].to_numpy()
        sources = []
        targets = []
        for members, candidates in self._candidates(batch, offsets):
            shingles, shingle_offsets = self.shingle_sets(batch["text"].take(members))
            tile_labels = labels[members]
            for i, candidate_mask in enumerate(candidates):
                candidate_indices = np.flatnonzero(
                    candidate_mask & (tile_labels != tile_labels[i])
                )
                if len(candidate_indices):
                    matched_labels = np.unique(
                        tile_labels[
                            candidate_indices[
                                self._similar(
                                    shingles, shingle_offsets, i, candidate_indices
                                )
                            ]
                        ]
                    )
                    sources += [tile_labels[i]] * len(matched_labels)
                    targets += matched_labels.tolist()
                    tile_labels[np.isin(tile_labels, matched_labels)] = tile_labels[i]
        yield pa.record_batch(
            {
                "source": pa.array(sources, pa.int64()),
                "target": pa.array(targets, pa.int64()),
            }
        )

    def _candidates(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's candidate row indices and the boolean matrix of their candidate pairs."""
        size, label, side, tree = (
            batch[name].to_numpy() for name in ("size", "label", "side", "tree")
        )
        signatures = (
            flatten_bytes(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)
        )
        heads = signatures.view(np.uint64)[:, ::2]
        # Prune pairs whose signature agreement is six standard deviations below that expected at the threshold.
        expected_matches = signatures.shape[1] * self.threshold
        min_matches = (
            expected_matches
            - 6 * math.sqrt(expected_matches * (1 - self.threshold))
            - 2
        )
        for start, stop in pairwise(offsets.tolist()):
            tile = slice(start, stop)
            size_mask = size[tile, None] + 1 > self.threshold * size[tile]
            pairs = (
                candidate_pair_mask(side[tile])
                & (label[tile, None] != label[tile])
                & size_mask
                & size_mask.T
            )
            left, right = np.argwhere(pairs).T + start
            seen_in_earlier_tree = (
                heads[left, : tree[start]] == heads[right, : tree[start]]
            ).any(axis=1)
            pairs[pairs] = ~seen_in_earlier_tree & (
                (signatures[left] == signatures[right]).sum(axis=1) >= min_matches
            )
            if pairs.any():
                candidate_indices = np.flatnonzero(
                    pairs.any(axis=0) | pairs.any(axis=1)
                )
                yield candidate_indices + start, pairs[
                    np.ix_(candidate_indices, candidate_indices)
                ]

    def _similar(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        index: int,
        candidate_indices: np.ndarray,
    ) -> np.ndarray:
        query_set = shingles[offsets[index] : offsets[index + 1]]
        sizes = np.diff(offsets)[candidate_indices]
        candidate_sets = shingles[span_indices(offsets[candidate_indices], sizes)]
        overlap = np.add.reduceat(
            query_set.take(np.searchsorted(query_set, candidate_sets), mode="clip")
            == candidate_sets,
            lengths_to_offsets(sizes)[:-1],
        )
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            overlap * threshold.denominator
            >= (len(query_set) + sizes - overlap) * threshold.numerator
        )


def near_duplicate_groups(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Group near duplicates, returning the integer id, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and rows with that id are marked `kept`. Text that
    is null or has no words matches nothing. Each row is matched on its own text, even if its id is duplicated or null;
    a component with only null ids has a null `component_id`. Other columns are ignored, and empty input produces an
    empty result. Text is never truncated.
    """
    groups = _compute_duplicate_groups(docs, forest, text_col, id_col)
    return groups.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks `kept`, with all columns, deduplicated by id and text."""
    groups = _compute_duplicate_groups(docs, forest, text_col, id_col)
    sort_key = F.xxhash64(F.col("row").cast("string"))
    rows = deduplicate_hot_keys(
        docs.select(row_key(id_col, text_col), pack_row()), groups, sort_key
    )
    rows = rows.join(
        hint_sort_merge_join(groups.filter("kept").select("key")), "key", "left_semi"
    )
    return unpack_row(top_n_per_group(rows, ["key"], [sort_key], 1))


def deduplicate_hot_keys(df: DataFrame, keys: DataFrame, order_by: Column) -> DataFrame:
    """Reduce skew in `df` before a join on `key` that needs only the first row per key by `order_by`.

    `keys` is a narrow DataFrame with the key of every row. If any key exceeds the session's group limit, tasks drop
    duplicates before the shuffle. This costs an extra sort of all rows, so `df` is otherwise returned unchanged.
    """
    hot_keys = (
        keys.groupBy("key")
        .count()
        .filter(F.col("count") > get_group_limit(df.sparkSession))
    )
    return (
        df
        if hot_keys.isEmpty()
        else top_n_per_group(df, ["key"], [order_by], 1).drop("position")
    )


def _compute_duplicate_groups(
    docs: DataFrame, forest: LSHForest, text_col: str, id_col: str
) -> DataFrame:
    @F.arrow_udf("size long, digest binary, signature binary")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(forest.describe, iter_chunks(texts, _CHUNK_BYTES))

    texts = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col),
        F.col(text_col).alias("text"),
    )
    with short_lived_tables(docs.sparkSession):
        signatures = texts.select(
            "id", "key", compute_signatures.asNondeterministic()("text").alias("set")
        )
        rows = store(
            signatures.select(
                "id", "key", "set.*", F.monotonically_increasing_id().alias("own")
            )
        )
        node_by_digest = build_lookup_table(
            rows.dropna(subset="digest"), ["digest"], F.min("own").alias("node")
        )
        nodes = rows.join(node_by_digest, "digest").filter(
            F.col("own") == F.col("node")
        )
        nodes = store(nodes.select("node", "key", "size", "signature"))

        entries = store(_find_candidate_entries(nodes, forest))
        candidate_nodes = nodes.join(build_lookup_table(entries, ["node"]), "node")
        # Rows with the same key have the same text, so it doesn't matter which one is kept.
        texts = deduplicate_hot_keys(texts, rows, F.col("id"))
        node_details = store(
            hint_sort_merge_join(candidate_nodes)
            .join(texts, "key")
            .dropDuplicates(["key"])
            .drop("id", "key")
        )
        leaf_labels = component_labels(_find_leaf_edges(entries, node_details, forest))
        entries = relabel(entries.withColumn("label", F.col("node")), leaf_labels)
        region_labels = component_labels(
            _find_region_edges(entries, node_details, forest)
        )

        labelled = rows.join(node_by_digest, "digest", "left").withColumn(
            "label", F.coalesce("node", "own")
        )
        labelled = store(
            relabel(
                relabel(labelled.select("id", "key", "size", "label"), leaf_labels),
                region_labels,
            )
        )
        return store(with_component_id(labelled), lasting=True)


def _find_candidate_entries(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Sort the trees and return each node's region (`tree`, `head`) and `leaf`, skipping known singleton regions."""

    def extract_long(offset: int) -> Column:
        hex_digits = F.hex(
            F.col("signature").substr(
                F.col("tree") * (2 * _TREE_DEPTH) + (offset + 1), F.lit(_TREE_DEPTH)
            )
        )
        return F.conv(hex_digits, 16, -10).cast("long")

    entries = nodes.withColumn(
        "tree", F.explode(F.lit(list(range(forest.trees))))
    ).select(
        "tree",
        extract_long(0).alias("head"),
        extract_long(_TREE_DEPTH).alias("tail"),
        "node",
        F.least(
            F.ceil(F.col("size") / _SHINGLES_PER_SLOT), F.lit(forest.leaf_size)
        ).alias("places"),
    )
    sort_keys = ["tree", "head", "tail", F.xxhash64("tree", "node")]
    return (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            forest.leaves,
            "tree int, head long, node long, places long, leaf long, neighbours long",
        )
    )


def _find_leaf_edges(
    entries: DataFrame, node_details: DataFrame, forest: LSHForest
) -> DataFrame:
    largest_leaves = top_n_per_group(
        entries.filter("neighbours > 0"),
        ["node"],
        [F.desc("neighbours"), "tree"],
        _LEAVES_PER_NODE,
    )
    members = (
        largest_leaves.select("node", "leaf")
        .distinct()
        .join(hint_sort_merge_join(node_details), "node")
    )
    members = members.withColumns(
        {"label": F.col("node"), "side": F.lit(0), "tree": F.lit(0)}
    )
    return map_groups(members, ["leaf"], forest.confirm, "source long, target long")


def _find_region_edges(
    entries: DataFrame, node_details: DataFrame, forest: LSHForest
) -> DataFrame:
    """Find edges between different components within each region.

    A region's largest component is marked `settled` if it spans several blocks, which aren't compared with each other.
    """
    members = entries.select(
        F.xxhash64("tree", "head").alias("bucket"), "tree", "node", "label", "places"
    )
    component_slots = members.groupBy("bucket", "label").agg(
        F.sum("places").alias("places")
    )
    settled_slots = F.when(
        F.max("places") > forest.leaf_size, F.max("places")
    ).otherwise(0)
    regions = build_lookup_table(
        component_slots,
        ["bucket"],
        F.count("*").alias("components"),
        F.when(settled_slots > 0, F.max(F.struct("places", "label"))["label"]).alias(
            "settled"
        ),
        F.ceil(settled_slots / forest.leaf_size).alias("settled_blocks"),
        F.ceil((F.sum("places") - settled_slots) / forest.leaf_size).alias("blocks"),
    )
    members = members.join(store(regions.filter("components > 1")), "bucket").join(
        node_details.drop("text"), "node"
    )
    tiled = assign_tiles(members).select(
        *TILE_KEYS, "side", "tree", "node", "label", "size", "signature"
    )

    candidates = map_groups(tiled, TILE_KEYS, forest.screen, tiled.schema)
    with_texts = candidates.join(
        hint_sort_merge_join(node_details.select("node", "text")), "node"
    )
    return map_groups(with_texts, TILE_KEYS, forest.confirm, "source long, target long")
