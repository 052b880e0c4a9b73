"""Byte-level BPE implemented in SQL, with a separate DuckDB database for each partition.

Encoding explodes the partition's distinct words into one row per token and position. A recursive query joins those rows
to the merge table and merges the leftmost lowest-ranked pair in every word, until no mergeable pairs remain.
Decoding joins token ids to the vocabulary and concatenates the bytes in position order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Mapping

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.arrays import (
    binary_array,
    to_contiguous_array,
    flatten_bytes,
    list_array,
    list_lengths,
    iter_chunks,
    span_indices,
)
from rentalmart.llm.frames import unpack_row, pack_row

# Pre-tokenization regex used by the published 50k byte-level vocabularies to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 2 << 20
_CHUNK_TOKENS = 200_000
_MAX_CACHE_BYTES = 16 << 20
# The query scans all of a word's rows once per merge, so its cost is quadratic in the word's length.
_MAX_SQL_WORD_LENGTH = 256

# Each row holds the token spanning bytes `start` to `stop` and the next token's id. A merge drops the pair's left row,
# extends its right row, and updates `following` on the preceding row. A merged token's id is also its merge rank.
_MERGE_SQL = """
WITH RECURSIVE parts(word, start, stop, token, following, finished) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL (
        WITH chosen AS (
            SELECT word, min((merged::BIGINT << 32) + (start << 16) + stop) AS pair
            FROM parts JOIN merges ON (token::BIGINT << 32) + following = halves
            WHERE NOT finished
            GROUP BY word
        ), pairs AS (
            SELECT word, (pair >> 32)::INT AS merged, (pair >> 16 & 65535)::INT AS head, (pair & 65535)::INT AS seam
            FROM chosen
        )
        SELECT word, if(start = seam, head, start), stop, if(start = seam, merged, token),
               if(stop = head, merged, following), merged IS NULL
        FROM parts LEFT JOIN pairs USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM head
    )
)
SELECT word, token FROM parts WHERE finished ORDER BY word, start
"""

_DECODE_SQL = """
SELECT document, unhex(string_agg(digits, '' ORDER BY position)) AS bytes, count(*) AS tokens
FROM occurrences JOIN vocabulary USING (token)
GROUP BY document
"""


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a local `.tiktoken` file. A token's rank is also its id.

    `path` defaults to `byte_bpe_50k.tiktoken` in the directory set by the TOKENIZER_DIR environment variable.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, vocab_file))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add or replace `token_ids` with the encoding of the full text, matching tiktoken without special tokens.

    Null or empty text produces no tokens. Rows are encoded independently without a shuffle, so duplicate rows,
    null ids and empty DataFrames pass through.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as database:
            encoder = _Encoder(database, ranks)
            for texts in batches:
                yield from map(encoder.encode, iter_chunks(texts, _CHUNK_BYTES))

    return docs.withColumn("token_ids", _evaluate_once(encode_udf, text_col))


def decode(
    docs: DataFrame, ranks: Mapping[bytes, int], token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from the token ids, which may contain partial UTF-8 characters.

    The value is empty for a null or empty list, and null if any id is null or out of vocabulary.
    """

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as database:
            yield from map(_Decoder(database, ranks).decode, batches)

    return docs.withColumn("decoded", _evaluate_once(decode_udf, token_ids_col))


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Combine `encode` and `decode` in a single UDF, using one Python worker per task instead of two."""

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect() as database:
            encoder = _Encoder(database, ranks)
            decoder = _Decoder(database, ranks)
            for texts in batches:
                for token_ids in map(encoder.encode, iter_chunks(texts, _CHUNK_BYTES)):
                    yield pa.StructArray.from_arrays(
                        [token_ids, decoder.decode(token_ids)], ["token_ids", "decoded"]
                    )

    round_trip_df = docs.select(
        pack_row(), _evaluate_once(round_trip_udf, text_col).alias("both")
    )
    return unpack_row(
        round_trip_df, token_ids=F.col("both.token_ids"), decoded=F.col("both.decoded")
    )


def _evaluate_once(udf: Callable[..., Column], input_col: str) -> Column:
    """Call an expensive UDF as nondeterministic so Spark doesn't re-evaluate it in every expression that uses it."""
    return udf.asNondeterministic()(input_col)


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database that is limited to the task's single core and never spills to disk."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class _TokenCache:
    """Tokenizes each distinct string once and caches the results up to a fixed size."""

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.ListArray],
        initial_tokens: Mapping[bytes, int],
    ) -> None:
        self._tokenize = tokenize
        self._strings = pa.array(initial_tokens.keys(), pa.binary())
        self._tokens = list_array(
            pa.array(initial_tokens.values(), pa.int32()),
            np.arange(len(initial_tokens) + 1),
        )

    def joined_tokens(self, strings: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Tokenize `strings` and return one concatenated token list per group delimited by `offsets`."""
        dict_encoded = strings.dictionary_encode()
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        matches = pc.index_in(self._strings, dict_encoded.dictionary)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(
            len(cache_misses)
        )

        tokens = pa.concat_arrays([self._tokens, self._tokenize(cache_misses)])
        if self._strings.nbytes + tokens.nbytes <= _MAX_CACHE_BYTES:
            self._strings, self._tokens = (
                pa.concat_arrays([self._strings, cache_misses]),
                tokens,
            )
        tokens_per_string = tokens.take(cache_indices[dict_encoded.indices.to_numpy()])
        return list_array(
            tokens_per_string.values, tokens_per_string.offsets.to_numpy()[offsets]
        )


class _Encoder:
    """Encodes the texts of one partition."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: Mapping[bytes, int]
    ) -> None:
        self._database, self._ranks = database, ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._chunks = _TokenCache(self._tokenize_chunks, {})
        # Seed the cache with the vocabulary, since a word that is already a token needs no merges.
        self._words = _TokenCache(self._tokenize_words, ranks)
        database.from_arrow(_build_merge_table(ranks)).create("merges")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts in chunks, splitting between a visible ASCII character and a space, which no word can span."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._chunks.joined_tokens(
            binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _tokenize_chunks(self, chunks: pa.Array) -> pa.ListArray:
        chunk_words = [
            self._split(chunk.decode(errors="replace"))
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        words = pa.array(chunk_words, pa.list_(pa.binary()))
        return self._words.joined_tokens(words.values, words.offsets.to_numpy())

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > _MAX_SQL_WORD_LENGTH
        sql_tokens = self._contract(words.filter(~is_long))
        heap_tokens = [
            _encode_long_word(word, self._ranks)
            for word in words.filter(is_long).to_pylist()
        ]
        indices = (
            np.where(is_long, len(sql_tokens) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays(
            [sql_tokens, pa.array(heap_tokens, sql_tokens.type)]
        ).take(indices)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        byte_table = pa.table(
            {
                "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
                "start": span_indices(np.zeros_like(lengths), lengths).astype(np.int32),
                "token": tokens,
                "following": next_tokens,
            }
        )
        token_table = (
            self._database.register("letters", byte_table)
            .sql(_MERGE_SQL)
            .to_arrow_table()
        )
        offsets = np.searchsorted(
            token_table["word"].to_numpy(), np.arange(len(words) + 1)
        )
        return list_array(to_contiguous_array(token_table["token"]), offsets)


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs that merge into another token. `halves` packs both ids into one join key."""
    pair_keys, merged_ids = [], []
    for token, rank in ranks.items():
        for boundary in range(1, len(token)):
            if token[:boundary] in ranks and token[boundary:] in ranks:
                pair_keys.append(
                    (ranks[token[:boundary]] << 32) + ranks[token[boundary:]]
                )
                merged_ids.append(rank)
    return pa.table(
        {
            "halves": pa.array(pair_keys, pa.int64()),
            "merged": pa.array(merged_ids, pa.int32()),
        }
    )


def _encode_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word with the same merge order as `_MERGE_SQL`, using a heap to scale to words of any length."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (pair := word[start_by_stop[boundary] : stop_by_start[boundary]])
            in ranks
        ):
            heapq.heappush(
                heap,
                (
                    ranks[pair],
                    start_by_stop[boundary],
                    boundary,
                    stop_by_start[boundary],
                ),
            )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == boundary and stop_by_start.get(boundary) == stop:
            del stop_by_start[boundary], start_by_stop[boundary]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


class _Decoder:
    """Decodes the token id lists of one partition."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: Mapping[bytes, int]
    ) -> None:
        self._database = database
        vocabulary = {
            "token": pa.array(ranks.values(), pa.int32()),
            "digits": [token.hex() for token in ranks],
        }
        database.from_arrow(pa.table(vocabulary)).create("vocabulary")

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        texts = [
            text
            for chunk in iter_chunks(token_ids, _CHUNK_TOKENS)
            for text in self._spell(chunk)
        ]
        return pa.array(texts, pa.binary())

    def _spell(self, token_ids: pa.ListArray) -> list[bytes | None]:
        lengths = list_lengths(token_ids)
        tokens = token_ids.flatten()
        occurrences = pa.table(
            {
                "document": np.repeat(
                    np.arange(len(token_ids), dtype=np.int32), lengths
                ),
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        texts = [None if length else b"" for length in lengths]
        for doc_index, text, n_matched in (
            self._database.register("occurrences", occurrences)
            .execute(_DECODE_SQL)
            .fetchall()
        ):
            if n_matched == lengths[doc_index]:
                texts[doc_index] = text
        return texts
