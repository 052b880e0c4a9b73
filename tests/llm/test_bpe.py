"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
from collections import Counter

import pytest
import tiktoken

from rentalmart.llm import bpe, jobs
from rentalmart.operators.frames import create_small_df
from tests.helpers import collect_multiset, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_encoding_matches_tiktoken(spark, ranks, docs):
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    encoding = build_tiktoken_encoding(ranks)
    result = bpe.decode(bpe.encode(docs_df, ranks), ranks).collect()
    assert Counter(tuple(row)[:-2] for row in result) == collect_multiset(docs_df)
    for row in result:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_matches_tiktoken_on_edge_cases_whitespace_and_long_words(spark, ranks):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0 　\x00\x7f",
        "  ",
        "'s",
        "'LL",
        "é",
        "é",
        "漢",
        "😀",
        "٣",
        "½",
        *"ab1.!",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        "<|endoftext|>",
        " " * 999 + "x",
        *("a" * length for length in (255, 256, 257, 20_001)),
    ]
    texts += ["".join(rng.choices("etaoin", k=length)) for length in (256, 5000)]
    assert_encoding_matches_tiktoken(
        spark, ranks, make_edge_case_rows() + list(enumerate(texts))
    )


def test_handles_lower_rank_pairs_after_merge_and_unreachable_tokens(spark):
    tokens = [bytes([value]) for value in range(256)] + [
        b"aab",
        b"abab",
        b"ab",
        b"aa",
        b"ba",
        b"bbb",
        b"aaaa",
    ]
    rng = random.Random(1)
    texts = ["bbb", "bbbb"] + [
        "".join(rng.choices("ab", k=rng.choice([3, 9, 300]))) for _ in range(90)
    ]
    assert_encoding_matches_tiktoken(
        spark,
        {token: rank for rank, token in enumerate(tokens)},
        list(enumerate(texts)),
    )


def test_decodes_unknown_ids_to_null_and_partial_characters_to_bytes(spark, ranks):
    token_id_lists = [None, [], [ranks[b"\xc3"]], [0, None], [0, len(ranks)]]
    decoded = bpe.decode(
        create_small_df(
            spark, list(enumerate(token_id_lists)), "n int, token_ids array<int>"
        ),
        ranks,
    )
    assert sorted(rows(decoded.drop("token_ids"))) == list(
        enumerate([b"", b"", b"\xc3", None, None])
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, ranks, docs):
    assert_encoding_matches_tiktoken(spark, ranks, docs)


def test_sample_digests_match_tiktoken(spark, small_sample, ranks):
    encoding = build_tiktoken_encoding(ranks)
    expected = Counter()
    for doc_id, text in read_sample_rows(small_sample, "documents", "doc_id", "text"):
        token_ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected[doc_id, len(token_ids), *digests] += 1
    assert collect_multiset(jobs.tokenize_and_decode(spark, small_sample)) == expected
