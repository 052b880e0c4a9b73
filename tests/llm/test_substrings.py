"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import hashlib
from collections import Counter

import pytest

from rentalmart.llm import jobs
from rentalmart.llm.substrings import partition_into_blocks, remove_repeated_passages
from tests.helpers import collect_multiset, rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(docs, window_size):
    def get_ngrams(words):
        return [
            tuple(words[offset : offset + window_size])
            for offset in range(len(words) - window_size + 1)
        ]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words)
    )
    for doc_id, words in tokenized_docs:
        removed_offsets = {
            offset + n
            for offset, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for n in range(window_size)
        }
        yield doc_id, len(words), len(removed_offsets), " ".join(
            word for offset, word in enumerate(words) if offset not in removed_offsets
        )


# An undersized sketch flags every window as a candidate, an oversized sketch has many slices, and a low message limit forces a relay stage.
@pytest.mark.parametrize(
    "counters_per_window, most_messages",
    [(0.001, 512), (12, 512), (1500, 512), (12, 2)],
)
def test_result_is_independent_of_sketch_size(
    spark, counters_per_window, most_messages
):
    passage = generate_text(0, 12)
    docs = make_edge_case_rows() + [
        (n, f"{generate_text(n, n % 7)} {passage}\n{generate_text(100 + n, n % 5)}")
        for n in range(1, 40)
    ]
    docs += [
        (50, generate_text(50, 40)),
        (51, replace_words(generate_text(50, 40), 7, 16, 26)),
        (52, "la " * 8),
        (53, "li " * 9),
    ]
    docs += [
        (54, passage.upper()),
        (55, " ".join(dict(make_edge_case_rows())[910].split()[-8:])),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    result_rows = remove_repeated_passages(
        docs_df,
        8,
        counters_per_window=counters_per_window,
        block_bytes=100_000,
        most_messages=most_messages,
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result_rows
    )
    assert actual == Counter(brute_force_substring_dedup(docs, 8))
    assert {row["a.b"] + row.block + row.row for row in result_rows} == {"mine" * 3}


def test_distributes_duplicates_with_null_ids_across_blocks(spark):
    docs = (
        [(None, generate_text(0, 20))] * 200
        + [(None, None)] * 100
        + [(n, generate_text(n, 20)) for n in range(1, 300)]
    )
    docs_df = make_documents_df(spark, docs)
    block_sizes = collect_multiset(
        partition_into_blocks(docs_df, "text", "doc_id", block_bytes=10_000)[0].select(
            "block"
        )
    )
    assert len(block_sizes) > 8 and max(block_sizes.values()) < 100
    deduplicated_df = remove_repeated_passages(docs_df, 8, block_bytes=10_000)
    assert collect_multiset(
        deduplicated_df.selectExpr("doc_id", "n_words", "n_removed", "nvl(text, '')")
    ) == Counter(brute_force_substring_dedup(docs, 8))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [
        (1, " Title\n\nx y z\n\tBody  é\nx y\tz\n"),
        (2, " not\trepeated "),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, docs), window=3)
    assert sorted(rows(deduplicated_df.select("doc_id", "text", "removed"))) == [
        (1, " Title\n\nBody  é\n", [(1, 3), (6, 3)]),
        *((*doc, []) for doc in docs[1:]),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "too short")]])
def test_input_without_full_window_is_unchanged(spark, docs):
    assert (
        rows(
            remove_repeated_passages(make_documents_df(spark, docs)).select(
                "doc_id", "text"
            )
        )
        == docs
    )


def test_sample_matches_brute_force_with_single_file_scan(spark, small_sample):
    expected = brute_force_substring_dedup(
        read_sample_rows(small_sample, "documents", "doc_id", "text"), 35
    )
    result_df = jobs.cut_repeated_passages(spark, small_sample)
    assert collect_multiset(result_df) == Counter(
        (*fields, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *fields, remaining_text in expected
    )
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
        .count("FileScan")
        == 1
    )
