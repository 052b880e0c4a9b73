"""Tests for license scanning against a brute-force search and on edited notices."""

import random
import re
from collections import Counter

import pytest

from rentalmart.llm import jobs
from rentalmart.llm.license_templates import NOTICES, LicenseTemplate
from rentalmart.llm.licenses import scan_licenses
from tests.helpers import collect_multiset, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def brute_force_license_matches(docs):
    for doc_id, text in docs:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = [
            (offset, label)
            for offset in range(len(words))
            for phrase, label in LICENSE_PHRASES.items()
            if words[offset : offset + len(phrase.split())] == phrase.split()
        ]
        offset_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        yield doc_id, len(words), len(matches), *offset_bounds, ",".join(
            sorted({label for _, label in matches})
        )


def test_finds_base_phrases_at_any_offset(spark, small_sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "All rights",
        "reserved.",
        "general_public",
        "License",
        "licenseé",
        "\n",
        "all\xa0",
    ]
    docs = make_edge_case_rows() + read_sample_rows(
        small_sample, "documents", "doc_id", "text"
    )
    docs += [
        (1000 + n, " ".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for n in range(200)
    ]
    docs += [
        (None, "cc by"),
        (5000, "cc by cc by"),
        (5000, "cc by cc by"),
        (5000, f"{generate_text(0, 50_000)} CC BY"),
    ]
    with_conflicting_columns(make_documents_df(spark, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result_df = jobs.find_licenses(spark, str(tmp_path))
    actual = result_df.collect()
    assert Counter(tuple(row)[:6] for row in actual) == Counter(
        brute_force_license_matches(docs)
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in actual)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_merges_adjacent_diagonals_and_ignores_scrambled_words(spark):
    words = [f"w{n}" for n in range(20)]
    cases = {
        "whole, twice": (["x", *words, *words], [(1, 20, 1), (21, 40, 1)]),
        "two inserted": ([*words[:8], "x", "y", *words[8:]], [(0, 21, 20 / 22)]),
        "one dropped, one changed": (
            [*words[:5], *words[6:12], "x", *words[13:]],
            [(0, 18, 18 / 20)],
        ),
        "halves too far apart": ([*words[:10], *"xxxxx", *words[10:]], []),
        "pieces swapped": (
            [
                word
                for offset in (3, 0, 9, 6, 15, 12)
                for word in words[offset : offset + 3]
            ],
            [],
        ),
    }
    docs_df = make_documents_df(
        spark, [(n, " ".join(tokens)) for n, (tokens, _) in enumerate(cases.values())]
    )
    actual = sorted(
        rows(scan_licenses(docs_df, [LicenseTemplate("made-up", " ".join(words))]))
    )
    spans = [
        [(match.first_word, match.last_word, match.score) for match in matches]
        for *_, matches in actual
    ]
    assert spans == [expected for _, expected in cases.values()]


def test_detects_label_of_every_notice(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 9)} {notice.text.upper()}")
            for n, notice in enumerate(NOTICES)
        ],
    )
    labels = collect_multiset(
        scan_licenses(docs_df).selectExpr("doc_id", "explode(matches.label)")
    )
    assert set(enumerate(notice.label for notice in NOTICES)) <= labels.keys()


def test_empty_input_returns_no_matches(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("blank", "...")])
