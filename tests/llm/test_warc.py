"""Tests for WARC round trips and for the capture index against an in-memory sort."""

import base64
import gzip
import hashlib
from collections import Counter
from io import BytesIO
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentalmart.llm import jobs
from rentalmart.llm.capture_index import (
    build_index,
    summarize_capture_history,
    merge_runs,
    resolve_revisits,
    url_key,
)
from rentalmart.llm.warc import read_archives, read_manifest, write_archives
from rentalmart.llm.warc_records import ArchiveError, pack_record, read_records
from rentalmart.operators.frames import create_small_df
from tests.helpers import collect_multiset, rows
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_edge_case_pages_round_trip_and_revisits_resolve_to_largest_id(spark, tmp_path):
    # The URL and payload that mimic WARC record headers are synthetic test data.
    header_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.example/", "same", 3),
        (2, None, "same", 3),
        (3, "http://b.example\r\nPage-ID: 7", "same", None),
        (None, "", "same", 3),
        (4, "http://a.example/", None, 5),
        (5, "http://a.example/", "", None),
        (6, "http://ü.example/", header_like_html, None),
        (6, "http://ü.example/", header_like_html, None),
        (7, "no address", generate_text(0, 300_000), None),
        (None, None, "alone", None),
    ]
    archive_dir = tmp_path / "archives [1] %20"
    pages_df = with_conflicting_columns(
        create_small_df(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    )
    manifest_df = write_archives(
        pages_df.repartition(2), str(archive_dir), archive_bytes=900
    )
    assert manifest_df.count() > 2
    (archive_dir / "left-by-a-lost-executor.warc.gz").write_bytes(b"\x1f")

    captures_df = read_archives(read_manifest(spark, str(archive_dir)))
    responses_df = captures_df.filter("record_type = 'response'").select(
        "page_id", "payload"
    )
    assert collect_multiset(responses_df) == Counter(
        (page_id, (html or "").encode())
        for page_id, _, html, original_id in pages
        if not original_id
    )
    index_rows = resolve_revisits(build_index(captures_df)).collect()
    actual = Counter(
        (row.page_id, row.payload_bytes, row.payload_digest, row.original_page_id)
        for row in index_rows
    )
    assert actual == Counter(
        (page_id, len((html or "").encode()), digest(html), original_id)
        for page_id, _, html, original_id in pages
    )
    for row in index_rows:
        gzip_member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_hot_url_history_stays_sorted_across_runs_pages_and_ranges(spark, location):
    pages = [
        (n, f"https://www.h{n % 7 * (n % 3)}.example/p/", f"version {n % 5}")
        for n in range(400)
    ]
    pages_df = create_small_df(spark, pages, PAGES_SCHEMA).repartition(5)
    timestamp_col = F.timestamp_seconds(F.col("page_id") * 7919 % 300)
    captures_df = read_archives(
        write_archives(pages_df, location, timestamp_col, revisit_from_bytes=99)
    )
    assert collect_multiset(captures_df.select("record_type")) == {("response",): 400}

    index_df = build_index(
        captures_df.withColumn("_", F.explode(F.array_repeat(F.lit(0), 4))).drop("_"),
        150,
        page_lines=3,
    )
    actual = sorted(rows(index_df.select("position", "url_key", "timestamp")))
    format_timestamp = "19700101000{}{:02}".format
    expected = sorted(
        (url_key(url), format_timestamp(*divmod(page_id * 7919 % 300, 60)))
        for page_id, url, _ in pages * 4
    )
    assert actual == [(position, *entry) for position, entry in enumerate(expected)]
    hot_url_history = (
        summarize_capture_history(index_df).filter("first_position = 0").first()
    )
    assert (
        hot_url_history.url_key,
        hot_url_history.captures,
        hot_url_history.versions,
    ) == ("example,h0)/p", 688, 5)


def test_empty_input_returns_empty_index(spark, location):
    assert build_index(
        read_archives(
            write_archives(create_small_df(spark, [], PAGES_SCHEMA), location)
        )
    ).isEmpty()


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted)))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://m.example.com:8080", "com,example,m:8080)/"),
        ("not a\turl", "not%20a%09url"),
        (None, "-"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-5], lambda data: data[:-5] + b"\xff" * 5, gzip.compress],
)
def test_rejects_corrupt_archive(damage):
    # The corruption is simulated for this test.
    with pytest.raises(ArchiveError):
        list(
            read_records(
                BytesIO(
                    damage(pack_record({"WARC-Type": "response"}, b"page", level=1))
                )
            )
        )


def test_archives_sample_pages(spark, small_sample):
    pages = read_sample_rows(small_sample, "pages", "page_id", "html")
    expected = Counter(
        (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, html in pages
    )
    assert (
        collect_multiset(
            jobs.archive_pages(spark, small_sample).drop("url_key", "position")
        )
        == expected
    )
