"""Build a globally sorted index of web captures with an external merge sort (Knuth, TAOCP volume 3, section 5.4).

1. Each task formats its captures as CDXJ lines, `url_key timestamp {details}`, and writes them as sorted runs.
2. Evenly spaced samples from all runs determine the range bounds, with one key range per shuffle partition. Bounds
   are full lines, so the captures of a single URL can span several ranges.
3. Each range receives its slice of every run, in pages, and merges them with a loser tree. Pages arrive in the order
   in which the merge exhausts their predecessors, so a task buffers one page per run regardless of the range's size.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.frames import store
from rentalmart.llm.warc_records import escape_uri
from rentalmart.operators.numbering import with_row_number
from rentalmart.operators.skew import build_lookup_table, get_shuffle_partitions
from rentalmart.workspace import short_lived_tables

_SAMPLES_PER_RUN = 64
_BATCH_LINES = 4096
_URL = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?]*@)?(?P<host>[^/?]*?)(?P<port>:\d*)?(?P<path>/[^?]*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_PAGE_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "follows": pa.string(),
        "size": pa.int32(),
        "lines": pa.list_(pa.string()),
    }
)


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style sort key that keeps a site's pages adjacent, e.g. `com,example)/a?x=1`.

    The key is lowercase, omits the scheme, user info, `www.`, default port, fragment and trailing slash, and has sorted
    query parameters. Non-URL input is only escaped and lowercased, and null or empty input returns `-`.
    """
    escaped = escape_uri((url or "").strip()).lower()
    base_url, _, query = escaped.partition("#")[0].partition("?")
    if not (parts := _URL.fullmatch(base_url)):
        return escaped or "-"
    host = ",".join(reversed(parts["host"].strip(".").removeprefix("www.").split(".")))
    port = (
        ""
        if parts["port"] in (None, ":", _DEFAULT_PORTS.get(parts["scheme"]))
        else parts["port"]
    )
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{host}{port}){(parts['path'] or '').rstrip('/') or '/'}{'?' if sorted_query else ''}{sorted_query}"


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """K-way merge sorted runs with a loser tree, which replays only one leaf-to-root path per output line."""
    n_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(i: int, j: int) -> bool:
        return heads[j] is None or heads[i] is not None and heads[i] < heads[j]

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in reversed(range(1, n_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def build_index(
    captures_df: DataFrame, run_lines: int = 100_000, page_lines: int = 128
) -> DataFrame:
    """Build an index of the `warc.read_archives` rows, without payloads, sorted by `url_key` and `timestamp`.

    `position` is a global zero-based row number, so each URL's history occupies a contiguous range, oldest capture
    first. `timestamp` is the capture date as 14 digits, or zeros if it is missing. Ties are broken by the remaining
    columns, and duplicate rows are preserved. The three added columns replace existing columns of the same name, and
    empty input produces an empty index. `run_lines` and `page_lines` limit memory use and don't affect the result.
    """
    spark = captures_df.sparkSession
    captures_df = captures_df.drop("payload", "url_key", "timestamp", "position")
    details = F.to_json(F.struct("*")).alias("details")

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        for run in batched(
            (
                f"{url_key(url)} {_format_timestamp(date)} {meta}"
                for url, date, meta in rows
            ),
            run_lines,
        ):
            lines = sorted(run)
            step = math.ceil(len(run) / _SAMPLES_PER_RUN)
            yield pa.record_batch(
                {
                    "lines": [lines],
                    "samples": [lines[zlib.crc32(lines[0].encode()) % step :: step]],
                }
            )

    with short_lived_tables(spark):
        serialized_df = captures_df.select("url", "date", details)
        runs_df = store(
            serialized_df.mapInArrow(
                build_sorted_runs, "lines array<string>, samples array<string>"
            )
        )
        bounds = _compute_range_bounds(
            runs_df.select(F.explode("samples").alias("line")),
            get_shuffle_partitions(spark),
        )
        pages_df = runs_df.select("lines").mapInArrow(
            lambda batches: _paginate_runs(batches, bounds, page_lines),
            "range int, follows string, size int, lines array<string>",
        )
        pages_df = store(pages_df)
        range_sizes = dict(pages_df.groupBy("range").sum("size").collect())
        offsets = list(
            accumulate(
                (range_sizes.get(range_id, 0) for range_id in range(len(bounds))),
                initial=0,
            )
        )

        ranges_df = pages_df.repartitionById(len(offsets), "range")
        ranges_df = ranges_df.sortWithinPartitions(
            F.asc_nulls_first("follows"), F.element_at("lines", -1)
        )
        merged_df = ranges_df.mapInArrow(
            lambda batches: _merge_range(batches, offsets), "position long, line string"
        )
        fields = F.split("line", " ", 3)
        index_df = merged_df.select(
            "position",
            fields[0].alias("url_key"),
            fields[1].alias("timestamp"),
            F.inline(F.array(F.from_json(fields[2], captures_df.schema))),
        )
        return store(index_df, lasting=True)


def summarize_capture_history(index_df: DataFrame) -> DataFrame:
    """Return the first position, capture count, distinct payload count and time range for each `url_key`."""
    return index_df.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("captures"),
        F.count_distinct("payload_digest").alias("versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def resolve_revisits(index_df: DataFrame) -> DataFrame:
    """Populate each revisit record's `payload_bytes` and `original_page_id` from the response it refers to.

    Both remain null if the response isn't in the index.
    """
    responses_df = index_df.filter(F.col("record_type") == "response").withColumn(
        "_wanted", F.col("record_id")
    )
    agg_exprs = F.max("page_id").alias("_page_id"), F.max("payload_bytes").alias(
        "_bytes"
    )
    # Responses join on their own record id to avoid skew from null join keys.
    keyed_df = index_df.withColumn("_wanted", F.coalesce("refers_to", "record_id"))
    resolved_df = keyed_df.join(
        build_lookup_table(responses_df, ["_wanted"], *agg_exprs), "_wanted", "left"
    )
    return resolved_df.withColumns(
        {
            "payload_bytes": F.coalesce("payload_bytes", "_bytes"),
            "original_page_id": F.when(
                F.col("record_type") == "revisit", F.col("_page_id")
            ),
        }
    ).drop("_wanted", "_page_id", "_bytes")


def _format_timestamp(date: str | None) -> str:
    return re.sub(r"\D", "", date or "")[:14].ljust(14, "0")


def _compute_range_bounds(samples_df: DataFrame, n_ranges: int) -> list[str]:
    """Return at most `n_ranges - 1` boundary lines that split the samples into evenly sized ranges."""
    step = samples_df.count() // n_ranges + 1
    numbered_df = with_row_number(samples_df, "number", ["line"])
    return sorted(
        row.line for row in numbered_df.filter(F.col("number") % step == 0).collect()
    )


def _paginate_runs(
    batches: Iterator[pa.RecordBatch], bounds: list[str], page_lines: int
) -> Iterator[pa.RecordBatch]:
    """Slice runs at the range bounds and paginate. `follows` is the preceding line, or null on a slice's first page."""
    for run in chain.from_iterable(batch["lines"] for batch in batches):
        lines, pages, start = run.as_py(), [], 0
        while start < len(lines):
            range_id = bisect_right(bounds, lines[start])
            stop = (
                bisect_left(lines, bounds[range_id])
                if range_id < len(bounds)
                else len(lines)
            )
            for page_start in range(start, stop, page_lines):
                page = lines[page_start : min(page_start + page_lines, stop)]
                previous_line = lines[page_start - 1] if page_start > start else None
                pages.append(
                    {
                        "range": range_id,
                        "follows": previous_line,
                        "size": len(page),
                        "lines": page,
                    }
                )
            start = stop
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _merge_range(
    batches: Iterator[pa.RecordBatch], offsets: list[int]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for i in range(len(batch))
        for page in batch[i : i + 1].to_pylist()
    )
    next_page = next(pages, None)

    def read_page() -> list[str]:
        nonlocal next_page
        lines, next_page = next_page["lines"], next(pages, None)
        return lines

    def iter_run(lines: list[str]) -> Iterator[str]:
        yield from lines
        while next_page and next_page["follows"] == lines[-1]:
            yield from (lines := read_page())

    position, runs = offsets[next_page["range"]] if next_page else 0, []
    while next_page and next_page["follows"] is None:
        runs.append(iter_run(read_page()))
    for lines in batched(merge_runs(runs), _BATCH_LINES):
        yield pa.record_batch(
            {
                "position": pa.array(range(position, position + len(lines))),
                "line": list(lines),
            }
        )
        position += len(lines)
