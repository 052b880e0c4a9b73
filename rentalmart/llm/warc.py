"""Read and write pages as WARC archives, with each task processing one archive at a time.

Executors open files directly, so the directory must be on a file system that PyArrow supports: local, HDFS, S3, GCS
or Azure. Each task attempt writes to unique file names, and only successful attempts are committed to the manifest
that readers use. An executor failure can leave orphan files, but never partial or duplicate results.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentalmart.llm.frames import store
from rentalmart.llm.warc_records import (
    ArchiveError,
    Record,
    escape_uri,
    pack_record,
    payload_digest,
    read_records,
)
from rentalmart.operators.skew import get_shuffle_partitions
from rentalmart.sources import files
from rentalmart.workspace import short_lived_tables

_UNKNOWN_URI = "about:invalid"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 256
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MANIFEST_SCHEMA = "archive string, records long, bytes long"
_CAPTURE_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, url string, date string, "
    "page_id long, payload_digest string, payload_bytes long, refers_to string, payload binary"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of `pages_df` (page_id, url, html) to a new directory and return the manifest.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least `revisit_from_bytes` are
    deduplicated: the row with the highest page_id is written as a response and the rest as revisit records. Null IDs
    sort lowest, and url and time break ties. Rows that still tie are all written as responses with the same record ID.

    A null url is written as `about:invalid`. Missing `captured_at` timestamps default to the time of this call. Each
    task rolls over to a new archive after `archive_bytes`. Other columns are ignored, and empty input produces no
    archives.
    """
    spark = pages_df.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    now = F.lit(int(datetime.now(UTC).timestamp()))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(_UNKNOWN_URI)).alias("url"),
        (
            now if captured_at is None else F.coalesce(F.unix_seconds(captured_at), now)
        ).alias("time"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # The format calls for SHA-1, which is vulnerable to crafted collisions, so compare a second hash as well.
        F.xxhash64(payload).alias("check"),
    )
    capture_key = F.struct("page_id", "url", "time")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _BATCH_ROWS]
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        return _write_files(
            (_pack_capture(row, compression_level) for row in rows),
            output_dir,
            archive_bytes,
        )

    with short_lived_tables(spark):
        payload_groups = captures_df.where(
            F.length("payload") >= revisit_from_bytes
        ).groupBy("sha1", "check")
        originals_df = payload_groups.agg(
            F.max(capture_key).alias("original"), F.count("*").alias("copies")
        )
        originals_df = store(originals_df.where("copies > 1").drop("copies"))
        records_df = captures_df.join(originals_df, ["sha1", "check"], "left")
        records_df = records_df.withColumn(
            "original", F.when(F.col("original") != capture_key, F.col("original"))
        )
        records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{output_dir}/manifest"
        )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the full `archive` path, `records` and `bytes` of each archive committed by `write_archives`."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.literal(f"{archive_dir}/manifest")
    )
    return manifest_df.withColumn(
        "archive",
        F.concat(F.lit(files.qualify_path(spark, archive_dir) + "/"), "archive"),
    )


def read_archives(manifest_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record from the files in the `archive` column, skipping other types.

    A response's digest and size are computed from its payload. A record that is corrupt or inconsistent with its
    header fails the job. A revisit has the digest from its header, the original record ID in `refers_to`, and a null
    size and payload. If `payloads` is false, the `payload` column is always null.
    """
    schema = StructType.fromDDL(_CAPTURE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            fs, path = _resolve_filesystem(archive)
            with fs.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for record in read_records(stream):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        rows.append(_parse_capture(archive, record, payloads))
                        buffered_bytes += len(record.block) + record.length
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        manifest_df.select("archive")
        .repartition(get_shuffle_partitions(manifest_df.sparkSession))
        .mapInArrow(read_partition, schema)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which unlike a URI is not percent-encoded, to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _format_warc_date(epoch_seconds: float) -> str:
    return (
        datetime.fromtimestamp(int(epoch_seconds), UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )


def _record_id(capture: dict, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by any task."""
    name = f"{capture['page_id']} {capture['time']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _pack_capture(row: dict, compression_level: int) -> bytes:
    digest = base64.b32encode(row["sha1"]).decode()
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, digest),
        "WARC-Date": _format_warc_date(row["time"]),
        "WARC-Target-URI": escape_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(row["payload"])
    if not original:
        return pack_record(fields, http_header + row["payload"], compression_level)
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original["time"]),
    }
    return pack_record(fields, http_header, compression_level)


def _write_files(
    records: Iterable[bytes], output_dir: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(output_dir)
    record_iter = iter(records)
    for first_record in record_iter:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": _format_warc_date(datetime.now(UTC).timestamp()),
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=1 << 20
        ) as stream:
            bytes_written = stream.write(
                pack_record(
                    warcinfo_fields, b"format: WARC File Format 1.1\r\n", level=1
                )
            )
            num_records = 0
            for record in chain([first_record], record_iter):
                num_records += 1
                bytes_written += stream.write(record)
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [filename], "records": [num_records], "bytes": [bytes_written]}
        )


def _parse_capture(archive: str, record: Record, include_payload: bool) -> dict:
    fields = record.fields
    header_digest = fields.get("warc-payload-digest", "")
    capture = {
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "payload_digest": header_digest.removeprefix("sha1:") or None,
        "refers_to": fields.get("warc-refers-to"),
    }
    if capture["record_type"] == "revisit":
        return capture
    payload = record.payload
    digest = payload_digest(payload)
    if header_digest.startswith("sha1:") and header_digest != f"sha1:{digest}":
        raise ArchiveError(
            f"The payload at byte {record.offset} of {archive} doesn't match its digest."
        )
    capture |= {"payload_digest": digest, "payload_bytes": len(payload)}
    return capture | {"payload": payload} if include_payload else capture
