"""Read and write web pages as WARC 1.1 files, with one gzip member per record for range reads.

An archive is a directory containing the WARC files under `warc` and a Parquet table, `captures`,
with the location of each record. Spark commits that table, so it only references records written
by successful tasks. `capture_index` adds a URL index.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, shiftright, struct, unhex

from tillhouse.llm.frames import Batch, rows_to_batch, map_batches, sanitize_text
from tillhouse.llm.shared_files import RangeReader, AtomicTaskFile
from tillhouse.operators.lookup import lookup_join
from tillhouse.scratch import materialized

_CAPTURE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "digest": "string",
    "record_type": "string",
    "offset": "bigint",
    "length": "bigint",
    "filename": "string",
}
_RECORD_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "record_type": "string",
    "refers_to": "bigint",
    "payload_digest": "string",
    "payload": "binary",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that a URI may contain without percent-encoding.
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"

_MAX_RECORDS_PER_FILE = 200_000
_READ_BATCH_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page to a new archive and return the captures for indexing or reading.

    The payload is the UTF-8 encoded `html`, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest `page_id` becomes a response
    record, and the others become revisit records that reference it and omit the payload. Null ids
    sort lowest; rows tied for the highest id are all responses. A null or empty URL is written as
    "about:blank". Other columns are not stored. If the archive already exists, the write fails and
    leaves it unchanged.

    Duplicates are detected by digest only. Pages are not shuffled unless the duplicate digests are
    too large to broadcast.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals, _ = materialized(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            captures = []
            with AtomicTaskFile(f"{archive_dir}/warc", ".warc.gz") as file:
                for page in chain([first_page], page_iter):
                    record_type, digest, record = _build_record(page, date)
                    offset, length = file.append(gzip.compress(record, 4, mtime=0))
                    captures.append(
                        (
                            page["page_id"],
                            page["url"],
                            digest,
                            record_type,
                            offset,
                            length,
                        )
                    )
                    if (
                        offset + length >= file_bytes
                        or len(captures) == _MAX_RECORDS_PER_FILE
                    ):
                        break
            yield rows_to_batch(
                [(*capture, file.name) for capture in captures], *_CAPTURE_COLUMNS
            )

    records = hashed_pages.join(originals, "content", "left").drop("content")
    map_batches(records, write_partition, _to_ddl(_CAPTURE_COLUMNS)).write.parquet(
        f"{archive_dir}/captures"
    )
    captures = spark.read.schema(_to_ddl(_CAPTURE_COLUMNS)).parquet(
        f"{archive_dir}/captures"
    )
    return _with_payload_location(captures).withColumn("date", lit(date))


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the record for each capture using a range read.

    Returns `page_id`, `url`, `record_type`, `refers_to` (for a revisit, its response's `page_id`),
    `payload_digest` (base32 SHA-1) and `payload`. Revisits resolve to the payload of their
    response. The job fails if a payload does not match the digest declared in its record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        rows, batch_bytes = [], 0
        with RangeReader(f"{archive_dir}/warc") as reader:
            for capture in (
                capture for batch in batches for capture in batch.to_pylist()
            ):
                rows.append(_fetch_record(reader, capture))
                batch_bytes += len(rows[-1][-1]) + capture["length"]
                if batch_bytes >= _READ_BATCH_BYTES:
                    yield rows_to_batch(rows, *_RECORD_COLUMNS)
                    rows, batch_bytes = [], 0
        yield rows_to_batch(rows, *_RECORD_COLUMNS)

    # Captures are far smaller than their records, so Spark must not coalesce partitions by size.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_captures = (
        captures.select("filename", "offset", "length", "original")
        .repartition(num_partitions, "filename", shiftright("offset", 18))
        .sortWithinPartitions("filename", "offset")
    )
    return map_batches(sorted_captures, read_partition, _to_ddl(_RECORD_COLUMNS))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed record into its WARC headers and HTTP body."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _with_payload_location(captures: DataFrame) -> DataFrame:
    """Add the payload location to each revisit so that reading it needs no second lookup."""
    location = struct("filename", "offset", "length")
    responses = captures.filter("record_type = 'response'")
    locations = responses.groupBy("digest").agg(F.min(location).alias("original"))
    revisits = lookup_join(
        captures.filter("record_type = 'revisit'"), locations, "digest"
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _build_record(page: Mapping[str, Any], date: str) -> tuple[str, str, bytes]:
    """Return the record type, payload digest and serialized WARC record for a page."""
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    header_bytes = _encode_headers("WARC/1.1", headers | {"Content-Length": len(block)})
    return headers["WARC-Type"], digest, header_bytes + block + _BLANK_LINE


def _fetch_record(reader: RangeReader, capture: Mapping[str, Any]) -> tuple:
    def read_record_at(location: Mapping[str, Any]) -> tuple[dict[str, str], bytes]:
        gzip_member = reader.read(
            location["filename"], location["offset"], location["length"]
        )
        return parse_record(gzip.decompress(gzip_member))

    headers, payload = read_record_at(capture)
    if headers["WARC-Type"] == "revisit":
        _, payload = read_record_at(capture["original"])
    digest = _digest(payload)
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not match its payload digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        refers_to,
        digest,
        payload,
    )


def _encode_headers(start_line: str, headers: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page: Mapping[str, Any], digest: str, date: str) -> str:
    name = f"{page['page_id']} {digest} {date} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str) -> str:
    return quote(url, _URI_SAFE_CHARACTERS) or "about:blank"


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
