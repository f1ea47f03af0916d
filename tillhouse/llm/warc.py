"""Write web archives (WARC) with deduplicated payloads, and read them, tolerating corrupt files."""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import sieve
from tillhouse.llm.warc_records import (
    SkippedRange,
    WarcRecord,
    scan_records,
    serialize_record,
    format_sha1_digest,
)
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.storage.scratch import materialize

RESPONSE = "response"
REVISIT = "revisit"
GAP = "gap"

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "gap_bytes": pa.int64(),
        "gap_reason": pa.string(),
    }
)

# The standard WARC profile for revisits whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_BLOCK_BYTES = 1 << 20


def write(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    target_file_bytes: int = 32 << 20,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new directory of WARC files.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits of it. Pages without an id are always responses, and duplicate rows
    are each written. A null URL becomes ``about:blank``; spaces and control characters are
    percent-encoded. Other columns are ignored.

    The files are committed by Spark's own writer, so task retries do not duplicate output. They are
    named ``part-*.txt``, but their content is standard WARC.

    Args:
        captured_at: Capture time for all records. Defaults to now.
        compress: Whether to write each record as a gzip member.
        target_file_bytes: Approximate maximum size of an output file.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    revisits = _find_revisits(rows.where(F.length("payload") >= min_revisit_bytes))
    # The text writer appends a separator to each row, so use it to supply each block's last byte.
    last_byte = b"\0" if compress else b"\n"

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_page(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        encoded = (
            (gzip.compress(record, 6, mtime=0) for record in records)
            if compress
            else records
        )
        for chunk in _batch_by_size(encoded, len):
            if not chunk[-1].endswith(last_byte):
                # A gzip member of 16 MiB or more may not end in a zero byte; an empty one always does.
                chunk.append(gzip.compress(b"", mtime=0))
            yield pa.record_batch({"block": [b"".join(chunk)[:-1]]})

    (
        _with_originals(rows, revisits)
        .drop("content")
        .mapInArrow(serialize_blocks, "block binary")
        .select(F.col("block").cast("string"))
        .write.option("maxRecordsPerFile", max(1, target_file_bytes // _BLOCK_BYTES))
        .text(output_dir, compression="none", lineSep=last_byte.decode())
    )


def read(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    whole_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Read all valid records and skipped byte ranges from the files at or below ``path``.

    A record has its ``file``, ``offset``, ``record_type``, header ``fields`` keyed by lower-case
    name, and ``payload``. Bytes that fail validation (gzip checksum, version line, header, length,
    block digest) are reported as a row of type ``gap`` with ``gap_bytes`` and ``gap_reason``, and
    reading resumes at the next valid record. If a file compressed as a single gzip member is
    truncated, the records before the truncation are recovered. Corrupt content never fails the job;
    an empty file produces no rows.

    Args:
        max_record_bytes: Records or gzip members with a larger uncompressed size are reported as gaps.
        whole_file_bytes: Files up to this size are loaded whole by Spark, from any file system.
            Larger files are streamed by PyArrow, so that a task holds one record at a time.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_small = F.col("length") <= whole_file_bytes
    large_files = files.where(~is_small).select("path", F.lit(None).cast("binary"))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_source(file_path, content.as_py()) as source:
                    entries = (
                        _to_row(file_path, item)
                        for item in scan_records(source, max_record_bytes)
                    )
                    for chunk in _batch_by_size(entries, _estimate_row_bytes):
                        yield pa.RecordBatch.from_pylist(chunk, ENTRY_SCHEMA)

    sources = files.where(is_small).select("path", "content").union(large_files)
    return sources.mapInArrow(parse_files, from_arrow_schema(ENTRY_SCHEMA))


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit, resolving each revisit to its original response.

    The columns are ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest`` (without
    the algorithm prefix), ``record_type``, the page that a revisit ``refers_to``, and ``url``. If a
    revisit's response is missing, its ``payload_bytes`` and ``refers_to`` are null.
    """
    fields = F.col("fields")
    record_type = F.col("record_type")
    captures = materialize(
        entries.where(record_type.isin(RESPONSE, REVISIT)).select(
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            record_type,
            fields["warc-target-uri"].alias("url"),
            F.when(record_type == RESPONSE, fields["warc-record-id"])
            .otherwise(fields["warc-refers-to"])
            .alias("response_id"),
        )
    )
    responses = captures.where(record_type == RESPONSE)
    revisits = captures.where(record_type == REVISIT)
    originals = responses.groupBy("response_id").agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    resolved = lookup(
        revisits.drop("payload_bytes"), originals, "response_id", "left", "page_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Match each duplicate page to the lowest-id page with its content. Payloads are not shuffled."""
    page_hashes = materialize(pages.where(F.col("page_id").isNotNull()).drop("payload"))
    originals = materialize(
        page_hashes.groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where(F.col("last") > F.col("original.page_id"))
        .drop("last")
    )
    return materialize(
        lookup(page_hashes.drop("url"), originals, "content", spread_by="page_id")
        .where(F.col("page_id") > F.col("original.page_id"))
        .distinct()
    )


def _with_originals(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """Add the ``original`` of each revisit. Only candidate revisits are shuffled."""
    join_keys = ["page_id", "content"]
    if fits_broadcast(revisits):
        return pages.join(F.broadcast(revisits), join_keys, "left")
    candidates, responses = sieve.split(
        pages, revisits.select("page_id"), key="page_id"
    )
    return candidates.join(revisits, join_keys, "left").unionByName(
        responses, allowMissingColumns=True
    )


def _serialize_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = format_sha1_digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{_encode_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _open_source(file_path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    uri = quote(re.sub("^s3[an]:", "s3:", file_path), safe="/:@")
    file_system, path = arrow_fs.FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), 8 * _BLOCK_BYTES)


def _to_row(file_path: str, item: WarcRecord | SkippedRange) -> dict:
    location = {"file": file_path, "offset": item.offset}
    if isinstance(item, SkippedRange):
        return location | {
            "record_type": GAP,
            "gap_bytes": item.length,
            "gap_reason": item.reason,
        }
    record_type = item.fields["warc-type"]
    return location | {
        "record_type": record_type,
        "fields": item.fields,
        "payload": item.payload,
    }


def _estimate_row_bytes(entry: dict) -> int:
    values = entry.get("fields", {}).values()
    return len(entry["file"]) + len(entry.get("payload", b"")) + sum(map(len, values))


def _batch_by_size(items: Iterable, size_fn) -> Iterator[list]:
    """Group consecutive items into batches of roughly ``_BLOCK_BYTES``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= _BLOCK_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
