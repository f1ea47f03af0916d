"""Tests for writing WARC files and recovering corrupt ones. Pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import sorted_rows, rows_of
from tillhouse.llm import queries, warc
from tillhouse.llm.warc_records import (
    SkippedRange,
    WarcRecord,
    scan_records,
    serialize_record,
)
from tillhouse.session import default_settings


def make_warc_record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01",
    }
    return serialize_record(
        fields, generate_text(40, record_id).encode() if block is None else block
    )


def recover_records(content, max_bytes=1 << 20):
    items = list(scan_records(io.BytesIO(content), max_bytes))
    ids = [
        item.fields["warc-record-id"] for item in items if isinstance(item, WarcRecord)
    ]
    return ids, [item for item in items if isinstance(item, SkippedRange)]


def expected_index(pages):
    for page_id, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = page_id if page_id is None else min(matching_ids)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"junk" * 9000, "no version line"),
        (make_warc_record(1)[:65], "missing or repeated field"),
        (make_warc_record(1).replace(b"WARC-Type:", b"no colon"), "malformed header"),
        (
            make_warc_record(1).replace(b"Content-Length: ", b"Content-Length: 9"),
            "truncated block",
        ),
        (make_warc_record(1)[:-30], "wrong content length"),
        (make_warc_record(1)[:-9] + b"?????\r\n\r\n", "wrong block digest"),
        (gzip.compress(make_warc_record(1))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(b"not a record"), "no version line"),
        (gzip.compress(bytes(2 << 20)), "oversized gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_skips_only_corrupt_bytes(damaged, reason):
    content = (
        make_warc_record(0)
        + damaged
        + make_warc_record(2)
        + gzip.compress(make_warc_record(3) + make_warc_record(4))
    )
    assert recover_records(content) == (
        list("0234"),
        [SkippedRange(len(make_warc_record(0)), len(damaged), reason)],
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.booleans(), st.integers(0, 200), st.integers(0, 200), st.binary(max_size=20))
def test_corrupt_record_does_not_affect_adjacent_records(
    compress, start, length, noise
):
    first, second, third = (
        gzip.compress(make_warc_record(n)) if compress else make_warc_record(n)
        for n in range(3)
    )
    ids, _ = recover_records(
        first + second[:start] + noise + second[start + length :] + third
    )
    assert (ids[0], ids[-1]) == ("0", "2")


def test_archive_nested_in_valid_record_is_treated_as_payload():
    assert recover_records(
        make_warc_record(0, make_warc_record(7) + gzip.compress(make_warc_record(8)))
    ) == (["0"], [])


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_each_complete_record_once(level):
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    partial_member = compressor.compress(
        make_warc_record(1) + make_warc_record(2) + make_warc_record(3)[:200]
    )
    first_member = gzip.compress(make_warc_record(0))
    ids, gaps = recover_records(
        first_member + partial_member + compressor.flush(zlib.Z_SYNC_FLUSH)
    )
    assert ids == list("012")
    assert (gaps[0].offset, gaps[0].reason) == (
        len(first_member),
        "truncated gzip member",
    )


def test_recovers_members_after_truncated_gzip_member():
    member = gzip.compress(
        make_warc_record(0) + make_warc_record(1, bytes(9000)), compresslevel=0
    )
    assert recover_records(member[:1000] + gzip.compress(make_warc_record(2)))[0] == [
        "0",
        "2",
    ]


def test_writes_revisits_exceeding_broadcast_threshold(spark, tmp_path):
    pages = [(None, "a"), *((i, "a" if i % 3 == 0 else str(i // 2)) for i in range(90))]
    pages_df = spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "*", "'' AS url"
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warc.write(pages_df, str(tmp_path / "out"))
    index_df = warc.build_page_index(warc.read(spark, str(tmp_path / "out")))
    assert rows_of(index_df.drop("url")) == sorted_rows(expected_index(pages))


@pytest.mark.parametrize("compress", [True, False])
def test_round_trips_edge_case_pages(spark, tmp_path, compress):
    pages = [
        (3, "é"),
        (1, "é"),
        (1, "é"),
        (None, "é"),
        (4, None),
        (5, ""),
        (6, "x" * (17 << 20)),
    ]
    pages += [(page_id, "WARC/1.1\r\n\r\n\0") for page_id in range(10, 300)]
    rows = [
        (page_id, None if page_id == 1 else "http://a.example/\r\nX: y", html)
        for page_id, html in pages
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write(
        with_conflicting_columns(pages_df), str(tmp_path / "out"), compress=compress
    )
    entries_df = warc.read(spark, str(tmp_path / "out"))
    assert entries_df.filter("record_type = 'gap'").isEmpty()
    assert rows_of(warc.build_page_index(entries_df).drop("url")) == sorted_rows(
        expected_index(pages)
    )
    content = b"".join(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    assert (gzip.decompress(content) if compress else content).count(
        b"WARC-Type"
    ) == len(pages)


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_reports_gaps_for_whole_file_and_streamed_reads(
    spark, tmp_path, whole_file_bytes
):
    member = gzip.compress(make_warc_record(0))
    (tmp_path / "cut off.warc.gz").write_bytes(b"junk" + member + member[:30])
    (tmp_path / "empty.warc").touch()
    entries_df = warc.read(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert rows_of(entries_df, "offset", "record_type", "gap_bytes", "gap_reason") == [
        (0, "gap", 4, "no version line"),
        (4, "resource", None, None),
        (4 + len(member), "gap", 30, "truncated gzip member"),
    ]


def test_round_trip_query_matches_source_pages(spark, small_dir):
    pages = rows_of(queries.read(spark, small_dir, "pages"), "page_id", "html")
    actual_df = queries.warc_round_trip(spark, small_dir).drop("url")
    assert rows_of(actual_df) == list(expected_index(pages))
