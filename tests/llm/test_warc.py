"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import gzip
import hashlib
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendrisk.llm import queries, warc
from spendrisk.llm.warc_format import (
    compress_gzip_member,
    serialize_record,
    scan_archive,
)
from tests.llm.corpus import sort_rows, run_reference_sql, table
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [f"<p>page {i}</p>".encode() * i for i in range(6)]


def record(payload: bytes, compressed: bool = False) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    uncompressed = serialize_record(headers, payload)
    return compress_gzip_member(uncompressed, 6) if compressed else uncompressed


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 300), st.binary(max_size=20))
def test_records_outside_corrupt_range_are_recovered(
    compressed, relative_offset, n_deleted, noise
):
    records = [record(payload, compressed) for payload in PAYLOADS]
    archive = b"".join(records)
    ends = list(accumulate(map(len, records)))
    offset = int(relative_offset * len(archive))
    corrupted = archive[:offset] + noise + archive[offset + n_deleted :]
    entries = list(scan_archive(corrupted))

    spans = zip(PAYLOADS, [0, *ends], ends)
    intact_payloads = {
        payload
        for payload, start, end in spans
        if end <= offset or start >= offset + n_deleted
    }
    assert (
        intact_payloads
        <= {entry.payload for entry in entries if not entry.damage}
        <= set(PAYLOADS)
    )
    boundaries = list(accumulate((entry.length for entry in entries), initial=0))
    assert boundaries == [*(entry.offset for entry in entries), len(corrupted)]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (record(b"abc").replace(b"abc", b"abd"), "wrong digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 90"), "wrong content length"),
        (record(b"abc").replace(b"WARC-Date", b"WARC-Data"), "missing mandatory field"),
        (record(b"abc")[:40], "malformed header"),
        (record(b"abc", compressed=True)[:-8] + bytes(8), "corrupt gzip member"),
        (b"junk WARC/1.0\r\n\x1f\x8b\x08", "no version line"),
    ],
)
def test_corrupt_entry_reports_first_failed_check(damaged, reason):
    corrupt_entry, next_entry = scan_archive(damaged + record(b"later"))
    assert (corrupt_entry.offset, corrupt_entry.length, corrupt_entry.damage) == (
        0,
        len(damaged),
        reason,
    )
    assert next_entry.payload == b"later"


def test_whole_file_gzip_recovers_records_around_corrupt_record():
    uncompressed = b"".join(map(record, PAYLOADS)).replace(b"page 2", b"page x")
    member = compress_gzip_member(uncompressed, 6)
    corrupt_entry, *recovered, next_entry = scan_archive(
        member + record(b"later", compressed=True)
    )
    assert corrupt_entry.damage == "wrong digest" and next_entry.payload == b"later"
    assert [entry.payload for entry in recovered] == PAYLOADS[:2] + PAYLOADS[3:]
    assert {(entry.offset, entry.length) for entry in (corrupt_entry, *recovered)} == {
        (0, len(member))
    }


@pytest.mark.parametrize("tail", [b"", b"\xff" * 100_000], ids=["cut", "overwritten"])
def test_whole_file_gzip_recovers_records_before_corruption(tail):
    payloads = [
        hashlib.shake_128(bytes([i])).hexdigest(4000).encode() for i in range(99)
    ]
    member = compress_gzip_member(b"".join(map(record, payloads)), 6)
    corrupted = member[: len(member) // 2] + tail
    corrupt_entry, *recovered = scan_archive(corrupted)
    assert (corrupt_entry.offset, corrupt_entry.length) == (
        0,
        len(corrupted),
    ) and "gzip member" in corrupt_entry.damage
    assert (
        len(recovered) >= 45
        and [entry.payload for entry in recovered] == payloads[: len(recovered)]
    )


def test_records_in_truncated_uncompressed_member_are_not_duplicated():
    entries = scan_archive(
        compress_gzip_member(b"".join(map(record, PAYLOADS)), 0)[:-20]
    )
    assert [entry.payload for entry in entries if not entry.damage] == PAYLOADS[:-1]


def test_nested_gzip_members_are_not_decompressed():
    nested = record(b"deep")
    for _ in range(500):
        nested = compress_gzip_member(nested, 0)
    assert next(scan_archive(nested)).damage == "no version line"


def test_record_nested_in_valid_payload_is_not_extracted():
    assert [entry.payload for entry in scan_archive(record(record(b"inner")))] == [
        record(b"inner")
    ]


@pytest.mark.usefixtures("any_size")
def test_edge_case_pages_round_trip(spark, output):
    large = "é" * 500
    small = "é" * 499 + "x"
    huge = "WARC/1.1\r\n\r\n\0" * 1_400_000
    pages = [(1, "http://a/\r\nWARC-Type: x", large), (9, None, large), (-4, "", large)]
    pages += [
        (2, "u", small),
        (3, "u", small),
        (5, "u", None),
        (6, "u", ""),
        (7, "u", huge),
    ]
    pages += [(None, "u", large), pages[0], pages[1]]
    warc.write_archives(table(spark, pages, SCHEMA), output, records_per_archive=3)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (1, -4) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    index_df = warc.build_page_index(warc.read_archives(spark, output)).drop("url")
    assert sort_rows(index_df.collect()) == sort_rows(expected)
    uncompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(output).glob("*.warc.gz")
    )
    assert [entry.damage for entry in scan_archive(uncompressed)] == [None] * len(pages)


def test_corrupt_entries_are_quarantined_and_later_records_recovered(
    spark, tmp_path, output
):
    first, second, third = (
        record(payload, compressed=True) for payload in PAYLOADS[:3]
    )
    (tmp_path / "cut.warc.gz").write_bytes(first + second[:30] + third + first[:20])
    (tmp_path / "empty.warc").touch()
    entries_df = warc.read_archives(spark, str(tmp_path))
    assert [row.payload for row in entries_df.collect()] == [
        PAYLOADS[0],
        None,
        PAYLOADS[2],
        None,
    ]
    warc.build_page_index(entries_df, quarantine_folder=output)
    quarantined = spark.read.parquet(output).select("offset", "length").collect()
    assert sorted(quarantined) == [(len(first), 30), (len(first) + 30 + len(third), 20)]


def test_empty_input_produces_no_records(spark, output):
    warc.write_archives(table(spark, [], SCHEMA), output)
    assert warc.build_page_index(warc.read_archives(spark, output)).collect() == []


def test_warc_round_trip_report_matches_reference_sql(spark, medium_dir):
    actual = queries.warc_round_trip(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("archived_pages", medium_dir))
