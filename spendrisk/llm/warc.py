"""Write web pages to WARC archives and read them back, tolerating corrupt data."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm.blocks import BLOCK_BYTES, Columns, map_blocks, map_partitions
from spendrisk.llm.warc_format import (
    compress_gzip_member,
    serialize_record,
    scan_archive,
    format_sha1_digest,
)
from spendrisk.llm.workspace import TempWorkspace, persist_for_session
from spendrisk.operators.joins import join_lookup
from spendrisk.sources.filesystem import FileSystem, escape_glob

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 2000

_PAGE_URN_PREFIX = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP_LEVEL = 3
_ENTRY_SCHEMA = """archive string, offset bigint, length bigint, fields map<string, string>,
    payload binary, damage string"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write each `(page_id, url, html)` row as one gzip member to `.warc.gz` files in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records that refer to it. All other
    pages, including those with a null id, are written as responses. A null `html` becomes an empty
    payload, and a page without a `url` uses its record id as the target URI. Duplicate rows each
    produce a record, and extra columns are ignored.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("n_bytes"),
        # SHA-1 collisions can be crafted, so require a second hash to match as well.
        F.xxhash64(payload).alias("checksum"),
    )

    def build_gzip_members(block: pa.RecordBatch) -> Columns:
        return [
            [
                _unterminated_gzip_member(_build_page_record(page, warc_date))
                for page in block.to_pylist()
            ]
        ]

    with TempWorkspace(spark) as workspace:
        dedup_keys = ["digest", "checksum"]
        originals = workspace.store(
            hashed_pages.filter(F.col("n_bytes") >= min_revisit_bytes)
            .groupBy(*dedup_keys)
            .agg(F.max("page_id").alias("original_id"), F.count("*").alias("n_pages"))
            .filter("n_pages > 1")
        )
        records = join_lookup(
            hashed_pages, originals, dedup_keys, "left", originals.count()
        )
        gzip_members = map_blocks(
            records, build_gzip_members, "member binary", by="payload"
        )
        writer = gzip_members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            output_dir, "none", lineSep="\0"
        )

    fs = FileSystem(spark, output_dir)
    for path in fs.matches(f"{escape_glob(output_dir)}/part-*.txt"):
        fs.rename(path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at `path`, returning one row per valid record or corrupt byte range.

    Archives may be uncompressed or consist of gzip members holding one or more records. Each file is
    read in full by a single task, so it must fit in that task's memory. Every row has `archive`,
    `offset` and `length`. Valid records also have header `fields` with lowercased names and a
    `payload` without the HTTP headers. Corrupt ranges instead have `damage`, the first check that
    failed. Empty files produce no rows.
    """

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for entry in scan_archive(content.as_py()):
                    rows.append((archive_path, *entry))
                    buffered_bytes += entry.length + len(entry.payload or b"")
                    if buffered_bytes >= BLOCK_BYTES:
                        yield map(list, zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield map(list, zip(*rows))

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(archives, parse_partition, _ENTRY_SCHEMA)


def get_quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges that `read_archives` skipped."""
    return entries.filter("damage IS NOT NULL").select(
        "archive", "offset", "length", "damage"
    )


def build_page_index(
    entries: DataFrame, quarantine_folder: str | None = None
) -> DataFrame:
    """Return the response and revisit records in `entries` with the size and SHA-1 of their full payload.

    A revisit takes both values from the response it refers to, or has nulls if that response is
    missing. `page_id` and `refers_to` are null for archives written by other tools. If
    `quarantine_folder` is given, the log of corrupt ranges is written there.
    """
    entry_metadata = persist_for_session(
        entries.selectExpr(
            "archive",
            "offset",
            "length",
            "damage",
            "fields['warc-type'] AS record_type",
            "fields['warc-record-id'] AS record_id",
            "fields['warc-refers-to'] AS original",
            "fields['warc-target-uri'] AS url",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    if quarantine_folder is not None:
        get_quarantine_log(entry_metadata).write.parquet(quarantine_folder)

    payload_columns = ["payload_bytes", "payload_digest"]
    responses = entry_metadata.filter("record_type = 'response'")
    revisits = entry_metadata.filter("record_type = 'revisit'").drop(*payload_columns)
    originals = responses.selectExpr(
        "record_id AS original", *payload_columns
    ).dropDuplicates(["original"])
    return responses.unionByName(join_lookup(revisits, originals, ["original"])).select(
        _parse_page_id("record_id").alias("page_id"),
        *payload_columns,
        "record_type",
        _parse_page_id("original").alias("refers_to"),
        "url",
    )


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"{_PAGE_URN_PREFIX}{'' if page_id is None else page_id}:{digest}"


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(
        record_id_col, f"^<{_PAGE_URN_PREFIX}(-?[0-9]+):", 1
    ).try_cast("bigint")


def _build_page_record(page: dict, warc_date: str) -> bytes:
    record_id = _format_record_id(page["page_id"], page["digest"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] or record_id,
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE.format(page["n_bytes"]).encode()
    if page["page_id"] is None or page["original_id"] in (None, page["page_id"]):
        return serialize_record(fields, http_headers + page["payload"])
    original_record_id = _format_record_id(page["original_id"], page["digest"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original_record_id}>",
        "WARC-Refers-To-Date": warc_date,
    }
    return serialize_record(fields | revisit_fields, http_headers)


def _unterminated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer adds back as the line separator.

    The text writer is used because it supports every file system and commits each task exactly once.
    A member's last byte is the most significant byte of its uncompressed size. For records of 16 MiB
    or more it can be nonzero, in which case an empty member is appended.
    """
    member = compress_gzip_member(record, _GZIP_LEVEL)
    return (member + compress_gzip_member(b"", _GZIP_LEVEL) if member[-1] else member)[
        :-1
    ]
