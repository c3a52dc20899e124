"""Serialize and parse WARC 1.1 records (ISO 28500), recovering valid ones from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

MAX_MEMBER_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_RE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_RE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_RE.pattern)
_HEADER_FIELD_RE = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
_LINE_FOLD_RE = re.compile(r"\r\n[ \t]+")
_CONTROL_CHAR_RE = re.compile(r"[\x00-\x1f\x7f]")
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14

# Header fields the standard requires in every record, and the only field it allows to repeat.
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REPEATABLE_FIELD = "warc-concurrent-to"


class CorruptRecordError(Exception):
    """A record failed validation. For a gzip member, `content` holds the decompressed bytes."""

    def __init__(self, reason: str, content: bytes = b""):
        super().__init__(reason)
        self.content = content


class ArchiveEntry(NamedTuple):
    """A byte range of an archive.

    Either a valid record with lowercase field names, or a corrupt range with the error in `damage`.
    """

    offset: int
    length: int
    fields: dict[str, str] | None = None
    payload: bytes | None = None
    damage: str | None = None


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and percent-encoding control characters."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest,
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_CONTROL_CHAR_RE.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        for name, value in all_fields.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as `sha1:<base32>`, the convention in WARC files."""
    return "sha1:" + base64.b32encode(digest).decode()


def compress_gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def scan_archive(archive: bytes, inflate: bool = True) -> Iterator[ArchiveEntry]:
    """Yield an archive's valid records and corrupt ranges, which together cover every byte.

    After a validation failure, scanning resumes at the next byte rather than at the corrupt
    record's declared end, and resynchronizes on the next gzip member or version line that passes
    all checks.

    A corrupt multi-record member, such as a file compressed as a whole, is scanned the same way as
    far as it decompresses. Records recovered from it take the corrupt range's offset and length.
    """
    position = 0
    corrupt_start = 0
    error_reason = None
    recovered = []
    while position < len(archive):
        is_gzip = inflate and archive.startswith(_GZIP_MAGIC, position)
        try:
            records, end = (_read_gzip_member if is_gzip else _read_plain_record)(
                archive, position
            )
        except CorruptRecordError as error:
            if error_reason is None:
                corrupt_start, error_reason, recovered = position, str(error), []
            recovered += _recover_records(error.content, archive, position)
            candidate = _RECORD_START_RE.search(archive, position + 1)
            position = candidate.start() if candidate else len(archive)
            continue
        if error_reason is not None:
            yield from _iter_corrupt_range_entries(
                corrupt_start, position, error_reason, recovered
            )
        for fields, payload in records:
            yield ArchiveEntry(position, end - position, fields, payload)
        position, error_reason = end, None
    if error_reason is not None:
        yield from _iter_corrupt_range_entries(
            corrupt_start, len(archive), error_reason, recovered
        )


def _iter_corrupt_range_entries(
    start: int, end: int, reason: str, recovered: list[ArchiveEntry]
) -> Iterator[ArchiveEntry]:
    yield ArchiveEntry(start, end - start, damage=reason)
    yield from (
        record._replace(offset=start, length=end - start) for record in recovered
    )


def _recover_records(
    content: bytes, archive: bytes, start: int
) -> Iterator[ArchiveEntry]:
    """Yield the valid records in the decompressed `content` of the corrupt member at `start`.

    A single-record member yields nothing, since that record must be the corrupt one. Records stored
    uncompressed are skipped to avoid duplicates, as the outer archive scan also finds them.
    """
    if not _VERSION_LINE_RE.search(content, 1):
        return
    plain_offsets = [
        match.start() for match in _VERSION_LINE_RE.finditer(archive, start)
    ]
    for entry in scan_archive(content, inflate=False):
        entry_bytes = content[entry.offset : entry.offset + entry.length]
        if entry.damage is None and not any(
            archive.startswith(entry_bytes, offset) for offset in plain_offsets
        ):
            yield entry


def _read_plain_record(
    archive: bytes, start: int
) -> tuple[list[tuple[dict, bytes]], int]:
    fields, payload, end = _parse_record(archive, start)
    return [(fields, payload)], end


def _read_gzip_member(
    archive: bytes, start: int
) -> tuple[list[tuple[dict, bytes]], int]:
    """Return the records of the gzip member at `start` and the member's end offset."""
    content, end = _inflate(archive, start)
    records, position = [], 0
    while position < len(content):
        try:
            fields, payload, position = _parse_record(content, position)
        except CorruptRecordError as error:
            raise CorruptRecordError(str(error), content) from error
        records.append((fields, payload))
    return records, end


def _inflate(archive: bytes, position: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = archive[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise CorruptRecordError("truncated gzip member", bytes(content))
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member", bytes(content)) from error
        if len(content) > MAX_MEMBER_BYTES:
            raise CorruptRecordError("oversized gzip member")
        position += len(chunk)
    return bytes(content), position - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> tuple[dict, bytes, int]:
    version_match = _VERSION_LINE_RE.match(data, start)
    if not version_match:
        raise CorruptRecordError("no version line")
    header_end = data.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise CorruptRecordError("unterminated header")
    fields = _parse_fields(
        data[version_match.end() : header_end].decode(errors="replace")
    )

    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise CorruptRecordError("wrong content length")
    payload = block = data[block_start:block_end]
    _verify_digest(fields.get("warc-block-digest"), block)
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if "warc-block-digest" not in fields and fields["warc-type"] in (
        "response",
        "resource",
    ):
        _verify_digest(fields.get("warc-payload-digest"), payload)
    return fields, payload, block_end + len(_BLANK_LINE)


def _parse_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in _LINE_FOLD_RE.sub(" ", header).split("\r\n"):
        match = _HEADER_FIELD_RE.fullmatch(line)
        name = match and match[1].lower()
        # Duplicate fields occur when a truncated header runs into the next record's header.
        if not match or (name in fields and name != _REPEATABLE_FIELD):
            raise CorruptRecordError("malformed header")
        fields[name] = match[2].rstrip(" \t")
    if not all(name in fields for name in _MANDATORY_FIELDS):
        raise CorruptRecordError("missing mandatory field")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("wrong content length")
    return fields


def _verify_digest(digest_field: str | None, content: bytes) -> None:
    """Verify `content` against a base32 or hex digest. Unknown algorithms are skipped."""
    algorithm, _, expected = (digest_field or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise CorruptRecordError("wrong digest")
