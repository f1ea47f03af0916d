"""Serialize and parse WARC records (ISO 28500), recovering the valid records of corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.^-`|~\w-]+):(.*)", re.ASCII | re.DOTALL)
_DOUBLE_CRLF = b"\r\n\r\n"
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_SUPPORTED_DIGESTS = ("md5", "sha1", "sha256", "sha512")

_READ_CHUNK_BYTES = 1 << 14
_START_MARKER_BYTES = 16
_MAX_HEADER_BYTES = 1 << 24


class WarcRecord(NamedTuple):
    """A valid record with lower-case field names. ``offset`` locates it or its gzip member."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, without the HTTP headers if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_DOUBLE_CRLF)[2]
        return self.block


class SkippedRange(NamedTuple):
    """A byte range that was skipped, with the first validation error found in it."""

    offset: int
    length: int
    reason: str


class CorruptRecordError(Exception):
    """A record or gzip member is invalid. ``rescued`` holds any valid records before a truncation."""

    def __init__(self, reason: str, rescued: Sequence[WarcRecord] = ()):
        super().__init__(reason)
        self.rescued = rescued


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding its length and block digest. Omits null fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )


def scan_records(
    source: BinaryIO, max_record_bytes: int, inflate: bool = True
) -> Iterator[WarcRecord | SkippedRange]:
    """Yield the records and skipped ranges of a seekable file of plain records, gzip members or both.

    After a validation error, scanning resumes at the next byte because a corrupt length cannot be
    trusted. The skipped range ends at the next gzip member or version line that passes all checks.

    A gzip member truncated by the end of the file is reported as skipped, but any valid records
    before the truncation are recovered. Nothing is recovered from a member that fails its checksum.
    """
    file_size = source.seek(0, io.SEEK_END)
    position, gap, recovered_ids = 0, None, set()
    while position < file_size:
        try:
            if inflate and _read_at(source, position, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                items, end = _read_gzip_member(source, position, max_record_bytes)
            else:
                items, end = _read_record(source, position, file_size, max_record_bytes)
                # Deduplicate: the scan finds recovered records again if gzip stored them uncompressed.
                items = [
                    record
                    for record in items
                    if record.fields["warc-record-id"] not in recovered_ids
                ]
        except CorruptRecordError as error:
            yield from error.rescued
            recovered_ids.update(
                record.fields["warc-record-id"] for record in error.rescued
            )
            gap = gap or SkippedRange(position, 0, str(error))
            position = _find_next_record_start(source, position + 1, file_size)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from items
        position, gap = end, None
    if gap:
        yield gap._replace(length=file_size - gap.offset)


def _read_gzip_member(
    source: BinaryIO, start: int, max_bytes: int
) -> tuple[list[WarcRecord | SkippedRange], int]:
    """Parse one gzip member. Corruption inside a valid member is reported for the whole member."""
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    content = io.BytesIO()
    source.seek(start)
    while not decompressor.eof and (chunk := source.read(_READ_CHUNK_BYTES)):
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if content.tell() > max_bytes:
            raise CorruptRecordError("oversized gzip member")
    end = source.tell() - len(decompressor.unused_data)
    items = list(scan_records(content, max_bytes, inflate=False))
    records = [
        item._replace(offset=start) for item in items if isinstance(item, WarcRecord)
    ]
    if not decompressor.eof:
        raise CorruptRecordError("truncated gzip member", records)
    gaps = [
        SkippedRange(start, end - start, item.reason)
        for item in items
        if isinstance(item, SkippedRange)
    ]
    return records + gaps[:1], end


def _read_record(
    source: BinaryIO, start: int, file_size: int, max_bytes: int
) -> tuple[list[WarcRecord], int]:
    fields, block_start = _read_header(source, start)
    length = int(fields["content-length"])
    end = block_start + length + len(_DOUBLE_CRLF)
    if end > file_size:
        raise CorruptRecordError("truncated block")
    if _read_at(source, block_start + length, len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        raise CorruptRecordError("wrong content length")
    if length > max_bytes:
        raise CorruptRecordError("oversized record")
    block = _read_at(source, block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("wrong block digest")
    return [WarcRecord(start, fields, block)], end


def _read_header(source: BinaryIO, start: int) -> tuple[dict[str, str], int]:
    buffer = _read_at(source, start, _READ_CHUNK_BYTES)
    if not _VERSION_LINE.match(buffer):
        raise CorruptRecordError("no version line")
    while (length := buffer.find(_DOUBLE_CRLF)) < 0:
        if len(buffer) >= _MAX_HEADER_BYTES or not (chunk := source.read(len(buffer))):
            raise CorruptRecordError("unfinished header")
        buffer += chunk
    unfolded = re.sub(r"\r\n[ \t]+", " ", buffer[:length].decode(errors="replace"))
    matches = [
        _HEADER_FIELD_PATTERN.fullmatch(line) for line in unfolded.split("\r\n")[1:]
    ]
    if not all(matches):
        raise CorruptRecordError("malformed header")
    names = [match[1].lower() for match in matches]
    # A truncated header runs into the next record's header, which duplicates mandatory fields.
    if any(names.count(name) != 1 for name in _MANDATORY_FIELDS):
        raise CorruptRecordError("missing or repeated field")
    fields = {name: match[2].strip(" \t") for name, match in zip(names, matches)}
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("wrong content length")
    return fields, start + length + len(_DOUBLE_CRLF)


def _digest_matches(digest_field: str, block: bytes) -> bool:
    algorithm, _, expected = digest_field.lower().partition(":")
    if algorithm not in _SUPPORTED_DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    encoders = (base64.b32encode, base64.b16encode, base64.b64encode)
    return any(
        encoder(digest).decode().lower().rstrip("=") == expected.rstrip("=")
        for encoder in encoders
    )


def _find_next_record_start(source: BinaryIO, position: int, file_size: int) -> int:
    for start in range(position, file_size, _READ_CHUNK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            _read_at(source, start, _READ_CHUNK_BYTES + _START_MARKER_BYTES)
        ):
            return start + match.start()
    return file_size


def _read_at(source: BinaryIO, position: int, length: int) -> bytes:
    source.seek(position)
    return source.read(length)
