"""Serialize and parse WARC records and the Zstandard frames that store them (RFC 8878)."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import zstandard

# Magic numbers for compressed frames, the skippable frame range and dictionary frames.
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_FIRST_SKIPPABLE = 0x184D2A50
_LAST_SKIPPABLE = 0x184D2A5F
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_BYTES = 8
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"


class InvalidRecord(ValueError):
    """Raised for a malformed frame or record. The message is the error code."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def build_skippable_frame_header(size: int) -> bytes:
    """Build a frame header that tells Zstandard readers to skip the next `size` bytes."""
    return struct.pack("<II", _FIRST_SKIPPABLE, size)


def format_labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    field_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    header = "\r\n".join([_VERSIONS[-1], *field_lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a WARC record and return its header fields and payload.

    Field names are lower-cased, and HTTP headers are stripped from the payload.
    """
    header, separator, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise InvalidRecord("unknown_version")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not separator or not all(matches):
        raise InvalidRecord("malformed_header")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    if not all(fields.get(name) for name in _MANDATORY_FIELDS):
        raise InvalidRecord("missing_field")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise InvalidRecord("malformed_date")

    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or not re.fullmatch(
        f"0*{len(block)}", fields["content-length"]
    ):
        raise InvalidRecord("wrong_length")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    declared_digest = fields.get("warc-payload-digest", "").lower()
    is_complete = not fields.keys() & {"warc-truncated", "warc-segment-number"}
    if (
        declared_digest.startswith("sha1:")
        and is_complete
        and fields["warc-type"] != "revisit"
    ):
        sha1 = hashlib.sha1(payload).digest()
        if declared_digest not in (
            format_labelled_digest(sha1).lower(),
            f"sha1:{sha1.hex()}",
        ):
            raise InvalidRecord("wrong_digest")
    return fields, payload


class Archive:
    """Reader for a `.warc.zst` file that stores one record per frame."""

    def __init__(self, content: memoryview, max_record_bytes: int):
        self._content = content.cast("B")
        self._most_record_bytes = max_record_bytes
        self._decoder = zstandard.ZstdDecompressor()

    def records(
        self,
    ) -> Iterator[tuple[int, dict[str, str] | None, bytes | None, str | None]]:
        """Yield `(offset, fields, payload, error)` for each record.

        Reading continues past a corrupt record. It stops after yielding an error if the dictionary
        is unreadable or the next frame cannot be found.
        """
        offset = 0
        try:
            while offset < len(self._content):
                magic, end = self._number(offset, 4), self._frame_end(offset)
                if magic == _ZSTD_FRAME_MAGIC:
                    yield offset, *self._record(self._content[offset:end])
                elif magic == _DICTIONARY_FRAME_MAGIC:
                    self._load_dictionary(offset + _SKIPPABLE_HEADER_BYTES, end)
                offset = end
        except InvalidRecord as error:
            yield offset, None, None, str(error)

    def _record(
        self, frame: memoryview
    ) -> tuple[dict[str, str] | None, bytes | None, str | None]:
        try:
            return *parse_record(self._decode(frame)), None
        except InvalidRecord as error:
            return None, None, str(error)

    def _load_dictionary(self, start: int, end: int) -> None:
        stored = self._content[start:end]
        try:
            self._decoder = zstandard.ZstdDecompressor()
            raw = (
                self._decode(stored)
                if self._number(start, 4) == _ZSTD_FRAME_MAGIC
                else bytes(stored)
            )
            self._decoder = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(raw)
            )
        except (InvalidRecord, zstandard.ZstdError) as error:
            raise InvalidRecord("damaged_dictionary") from error

    def _decode(self, frame: memoryview) -> bytes:
        record = bytearray()
        try:
            for chunk in self._decoder.read_to_iter(frame):
                record += chunk
                if len(record) > self._most_record_bytes:
                    raise InvalidRecord("record_too_large")
        except zstandard.ZstdError as error:
            raise InvalidRecord("damaged_frame") from error
        return bytes(record)

    def _frame_end(self, start: int) -> int:
        """Find a frame's end offset from its headers alone, so corrupt frames can be skipped."""
        magic = self._number(start, 4)
        if _FIRST_SKIPPABLE <= magic <= _LAST_SKIPPABLE:
            return self._within(
                start + _SKIPPABLE_HEADER_BYTES + self._number(start + 4, 4)
            )
        if magic != _ZSTD_FRAME_MAGIC:
            raise InvalidRecord("not_a_frame")
        has_checksum = self._number(start + 4, 1) >> 2 & 1
        end = start + zstandard.frame_header_size(self._content[start:])
        is_last = False
        while not is_last:
            header = self._number(end, 3)
            is_last = header & 1
            block_type = header >> 1 & 3
            size = header >> 3
            end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else size)
        return self._within(end + 4 * has_checksum)

    def _number(self, start: int, size: int) -> int:
        return int.from_bytes(
            self._content[start : self._within(start + size)], "little"
        )

    def _within(self, end: int) -> int:
        if end > len(self._content):
            raise InvalidRecord("truncated_archive")
        return end
