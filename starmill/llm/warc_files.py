"""Low-level I/O for compressed WARC files: concatenated gzip members, one per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BYTES = 0xFFFF
_BLOCK_BYTES, _STEP_BYTES = 1 << 20, 1 << 14

_HEAD = re.compile(rb"WARC/\d+\.\d+\r?\n((?:[^\r\n]+\r?\n)+)\r?\n")
_LINE_BREAKS = re.compile(rb"[\r\n]*")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "content-length"}


class Record(NamedTuple):
    """A WARC record: headers keyed by lowercase name, and the content block."""

    headers: dict[str, str]
    block: bytes


class Member(NamedTuple):
    """A gzip member's byte range and records. ``records`` is empty for a corrupt range."""

    offset: int
    end: int
    records: list[Record]


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI as reported by Spark."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{lines}\r\n".encode()
    return zlib.compress(header_bytes + block + b"\r\n\r\n", wbits=_GZIP_FORMAT)


class Archive:
    """Reader for an open WARC file that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._block, self._block_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the members that start in ``[start, end)`` and any corrupt range following each.

        Corruption at the start of the file is reported with the first range. Regardless of how
        the file is split, the combined output matches a single sequential read.
        """
        member = (
            self._entry_point(start, end) if start else self._next_member(0, self._size)
        )
        if not start:
            yield from self._damage(0, member)
        while member and member.offset < end:
            next_member = self._next_member(member.end, self._size)
            if member.offset >= start:
                yield member
                yield from self._damage(member.end, next_member)
            member = next_member

    def _damage(self, start: int, next_member: Member | None) -> list[Member]:
        end = next_member.offset if next_member else self._size
        return [Member(start, end, [])] if start < end else []

    def _entry_point(self, start: int, end: int) -> Member | None:
        """Find the range's first member, backtracking to an earlier one if it may be nested."""
        member = self._next_member(start, end)
        lookback = _MAX_STORED_BYTES
        while member and start and not self._is_outermost(member):
            start = max(0, start - lookback)
            lookback = 2 * lookback
            member = self._next_member(start, end)
        return member

    def _is_outermost(self, candidate: Member) -> bool:
        """Check that a member is top-level rather than part of an archive nested in a payload.

        Nested members also look valid, but only until the enclosing stored deflate block ends.
        """
        member = candidate
        while (
            member
            and member.end < self._size
            and member.end - candidate.offset <= _MAX_STORED_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _next_member(self, position: int, end: int) -> Member | None:
        while position < min(end, self._size):
            magic_index = self._read(position).find(_GZIP_MAGIC)
            if magic_index < 0:
                position += _STEP_BYTES - len(_GZIP_MAGIC) + 1
            elif position + magic_index < end and (
                member := self._member_at(position + magic_index)
            ):
                return member
            else:
                position += magic_index + 1
        return None

    def _member_at(self, offset: int) -> Member | None:
        """Return the member at ``offset``, or ``None`` if its checksum or records are invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            data = self._read(position)
            position += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
        records = _parse(bytes(content))
        return (
            Member(offset, position - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _read(self, position: int) -> bytes:
        block_offset = position - self._block_start
        if block_offset < 0 or block_offset + min(
            _STEP_BYTES, self._size - position
        ) > len(self._block):
            n_bytes = min(_BLOCK_BYTES, self._size - position)
            self._block, self._block_start, block_offset = (
                self._file.read_at(n_bytes, position),
                position,
                0,
            )
        return self._block[block_offset : block_offset + _STEP_BYTES]


def _parse(content: bytes) -> list[Record]:
    """Parse ``content`` into WARC records, returning an empty list if any part is malformed."""
    records, position = [], 0
    while header_match := _HEAD.match(content, position):
        lines = _HEADER_CONTINUATION.sub(
            " ", header_match[1].decode(errors="replace")
        ).split("\n")[:-1]
        fields = (line.partition(":") for line in lines)
        headers = {
            name.strip().lower(): value.strip(" \t\r") for name, _, value in fields
        }
        if _REQUIRED_HEADERS - headers.keys() or not re.fullmatch(
            "[0-9]{1,18}", headers["content-length"]
        ):
            return []
        end = header_match.end() + int(headers["content-length"])
        if end > len(content):
            return []
        records.append(Record(headers, content[header_match.end() : end]))
        position = _LINE_BREAKS.match(content, end).end()
    return records if position == len(content) else []
