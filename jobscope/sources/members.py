"""Records inside WARC archive files: finding them, cutting them out, writing them.

An archive file is a row of gzip members, one record in each. These helpers run inside
Spark tasks and hold one record at a time, besides a few megabytes of the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

GZIP_START = b"\x1f\x8b\x08"
LINE_END, HEAD_END = b"\r\n", b"\r\n\r\n"
#: Bytes asked of the storage at a time when a file is read from end to end.
REQUEST = 4 << 20


class Member(NamedTuple):
    """A stretch of an archive file: a record, or bytes that are damaged (whole is False)."""

    offset: int
    length: int
    data: bytes
    whole: bool


class ByteSource:
    """A file read forward in large requests; read(size, offset) returns its bytes."""

    def __init__(self, read: Callable[[int, int], bytes], size: int, request: int = REQUEST):
        self.size = size
        self._read, self._request = read, request
        self._start, self._data = 0, b""

    def piece(self, offset: int, most: int = 1 << 16) -> memoryview:
        """Some bytes from offset on; none only at the end of the file."""
        if not self._start <= offset < self._start + len(self._data):
            self._start, self._data = offset, self._read(max(0, min(self._request, self.size - offset)), offset)
        at = offset - self._start
        return memoryview(self._data)[at : at + most]

    def bytes(self, offset: int, length: int) -> bytes:
        """Exactly length bytes, or fewer at the end of the file."""
        parts, end = [], min(offset + length, self.size)
        while offset < end and (piece := self.piece(offset, end - offset)):
            parts.append(piece)
            offset += len(piece)
        return b"".join(parts)


def _inflated(source: ByteSource, at: int, end: int, step: int = 1 << 12, most: int = 1 << 16) -> tuple[bytes, int, bool]:
    """What the member at a place holds, where it ends, and whether it is whole.

    The member is read in pieces of step bytes that double up to most, so that little is
    read beyond the end of a short one. Of a damaged member, all up to about one piece
    before the damage is returned.
    """
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        piece = source.bytes(at, min(step, end - at))
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error:
            return b"".join(parts), at, False
        if not piece:
            return b"".join(parts), at, False
        at += len(piece)
        step = min(2 * step, most)
    return b"".join(parts), at - len(unpack.unused_data), True


def _begins_record(source: ByteSource, at: int) -> bool:
    head = source.bytes(at, 4096)
    try:
        return head.startswith(GZIP_START) and zlib.decompressobj(31).decompress(head, 5) == b"WARC/"
    except zlib.error:
        return False


def _next_record(source: ByteSource, at: int) -> int:
    """Where the next record begins at or after a place; the file's size if none does."""
    while at < source.size:
        block = source.bytes(at, 1 << 20)
        found = block.find(GZIP_START)
        while found >= 0:
            if _begins_record(source, at + found):
                return at + found
            found = block.find(GZIP_START, found + 1)
        at += max(1, len(block) - len(GZIP_START) + 1)
    return source.size


def _plain_records(source: ByteSource) -> Iterator[Member]:
    """The records of an uncompressed file, framed by Content-Length."""
    at = 0
    while at < source.size:
        head, size = b"", 1 << 13
        while HEAD_END not in head and len(head) < min(size, source.size - at):
            head, size = source.bytes(at, size), size * 2
        head, found, _ = head.partition(HEAD_END)
        lengths = [v for n, v in header_lines(head) if n.lower() == "content-length" and v.isdigit()]
        length = len(head) + 4 + int(lengths[0]) if found and lengths else source.size - at
        data = source.bytes(at, length)
        whole = bool(found and lengths) and len(data) == length
        yield Member(at, length, data + HEAD_END * whole, whole)
        at += length + 4


def members(source: ByteSource, start: int = 0, end: int | None = None) -> Iterator[Member]:
    """The records that begin in a part of a file, and the damaged stretches among them.

    Parts that cover a file give each record and each damaged stretch once, however it is
    split. After a damaged member, reading goes on at the next place where a record begins.
    Bytes between records belong to the part of the record before them. An uncompressed
    file belongs whole to its first part.
    """
    end = source.size if end is None else min(end, source.size)
    if source.bytes(0, 5) == b"WARC/":
        yield from _plain_records(source) if start == 0 else ()
        return
    at = _next_record(source, start) if start else 0
    while at < end:
        data, after, whole = _inflated(source, at, source.size)
        if not whole:
            after = _next_record(source, at + 1)
            data = _inflated(source, at, after, step=512, most=512)[0]
        yield Member(at, after - at, data, whole)
        at = after
        if at < source.size and not _begins_record(source, at):
            after = _next_record(source, at)
            yield Member(at, after - at, b"", False)
            at = after


def member_at(data: bytes, offset: int) -> Member | None:
    """The record whose gzip member data holds; None if no record begins there."""
    source = ByteSource(lambda size, at: data[at : at + size], len(data))
    if not _begins_record(source, 0):
        return None
    found, end, whole = _inflated(source, 0, len(data))
    if not whole:
        found = _inflated(source, 0, len(data), step=512, most=512)[0]
    return Member(offset, end if whole else len(data), found, whole)


class ByteRange(NamedTuple):
    """One request to the storage, and the numbers of the pointers that it serves."""

    start: int
    end: int
    pointers: list[int]


def joined_ranges(pointers: Sequence[tuple[int, int]], gap: int, most: int) -> Iterator[ByteRange]:
    """Requests for rising (offset, length) pointers: those at most gap bytes apart share one of up to most bytes."""
    now: ByteRange | None = None
    for number, (offset, length) in enumerate(pointers):
        if now and offset <= now.end + gap and max(now.end, offset + length) - now.start <= most:
            now.pointers.append(number)
            now = now._replace(end=max(now.end, offset + length))
            continue
        if now:
            yield now
        now = ByteRange(offset, offset + length, [number])
    if now:
        yield now


# ------------------------------------------------------------------ records as rows


def header_lines(head: bytes) -> list[tuple[str, str]]:
    """Names and values of the header lines, in order."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon]


def _by_name(lines: list[tuple[str, str]]) -> dict[str, str]:
    """Header values by lower-case name; those of a repeated name are joined."""
    found: dict[str, str] = {}
    for name, value in lines:
        key = name.lower()
        found[key] = f"{found[key]}, {value}" if key in found else value
    return found


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as a URL index states it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_row(member: Member, filename: str) -> dict[str, Any]:
    """A member as a row; see ARCHIVE_SCHEMA in jobscope.schemas. Header lines stay (name, value) tuples.

    error is 'unreadable' where no record can be made out. It is 'truncated' for a member
    that is cut off, a record marked as cut off, a response without a status line, and a
    payload shorter than its HTTP Content-Length.
    """
    row = {"warc_filename": filename, "warc_record_offset": member.offset, "warc_record_length": member.length}
    head, _, block = member.data.partition(HEAD_END)
    if not head.startswith(b"WARC/"):
        return row | {"record_headers": [], "http_headers": [], "payload": b"", "error": "unreadable"}
    headers = header_lines(head)
    named = _by_name(headers)
    kind = named.get("warc-type", "").lower() or None
    if member.whole:
        block = block.removesuffix(HEAD_END)
    status, http = None, []
    if kind == "response" and block.startswith(b"HTTP/") or kind == "request":
        http_head, _, block = block.partition(HEAD_END)
        line, _, rest = http_head.partition(LINE_END)
        status, http = line.decode("utf-8", "replace") or None, header_lines(rest)
    declared = _by_name(http).get("content-length", "")
    cut = not member.whole or "warc-truncated" in named
    if kind == "response":
        cut |= status is None or declared.isdigit() and len(block) < int(declared)
    return row | {
        "record_id": named.get("warc-record-id"),
        "warc_type": kind,
        "record_headers": headers,
        "http_status_line": status,
        "http_headers": http,
        "payload": block,
        "error": "truncated" if cut else None,
    }


def record_member(row: dict[str, Any]) -> bytes:
    """A record row as a gzip member: WARC header lines, WARC-Record-ID last, then the HTTP block.

    Parts that are null are left out, and the HTTP header lines too if there is no status
    line. A record ends with its member, so the stored Content-Length may differ.
    """
    lines = ["WARC/1.0", *(f"{h['name']}: {h['value']}" for h in row["record_headers"] or () if h["name"].lower() != "warc-record-id")]
    text = [*lines, f"WARC-Record-ID: {row['record_id']}", "", ""]
    if row["http_status_line"] is not None:
        text[-1:] = [row["http_status_line"], *(f"{h['name']}: {h['value']}" for h in row["http_headers"] or ()), "", ""]
    return gzip.compress("\r\n".join(text).encode() + (row["payload"] or b"") + HEAD_END, mtime=0)
