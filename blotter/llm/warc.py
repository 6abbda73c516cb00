"""Split a WARC file into records, accounting for every byte even if the file is corrupt.

Files are read in bounded slices, so neither a file nor a record has to fit in memory.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa

BLOCK_BYTES = 4 << 20

_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP = b"\x1f\x8b\x08"
_MAX_HEADER_BYTES = _SLICE_BYTES = 1 << 16
_FIELDS = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)", re.I
)


class FileByteView:
    """A view of an open file that can be sliced like ``bytes``, with a small LRU block cache."""

    def __init__(self, file: pa.NativeFile):
        self._size = file.size()
        self._block_at = lru_cache(4)(partial(file.read_at, BLOCK_BYTES))

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice) -> bytes:
        start, end, _ = key.indices(self._size)
        block_offsets = range(start - start % BLOCK_BYTES, end, BLOCK_BYTES)
        return b"".join(
            self._block_at(pos)[max(start - pos, 0) : end - pos]
            for pos in block_offsets
        )


Content = bytes | FileByteView


class Frame(NamedTuple):
    """The byte range ``start:end`` of a file, with its header fields if they can be parsed."""

    start: int
    end: int
    record_id: str | None
    target_uri: str | None

    def sha256(self, content: Content) -> bytes:
        digest = hashlib.sha256()
        for pos in range(self.start, self.end, _SLICE_BYTES):
            digest.update(content[pos : min(pos + _SLICE_BYTES, self.end)])
        return digest.digest()


def iter_frames(
    content: Content, is_compressed: bool, start: int = 0, stop: int | None = None
) -> Iterator[Frame]:
    """Yield contiguous frames: the records of a plain file or the gzip members of a compressed one.

    The first frame begins at ``start`` and the last begins before ``stop``. Where no valid record
    starts, the bytes up to the next record signature are yielded as a separate frame.
    """
    while start < (len(content) if stop is None else stop):
        end, fields = (_parse_gzip_member if is_compressed else _parse_record)(
            content, start
        )
        yield Frame(
            start, end, fields.get(b"warc-record-id"), fields.get(b"warc-target-uri")
        )
        start = end


def find_record_start(
    content: Content, is_compressed: bool, start: int, stop: int
) -> int:
    """Return the offset of the first record signature in the range, or ``stop`` if none is found."""
    signature = _GZIP if is_compressed else _VERSION
    for pos in range(start, stop, _SLICE_BYTES):
        if (
            index := content[pos : pos + _SLICE_BYTES + len(signature) - 1].find(
                signature
            )
        ) >= 0:
            return min(pos + index, stop)
    return stop


def _parse_record(content: Content, start: int) -> tuple[int, dict[bytes, str]]:
    header_bytes, fields = _parse_header(content[start : start + _MAX_HEADER_BYTES])
    if re.fullmatch(r"[0-9]{1,18}", length := fields.get(b"content-length", "")):
        end = start + header_bytes + int(length) + len(_BLANK_LINE)
        is_terminated = content[end - len(_BLANK_LINE) : end] == _BLANK_LINE
        if (
            is_terminated
            or end == len(content)
            or content[end : end + len(_VERSION)] == _VERSION
        ):
            return end, fields
    return find_record_start(content, False, start + 1, len(content)), fields


def _parse_gzip_member(content: Content, start: int) -> tuple[int, dict[bytes, str]]:
    decompressor = zlib.decompressobj(wbits=31)
    head = b""
    end = start
    with suppress(zlib.error):
        while not decompressor.eof and end < len(content):
            head += decompressor.decompress(content[end : end + 4096])[
                : _MAX_HEADER_BYTES - len(head)
            ]
            end = min(end + 4096, len(content))
    if decompressor.eof:
        return end - len(decompressor.unused_data), _parse_header(head)[1]
    return (
        find_record_start(content, True, start + 1, len(content)),
        _parse_header(head)[1],
    )


def _parse_header(head: bytes) -> tuple[int, dict[bytes, str]]:
    """Parse the header at the start of ``head``; return its size and the fields an audit needs."""
    end = head.find(_BLANK_LINE)
    if end < 0 or not head.startswith(_VERSION):
        return 0, {}
    matches = _FIELDS.findall(head, 0, end)
    fields = {
        name.lower(): value.decode(errors="replace").strip() for name, value in matches
    }
    return end + len(_BLANK_LINE), fields
