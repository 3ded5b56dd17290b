"""A gzip reader that skips corrupt members and supports efficient seeking.

A member's checksum is in its trailer, so a first pass validates every member before its content is
used. That pass also records decompression checkpoints: at each member, and every few megabytes
within a long one. Seeking back after a corrupt record therefore never restarts the whole file.
The compressed file is only accessed with range reads, so it can be much larger than memory.
"""

from __future__ import annotations

import io
import itertools
import zlib
from bisect import bisect_right
from collections.abc import Callable
from functools import partial
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"

_STRETCH_BYTES = 4 * 2**20

# Decompression expands data by at most about 1000x.
_COMPRESSED_CHUNK_BYTES = 4 * 2**10

_new_decompressor = partial(zlib.decompressobj, GZIP_WBITS)


class _Segment(NamedTuple):
    """A compressed byte range that yields `size` bytes when decompressed with `inflater()`."""

    start: int
    end: int
    size: int
    inflater: Callable


class GzipMemberReader(io.RawIOBase):
    """A stream over a gzip file's valid members that keeps one segment in memory at a time.

    `corrupt` lists the compressed byte ranges that were skipped, excluding zero padding. A file
    that is truncated, or has no valid member and so is probably a single-member file, is read as
    far as possible. Reading past that point raises `EOFError` or `zlib.error`.
    """

    def __init__(self, fileobj: BinaryIO) -> None:
        self._packed = fileobj
        size = fileobj.seek(0, io.SEEK_END)
        self._stretches, self._failure = _scan_valid_members(fileobj, size)
        bounds = [
            0,
            *(bound for segment in self._stretches for bound in segment[:2]),
            size,
        ]
        gaps = itertools.batched(bounds, 2) if self._stretches else ()
        self.corrupt = [gap for gap in gaps if not _is_padding(fileobj, *gap)]
        if not self._stretches:
            self._stretches, self._failure = _scan_member(fileobj, 0)
        self._offsets = list(
            itertools.accumulate(
                (segment.size for segment in self._stretches), initial=0
            )
        )
        self._position = 0
        self._held_number = None
        self._held = b""

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._offsets[-1])[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._failure and self._position == self._offsets[-1]:
            raise self._failure
        if self._position >= self._offsets[-1]:
            return 0
        segment_idx = bisect_right(self._offsets, self._position) - 1
        if segment_idx != self._held_number:
            self._held_number, self._held = segment_idx, self._unpack(
                self._stretches[segment_idx]
            )
        start = self._position - self._offsets[segment_idx]
        chunk = self._held[start : start + len(buffer)]
        buffer[: len(chunk)] = chunk
        self._position += len(chunk)
        return len(chunk)

    def _unpack(self, segment: _Segment) -> bytes:
        return segment.inflater().decompress(
            _read_range(self._packed, segment.start, segment.end)
        )


def _scan_valid_members(
    fileobj: BinaryIO, size: int
) -> tuple[list[_Segment], Exception | None]:
    """Return the segments of all non-corrupt members, and the error if the last is truncated."""
    segments, truncation_error, start = [], None, 0
    while start < size:
        member_segments, error = _scan_member(fileobj, start)
        if isinstance(error, zlib.error):
            start = _find_next_magic(fileobj, start + 1, size)
        else:
            segments += member_segments
            truncation_error = error
            start = member_segments[-1].end
    return segments, truncation_error


def _scan_member(
    fileobj: BinaryIO, start: int
) -> tuple[list[_Segment], Exception | None]:
    """Return the readable segments of the member at `start`, and any error that ended the scan."""
    segments = []
    restore_checkpoint = _new_decompressor
    scan_error = None
    decompressor = restore_checkpoint()
    end = start
    size = 0
    try:
        while not decompressor.eof:
            if size >= _STRETCH_BYTES:
                segments.append(_Segment(start, end, size, restore_checkpoint))
                start, size, restore_checkpoint = end, 0, decompressor.copy().copy
            if not (chunk := _read_range(fileobj, end, end + _COMPRESSED_CHUNK_BYTES)):
                raise EOFError("it ends within a gzip member")
            size += len(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
    except (EOFError, zlib.error) as error:
        scan_error = error
    return [*segments, _Segment(start, end, size, restore_checkpoint)], scan_error


def _find_next_magic(fileobj: BinaryIO, start: int, size: int) -> int:
    """Return the offset of the next gzip magic number at or after `start`, or `size` if none."""
    for offset in range(start, size, _COMPRESSED_CHUNK_BYTES - len(GZIP_MAGIC) + 1):
        if (
            index := _read_range(
                fileobj, offset, offset + _COMPRESSED_CHUNK_BYTES
            ).find(GZIP_MAGIC)
        ) >= 0:
            return offset + index
    return size


def _is_padding(fileobj: BinaryIO, start: int, end: int) -> bool:
    bounds = itertools.chain(range(start, end, _COMPRESSED_CHUNK_BYTES), [end])
    return not any(
        any(_read_range(fileobj, *byte_range))
        for byte_range in itertools.pairwise(bounds)
    )


def _read_range(fileobj: BinaryIO, start: int, end: int) -> bytes:
    fileobj.seek(start)
    return fileobj.read(end - start)
