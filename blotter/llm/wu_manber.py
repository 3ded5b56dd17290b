"""Wu-Manber multi-pattern search over byte strings (Wu and Manber 1994).

A window as long as the shortest pattern slides over the text. The hash of its last block indexes
a shift table, which gives how far the window can advance without missing a match. On a zero shift,
the suffix and prefix hashes select a bucket of candidate patterns, which are verified by comparison.
Buckets are sorted for binary search, so thousands of patterns with a common prefix need few comparisons.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

_MAX_WINDOW = 32
_HASH_MULTIPLIER = np.uint64(
    0x9E3779B97F4A7C15
)  # 2^64 over the golden ratio, for multiplicative hashing

# The text is split into segments of this length, whose windows advance in one vectorised step.
_SEGMENT_LENGTH = 512


class PatternSet:
    """A set of patterns defined as possibly overlapping slices of one byte string.

    Patterns are deduplicated. `originals` maps each pattern to the index of its first occurrence.
    """

    def __init__(self, source: bytes, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.source = source
        self.starts = starts
        self.lengths = lengths
        # One short pattern would limit every shift, so each size class gets its own tables.
        size_classes = np.log2(np.minimum(lengths, _MAX_WINDOW)).astype(int)
        self._tables = [
            _ShiftTables(self, np.flatnonzero(size_classes == size))
            for size in np.unique(size_classes)
        ]
        self.originals = np.arange(len(starts), dtype=np.int32)
        for tables in self._tables:
            for bucket in map(
                tables.bucket, np.flatnonzero(np.diff(tables.bounds) > 1)
            ):
                bucket[:] = sorted(bucket, key=self.pattern)
                for _, (first, *duplicates) in itertools.groupby(bucket, self.pattern):
                    self.originals[duplicates] = first

    def pattern(self, index: int) -> bytes:
        return self.source[
            self.starts[index] : self.starts[index] + self.lengths[index]
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield (position, original pattern index) for every match, in no particular order."""
        for tables in self._tables:
            for position, bucket in tables.candidates(text):
                substring = text[position : position + self.lengths[bucket[0]]]
                candidate = bucket[
                    bisect_left(bucket, substring, hi=len(bucket) - 1, key=self.pattern)
                ]
                if self.pattern(candidate) == substring:
                    yield position, candidate


class _ShiftTables:
    """The shift table for one size class, with its patterns bucketed by hash and length."""

    def __init__(self, patterns: PatternSet, members: np.ndarray) -> None:
        starts = patterns.starts[members]
        lengths = patterns.lengths[members]
        self.window = min(int(lengths.min()), _MAX_WINDOW)
        self.block = min(8, (self.window + 1) // 2)
        self.last = self.window - self.block
        self.table_bits = min((8 * len(members) * (self.last + 1)).bit_length(), 24)

        hashes = _BlockHashes(patterns.source, self.block)
        self.shifts = np.full(2**self.table_bits, self.last + 1, np.uint8)
        for offset in range(self.last + 1):
            self.shifts[self._slots(hashes[starts + offset])] = self.last - offset
        keys = self._bucket_keys(hashes, starts)
        order = np.lexsort((lengths, keys))
        keys = keys[order]
        lengths = lengths[order]
        self.members = members[order].astype(np.int32)
        is_bucket_start = (keys[1:] != keys[:-1]) | (lengths[1:] != lengths[:-1])
        self.bounds = np.flatnonzero(np.r_[True, is_bucket_start, True]).astype(
            np.int32
        )
        self.keys = keys[self.bounds[:-1]]

    def bucket(self, index: int) -> np.ndarray:
        return self.members[self.bounds[index] : self.bounds[index + 1]]

    def candidates(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (position, bucket) pairs where a pattern in the bucket may match."""
        hashes = _BlockHashes(text, self.block)
        positions = self._stops(hashes, len(text) - self.window + 1)
        keys = self._bucket_keys(hashes, positions)
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        for position, start, end in np.column_stack([positions, starts, ends])[
            starts < ends
        ]:
            for bucket_index in range(start, end):
                yield position, self.bucket(bucket_index)

    def _stops(self, hashes: _BlockHashes, n_positions: int) -> np.ndarray:
        """Return the window positions that the shift table cannot rule out."""
        cursors = np.arange(0, n_positions, _SEGMENT_LENGTH)
        ends = np.minimum(cursors + _SEGMENT_LENGTH, n_positions)
        positions = [cursors[:0]]
        while len(cursors):
            shift = self.shifts[self._slots(hashes[cursors + self.last])]
            positions.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            in_bounds = cursors < ends
            cursors = cursors[in_bounds]
            ends = ends[in_bounds]
        return np.concatenate(positions)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.table_bits)).view(np.int64)

    def _bucket_keys(self, hashes: _BlockHashes, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash into the high 32 bits and its prefix hash into the low 32."""
        half_bits = np.uint64(32)
        return (
            hashes[starts + self.last] >> half_bits << half_bits
            | hashes[starts] >> half_bits
        )


class _BlockHashes:
    """Lazily computed hashes of fixed-size byte blocks, indexed by start position."""

    def __init__(self, data: bytes, block_size: int) -> None:
        self._words = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        self._mask = np.uint64(256**block_size - 1)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions] & self._mask) * _HASH_MULTIPLIER
