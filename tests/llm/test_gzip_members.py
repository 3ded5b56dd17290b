"""Tests for reading multi-member gzip files. All files and their corruption are synthetic."""

from __future__ import annotations

import gzip
import io
import random
import tracemalloc
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import gzip_members
from blotter.llm.arc import parse_arc
from blotter.llm.containers import read_block
from blotter.llm.gzip_members import GzipMemberReader
from blotter.sources.ranges import open_file


def open_gzip(compressed: bytes) -> io.BufferedReader:
    return io.BufferedReader(GzipMemberReader(io.BytesIO(compressed)))


def noise(size: int) -> bytes:
    return random.Random(size).randbytes(size).hex().encode()[:size]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 30_000), min_size=1, max_size=5),
    st.lists(st.tuples(st.integers(0, 100_000), st.integers(0, 40_000)), max_size=8),
)
def test_random_access_reads_match_uncompressed_data(sizes, byte_ranges):
    uncompressed = b"".join(map(noise, sizes))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(gzip_members, "_STRETCH_BYTES", 1000)
        stream = open_gzip(b"\0".join(gzip.compress(noise(size)) for size in sizes))
    assert stream.raw.corrupt == [] and stream.read() == uncompressed
    for start, length in byte_ranges:
        stream.seek(start)
        assert stream.read(length) == uncompressed[start : start + length]


def test_skips_corrupt_member():
    first, second, third = (
        gzip.compress(noise(size), mtime=0) for size in (100, 200, 300)
    )
    stream = open_gzip(first + second[:-8] + b"checksum" + third)
    assert stream.raw.corrupt == [(len(first), len(first + second))]
    assert stream.read() == noise(100) + noise(300)


@pytest.mark.parametrize("gap", [*range(4092, 4100), 20_000])
def test_finds_next_member_after_corruption_of_any_length(gap):
    member = gzip.compress(noise(100))
    stream = open_gzip(member + bytes(gap - 1) + b"x" + member)
    assert stream.raw.corrupt == [(len(member), len(member) + gap)]
    assert stream.read() == noise(100) * 2


def test_peak_memory_stays_well_below_compressed_size(tmp_path):
    uncompressed = random.Random(0).randbytes(2**20)
    (path := tmp_path / "large.gz").write_bytes(gzip.compress(uncompressed) * 48)
    tracemalloc.start()
    try:
        with open_file(str(path)) as file:
            stream = io.BufferedReader(GzipMemberReader(file))
            assert (
                all(stream.read(len(uncompressed)) == uncompressed for _ in range(48))
                and not stream.read()
            )
        assert tracemalloc.get_traced_memory()[1] < 12 * 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("ending", "error"), [(b"", EOFError), (b"checksum", zlib.error)]
)
def test_single_member_file_is_readable_up_to_corruption(ending, error):
    stream = open_gzip(gzip.compress(noise(30_000), mtime=0)[:-8] + ending)
    assert stream.read(20_000) == noise(30_000)[:20_000]
    with pytest.raises(error):
        stream.read()


@pytest.mark.parametrize("in_one_piece", [False, True])
def test_invalid_record_lengths_do_not_restart_decompression(monkeypatch, in_one_piece):
    def make_record(url: str, block: bytes, length: int) -> bytes:
        return (
            f"{url} 192.0.2.1 20010203040506 text/plain {length}\n".encode()
            + block
            + b"\n"
        )

    def spy_unpack(reader, segment):
        decompressed_sizes.append(segment.size)
        return original_unpack(reader, segment)

    records = [make_record("filedesc://a.arc", b"1 0 a", 5)]
    records += [
        make_record(f"http://a/{i}", noise(9000), [9000, 10**12][i % 2])
        for i in range(200)
    ]
    members = [b"".join(records)] if in_one_piece else records
    decompressed_sizes = []
    original_unpack = GzipMemberReader._unpack
    monkeypatch.setattr(gzip_members, "_STRETCH_BYTES", 50_000)
    monkeypatch.setattr(GzipMemberReader, "_unpack", spy_unpack)
    _, *actual = parse_arc(open_gzip(b"".join(map(gzip.compress, members))))
    assert [row.get("payload") for row in actual] == [noise(9000), None] * 100
    assert sum(decompressed_sizes) < 2 * sum(map(len, records))


@pytest.mark.parametrize("length", [50 * 2**20, 10**12, 10**30])
def test_invalid_declared_length_fails_without_large_allocation(length):
    stream = open_gzip(gzip.compress(b"x" * 2**20) * 64)
    tracemalloc.start()
    try:
        with pytest.raises(ValueError, match="declared length"):
            read_block(stream, length)
        assert tracemalloc.get_traced_memory()[1] < 8 * 2**20
    finally:
        tracemalloc.stop()
