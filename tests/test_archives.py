"""Tests for byte-range reads of ZIP archives. All contents and corruption are synthetic."""

from __future__ import annotations

import random
import zipfile

import pytest
from pyspark.sql import functions as F

from blotter.plans import ingestion
from blotter.sources import ranges
from blotter.sources.archives import read_archive_lines, list_archives
from tests import town
from tests.tables import get_executed_plan, collect_sorted_tuples

INCIDENTS_CSV = town.to_csv_text(town.incidents(30, seed=9))


@pytest.fixture
def folder(tmp_path):
    valid_zip = town.make_zip_archive(
        ("a.csv", INCIDENTS_CSV.replace("\n", "\r\n")),
        ("b.txt", b"\xff"),
        ("c/d.csv", INCIDENTS_CSV),
    )
    corrupt_zip = bytearray(valid_zip)
    corrupt_zip[valid_zip.index(b"c/d.csv") + 20] ^= 0xFF
    with pytest.warns(UserWarning, match="Duplicate name"):
        duplicate_member_zip = town.make_zip_archive(
            ("a.csv", INCIDENTS_CSV), ("a.csv", INCIDENTS_CSV)
        )
    contents = {
        "good 100% é#.zip": valid_zip,
        "cut.zip": valid_zip[:-10],
        "flipped.ZIP": corrupt_zip,
        "repeating.zip": duplicate_member_zip,
        "latin.zip": town.make_zip_archive(
            ("a.csv", INCIDENTS_CSV), ("b.csv", b"\xff")
        ),
        "hollow.zip": town.make_zip_archive(),
        "tiny.zip": b"PK",
    }
    (archive_dir := tmp_path / "archives").mkdir()
    for name, content in contents.items():
        (archive_dir / name).write_bytes(content)
    return str(archive_dir)


def test_range_reads_match_whole_file_reads(spark, folder, monkeypatch):
    archives_df = list_archives(spark, folder)
    range_lines_df = read_archive_lines(archives_df)
    assert "binary" not in dict(
        archives_df.dtypes
    ).values() and "content" not in get_executed_plan(range_lines_df)

    monkeypatch.setattr(ranges, "is_reachable", lambda path: False)
    whole_files_df = list_archives(spark, folder)
    assert "zip_bytes" in whole_files_df.columns and collect_sorted_tuples(
        range_lines_df
    ) == collect_sorted_tuples(read_archive_lines(whole_files_df))
    assert range_lines_df.agg(F.count("line_text"), F.count("problem")).first() == (
        64,
        5,
    )


def test_ingests_archive_directory(spark, folder, out):
    ingested_df = ingestion.ingest_zipped_csv(spark, {"incident_archives": folder}, out)
    assert collect_sorted_tuples(ingested_df.groupBy("member_name").count()) == [
        ("a.csv", 31),
        ("c/d.csv", 31),
    ]


def test_archive_members_are_distributed_across_partitions(spark, tmp_path):
    (tmp_path / "all.zip").write_bytes(
        town.make_zip_archive(*[(f"{i}.csv", INCIDENTS_CSV) for i in range(4)])
    )
    lines_df = read_archive_lines(list_archives(spark, str(tmp_path), by_content=False))
    num_partitions = lines_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions == min(4, spark.sparkContext.defaultParallelism)


def test_reads_member_without_fetching_entire_archive(tmp_path, monkeypatch):
    def spy_readinto(file, buffer):
        read_sizes.append(readinto(file, buffer))
        return read_sizes[-1]

    read_sizes = []
    readinto = ranges._RangeReader.readinto
    random_bytes = random.Random(0).randbytes(2**22)
    (tmp_path / "a.zip").write_bytes(
        town.make_zip_archive(
            ("a", random_bytes), ("b.csv", INCIDENTS_CSV), ("c", random_bytes)
        )
    )
    monkeypatch.setattr(ranges._RangeReader, "readinto", spy_readinto)
    with ranges.open_file(f"file:{tmp_path}/a.zip") as file:
        assert zipfile.ZipFile(file).read("b.csv").decode() == INCIDENTS_CSV
    assert sum(read_sizes) < len(random_bytes) / 2


def test_storage_error_is_not_treated_as_corruption(tmp_path):
    with pytest.raises(ranges.StorageError):
        ranges.open_file(f"file:{tmp_path}/gone.zip")
    assert not ranges.is_reachable("unheard-of://host/a.zip")
