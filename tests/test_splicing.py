"""Test parallel concatenation of part files into a single file."""

import csv
import random
from pathlib import Path

import pyarrow as pa
import pytest

from punctua.folder import Folder
from punctua.periods import Month
from punctua.plans.monthly.close import monthly_close
from punctua.sinks import csv_files, splicing
from punctua.sinks.csv_files import write_export_file
from punctua.sinks.splicing import splice
from tests.comparing import rows_of

JULY = Month.parse("202007")
# Make adaptive query execution partition a few kilobytes as it would hundreds of megabytes.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def spliced(monkeypatch):
    """Record the part file sizes for each ``splice`` call made by the CSV writer."""
    part_sizes = []

    def spy_splice(spark, folder, names, *args):
        part_sizes.append([folder.size(name) for name in names])
        splice(spark, folder, names, *args)

    monkeypatch.setattr(csv_files, "splice", spy_splice)
    return part_sizes


@pytest.mark.parametrize("stretch", [50, 64, 1000])
def test_splice_concatenates_parts_in_order_with_single_header(
    spark, tmp_path, monkeypatch, stretch
):
    monkeypatch.setattr(splicing, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(splicing, "_BUFFER_BYTES", 7)
    directory = tmp_path / "a b é"
    rng = random.Random(0)
    directory.mkdir()
    bodies = {
        f"part{n}": rng.randbytes(size)
        for n, size in enumerate([0, 45, 0, 1, 199, 50, 0])
    }
    for name, body in bodies.items():
        (directory / name).write_bytes(b"head\n" + body)
    splice(spark, Folder(spark, directory), list(bodies), "whole", header_bytes=5)
    assert (directory / "whole").read_bytes() == b"head\n" + b"".join(bodies.values())


def test_splice_copies_empty_file_and_rejects_existing_target(spark, tmp_path):
    (tmp_path / "empty").touch()
    splice(spark, Folder(spark, tmp_path), ["empty"], "copy")
    assert (tmp_path / "copy").read_bytes() == b""
    with pytest.raises(FileExistsError):
        splice(spark, Folder(spark, tmp_path), ["empty"], "copy")


def test_byte_range_writes_are_idempotent_and_order_independent(tmp_path):
    (tmp_path / "part").write_bytes(content := bytes(range(100)))
    parts = [splicing._PartFile(str(tmp_path / "part"), 100, 100)]

    def write_range(offset):
        list(
            splicing._write_byte_ranges(
                [pa.record_batch({"id": [offset]})], parts, tmp_path / "whole", 30
            )
        )

    for offset in (90, 30, 0, 30, 60, 0):
        write_range(offset)
    assert (tmp_path / "whole").read_bytes() == content
    (tmp_path / "part").write_bytes(content[:95])
    with pytest.raises(EOFError):
        write_range(90)


def test_large_export_is_distributed_across_tasks(
    spark, settings, output, monkeypatch, spliced
):
    settings(SMALL_PARTITIONS_CONF)
    monkeypatch.setattr(splicing, "STRETCH_BYTES", 1 << 14)
    monkeypatch.setattr(
        Folder, "write", lambda *_: pytest.fail("written by the driver")
    )
    df = spark.range(0, 6000, 1, 8).selectExpr("id", "concat('é\"\n,', id) AS `a,\"b`")
    path = Path(write_export_file(df, JULY, "a.csv", output))

    with path.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["id", 'a,"b']
    assert sorted(records) == sorted([str(n), f'é"\n,{n}'] for n in range(6000))
    assert max(spliced[0]) < path.stat().st_size / 4


def test_export_to_single_writer_filesystem(spark, settings, tmp_path, spliced):
    # Hadoop caches mount tables by name, so this name must be unique to this test.
    settings(
        {
            **SMALL_PARTITIONS_CONF,
            "fs.viewfs.mounttable.single.link./out": tmp_path.as_uri(),
        }
    )
    df = spark.range(0, 3000, 1, 4)
    path = tmp_path / "202007_a.csv"
    write_export_file(df, JULY, "a.csv", "viewfs://single/out")
    first_export = path.read_text()
    assert sorted(first_export.split()) == sorted(["id", *map(str, range(3000))])

    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    write_export_file(df.limit(0), JULY, "a.csv", "viewfs://single/out")
    assert (tmp_path / "_previous" / path.name / "0001").read_text() == first_export
    assert path.read_text() == "id\n" and not spliced


def test_monthly_close_exports_same_lines_from_multiple_parts(
    spark, settings, sample, tmp_path, spliced
):
    def run_close(dir_name):
        summary = rows_of(monthly_close(spark, sample, output=str(tmp_path / dir_name)))
        files = sorted((tmp_path / dir_name).glob("2*"))
        return summary, [
            (file.name, sorted(file.read_bytes().splitlines())) for file in files
        ]

    expected = run_close("plain")
    assert len(expected[1]) == 3 and not spliced
    settings(
        {
            **SMALL_PARTITIONS_CONF,
            "spark.sql.adaptive.localShuffleReader.enabled": "false",
        }
    )
    assert run_close("spliced") == expected and spliced
