"""Test that publishing recovers from killed processes and task retries."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from punctua.folder import Folder
from punctua.plans.monthly.operators import operator_detail
from punctua.sinks.csv_files import write_named_exports
from punctua.sinks.publishing import open_output, publish, publish_table
from punctua.sinks.swapping import swap_in_task
from punctua.sources.schemas import USERS, SchemaError
from punctua.sources.warehouse import Warehouse
from tests.building import fact, write_warehouse
from tests.comparing import (
    read_csv_records,
    read_files_recursively,
    list_published,
    rows_of,
)
from tests.failing import killed_after_renames

OLD = {"table/part": b"old"}
NEW = {"table/part": b"new", "_previous/table/0001/part": b"old"}


@pytest.fixture
def folder(spark, output):
    """Return an output folder with a published table and a draft to replace it."""
    folder = Folder(spark, output)
    folder.write("table/part", "old")
    folder.write("_draft/part", "new")
    return folder


def read_non_draft_files(output):
    return {
        name: data
        for name, data in read_files_recursively(output).items()
        if "_draft" not in name
    }


@pytest.mark.parametrize(("renames", "expected"), [(0, OLD), (1, OLD), (2, NEW)])
def test_next_run_recovers_swap_interrupted_at_any_step(
    spark, folder, output, renames, expected
):
    with killed_after_renames(renames):
        publish(folder, "_draft", "table")
    assert list_published(output) == ([] if renames == 1 else ["table"])
    for _ in range(2):
        open_output(spark, output)
        assert read_non_draft_files(output) == expected


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_retried_task_completes_swaps_idempotently(folder, output, renames):
    with killed_after_renames(renames):
        publish(folder, "_draft", "table")
    batches = [pa.record_batch({"draft": ["_draft"], "name": ["table"]})]
    for _ in range(2):
        assert list(swap_in_task(iter(batches), folder.uri)) == []
        assert read_files_recursively(output) == NEW


def test_previous_export_is_restored_even_if_next_run_fails(spark, tmp_path, output):
    warehouse = Warehouse.open(spark, write_warehouse(tmp_path, [fact(), fact()]))
    operator_detail(spark, warehouse, label="Zane, Z", output=output)
    [export] = list_published(output)
    with killed_after_renames(1):
        operator_detail(spark, warehouse, label="Zane, Z", output=output)
    assert list_published(output) == []

    invalid_warehouse = warehouse.replacing(USERS, warehouse.users.drop("logon_id"))
    with pytest.raises(SchemaError):
        operator_detail(spark, invalid_warehouse, label="Baker, B", output=output)
    assert len(read_csv_records(output / export)) == 2


def test_publishing_one_table_restores_another(spark, output):
    publish_table(spark.range(5), output, "numbers")
    with killed_after_renames(1):
        publish_table(spark.range(2), output, "numbers")
    publish_table(spark.range(1), output, "others")
    assert spark.read.parquet(str(output / "numbers")).count() == 5


def make_export_rows(spark, num_exports):
    return spark.range(3 * num_exports).selectExpr(
        "id", f"concat(id % {num_exports}, '.csv') AS export_name"
    )


def test_exports_are_published_on_executors(spark, tmp_path, monkeypatch):
    output = tmp_path / "données à 100%"
    monkeypatch.setattr(
        Folder, "rename", lambda *_: pytest.fail("renamed in the driver")
    )
    for _ in range(2):
        exports_df = write_named_exports(
            make_export_rows(spark, 25), output, count("*").alias("records")
        )
        assert rows_of(exports_df) == [(name, 3) for name in list_published(output)]
    assert (
        len(list_published(output)) == len(list_published(output / "_previous")) == 25
    )
    assert [record["id"] for record in read_csv_records(output / "7.csv")] == [
        "7",
        "32",
        "57",
    ]


def test_exports_are_published_to_hadoop_only_filesystem(spark, settings, tmp_path):
    settings({"fs.viewfs.mounttable.exports.link./out": tmp_path.as_uri()})
    write_named_exports(
        make_export_rows(spark, 2), "viewfs://exports/out", count("*").alias("records")
    )
    assert list_published(tmp_path) == ["0.csv", "1.csv"]
