"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
import time
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import coalesce, lit

from punctua.concurrency import run_concurrently
from punctua.definitions import load_definitions
from punctua.functions.punctuality import VARIANCE
from punctua.jobs import JOBS
from punctua.sinks.stored_table import StoredTable
from punctua.sources.schemas import CORRECTIONS, FACTS, SchemaError
from punctua.sources.warehouse import Warehouse
from punctua.streaming.boards import (
    stream_club_standings,
    stream_late_alerts,
    stream_vehicle_status,
)
from punctua.streaming.landing import stream_correction_matches, stream_drop_resent
from punctua.streaming.runner import TriggerConfig
from punctua.streaming.shifts import stream_operator_shifts
from tests.building import add_parquet_file, fact, write_warehouse
from tests.comparing import assert_matches_sql, rows_of
from tests.failing import fail_after_rename, fail_before_rename, version_file_suffix
from tests.hostile import generate_hostile_tables

DEFINITIONS = load_definitions()
ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)
RESULT_TABLES = {
    "stream_route_daily": "route_days",
    "stream_club_standings": "club_standings",
    "stream_late_alerts": "late_alerts",
    "stream_vehicle_status": "vehicle_status",
    "stream_operator_shifts": "operator_shifts",
    "stream_drop_resent": "readings",
    "stream_correction_matches": "correction_audit",
}


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def in_three_files(tmp_path_factory):
    """Write the hostile warehouse with facts and corrections each in three out-of-order files."""
    tables = generate_hostile_tables()
    facts = tables.pop("facts")
    corrections = tables.pop("corrections")
    folder = tmp_path_factory.mktemp("feed")
    source = write_warehouse(folder, facts[::3], corrections=corrections[::3], **tables)
    for part in (1, 2):
        add_parquet_file(source, FACTS, facts[part::3])
        add_parquet_file(source, CORRECTIONS, corrections[part::3])
    return source


@pytest.mark.parametrize("job", RESULT_TABLES)
def test_restart_does_not_lose_or_duplicate_rows(spark, in_three_files, output, job):
    run = partial(
        JOBS[job], spark, in_three_files, pace=ONE_FILE_PER_TRIGGER, output=output
    )
    with fail_after_rename(version_file_suffix(RESULT_TABLES[job], 2)):
        run()
    assert_matches_sql(run(), DEFINITIONS[job], in_three_files)


def test_recovers_from_failure_between_table_commits_in_one_batch(
    spark, tmp_path, output
):
    correction = (1, 7, "U", 1, 0, datetime(2020, 7, 2))
    source = write_warehouse(
        tmp_path, [fact(secs=400, adherence_key=7)], corrections=[correction]
    )
    add_parquet_file(source, FACTS, [fact(secs=500, adherence_key=7)])
    add_parquet_file(source, CORRECTIONS, [correction])
    run = partial(
        stream_correction_matches,
        spark,
        source,
        pace=ONE_FILE_PER_TRIGGER,
        output=output,
    )
    for table in ("correction_audit", "seen_corrections"):
        with fail_before_rename(version_file_suffix(table, 1)):
            run()
    assert rows_of(run().select("correction_key", "old_variance_secs")) == [
        (1, 400),
        (1, 500),
    ]


def test_late_arriving_fact_merges_shifts_across_month_boundary(
    spark, tmp_path, output
):
    facts = [fact("2020-06-30", at="23:40"), fact("2020-07-01", 300, at="00:40")]
    source = write_warehouse(tmp_path, [fact("2020-05-05"), *facts])
    assert stream_operator_shifts(spark, source, output=output).count() == 3
    may_partition = StoredTable(spark, output / "operator_shifts").partitions[
        "20200505"
    ]

    add_parquet_file(source, FACTS, [fact("2020-07-01", None, at="00:10")])
    shifts = rows_of(stream_operator_shifts(spark, source, output=output))
    assert shifts[1:] == [(1, 1, *[row["scheduled_at"] for row in facts], 3, 2, 1)]
    assert (
        StoredTable(spark, output / "operator_shifts").partitions["20200505"]
        == may_partition
    )


def test_alert_is_retracted_when_condition_no_longer_holds(spark, tmp_path, output):
    source = write_warehouse(tmp_path, [fact(secs=300)] * 5 + [fact(secs=0)] * 5)
    assert stream_late_alerts(spark, source, output=output).count() == 4
    add_parquet_file(source, FACTS, [fact(secs=0)])
    assert stream_late_alerts(spark, source, output=output).count() == 0


def test_new_facts_can_revoke_club_membership(spark, tmp_path, output):
    source = write_warehouse(tmp_path, [fact()] * 716 + [fact(secs=300)] * 84)
    assert stream_club_standings(spark, source, output=output).first().in_club
    add_parquet_file(source, FACTS, [fact(secs=-60)])
    standings_df = stream_club_standings(spark, source, output=output)
    assert rows_of(standings_df) == [("202007", "Zane, Z", "101", 801, 716, False)]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, output):
    source = write_warehouse(tmp_path, [fact()])
    stream_drop_resent(spark, source, output=output)
    add_parquet_file(source, FACTS, [fact()])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        f"{source}/{FACTS.name}.parquet/0001.parquet", (one_year_ago, one_year_ago)
    )
    assert stream_drop_resent(spark, source, output=output).count() == 2


def test_running_stream_ingests_new_files(spark, tmp_path, output):
    source = write_warehouse(tmp_path, [fact(at="08:00")])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while not (output / version_file_suffix("vehicle_status", version)).exists():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def add_file_and_stop():
        try:
            wait_for_version(1)
            add_parquet_file(
                source, FACTS, [fact(secs=300, at="09:00"), fact(secs=-60, at="07:00")]
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()

    run = partial(
        stream_vehicle_status,
        spark,
        source,
        pace=TriggerConfig(every_secs=1),
        output=output,
    )
    status_df, _ = run_concurrently(spark, run, add_file_and_stop)
    assert rows_of(status_df) == [(1, datetime(2020, 7, 1, 9), 1, 300, "late")]


def test_stream_rejects_source_missing_required_column(spark, empty):
    warehouse = Warehouse.open(spark, empty, {FACTS.name: CORRECTIONS.name})
    with pytest.raises(SchemaError, match="lacks required columns: date_key"):
        stream_drop_resent(spark, warehouse)


@pytest.fixture(scope="module")
def respelled(spark, tmp_path_factory):
    """Write a warehouse with two extra schema variants of the facts and corrections.

    One has only the required columns; the other has CamelCase names and a floating-point variance.
    """
    facts = [
        fact(secs=secs, adherence_key=n % 9)
        for n, secs in enumerate([400] * 10 + [0, None])
    ]
    correction = (1, 2, "U", 1, 5, datetime(2020, 7, 2))
    source = write_warehouse(
        tmp_path_factory.mktemp("respelled"), facts, corrections=[correction]
    )
    for table in (FACTS, CORRECTIONS):
        df = Warehouse.open(spark, source).table(table)
        df.select(*table.required).write.parquet(f"{source}/least_{table.name}.parquet")
        df = df.withColumn(VARIANCE, coalesce(VARIANCE, lit(float("nan"))))
        column_names = [name.title().replace("_", "") for name in df.columns]
        df.toDF(*column_names).write.parquet(f"{source}/camel_{table.name}.parquet")
    return source


def test_streams_accept_same_column_names_and_types_as_reports(spark, respelled):
    table_names = {table.name: f"camel_{table.name}" for table in (FACTS, CORRECTIONS)}

    def assert_same_result(job):
        result = rows_of(
            JOBS[job](spark, Warehouse.open(spark, respelled, table_names))
        )
        assert result and result == rows_of(JOBS[job](spark, respelled)), job

    run_concurrently(
        spark, *[partial(assert_same_result, job) for job in RESULT_TABLES]
    )


@pytest.mark.parametrize("job", list(RESULT_TABLES)[2:])
def test_stream_rejects_source_missing_job_specific_column(spark, respelled, job):
    minimal_warehouse = Warehouse.open(
        spark, respelled, {FACTS.name: f"least_{FACTS.name}"}
    )
    with pytest.raises(
        SchemaError, match="lacks required columns: .*(scheduled_at|adherence_key)"
    ):
        JOBS[job](spark, minimal_warehouse)
