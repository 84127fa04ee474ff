"""Test that jobs comparing vehicles at a timepoint shuffle readings once and split skewed groups."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, spark_partition_id

from punctua.definitions import load_definitions
from punctua.operators.as_of import SLOT, Reach, assign_time_slots
from punctua.operators.grouping import _assign_tasks_by_range, apply_by_group
from punctua.plans.trips.transfers import missed_connections
from punctua.plans.trips.vehicles import headway_bunching
from tests.building import fact, write_warehouse
from tests.comparing import assert_matches_sql, get_query_plan, rows_of

DEFINITIONS = load_definitions()
CROWD_ROWS = "punctua.operators.grouping.CROWD_ROWS"
RELOADED_AT = datetime(2020, 7, 9)


def get_shuffle_keys(df):
    matches = re.findall(r"Arguments: \w*partition\w*\((.*), \d+\)", get_query_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in matches]


def get_partition_assignments(df):
    """Return each row's day, place and partition ID as seen by the ``apply_by_group`` callback."""

    def add_partition_id(groups_df, is_skewed):
        return groups_df.select("day", "place", spark_partition_id().alias("partition"))

    return rows_of(apply_by_group(df, ["day", "place"], add_partition_id))


def test_headways_shuffle_readings_once(spark, sample):
    group_keys = ["pattern_key", "timepoint_key"]
    assert get_shuffle_keys(headway_bunching(spark, sample)) == [
        ["_bucket"],
        ["_task"],
        group_keys,
    ]


def test_connections_shuffle_readings_once_by_range(spark, sample):
    group_keys = ["timepoint_key", "route_key", "offered"]
    assert get_shuffle_keys(missed_connections(spark, sample)) == [
        ["_bucket"],
        ["_task"],
        group_keys,
    ]


def test_rows_are_replicated_to_adjacent_slots_with_codegen(spark):
    noon = datetime(2020, 7, 1, 12)
    minute = timedelta(minutes=1)
    times = [(None,), *[(noon + n * minute,) for n in (5, 30, 30, 55)]]
    df = spark.createDataFrame(times, "at timestamp_ntz")
    slotted_df = assign_time_slots(df, Reach("at", -10 * minute, 10 * minute))
    hours = rows_of(slotted_df.select(F.minute("at"), hour(SLOT)))
    assert hours == [(5, 11), (5, 12), (30, 12), (30, 12), (55, 12), (55, 13)]
    assert "* Generate" in get_query_plan(slotted_df)


def test_groups_from_same_day_are_colocated(spark):
    rows = get_partition_assignments(
        spark.range(40_000).selectExpr("id div 10 AS day", "id % 10 AS place")
    )
    partitions_per_day = Counter(
        day for day, _ in {(day, partition) for day, _, partition in rows}
    )
    assert max(partitions_per_day.values()) <= 2


@pytest.mark.parametrize("buckets", [3, 100_000], ids=["shared_buckets", "own_buckets"])
def test_skewed_day_is_balanced_without_splitting_groups(spark, monkeypatch, buckets):
    monkeypatch.setattr("punctua.operators.grouping.MAX_BUCKETS", buckets)
    source_df = spark.range(40_000).selectExpr(
        "if(id < 20000, NULL, id div 100) AS day", "nullif(id div 2, 0) AS place"
    )
    rows = get_partition_assignments(source_df)
    assert [row[:2] for row in rows] == rows_of(source_df)
    assert len(set(rows)) == 20_000
    partition_sizes = Counter(partition for *_, partition in rows)
    assert len(partition_sizes) == 2 * spark.sparkContext.defaultParallelism
    assert max(partition_sizes.values()) < 1.5 * len(rows) / len(partition_sizes)


def test_task_assignment_keeps_rows_loaded_after_counting(spark):
    sizes_df = spark.sql("VALUES (0L, 1L) AS t(id, _rows)")
    assert rows_of(
        _assign_tasks_by_range(spark.range(3), ["id"], sizes_df, 2).select("id")
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("crowded", [False, True], ids=["ordinary", "crowded"])
def test_headways_handle_duplicates_ties_and_nulls(
    spark, tmp_path, monkeypatch, crowded
):
    monkeypatch.setattr(CROWD_ROWS, 5 if crowded else 100)
    required_fields = (
        "date_key",
        "pattern_key",
        "timepoint_key",
        "trip_key",
        "scheduled_at",
        "secs",
    )
    facts = [
        fact(secs=800, at="08:50", trip_key=1),
        # Trip 2 is resent with a different scheduled hour, which ties with trip 3.
        fact(secs=0, at="07:00", trip_key=2),
        fact(secs=100, at="09:00", trip_key=2, loaded_at=RELOADED_AT),
        fact(secs=0, at="09:00", trip_key=3),
        fact(secs=20, at="13:00", trip_key=4),
        fact("2020-07-02", 0, "08:00", trip_key=1),
        fact("2020-07-02", 30, "08:10", trip_key=2),
        *[fact(**{"trip_key": 9, name: None}) for name in required_fields],
    ]
    headways_df = headway_bunching(spark, write_warehouse(tmp_path, facts * 2))
    assert any("_slice" in keys for keys in get_shuffle_keys(headways_df)) == crowded
    assert rows_of(headways_df) == [(1, 1, 3, 1, 1, 250.0)]


@pytest.mark.parametrize(
    "crowd_rows", [100, 4, 1], ids=["ordinary", "mixed", "crowded"]
)
def test_connections_handle_duplicates_and_nulls(run, monkeypatch, crowd_rows):
    monkeypatch.setattr(CROWD_ROWS, crowd_rows)
    required_fields = ("timepoint_key", "route_key", "trip_key", "scheduled_at", "secs")
    facts = [
        fact("2020-07-01", 900, "23:55", route_key=1, date_key=None, pattern_key=None),
        # Route 2's visit falls in the next time slot and is resent as an early departure.
        fact("2020-07-02", 900, "00:05", route_key=2),
        fact("2020-07-02", -60, "00:05", route_key=2, loaded_at=RELOADED_AT),
        *[fact(at="23:50", **{"route_key": 3, name: None}) for name in required_fields],
    ]
    assert run(missed_connections, facts * 2) == [(1, 1, 2, 1, 1, 1, 1)]


@pytest.mark.parametrize("job", [headway_bunching, missed_connections])
def test_mixed_skewed_and_normal_groups_match_reference_sql(
    spark, hostile, monkeypatch, job
):
    monkeypatch.setattr(CROWD_ROWS, 3)
    assert assert_matches_sql(job(spark, hostile), DEFINITIONS[job.__name__], hostile)
