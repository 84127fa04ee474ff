"""Test job scalability: scan pruning, broadcast size checks and skew handling."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from punctua.definitions import load_definitions
from punctua.functions.punctuality import VARIANCE
from punctua.jobs import JOBS
from punctua.operators.intervals import compute_coverage_deltas
from punctua.operators.lookups import broadcast_if_small, with_operators
from punctua.operators.ordering import with_next_row
from punctua.plans.club.evidence import club_evidence_export
from punctua.plans.loading.corrections import apply_corrections
from punctua.plans.monthly.operators import operator_report
from punctua.plans.trips.vehicles import late_episodes
from punctua.scratch import checkpoint
from punctua.sources.schemas import CORRECTIONS, FACTS, ROUTES
from punctua.sources.warehouse import Warehouse
from tests.building import fact, write_warehouse
from tests.comparing import assert_matches_sql, get_query_plan, rows_of

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_max_partition_fraction(df):
    row_counts = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def test_monthly_report_pushes_down_date_filter_and_prunes_columns(spark, sample):
    plan = get_query_plan(operator_report(spark, sample))
    [scan] = [node for node in plan.split("\n\n") if FACTS.name in node]
    assert "In(date_key, [" in scan
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    )
    assert columns == ["date_key", "pattern_key", "user_key", VARIANCE]


def test_facts_are_aggregated_before_first_shuffle(spark, sample):
    tree = get_query_plan(operator_report(spark, sample)).split("\n\n")[0]
    above_scan = re.findall(r"[+:]- (\w+)", tree.split("Scan parquet")[0])
    nodes = [node for node in reversed(above_scan) if node not in ("Project", "Filter")]
    assert nodes[:3] == ["BroadcastHashJoin", "HashAggregate", "Exchange"]


@pytest.mark.parametrize(
    "job", ["top_operators_by_route", "exclusion_funnel", "audit_sample"]
)
def test_dimensions_too_large_to_broadcast_are_shuffled(
    spark, settings, monkeypatch, hostile, job
):
    monkeypatch.setattr("punctua.operators.lookups.MAX_BROADCAST_BYTES", 100)
    settings(NO_BROADCAST_CONF)
    result_df = JOBS[job](spark, hostile)
    assert "BroadcastExchange" not in get_query_plan(result_df)
    assert_matches_sql(result_df, load_definitions()[job], hostile)


def test_dimension_of_unknown_size_is_not_broadcast(spark):
    routes_df = spark.createDataFrame([(1, 2)], ROUTES.ddl)
    assert broadcast_if_small(routes_df) is routes_df


@pytest.mark.parametrize("joined_to", ["corrections", "staff"])
def test_shuffle_join_splits_skewed_key(spark, settings, tmp_path, joined_to):
    settings({**NO_BROADCAST_CONF, **MANY_PARTITIONS_CONF, **LOW_SKEW_THRESHOLD_CONF})
    correction = (1, 1, "U", 2, 0, datetime(2020, 7, 2))
    warehouse = Warehouse.open(
        spark, write_warehouse(tmp_path, [], corrections=[correction])
    )
    skewed_key = "if(id % 3 = 0, 1, id)"
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"{skewed_key} AS adherence_key",
        f"{skewed_key} AS user_key",
        f"hash(id) AS {VARIANCE}",
    )
    if joined_to == "corrections":
        joined_df = apply_corrections(facts_df, warehouse.table(CORRECTIONS))
    else:
        joined_df = with_operators(facts_df, warehouse.users)
    assert get_max_partition_fraction(checkpoint(joined_df)) < 0.1


def test_running_count_of_duplicate_rows_is_distributed(spark, settings, tmp_path):
    settings(MANY_PARTITIONS_CONF)
    evidence_df = checkpoint(
        club_evidence_export(spark, write_warehouse(tmp_path, [fact()] * 6000))
    )
    running_counts = rows_of(evidence_df.select("departure_no", "on_time_so_far"))
    assert running_counts == [(n, n) for n in range(1, 6001)]
    assert get_max_partition_fraction(evidence_df) < 0.25


def test_running_count_is_correct_after_shuffle_output_loss(spark, settings, hostile):
    settings(MANY_PARTITIONS_CONF)
    evidence_df = club_evidence_export(spark, hostile)
    evidence_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(evidence_df, load_definitions()["club_evidence_export"], hostile)


def test_late_episodes_for_single_vehicle_day_are_distributed(
    spark, settings, tmp_path
):
    settings(MANY_PARTITIONS_CONF)
    times = [datetime(2020, 7, 1) + timedelta(seconds=15 * n) for n in range(6000)]
    # Short late episodes all day, plus one that lasts from the fifth hour into the ninth.
    late_flags = [n % 7 > 1 or 1000 < n < 2000 for n in range(6000)]
    facts = [
        fact(secs=300 * is_late, scheduled_at=at)
        for is_late, at in zip(late_flags, times, strict=True)
    ]
    source = write_warehouse(tmp_path, facts)
    episodes_df = checkpoint(late_episodes(spark, source))
    assert_matches_sql(episodes_df, load_definitions()["late_episodes"], source)
    assert get_max_partition_fraction(episodes_df) < 0.25


def test_next_row_lookup_in_single_group_is_distributed(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    df = spark.range(6000).withColumn("owner", lit("everything"))
    result_df = with_next_row(df, ["owner"], ["id"], floor(col("id") / 100), ["id"])
    assert get_max_partition_fraction(checkpoint(result_df)) < 0.25


def test_interval_merge_for_single_vehicle_is_distributed(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    # Each interval overlaps the next, except every thousandth, which leaves a gap.
    intervals_df = spark.range(6000).selectExpr(
        "1 AS vehicle",
        "10 * id AS start",
        "10 * id + if(id % 1000 = 999, 5, 15) AS end",
    )
    deltas_df = checkpoint(
        compute_coverage_deltas(intervals_df, ["vehicle"], {"step": lit(True)})
    )
    assert rows_of(deltas_df.filter("step <> 0").drop("vehicle")) == [
        boundary
        for start in range(0, 60_000, 10_000)
        for boundary in [(start, 1), (start + 9995, -1)]
    ]
    assert get_max_partition_fraction(deltas_df) < 0.25
