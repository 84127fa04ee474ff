"""Sessionize out-of-order facts into operator shifts per user and vehicle."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from punctua.functions.dates import floor_timestamp, interval_literal
from punctua.functions.punctuality import VARIANCE, is_on_time, total
from punctua.operators.departures import drop_null_rows
from punctua.scratch import materialize
from punctua.sinks.partitioning import by_day
from punctua.sinks.stored_table import BatchId, StoredTable
from punctua.sources.schemas import FACTS
from punctua.sources.warehouse import Source, Warehouse
from punctua.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

USER_VEHICLE_KEYS = ("user_key", "vehicle_key")
METRIC_COLUMNS = ("fact_rows", "measured", "on_time")


def build_partial_shifts(facts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate facts by user, vehicle and tumbling window of length ``max_gap``.

    No gap within a window is long enough to end a shift. This leaves a few dozen rows per day to
    sort, regardless of how many facts a user and vehicle have.
    """
    return (
        facts.groupBy(
            *USER_VEHICLE_KEYS, floor_timestamp("scheduled_at", max_gap).alias("slot")
        )
        .agg(
            F.min("scheduled_at").alias("shift_start"),
            F.max("scheduled_at").alias("shift_end"),
            count("*").alias("fact_rows"),
            count(VARIANCE).alias("measured"),
            count_if(is_on_time()).alias("on_time"),
        )
        .drop("slot")
    )


def merge_partial_shifts(partial_shifts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge partial or complete shifts that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*USER_VEHICLE_KEYS).orderBy("shift_start")
    max_previous_end = F.max("shift_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_shifts.withColumn(
            "opens", col("shift_start") - max_previous_end > interval_literal(max_gap)
        )
        .withColumn("shift_no", count_if("opens").over(window))
        .groupBy(*USER_VEHICLE_KEYS, "shift_no")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            *[total(name).alias(name) for name in METRIC_COLUMNS],
        )
        .drop("shift_no")
    )


def _find_affected_shifts(
    table: StoredTable, partial_shifts: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the stored shifts that overlap or are within ``max_gap`` of any partial shift."""
    bounds = partial_shifts.select(
        *[col(name).alias(f"piece_{name}") for name in USER_VEHICLE_KEYS],
        (col("shift_start") - interval_literal(max_gap)).alias("earliest"),
        (col("shift_end") + interval_literal(max_gap)).alias("latest"),
    )
    start_partitions = table.partitions_of(
        bounds.select(col("earliest").alias("shift_end"))
    )
    first_day = min(map(int, start_partitions), default=math.inf)
    join_conditions = [
        *[col(name) == col(f"piece_{name}") for name in USER_VEHICLE_KEYS],
        col("shift_end") >= col("earliest"),
        col("shift_start") <= col("latest"),
    ]
    candidate_shifts = table.read(
        [day for day in table.partitions if int(day) >= first_day]
    )
    return materialize(candidate_shifts.join(bounds, join_conditions, "semi"))


def stream_operator_shifts(
    spark: SparkSession,
    source: Source,
    *,
    max_gap_minutes: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Sessionize facts by user and vehicle into the ``operator_shifts`` table.

    A gap longer than ``max_gap_minutes`` starts a new shift, and a late-arriving fact may merge two
    shifts. The table is partitioned by shift end date. Each batch is sorted together with only the
    shifts it affects, and only their partitions are rewritten.
    """
    max_gap = timedelta(minutes=max_gap_minutes)
    facts = Warehouse.open(spark, source).stream(
        FACTS, pace.max_files, *USER_VEHICLE_KEYS, "scheduled_at"
    )
    valid_facts = drop_null_rows(facts, *USER_VEHICLE_KEYS, "scheduled_at").select(
        *USER_VEHICLE_KEYS, "scheduled_at", VARIANCE
    )

    def update_shifts(batch_df: DataFrame, batch_id: BatchId) -> None:
        partial_shifts = build_partial_shifts(batch_df, max_gap)
        affected = table.read([])
        if table.partitions:
            partial_shifts = materialize(partial_shifts)
            affected = _find_affected_shifts(table, partial_shifts, max_gap)
        affected_partitions = table.touched_by(affected)
        unchanged = table.read(affected_partitions).join(
            affected, [*USER_VEHICLE_KEYS, "shift_start"], "anti"
        )
        shifts = merge_partial_shifts(
            affected.unionByName(partial_shifts), max_gap
        ).unionByName(unchanged)
        rebalanced = shifts.withColumn("day", to_date("shift_end")).hint(
            "rebalance", "day"
        )
        table.replace(affected_partitions, rebalanced.drop("day"), batch_id)

    table = StoredTable.like(
        build_partial_shifts(valid_facts, max_gap),
        output,
        "operator_shifts",
        by_day("shift_end"),
    )
    return run_stream(valid_facts, table, update_shifts, pace)
