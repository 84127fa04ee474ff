"""Streaming metrics for routes, operators and vehicles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from punctua.functions.dates import interval_literal
from punctua.functions.punctuality import VARIANCE, class_name, is_late, safe_ratio
from punctua.operators.counts import count_by_operator, count_classes, roll_up_counts
from punctua.operators.departures import drop_null_rows, to_departures
from punctua.operators.lookups import (
    MONTH_NO_COL,
    OPERATOR_KEYS,
    ROUTE_COL,
    with_dates,
    with_month_stamp,
    with_routes,
)
from punctua.operators.versions import deduplicate_by_precedence
from punctua.rules import STANDARD_CLUB, ClubRule
from punctua.scratch import checkpoint
from punctua.sinks.partitioning import SINGLE_PARTITION, partition_by_month
from punctua.sinks.stored_table import BatchId, StoredTable
from punctua.sources.schemas import FACTS
from punctua.sources.warehouse import Source, Warehouse
from punctua.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    run_aggregate_stream,
)


def stream_route_daily(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain daily punctuality class counts per route in the ``route_days`` table."""
    warehouse = Warehouse.open(spark, source)
    departures_df = to_departures(
        warehouse.stream(FACTS, pace.max_files), warehouse.patterns
    )
    enriched_df = with_routes(
        with_dates(departures_df, warehouse.dates), warehouse.routes
    )
    keys = ("calendar_date", ROUTE_COL)
    daily_df = count_classes(enriched_df, *keys).withColumn(
        "on_time_share", safe_ratio()
    )
    table = StoredTable.like(
        daily_df, output, "route_days", partition_by_month("calendar_date")
    )
    return run_aggregate_stream(daily_df, table, keys, pace)


def stream_club_standings(
    spark: SparkSession,
    source: Source,
    *,
    club: ClubRule = STANDARD_CLUB,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain month-to-date club standings in the ``club_standings`` table.

    Membership is re-evaluated after each batch, so an operator can also drop out. Each batch is
    pre-aggregated by user key, joined to the user dimension, and merged exactly once.
    """
    warehouse = Warehouse.open(spark, source)
    departures_df = to_departures(
        warehouse.stream(FACTS, pace.max_files), warehouse.patterns
    )
    stream_df = with_dates(departures_df, warehouse.dates).select(
        MONTH_NO_COL, "user_key", VARIANCE
    )

    def evaluate_membership(counts_df: DataFrame) -> DataFrame:
        totals_df = roll_up_counts(
            counts_df, "month_stamp", *OPERATOR_KEYS, columns=["departures", "on_time"]
        )
        return totals_df.withColumn("in_club", club.admits())

    def compute_standings(df: DataFrame) -> DataFrame:
        return evaluate_membership(
            with_month_stamp(count_by_operator(df, warehouse.users, MONTH_NO_COL))
        )

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        updates_df = checkpoint(compute_standings(batch_df))
        table.merge(
            updates_df,
            lambda existing, new: evaluate_membership(existing.unionByName(new)),
            batch_id,
        )

    table = StoredTable.like(
        compute_standings(stream_df), output, "club_standings", "month_stamp"
    )
    return run_stream(stream_df, table, merge_batch, pace)


def stream_late_alerts(
    spark: SparkSession,
    source: Source,
    *,
    min_departures: int = 10,
    min_late_share: float = 0.5,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Alert dispatch when a route's share of late departures in an hour reaches ``min_late_share``.

    Uses 60-minute windows over actual departure time, sliding every 15 minutes. An alert is deleted
    from the ``late_alerts`` table if late-arriving facts invalidate it.
    """
    warehouse = Warehouse.open(spark, source)
    facts_df = drop_null_rows(
        warehouse.stream(FACTS, pace.max_files, "scheduled_at"), "scheduled_at"
    )
    departed_at = col("scheduled_at") + interval_literal(timedelta(seconds=1)) * col(
        VARIANCE
    )
    windowed_df = (
        with_routes(to_departures(facts_df, warehouse.patterns), warehouse.routes)
        .withColumn("left_at", departed_at)
        .groupBy(ROUTE_COL, window("left_at", "60 minutes", "15 minutes"))
        .agg(count("*").alias("departures"), count_if(is_late()).alias("late"))
        .select(
            ROUTE_COL, col("window.start").alias("window_start"), "departures", "late"
        )
    )
    should_alert = (col("departures") >= min_departures) & (
        safe_ratio("late") >= min_late_share
    )
    table = StoredTable.like(
        windowed_df, output, "late_alerts", partition_by_month("window_start")
    )
    return run_aggregate_stream(
        windowed_df, table, [ROUTE_COL, "window_start"], pace, keep=should_alert
    )


def stream_vehicle_status(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain each vehicle's latest measured timepoint and punctuality in ``vehicle_status``.

    Facts are ordered by scheduled time, so an older, late-arriving fact never replaces a newer one.
    """
    precedence = ["scheduled_at", "loaded_at", VARIANCE, "timepoint_key"]
    stream_df = Warehouse.open(spark, source).stream(
        FACTS, pace.max_files, "vehicle_key", *precedence
    )
    facts_df = drop_null_rows(stream_df, "vehicle_key", "scheduled_at", VARIANCE)
    status_df = deduplicate_by_precedence(facts_df, ["vehicle_key"], precedence).select(
        "vehicle_key",
        "scheduled_at",
        "timepoint_key",
        VARIANCE,
        class_name().alias("punctuality"),
    )
    table = StoredTable.like(status_df, output, "vehicle_status", SINGLE_PARTITION)
    return run_aggregate_stream(status_df, table, ["vehicle_key"], pace)
