"""Transfers between routes that share a timepoint."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from punctua.functions.dates import interval_literal
from punctua.functions.punctuality import VARIANCE, is_early, is_late
from punctua.operators.as_of import SLOT, Reach, forward_as_of_join, assign_time_slots
from punctua.operators.departures import get_in_service_readings
from punctua.operators.grouping import TASK_COL, apply_by_group
from punctua.operators.visits import get_latest_visits
from punctua.sources.warehouse import Source, Warehouse

STOP_EVENT_KEYS = ("timepoint_key", "route_key", "trip_key", "scheduled_at")


def _actual_departure_time(scheduled_col: str, variance_col: str) -> Column:
    return col(scheduled_col) + interval_literal(timedelta(seconds=1)) * col(
        variance_col
    )


def missed_connections(
    spark: SparkSession, source: Source, *, min_minutes: int = 2, max_minutes: int = 30
) -> DataFrame:
    """Measure how often late or early running breaks a scheduled transfer between two routes.

    Each feeder visit to a timepoint is matched to every other route's first visit scheduled from
    ``min_minutes`` to ``max_minutes`` after it. The connection is missed if that vehicle leaves
    before the feeder does. ``feeder_late`` and ``left_early`` count the misses by cause.
    """
    readings = get_in_service_readings(Warehouse.open(spark, source), *STOP_EVENT_KEYS)
    tolerance = Reach(
        "scheduled_at", timedelta(minutes=min_minutes), timedelta(minutes=max_minutes)
    )
    is_other_route = col("offered") != col("route_key")

    def match_connections(slotted_readings: DataFrame, is_skewed: bool) -> DataFrame:
        # Deduplicating per slot is safe: all versions of a visit share a timestamp and its slots.
        visits = get_latest_visits(slotted_readings, [SLOT, TASK_COL, *STOP_EVENT_KEYS])
        join_keys = [TASK_COL, "timepoint_key"]
        value_cols = ["trip_key", VARIANCE]
        return forward_as_of_join(
            visits,
            join_keys,
            "route_key",
            tolerance,
            is_other_route,
            value_cols,
            is_skewed,
        )

    connections = apply_by_group(
        assign_time_slots(readings, tolerance),
        [SLOT, "timepoint_key"],
        match_connections,
    )
    onward_variance = f"offer.{VARIANCE}"
    is_missed = _actual_departure_time(
        "offer.scheduled_at", onward_variance
    ) < _actual_departure_time("scheduled_at", VARIANCE)
    return connections.groupBy(
        "timepoint_key",
        col("route_key").alias("from_route_key"),
        col("offered").alias("to_route_key"),
    ).agg(
        count("*").alias("connections"),
        count_if(is_missed).alias("missed"),
        count_if(is_missed & is_late()).alias("feeder_late"),
        count_if(is_missed & is_early(onward_variance)).alias("left_early"),
    )
