"""Detect expected stops for which a trip has no fact row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    when,
)

from punctua.concurrency import run_concurrently
from punctua.operators.departures import drop_null_rows, get_in_service_facts
from punctua.operators.ordering import top_n_per_group
from punctua.scratch import materialize
from punctua.sources.warehouse import Source, Warehouse

TRIP_KEYS = ["pattern_key", "trip_key"]
STOP_KEYS = ["pattern_key", "stop_sequence"]
# Stops are collected into one array per block (the "stretch" column) of this many sequence numbers.
# This gives about one row per trip while bounding the row size for very long trips.
_STOPS_PER_BLOCK = 256


def _find_regular_stops(stop_blocks: DataFrame, trips: DataFrame) -> DataFrame:
    """Collect the stops recorded by more than half of a pattern's trips, per pattern and block."""
    trip_counts = trips.groupBy("pattern_key").agg(count("*").alias("trips"))
    return (
        stop_blocks.select(
            "pattern_key", "stretch", explode("stops").alias("stop_sequence")
        )
        .groupBy(*STOP_KEYS, "stretch")
        .count()
        .join(trip_counts, "pattern_key")
        .filter(2 * col("count") > col("trips"))
        .groupBy("pattern_key", "stretch")
        .agg(collect_list("stop_sequence").alias("regular"))
    )


def _find_most_common_timepoints(facts: DataFrame) -> DataFrame:
    """Return the timepoint with the most trips per pattern and stop, breaking ties by lowest key."""
    grouped = drop_null_rows(facts, "timepoint_key").groupBy(
        *STOP_KEYS, "timepoint_key"
    )
    trip_counts = grouped.agg(count_distinct("trip_key").alias("trips"))
    most_common = top_n_per_group(
        trip_counts, STOP_KEYS, [desc("trips"), "timepoint_key"], 1
    )
    return most_common.select(*STOP_KEYS, "timepoint_key")


def missing_timepoints(spark: SparkSession, source: Source) -> DataFrame:
    """Find timepoints where a trip has no fact row and is therefore not counted in any report.

    A fact, measured or not, is expected at every stop recorded by more than half of the pattern's
    trips. ``gap_place`` indicates whether the missing stop is before (``start``), after (``end``)
    or between (``middle``) the trip's recorded stops. ``trip_missing`` counts its missing stops.
    """
    facts = get_in_service_facts(
        Warehouse.open(spark, source), *TRIP_KEYS, "stop_sequence"
    )
    block_id = floor(col("stop_sequence") / _STOPS_PER_BLOCK).alias("stretch")
    visited = facts.groupBy(*TRIP_KEYS, block_id).agg(
        collect_set("stop_sequence").alias("stops")
    )
    stop_blocks, timepoints = run_concurrently(
        spark,
        lambda: materialize(visited),
        lambda: materialize(_find_most_common_timepoints(facts)),
    )
    trips = materialize(
        stop_blocks.groupBy(*TRIP_KEYS).agg(
            F.min(array_min("stops")).alias("first"),
            F.max(array_max("stops")).alias("last"),
        )
    )
    missing_stops = coalesce(array_except("regular", "stops"), "regular")
    gaps = materialize(
        trips.join(materialize(_find_regular_stops(stop_blocks, trips)), "pattern_key")
        .join(stop_blocks, [*TRIP_KEYS, "stretch"], "left")
        .select(
            *TRIP_KEYS, "first", "last", explode(missing_stops).alias("stop_sequence")
        )
    )
    gap_position = (
        when(col("stop_sequence") < col("first"), "start")
        .when(col("stop_sequence") > col("last"), "end")
        .otherwise("middle")
    )
    return (
        gaps.join(
            gaps.groupBy(*TRIP_KEYS).agg(count("*").alias("trip_missing")), TRIP_KEYS
        )
        .join(timepoints, STOP_KEYS, "left")
        .select(
            *TRIP_KEYS,
            "stop_sequence",
            "timepoint_key",
            gap_position.alias("gap_place"),
            "trip_missing",
        )
    )
