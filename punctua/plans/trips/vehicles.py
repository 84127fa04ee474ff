"""Vehicle-level analysis: layover recovery, late episodes and headway bunching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    floor,
    lead,
    min_by,
    struct,
    when,
)

from punctua.functions.dates import floor_timestamp, seconds_between
from punctua.functions.punctuality import VARIANCE, is_late, widen_variance
from punctua.operators.departures import get_in_service_readings
from punctua.operators.grouping import TASK_COL, apply_by_group
from punctua.operators.lookups import with_dates
from punctua.operators.ordering import with_next_row
from punctua.operators.runs import with_run_number
from punctua.operators.visits import get_latest_visits
from punctua.sources.warehouse import Source, Warehouse

# Width of the time slice that one task sorts. It affects parallelism only, not results.
SLICE_DURATION = timedelta(hours=1)
VEHICLE_DAY_KEYS = ("vehicle_key", "calendar_date")


def layover_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much layover it takes to keep a late trip from delaying the vehicle's next one.

    Consecutive trips in a vehicle's service day are paired and grouped by the scheduled minutes
    between them. ``carried_over`` counts pairs where one trip ended late and the next started late.
    """
    # Only the date key is needed, so days missing from the date dimension are included too.
    vehicle_day_keys = ("date_key", "vehicle_key")
    readings = get_in_service_readings(
        Warehouse.open(spark, source), *vehicle_day_keys, "trip_key", "scheduled_at"
    )
    # Break ties on a trip's first or last timestamp in favour of a late reading.
    first_reading = F.min(struct("scheduled_at", (~is_late()).alias("punctual")))
    last_reading = F.max(struct("scheduled_at", is_late().alias("late")))
    trips = readings.groupBy(*vehicle_day_keys, "trip_key").agg(
        first_reading["scheduled_at"].alias("start"),
        (~first_reading["punctual"]).alias("started_late"),
        last_reading["scheduled_at"].alias("end"),
        last_reading["late"].alias("ended_late"),
    )
    pairs = with_next_row(
        trips,
        vehicle_day_keys,
        order=["start", "trip_key"],
        slice_by=floor_timestamp("start", SLICE_DURATION),
        columns=["start", "started_late"],
    ).filter(col("next").isNotNull())
    layover_minutes = floor(seconds_between(col("end"), col("next.start")) / 60)
    return pairs.groupBy(layover_minutes.alias("layover_minutes")).agg(
        count("*").alias("pairs"),
        count_if("ended_late").alias("ended_late"),
        count_if(col("ended_late") & col("next.started_late")).alias("carried_over"),
    )


def _merge_partial_spells(
    partial_spells: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Merge consecutive partial spells, up to and including the next ``recovered`` one."""
    # Sort descending so that the recovered row gets the run number of the spell it ends.
    runs = with_run_number(
        partial_spells, group_keys, desc("started_at"), ~col("recovered")
    )
    return runs.groupBy(*group_keys, "run_number").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        min_by("origin_timepoint_key", "started_at").alias("origin_timepoint_key"),
        F.sum("late_visits").alias("late_visits"),
        F.max("peak_secs").alias("peak_secs"),
        bool_or("recovered").alias("recovered"),
    )


def _build_partial_spells(visits: DataFrame) -> DataFrame:
    """Convert each visit that can affect a spell into a partial spell in its time ``slice``."""
    descending_window = Window.partitionBy(*VEHICLE_DAY_KEYS, "slice").orderBy(
        desc("started_at")
    )
    partial_spells = visits.select(
        *VEHICLE_DAY_KEYS,
        floor_timestamp("scheduled_at", SLICE_DURATION).alias("slice"),
        col("scheduled_at").alias("started_at"),
        when(is_late(), col("scheduled_at")).alias("ended_at"),
        col("timepoint_key").alias("origin_timepoint_key"),
        is_late().cast("int").alias("late_visits"),
        col(VARIANCE).alias("peak_secs"),
        (~is_late()).alias("recovered"),
    )
    # Most visits are not late and follow another non-late visit. They end no spell, so drop them.
    is_redundant = col("recovered") & lead("recovered", default=False).over(
        descending_window
    )
    return partial_spells.withColumn("idle", is_redundant).filter("NOT idle")


def late_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find each vehicle's spells (runs of consecutive late visits) and their origin timepoints.

    A spell may span trips but not service days; it is ``recovered`` if a visit follows it that day.
    Spells are computed per hour, and only those at hour boundaries are merged in a per-day task.
    """
    warehouse = Warehouse.open(spark, source)
    readings = get_in_service_readings(warehouse, "vehicle_key", "scheduled_at")
    visits = get_latest_visits(
        with_dates(readings, warehouse.dates),
        [*VEHICLE_DAY_KEYS, "scheduled_at"],
        "timepoint_key",
    )
    slice_start = F.min("started_at").over(
        Window.partitionBy(*VEHICLE_DAY_KEYS, "slice")
    )
    is_complete = col("recovered") & (col("started_at") > slice_start)
    hourly_spells = (
        _merge_partial_spells(
            _build_partial_spells(visits), [*VEHICLE_DAY_KEYS, "slice"]
        )
        .withColumn("finished_in", when(is_complete, col("slice")))
        .filter("late_visits > 0 OR finished_in IS NULL")
    )
    spells = _merge_partial_spells(hourly_spells, [*VEHICLE_DAY_KEYS, "finished_in"])
    return spells.filter("late_visits > 0").drop("finished_in", "run_number")


def headway_bunching(
    spark: SparkSession, source: Source, *, bunched_below: float = 0.25
) -> DataFrame:
    """Measure headway regularity for each pattern and timepoint.

    Consecutive trips in the day's schedule form a pair. It is bunched if the actual headway is
    under ``bunched_below`` times the planned one, and also overtaken if that headway is negative.
    """
    warehouse = Warehouse.open(spark, source)
    stop_keys = ("pattern_key", "timepoint_key")
    readings = get_in_service_readings(
        warehouse, *stop_keys, "trip_key", "scheduled_at"
    )
    stop_day_keys = ["calendar_date", *stop_keys]
    time_slice = floor_timestamp("scheduled_at", SLICE_DURATION)

    def pair_trips(dated_readings: DataFrame, is_skewed: bool) -> DataFrame:
        partition_keys = [*stop_keys, "calendar_date", TASK_COL]
        return with_next_row(
            get_latest_visits(
                dated_readings, [*partition_keys, "trip_key"], "scheduled_at"
            ),
            partition_keys,
            order=["scheduled_at", "trip_key"],
            slice_by=time_slice if is_skewed else None,
            columns=["scheduled_at", VARIANCE],
        )

    pairs = apply_by_group(
        with_dates(readings, warehouse.dates), stop_day_keys, pair_trips
    ).select(
        *stop_keys,
        seconds_between(col("scheduled_at"), col("next.scheduled_at")).alias("planned"),
        (widen_variance(col("next")[VARIANCE]) - col(VARIANCE)).alias("deviation"),
    )
    planned_headway = col("planned")
    actual_headway = planned_headway + col("deviation")
    return (
        pairs.filter(planned_headway > 0)
        .groupBy(*stop_keys)
        .agg(
            count("*").alias("pairs"),
            count_if(actual_headway < planned_headway * bunched_below).alias("bunched"),
            count_if(actual_headway < 0).alias("overtaken"),
            avg(F.abs("deviation")).alias("mean_deviation_secs"),
        )
    )
