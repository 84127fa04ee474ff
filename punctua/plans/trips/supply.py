"""Service supply and fleet usage metrics, independent of punctuality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from punctua.functions.dates import seconds_between
from punctua.functions.punctuality import total
from punctua.operators.departures import drop_null_rows
from punctua.operators.intervals import compute_coverage_deltas
from punctua.operators.lookups import (
    broadcast_if_small,
    join_on_numeric_key,
    with_dates,
)
from punctua.operators.ordering import with_running_totals
from punctua.scratch import materialize, working_tables
from punctua.sources.schemas import DATES, FACTS, PATTERNS, require_columns
from punctua.sources.warehouse import Source, Warehouse

_DATE_COL = "calendar_date"
_TRIP_COLUMNS = ("vehicle_key", "trip_key", "scheduled_at")


def get_scheduled_trips(warehouse: Warehouse) -> DataFrame:
    """Return one row per day, vehicle and trip, with ``start``, ``end`` and an ``in_service`` flag.

    Times are whole seconds since midnight at the start of the service day.
    """
    warehouse.check(FACTS, DATES, PATTERNS)
    require_columns(warehouse.facts(), FACTS, *_TRIP_COLUMNS)
    in_service_patterns = (
        warehouse.patterns.filter("deadhead_ind = 0")
        .select(*PATTERNS.required)
        .distinct()
    )
    facts = with_dates(
        drop_null_rows(warehouse.facts(), *_TRIP_COLUMNS), warehouse.dates
    )
    facts = facts.select(_DATE_COL, "pattern_key", *_TRIP_COLUMNS)
    midnight = col(_DATE_COL).cast("timestamp_ntz")
    return (
        join_on_numeric_key(
            facts, broadcast_if_small(in_service_patterns), "pattern_key", "left"
        )
        .groupBy(_DATE_COL, "vehicle_key", "trip_key")
        .agg(
            seconds_between(midnight, F.min("scheduled_at")).alias("start"),
            seconds_between(midnight, F.max("scheduled_at")).alias("end"),
            (count("deadhead_ind") > 0).alias("in_service"),
        )
    )


def _compute_fleet_usage(trips: DataFrame) -> DataFrame:
    """Compute daily vehicle time in and out of service, and the peak in-service vehicle count."""
    conditions = {"serving": col("in_service"), "running": lit(True)}
    deltas = materialize(
        compute_coverage_deltas(trips, [_DATE_COL, "vehicle_key"], conditions)
        .groupBy(_DATE_COL, "moment")
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )
    running_totals = with_running_totals(
        deltas, [_DATE_COL], ["moment"], {"fleet": col("serving")}
    )

    offset_secs = col("moment")
    peak = F.max("fleet")
    first_peak_offset = min_by(offset_secs, struct(-col("fleet"), offset_secs)).cast(
        "interval second"
    )
    # Total duration is the sum of interval end times minus the sum of interval start times.
    return running_totals.groupBy(_DATE_COL).agg(
        total(-col("serving") * offset_secs).alias("service_secs"),
        total((col("serving") - col("running")) * offset_secs).alias("other_secs"),
        peak.alias("peak_vehicles"),
        when(peak > 0, col(_DATE_COL).cast("timestamp_ntz") + first_peak_offset).alias(
            "peak_at"
        ),
    )


def service_supplied(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily trip counts, vehicle time in and out of service, and peak concurrent vehicles.

    A trip runs from its first scheduled departure up to its last, in whole seconds, and counts for
    its service day even past midnight. It is in service if any of its patterns is. A vehicle's
    overlapping time counts once, and ``other_secs`` is the time covered only by out-of-service
    trips. ``peak_at`` is when ``peak_vehicles`` was first reached, or null if none were in service.
    Duplicate facts, duplicate pattern keys and schedule variances do not affect the result.
    """
    with working_tables(spark) as materialize_result:
        trips = materialize(get_scheduled_trips(Warehouse.open(spark, source)))
        daily_counts = trips.groupBy(_DATE_COL).agg(
            count_distinct("vehicle_key").alias("vehicles"),
            count_if("in_service").alias("service_trips"),
        )
        return materialize_result(
            daily_counts.join(_compute_fleet_usage(trips), _DATE_COL)
        )
