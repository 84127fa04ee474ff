"""Trip outcomes and delay changes between timepoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    max_by,
    min_by,
    when,
)

from punctua.functions.punctuality import (
    VARIANCE,
    is_late,
    is_on_time,
    safe_ratio,
    total,
    widen_variance,
)
from punctua.operators.departures import drop_null_rows, get_in_service_readings
from punctua.operators.histograms import (
    build_cumulative_histogram,
    histogram_percentile,
)
from punctua.operators.visits import (
    PREVIOUS_VARIANCE,
    VISIT_KEYS,
    get_latest_visits,
    get_visits_with_previous,
)
from punctua.sources.warehouse import Source, Warehouse

SEGMENT_KEYS = ("from_timepoint_key", "to_timepoint_key")


def trip_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's first and last schedule variance and classify its outcome.

    A trip that was not on time throughout is ``stayed_late``, ``fell_late``, ``recovered`` or, if
    it was never late, ``ran_early``.
    """
    visits = get_latest_visits(
        get_in_service_readings(Warehouse.open(spark, source), *VISIT_KEYS), VISIT_KEYS
    )
    first_variance = min_by(VARIANCE, "stop_sequence")
    last_variance = max_by(VARIANCE, "stop_sequence")
    outcome = (
        when(bool_and(is_on_time()), "on_time")
        .when(is_late(first_variance) & is_late(last_variance), "stayed_late")
        .when(is_late(last_variance), "fell_late")
        .when(bool_or(is_late()), "recovered")
        .otherwise("ran_early")
    )
    return visits.groupBy("trip_key").agg(
        count("*").alias("visits"),
        first_variance.alias("first_secs"),
        last_variance.alias("last_secs"),
        outcome.alias("outcome"),
    )


def segment_delay_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the change in delay, in seconds, between consecutive timepoints.

    The median is exact and uses the lower middle value for an even count. ``turned_late`` counts
    the traversals on which a vehicle became late.
    """
    readings = get_in_service_readings(
        Warehouse.open(spark, source), *VISIT_KEYS, "timepoint_key"
    )
    visits = get_visits_with_previous(readings, ["trip_key"], "timepoint_key")
    traversals = drop_null_rows(visits, PREVIOUS_VARIANCE).select(
        col("previous_timepoint_key").alias("from_timepoint_key"),
        col("timepoint_key").alias("to_timepoint_key"),
        (widen_variance(VARIANCE) - col(PREVIOUS_VARIANCE)).alias("gain"),
        (is_late() & ~is_late(PREVIOUS_VARIANCE)).alias("turned_late"),
    )
    turned_late_count = count_if("turned_late").alias("turned_late")
    total_gain = F.sum(col("gain").cast("double") * col("frequency"))
    return (
        build_cumulative_histogram(traversals, SEGMENT_KEYS, "gain", turned_late_count)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            total("frequency").alias("traversals"),
            safe_ratio(total_gain, total("frequency")).alias("mean_gain_secs"),
            histogram_percentile("gain", 50).alias("median_gain_secs"),
            total("turned_late").alias("turned_late"),
        )
    )
