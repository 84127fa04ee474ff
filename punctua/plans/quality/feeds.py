"""Health checks for the data feed from onboard vehicle units to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, signum, to_date, when

from punctua.functions.punctuality import (
    VARIANCE,
    is_on_time,
    is_plausible,
    total,
    widen_variance,
)
from punctua.operators.departures import get_dated_departures, drop_null_rows
from punctua.operators.histograms import (
    build_cumulative_histogram,
    histogram_percentile,
)
from punctua.operators.lookups import MONTH_NO_COL, with_dates, with_month_stamp
from punctua.operators.runs import longest_run_start, with_run_number
from punctua.sources.warehouse import Source, Warehouse

HOUR_SECS, DAY_SECS = 3_600, 86_400


def unmeasured_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Report each vehicle's missing measurements and longest run of silent working days.

    A working day is silent if more than half of its facts have a null variance. Days on which the
    vehicle does not operate do not break a run.
    """
    warehouse = Warehouse.open(spark, source)
    vehicle_days = (
        with_dates(drop_null_rows(warehouse.facts(), "vehicle_key"), warehouse.dates)
        .groupBy("vehicle_key", "calendar_date")
        .agg(
            count("*").alias("fact_rows"),
            count_if(col(VARIANCE).isNull()).alias("unmeasured_rows"),
        )
    )
    is_mostly_unmeasured = col("unmeasured_rows") * 2 > col("fact_rows")
    row_counts = [total(name).alias(name) for name in ("fact_rows", "unmeasured_rows")]
    runs = (
        with_run_number(
            vehicle_days, ["vehicle_key"], "calendar_date", is_mostly_unmeasured
        )
        .groupBy("vehicle_key", "run_number")
        .agg(
            *row_counts,
            count("*").alias("working_days"),
            count_if(is_mostly_unmeasured).alias("run_days"),
            F.min(when(is_mostly_unmeasured, col("calendar_date"))).alias("run_start"),
        )
    )
    return runs.groupBy("vehicle_key").agg(
        *row_counts,
        total("working_days").cast("int").alias("working_days"),
        total("run_days").cast("int").alias("silent_days"),
        F.max("run_days").cast("int").alias("longest_silent_run"),
        longest_run_start("run_days", "run_start").alias("run_start"),
    )


def load_lag_profile(
    spark: SparkSession, source: Source, *, settled_percent: int = 99
) -> DataFrame:
    """Measure ingestion lag in days for each service day, to help schedule the monthly close."""
    warehouse = Warehouse.open(spark, source)
    facts = with_dates(warehouse.facts(), warehouse.dates)
    lags = facts.withColumn("lag", datediff(to_date("loaded_at"), "calendar_date"))
    return (
        build_cumulative_histogram(lags, ["calendar_date"], "lag")
        .groupBy("calendar_date")
        .agg(
            total("frequency").alias("fact_rows"),
            total("frequency", where=col("lag") <= 1).alias("within_1_day"),
            total("frequency", where=col("lag") <= 7).alias("within_7_days"),
            F.max("lag").alias("max_lag_days"),
            histogram_percentile("lag", settled_percent).alias("settled_after_days"),
        )
    )


def clock_faults(
    spark: SparkSession, source: Source, *, tolerance_secs: int = 900
) -> DataFrame:
    """Find vehicles whose clocks are off by an hour or a day, which penalizes their operators.

    Returns one row per vehicle and month with implausible departures (over 30 minutes off
    schedule). ``hour_off`` and ``day_off`` count departures within ``tolerance_secs`` of each
    offset, and ``on_time_if_reset`` counts those that would be on time with the offset removed.
    """
    variance = widen_variance(VARIANCE)
    is_hour_off, is_day_off = (
        F.abs(F.abs(variance) - secs) <= tolerance_secs
        for secs in (HOUR_SECS, DAY_SECS)
    )
    clock_offset = signum(variance) * when(is_hour_off, HOUR_SECS).when(
        is_day_off, DAY_SECS
    )
    vehicle_months = (
        drop_null_rows(
            get_dated_departures(Warehouse.open(spark, source)), "vehicle_key"
        )
        .groupBy("vehicle_key", MONTH_NO_COL)
        .agg(
            count("*").alias("departures"),
            count_if(~is_plausible()).alias("implausible"),
            count_if(is_hour_off).alias("hour_off"),
            count_if(is_day_off).alias("day_off"),
            count_if(is_on_time(variance - clock_offset)).alias("on_time_if_reset"),
        )
    )
    return with_month_stamp(vehicle_months.filter("implausible > 0"))
