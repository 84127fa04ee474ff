"""Route punctuality broken down by time, direction and on-time thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    grouping_id,
    hour,
    inline,
    lit,
    struct,
)

from punctua import defaults
from punctua.functions.punctuality import (
    COUNTS,
    VARIANCE,
    class_counts,
    is_early,
    is_late,
    safe_ratio,
    total,
)
from punctua.operators.counts import count_classes, literal_rows
from punctua.operators.departures import get_dated_departures, read_departures
from punctua.operators.histograms import (
    build_cumulative_histogram,
    histogram_percentile,
)
from punctua.operators.lookups import (
    MONTH_NO_COL,
    ROUTE_COL,
    with_dates,
    with_month_stamp,
    with_routes,
)
from punctua.periods import Month
from punctua.sources.warehouse import Source, Warehouse

CUBE_AXES = ("month_stamp", ROUTE_COL, "day_type")


def punctuality_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of punctuality counts by month, route and day type for dashboards.

    ``grouping_level`` is a bitmask that distinguishes rolled-up dimensions from actual nulls: 4 for
    month, 2 for route and 1 for day type. The cube expands daily aggregates, not raw facts.
    """
    warehouse = Warehouse.open(spark, source)
    daily_counts = count_classes(read_departures(warehouse), "date_key", "route_key")
    enriched = with_month_stamp(
        with_routes(with_dates(daily_counts, warehouse.dates), warehouse.routes)
    )
    # A cube over empty input has no grand total, so add a placeholder row with null counts.
    padded = enriched.unionByName(
        literal_rows(spark, "month_stamp", [""]), allowMissingColumns=True
    )
    grouping_level = grouping_id().cast("int").alias("grouping_level")
    is_grand_total = col("grouping_level") == 2 ** len(CUBE_AXES) - 1
    return (
        padded.cube(*CUBE_AXES)
        .agg(grouping_level, *[total(name).alias(name) for name in COUNTS])
        .filter(is_grand_total | (col("departures") > 0))
        .select(
            "grouping_level", *CUBE_AXES, *COUNTS, safe_ratio().alias("on_time_share")
        )
    )


def route_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute punctuality counts and mean schedule variance by route, direction and hour."""
    warehouse = Warehouse.open(spark, source)
    return (
        with_routes(read_departures(warehouse), warehouse.routes)
        .groupBy(ROUTE_COL, "direction_name", hour("scheduled_at").alias("hour_of_day"))
        .agg(*class_counts(), avg(VARIANCE).alias("mean_variance_secs"))
    )


def variance_percentiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of schedule variance, in seconds, per month and route.

    Uses the nearest-rank method: the smallest observed value covering that percentage of departures.
    """
    warehouse = Warehouse.open(spark, source)
    departures = with_routes(get_dated_departures(warehouse), warehouse.routes)
    group_cols = (MONTH_NO_COL, ROUTE_COL)
    return with_month_stamp(
        build_cumulative_histogram(departures, group_cols, VARIANCE)
        .groupBy(*group_cols)
        .agg(
            total("frequency").alias("departures"),
            F.min(VARIANCE).alias("min_secs"),
            *[
                histogram_percentile(VARIANCE, percent).alias(f"p{percent:02d}_secs")
                for percent in percents
            ],
            F.max(VARIANCE).alias("max_secs"),
        )
    )


def _count_early_and_late(early_limit: int, late_limit: int) -> Column:
    """Return an aggregate expression counting early and late departures for a threshold pair."""
    if early_limit >= late_limit:
        raise ValueError(
            f"the early limit {early_limit} is not below the late limit {late_limit}"
        )
    return struct(
        lit(early_limit).alias("early_limit"),
        lit(late_limit).alias("late_limit"),
        count_if(is_early(limit=early_limit)).alias("early"),
        count_if(is_late(limit=late_limit)).alias("late"),
    )


def on_time_window_grid(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    early_limits: Sequence[int] = (-120, -60, -1),
    late_limits: Sequence[int] = (180, 300, 420, 600),
) -> DataFrame:
    """Recompute route punctuality under alternative thresholds to compare with other standards.

    Each threshold is counted once in a single pass; the route totals are then exploded into the grid.
    """
    warehouse = Warehouse.open(spark, source)
    grid = array(
        *[
            _count_early_and_late(*limits)
            for limits in product(early_limits, late_limits)
        ]
    )
    return (
        with_routes(read_departures(warehouse, month), warehouse.routes)
        .groupBy(ROUTE_COL)
        .agg(count("*").alias("departures"), grid.alias("grid"))
        .select(ROUTE_COL, "departures", inline("grid"))
        .withColumn("on_time", col("departures") - col("early") - col("late"))
        .select(
            ROUTE_COL,
            "early_limit",
            "late_limit",
            *COUNTS,
            safe_ratio().alias("on_time_share"),
        )
    )
