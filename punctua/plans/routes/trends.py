"""Route trends over time. Window functions run over one row per route and day or month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lead,
    lit,
    posexplode,
    rank,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from punctua import defaults
from punctua.functions.dates import date_range, month_start
from punctua.functions.punctuality import safe_ratio, total
from punctua.operators.counts import count_by_route
from punctua.operators.departures import get_dated_departures
from punctua.operators.lookups import MONTH_NO_COL, ROUTE_COL, with_month_stamp
from punctua.periods import Month, Period
from punctua.sources.schemas import ROUTE_TABLES
from punctua.sources.warehouse import Source, Warehouse


def route_days(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Count departures by punctuality class for each ``calendar_date`` and route that has any."""
    warehouse.check(*ROUTE_TABLES)
    return count_by_route(
        get_dated_departures(warehouse, period), warehouse.routes, "calendar_date"
    )


def route_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-route range window, with offsets in calendar days from the current row."""
    return (
        Window.partitionBy(ROUTE_COL)
        .orderBy(unix_date("calendar_date"))
        .rangeBetween(start_offset, end_offset)
    )


def _pooled_share(window: WindowSpec) -> Column:
    return safe_ratio(F.sum("on_time").over(window), F.sum("departures").over(window))


def rolling_route_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the trailing seven-day and month-to-date on-time share per route and day.

    Missing dates between a route's first and last departure are filled, so the series has no gaps.
    """
    day = col("calendar_date")
    next_day = lead(day).over(Window.partitionBy(ROUTE_COL).orderBy(day))
    dates_until_next = date_range(day, coalesce(next_day, date_add(day, 1)))
    date_spine = (
        route_days(Warehouse.open(spark, source))
        .select(ROUTE_COL, "departures", "on_time", dates_until_next.alias("days"))
        .select("*", posexplode("days").alias("idle_days", "calendar_date"))
        .withColumns(
            {
                name: when(col("idle_days") == 0, col(name)).otherwise(0)
                for name in ("departures", "on_time")
            }
        )
    )
    month_to_date = Window.partitionBy(ROUTE_COL, month_start(day)).orderBy(day)
    return date_spine.select(
        ROUTE_COL,
        "calendar_date",
        "departures",
        _pooled_share(route_day_window(-6, 0)).alias("share_7_days"),
        _pooled_share(month_to_date).alias("share_month_to_date"),
    )


def route_day_anomalies(
    spark: SparkSession, source: Source, *, base_days: int = 28
) -> DataFrame:
    """Score each route's daily lateness against a baseline of the preceding ``base_days`` days.

    ``z_score`` is the day's excess of late departures in binomial standard deviations. It is null
    if the baseline has no departures, or if none or all of them were late.
    """
    baseline_window = route_day_window(-base_days, -1)
    daily_counts = route_days(Warehouse.open(spark, source)).select(
        ROUTE_COL,
        "calendar_date",
        "departures",
        "late",
        *[
            coalesce(F.sum(name).over(baseline_window), lit(0)).alias(f"base_{name}")
            for name in ("departures", "late")
        ],
    )
    # Cast to decimal because products of counts can overflow a 64-bit integer.
    departures, late = (
        col(name).cast("decimal(18,0)") for name in ("departures", "late")
    )
    base_departures = col("base_departures")
    base_late = col("base_late")
    scaled_excess = (late * base_departures - departures * base_late).cast("double")
    scaled_stddev = sqrt(
        departures.cast("double") * base_late * (base_departures - base_late)
    )
    return daily_counts.withColumn("z_score", try_divide(scaled_excess, scaled_stddev))


def route_month_change(
    spark: SparkSession, source: Source, *, month: Month = defaults.MONTH
) -> DataFrame:
    """Compare each route's on-time share and rank in a month with the previous month."""
    warehouse = Warehouse.open(spark, source)
    departures = get_dated_departures(warehouse, month.with_prior())
    counts = with_month_stamp(
        count_by_route(departures, warehouse.routes, MONTH_NO_COL)
    )
    rank_window = Window.partitionBy("month_stamp").orderBy(safe_ratio().desc())
    ranked = counts.withColumns(
        {"on_time_share": safe_ratio(), "place": rank().over(rank_window)}
    )

    def build_month_metrics(prefix: str, in_month: Column) -> list[Column]:
        return [
            total("departures", where=in_month).alias(f"{prefix}departures"),
            F.max(when(in_month, col("on_time_share"))).alias(f"{prefix}on_time_share"),
            F.max(when(in_month, col("place"))).alias(f"{prefix}place"),
        ]

    is_current_month = col("month_stamp") == month.stamp
    return (
        ranked.groupBy(ROUTE_COL)
        .agg(
            *build_month_metrics("prior_", ~is_current_month),
            *build_month_metrics("", is_current_month),
        )
        .withColumn("share_change", col("on_time_share") - col("prior_on_time_share"))
    )
