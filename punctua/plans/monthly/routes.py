"""Monthly reports by route and for the whole system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    when,
)

from punctua import defaults
from punctua.functions.punctuality import COUNTS, class_percents, total
from punctua.operators.counts import count_classes, roll_up_counts, pad_missing_months
from punctua.operators.departures import get_dated_departures
from punctua.operators.lookups import (
    MONTH_NO_COL,
    ROUTE_COL,
    with_month_stamp,
    with_routes,
)
from punctua.periods import Month, Period
from punctua.plans.monthly.layouts import ROUTE_COLUMNS, TOTAL_LABEL, route_layout
from punctua.rules import Dialect, Headings, Unmatched
from punctua.scratch import checkpoint
from punctua.sinks.csv_files import write_reports
from punctua.sources.schemas import ROUTE_TABLES
from punctua.sources.warehouse import Source, Warehouse


def count_by_route_key_month(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Count departures in each punctuality class by ``month_stamp`` and ``route_key``."""
    warehouse.check(*ROUTE_TABLES)
    departures = get_dated_departures(warehouse, period)
    return with_month_stamp(count_classes(departures, MONTH_NO_COL, "route_key"))


def build_route_report(
    counts: DataFrame, routes: DataFrame, period: Period, unmatched: Unmatched
) -> DataFrame:
    """Build the route report for each month in a period from counts by month and route key.

    ``row_no`` orders routes by their native data type, followed by the null route and the total.
    The total sums the counts instead of averaging the routes, and is present even in a month
    without departures. Each window partition has at most one row per route, so it fits in one task.
    """
    is_total = col("is_total")
    exploded = with_routes(counts, routes, unmatched).withColumn(
        "is_total", explode(array(lit(False), lit(True)))
    )
    padded = pad_missing_months(exploded, period.months()).withColumns(
        {
            ROUTE_COL: when(~is_total, col(ROUTE_COL)),
            "is_total": coalesce(is_total, lit(True)),
        }
    )
    month_window = Window.partitionBy("month_stamp").orderBy(
        is_total, asc_nulls_last(ROUTE_COL)
    )
    return roll_up_counts(padded, "month_stamp", "is_total", ROUTE_COL).withColumns(
        {
            "row_no": row_number().over(month_window).cast("long"),
            "route": when(is_total, TOTAL_LABEL).otherwise(
                col(ROUTE_COL).cast("string")
            ),
            **class_percents(),
        }
    )


def route_report(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    unmatched: Unmatched = Unmatched.KEEP,
) -> DataFrame:
    """Return a month's punctuality counts and percentages by route, with the system total last."""
    warehouse = Warehouse.open(spark, source)
    report = build_route_report(
        count_by_route_key_month(warehouse, month), warehouse.routes, month, unmatched
    )
    return report.select("row_no", "route", *COUNTS, *class_percents())


def route_report_with_total(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    unmatched: Unmatched = Unmatched.KEEP,
    headings: Headings = Headings.UPPER,
    dialect: Dialect = Dialect.QUOTED,
    output: str | None = None,
) -> DataFrame:
    """Write a month's on-time, early and late percentages by route to CSV, system total last."""
    report = checkpoint(route_report(spark, source, month=month, unmatched=unmatched))
    report_with_month = report.withColumn("month_stamp", lit(month.stamp))
    write_reports(report_with_month, [month], route_layout(headings), dialect, output)
    return report.select("row_no", *ROUTE_COLUMNS)


def system_report(
    spark: SparkSession, source: Source, *, year: int = defaults.YEAR
) -> DataFrame:
    """Return monthly system-wide punctuality for a year, with and without unmatched routes.

    The difference between a month's two rows shows how incomplete route data affects the overall
    metric. A month without departures has zero counts and null percentages.
    """
    warehouse = Warehouse.open(spark, source)
    period = Period.year(year)
    counts = with_routes(
        count_by_route_key_month(warehouse, period), warehouse.routes, flag="known"
    )
    unmatched_policies = array(*[lit(policy.value) for policy in Unmatched])
    is_included = col("known") | (col("unmatched") == Unmatched.KEEP.value)
    return (
        pad_missing_months(counts, period.months())
        .withColumn("unmatched", explode(unmatched_policies))
        .groupBy("month_stamp", "unmatched")
        .agg(*[total(name, where=is_included).alias(name) for name in COUNTS])
        .withColumns(class_percents())
    )
