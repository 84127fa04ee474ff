"""Audit legacy month boundaries computed by subtracting fixed day offsets from the run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    months_between,
    sequence,
    struct,
)

from punctua import defaults
from punctua.functions.dates import month_stamp, month_start
from punctua.functions.punctuality import total
from punctua.operators.counts import count_facts_by_day
from punctua.periods import Period
from punctua.sources.warehouse import Source, Warehouse

# Offsets per legacy rule. Each bound is the run date minus its offset, truncated to the month.
DAY_OFFSETS = {
    "offset_30": {"prior_start": 60, "report_start": 30, "report_end": 0},
    "offset_59": {"prior_start": 60, "report_start": 59, "report_end": 31},
}


def _window_bounds(rule_name: str) -> Column:
    offsets = DAY_OFFSETS[rule_name].items()
    bounds = [month_start("run_date", days).alias(bound) for bound, days in offsets]
    return struct(lit(rule_name).alias("rule_name"), *bounds)


def legacy_window_audit(
    spark: SparkSession, source: Source, *, year: int = defaults.YEAR, years: int = 2
) -> DataFrame:
    """Show when the legacy windows deviate from one calendar month, and count the facts they cover.

    Every date in the ``years`` years starting at ``year`` is evaluated as a run date. Where
    ``report_months`` is not 1, a report run on that date covered either zero or two months.
    """
    warehouse = Warehouse.open(spark, source)
    run_dates = Period(date(year, 1, 1), date(year + years, 1, 1))
    windows = (
        warehouse.dates.filter(run_dates.holds())
        .select(col("calendar_date").alias("run_date"))
        .distinct()
        .select("run_date", inline(array(*map(_window_bounds, DAY_OFFSETS))))
        .withColumns(
            {
                "month_stamp": month_stamp("report_start"),
                "report_months": months_between("report_end", "report_start").cast(
                    "int"
                ),
            }
        )
    )
    monthly_counts = (
        count_facts_by_day(warehouse.facts(), warehouse.dates)
        .groupBy(month_start("calendar_date").alias("month"))
        .agg(total("fact_rows").alias("fact_rows"))
    )
    # All bounds are month starts, so exploding each window into its few months allows an equi-join.
    window_months = sequence("prior_start", "report_end", expr("INTERVAL 1 MONTH"))
    month = col("month")
    is_prior = month < col("report_start")
    return (
        windows.withColumn("month", explode(window_months))
        .join(monthly_counts, "month", "left")
        .groupBy(*windows.columns)
        .agg(
            total("fact_rows", where=~is_prior & (month < col("report_end"))).alias(
                "report_facts"
            ),
            total("fact_rows", where=is_prior).alias("prior_facts"),
        )
    )
