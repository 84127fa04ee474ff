"""Date coverage and volume checks. All facts are counted, not just departures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    median,
    sequence,
    size,
    to_date,
    when,
)

from punctua import defaults
from punctua.functions.dates import date_range
from punctua.functions.punctuality import total
from punctua.operators.counts import (
    count_facts_by_day,
    roll_up_counts,
    pad_missing_months,
)
from punctua.operators.lookups import ROUTE_COL, join_null_safe, with_dates, with_routes
from punctua.periods import Month, Period
from punctua.scratch import checkpoint
from punctua.sources.warehouse import Source, Warehouse


@dataclass(frozen=True)
class Coverage:
    """Fact row counts for every day of a month."""

    fact_rows: Mapping[date, int]

    @classmethod
    def of(cls, counts: DataFrame, month: Month) -> Coverage:
        """Sum a month's ``fact_rows`` by date. At most 31 rows are collected to the driver."""
        observed = dict(
            counts.groupBy("calendar_date").agg(total("fact_rows")).collect()
        )
        month_dates = (
            month.start + timedelta(days=offset) for offset in range(month.days)
        )
        return cls({day: observed.get(day, 0) for day in month_dates})

    @property
    def missing_days(self) -> list[date]:
        """The days without facts, in order."""
        return [day for day, count in self.fact_rows.items() if count == 0]

    @property
    def complete(self) -> bool:
        """Whether every day has facts. An empty month is incomplete."""
        return not self.missing_days


def measure_coverage(facts: DataFrame, dates: DataFrame, month: Month) -> Coverage:
    """Count a month's facts per day."""
    return Coverage.of(count_facts_by_day(facts, dates.filter(month.holds())), month)


def date_coverage(
    spark: SparkSession, source: Source, *, year: int = defaults.YEAR
) -> DataFrame:
    """Report whether each month of a year has facts for every day, and list the missing days.

    Expected days are generated from the calendar, so a day absent from the date dimension is
    also reported as missing.
    """
    warehouse = Warehouse.open(spark, source)
    period = Period.year(year)
    counts_by_day = count_facts_by_day(warehouse.facts(period), warehouse.dates)
    dates_by_month = (
        pad_missing_months(counts_by_day, period.months())
        .groupBy("month_stamp")
        .agg(collect_set("calendar_date").alias("observed"))
    )
    month_start = to_date("month_stamp", "yyyyMM")
    expected = date_range(month_start, add_months(month_start, 1))
    missing = array_except(expected, "observed")
    return dates_by_month.select(
        "month_stamp",
        size(expected).alias("expected_days"),
        size("observed").alias("observed_days"),
        (size(missing) == 0).alias("complete"),
        array_join(missing.cast("array<string>"), ",").alias("missing_days"),
    )


def daily_counts(
    spark: SparkSession, source: Source, *, month: Month = defaults.MONTH
) -> DataFrame:
    """Count facts per day for a month and the previous month, including days with no facts.

    ``padded_rows`` is 1 for an empty day, matching the legacy reports.
    """
    warehouse = Warehouse.open(spark, source)
    period = month.with_prior()
    counts_by_key = warehouse.facts(period).groupBy("date_key").count()
    return (
        warehouse.dates.filter(period.holds())
        .select("date_key", "calendar_date")
        .join(counts_by_key, "date_key", "left")
        .groupBy("calendar_date")
        .agg(total("count").alias("fact_rows"))
        .withColumn("padded_rows", greatest("fact_rows", lit(1)))
    )


def route_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges in which a route has no facts, which the system-wide check cannot detect.

    Days before a route's first fact or after its last do not count as gaps.
    """
    warehouse = Warehouse.open(spark, source)
    distinct_keys = warehouse.facts().select("route_key", "date_key").distinct()
    route_days = with_routes(
        with_dates(distinct_keys, warehouse.dates), warehouse.routes
    )
    next_day = lead("calendar_date").over(
        Window.partitionBy(ROUTE_COL).orderBy("calendar_date")
    )
    return route_days.select(
        ROUTE_COL,
        date_add("calendar_date", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "calendar_date") - 1).alias("gap_days"),
    ).filter(col("gap_days") > 0)


def daily_volume_check(
    spark: SparkSession,
    source: Source,
    *,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
    reach_days: int = 28,
    min_peers: int = 3,
) -> DataFrame:
    """Flag days with partial or duplicate loads, which a simple presence check would miss.

    Every day between the first and last fact dates is compared with ``usual_rows``, the median row
    count of its ``peers``: other non-empty days of the same day type within ``reach_days``. The
    ``verdict`` is ``low``, ``high``, ``normal`` or ``too_few_peers`` (typical for holidays). A day
    with no facts is always ``low``.
    """
    warehouse = Warehouse.open(spark, source)
    counts_by_key = (
        warehouse.facts().groupBy("date_key").agg(F.count("*").alias("fact_rows"))
    )
    all_dates = warehouse.dates.join(counts_by_key, "date_key", "left")
    counts_by_day = checkpoint(
        roll_up_counts(all_dates, "calendar_date", "day_type", columns=["fact_rows"])
    )
    loaded_days = counts_by_day.filter(col("fact_rows") > 0)
    min_date, max_date = loaded_days.agg(
        F.min("calendar_date"), F.max("calendar_date")
    ).first()
    offsets = array_remove(sequence(lit(-reach_days), lit(reach_days)), 0)
    baseline = (
        loaded_days.withColumn("offset", explode(offsets))
        .groupBy(date_add("calendar_date", "offset").alias("calendar_date"), "day_type")
        .agg(F.count("*").alias("peers"), median("fact_rows").alias("usual_rows"))
    )
    peer_count = coalesce("peers", lit(0))
    ratio = col("fact_rows") / col("usual_rows")
    verdict = (
        when(col("fact_rows") == 0, "low")
        .when(peer_count < min_peers, "too_few_peers")
        .when(ratio < min_ratio, "low")
        .when(ratio > max_ratio, "high")
        .otherwise("normal")
    )
    days_in_range = counts_by_day.filter(
        col("calendar_date").between(lit(min_date), lit(max_date))
    )
    return join_null_safe(
        days_in_range, baseline, ["calendar_date", "day_type"], "left"
    ).withColumns({"peers": peer_count, "volume_ratio": ratio, "verdict": verdict})
