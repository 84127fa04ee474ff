"""Club membership history, streaks and turnover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, last_day, lit, to_date, when

from punctua import defaults
from punctua.functions.dates import to_month_index
from punctua.functions.punctuality import format_percent, safe_ratio, club_totals, total
from punctua.operators.lookups import OPERATOR_KEYS
from punctua.operators.runs import longest_run_start
from punctua.periods import Month
from punctua.plans.monthly.operators import count_by_operator_month
from punctua.rules import CLUB_MINIMUM_CHANGES, STANDARD_CLUB, ClubRule, MinimumChange
from punctua.sources.warehouse import Source, Warehouse


def _effective_minimum(
    day: Column, initial: int, changes: Sequence[MinimumChange]
) -> Column:
    minimum = lit(initial)
    for change in sorted(changes):
        minimum = when(day >= lit(change.since), change.min_departures).otherwise(
            minimum
        )
    return minimum


def club_history(
    spark: SparkSession,
    source: Source,
    *,
    club: ClubRule = STANDARD_CLUB,
    minimum_changes: Sequence[MinimumChange] = CLUB_MINIMUM_CHANGES,
    report_day: int = 15,
) -> DataFrame:
    """Rebuild each month's membership using the departure minimum in effect on its report date.

    A month is reported on ``report_day`` of the following month. ``club.min_departures`` applies
    until the earliest of the ``minimum_changes``.
    """
    report_date = date_add(last_day(to_date("month_stamp", "yyyyMM")), report_day)
    minimum = _effective_minimum(report_date, club.min_departures, minimum_changes)
    return (
        count_by_operator_month(Warehouse.open(spark, source))
        .filter((col("departures") >= minimum) & club.share_suffices())
        .select(
            "month_stamp",
            *OPERATOR_KEYS,
            minimum.alias("min_departures"),
            "departures",
            "on_time",
            format_percent(safe_ratio()).alias("on_time_pct"),
        )
    )


def club_streaks(
    spark: SparkSession, source: Source, *, club: ClubRule = STANDARD_CLUB
) -> DataFrame:
    """Compute each member's total months in the club and longest streak, for long-service awards."""
    memberships = count_by_operator_month(Warehouse.open(spark, source)).filter(
        club.admits()
    )
    # Gaps and islands: the month index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*OPERATOR_KEYS).orderBy("month_stamp")
    )
    streaks = (
        memberships.withColumn("streak", to_month_index("month_stamp") - row_number)
        .groupBy(*OPERATOR_KEYS, "streak")
        .agg(
            count("*").cast("int").alias("months"),
            F.min("month_stamp").alias("first_month"),
            F.max("month_stamp").alias("last_month"),
        )
    )
    return streaks.groupBy(*OPERATOR_KEYS).agg(
        total("months").cast("int").alias("member_months"),
        F.max("last_month").alias("last_month"),
        F.max("months").alias("longest_streak"),
        longest_run_start("months", "first_month").alias("streak_start"),
    )


def club_turnover(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    club: ClubRule = STANDARD_CLUB,
) -> DataFrame:
    """Compare membership with the prior month: who joined, who stayed and why others left."""
    counts = count_by_operator_month(Warehouse.open(spark, source), month.with_prior())
    is_current = col("month_stamp") == month.stamp
    comparison = counts.groupBy(*OPERATOR_KEYS).agg(
        *club_totals(~is_current, "prior_"), *club_totals(is_current)
    )
    was_member = club.admits("prior_")
    is_member = club.admits()
    movement = (
        when(was_member & is_member, "stayed")
        .when(is_member, "joined")
        .when(col("departures") == 0, "left_idle")
        .when(col("departures") < club.min_departures, "left_volume")
        .otherwise("left_share")
    )
    return comparison.filter(was_member | is_member).withColumn("movement", movement)
