"""Sensitivity of club size and membership to the qualification thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from punctua import defaults
from punctua.functions.punctuality import club_totals
from punctua.operators.counts import count_classes
from punctua.operators.departures import get_dated_departures
from punctua.operators.lookups import (
    MONTH_NO_COL,
    OPERATOR_KEYS,
    with_month_stamp,
    with_operators,
)
from punctua.periods import Month
from punctua.plans.monthly.operators import count_by_operator_month, operator_report
from punctua.rules import STANDARD_CLUB, STRICT_CLUB, ClubRule
from punctua.sources.warehouse import Source, Warehouse


def _club_sizes(min_departures: int, permille: int) -> Column:
    """Build an aggregate that counts candidates and members for one pair of thresholds."""
    inclusive = ClubRule(min_departures, permille / 1000)
    strict = ClubRule(min_departures, permille / 1000, strict=True)
    return struct(
        lit(min_departures).alias("min_departures"),
        lit(permille).alias("min_share_permille"),
        count_if(col("departures") >= min_departures).alias("candidates"),
        count_if(inclusive.admits()).alias("members"),
        count_if(strict.admits()).alias("strict_members"),
    )


def club_threshold_grid(
    spark: SparkSession,
    source: Source,
    *,
    minimums: Sequence[int] = (300, 450, 675, 900),
    shares_permille: Sequence[int] = (850, 895, 900, 950),
) -> DataFrame:
    """Compute monthly club size for each combination of minimum departures and on-time share."""
    grid = array(
        *[_club_sizes(*thresholds) for thresholds in product(minimums, shares_permille)]
    )
    by_month = count_by_operator_month(Warehouse.open(spark, source)).groupBy(
        "month_stamp"
    )
    return by_month.agg(grid.alias("grid")).select("month_stamp", inline("grid"))


def _steps_to_cover(deficit: Column, step: int) -> Column:
    """Return 0 if there is no deficit, otherwise ``ceil(deficit / step)`` (null if ``step`` is 0)."""
    steps = call_function("div", deficit + step - 1, lit(step)) if step else lit(None)
    return when(deficit > 0, steps).otherwise(0).cast("long")


def club_shortfall(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    club: ClubRule = STANDARD_CLUB,
) -> DataFrame:
    """Compute the shortfall in departures for each operator who did not qualify for the club.

    ``extra_needed`` is the number of additional on-time departures required to qualify.
    ``flips_needed`` is the number of early or late departures that would have had to be on time,
    and is null for operators below the departure minimum.
    """
    non_members = operator_report(spark, source, month=month).filter(~club.admits())
    # Express the minimum share as p/q to use integer arithmetic: q * on_time >= p * departures.
    p, q = Fraction(club.min_share).limit_denominator().as_integer_ratio()
    departures = col("departures")
    deficit = p * departures - q * col("on_time") + int(club.strict)
    share_gap = _steps_to_cover(deficit, q - p)
    volume_gap = club.min_departures - departures
    return non_members.select(
        *OPERATOR_KEYS,
        "departures",
        "on_time",
        when(volume_gap > share_gap, volume_gap)
        .otherwise(share_gap)
        .alias("extra_needed"),
        when(volume_gap <= 0, _steps_to_cover(deficit, q)).alias("flips_needed"),
    )


def rule_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's club membership under the standard and strict rules.

    The strict rule counts only departures with a matching user, and its share threshold is
    exclusive. Returns a row for each operator and month that qualifies under either rule.
    """
    warehouse = Warehouse.open(spark, source)
    by_user = with_month_stamp(
        count_classes(get_dated_departures(warehouse), MONTH_NO_COL, "user_key")
    )
    return (
        with_operators(by_user, warehouse.users, flag="matched")
        .groupBy("month_stamp", *OPERATOR_KEYS)
        .agg(*club_totals(), *club_totals(col("matched"), "matched_"))
        .withColumn("in_default", STANDARD_CLUB.admits())
        .withColumn("in_strict", STRICT_CLUB.admits("matched_"))
        .filter("in_default OR in_strict")
    )
