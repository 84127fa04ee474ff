"""Departure counts by punctuality class.

Departures are aggregated by their raw keys before the dimensions are joined. With map-side partial
aggregation, a hot key that holds a third of the facts shuffles only one row per task. The staff
table, which grows with the data, is never joined to a fact-sized input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit

from punctua.functions.punctuality import COUNTS, class_counts, total
from punctua.operators.lookups import (
    OPERATOR_KEYS,
    ROUTE_COL,
    with_dates,
    with_month_stamp,
    with_operators,
    with_routes,
)
from punctua.periods import Month
from punctua.rules import Unmatched


def count_classes(departures: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``departures``, ``on_time``, ``early`` and ``late``, grouped by ``keys``."""
    return departures.groupBy(*keys).agg(*class_counts())


def roll_up_counts(
    counts: DataFrame, *keys: str, columns: Sequence[str] = COUNTS
) -> DataFrame:
    """Roll up counts to a coarser grain."""
    return counts.groupBy(*keys).agg(*[total(name).alias(name) for name in columns])


def count_by_operator(
    departures: DataFrame,
    users: DataFrame,
    *keys: str,
    unmatched: Unmatched = Unmatched.KEEP,
) -> DataFrame:
    """Count classes by ``keys`` and operator. Unmatched users, if kept, form one null operator."""
    by_user = count_classes(departures, *keys, "user_key")
    return roll_up_counts(
        with_operators(by_user, users, unmatched), *keys, *OPERATOR_KEYS
    )


def count_by_route(
    departures: DataFrame,
    routes: DataFrame,
    *keys: str,
    unmatched: Unmatched = Unmatched.KEEP,
) -> DataFrame:
    """Count classes by ``keys`` and route number. Unmatched routes, if kept, group under null."""
    by_route_key = count_classes(departures, *keys, "route_key")
    return roll_up_counts(
        with_routes(by_route_key, routes, unmatched), *keys, ROUTE_COL
    )


def count_facts_by_day(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the date and ``fact_rows``, including non-departures, per known date key with facts."""
    by_date_key = facts.groupBy("date_key").agg(count("*").alias("fact_rows"))
    return with_month_stamp(with_dates(by_date_key, dates))


def pad_missing_months(df: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Add a null placeholder row per month so that grouping by month includes empty months."""
    stamps = [month.stamp for month in months]
    return df.unionByName(
        literal_rows(df.sparkSession, "month_stamp", stamps), allowMissingColumns=True
    )


def literal_rows(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings."""
    values_array = array(*map(lit, values)).cast("array<string>")
    return spark.range(0, 1, 1, 1).select(explode(values_array).alias(column))
