"""Operator rankings and peer comparisons by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, hour

from punctua import defaults
from punctua.functions.punctuality import safe_ratio
from punctua.operators.counts import count_by_operator, count_classes, roll_up_counts
from punctua.operators.departures import read_departures
from punctua.operators.lookups import (
    OPERATOR_KEYS,
    ROUTE_COL,
    join_null_safe,
    with_operators,
    with_routes,
)
from punctua.operators.ordering import top_n_per_group
from punctua.periods import Month
from punctua.sources.warehouse import Source, Warehouse

ROUTE_HOUR_KEYS = ("route_key", "hour_of_day")


def top_operators_by_route(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    places: int = 5,
    min_departures: int = 50,
) -> DataFrame:
    """Rank the most punctual operators on each route in a month.

    Ties in on-time share are broken by most departures, then by label and logon.
    """
    warehouse = Warehouse.open(spark, source)
    departures = with_routes(read_departures(warehouse, month), warehouse.routes)
    eligible_operators = (
        count_by_operator(departures, warehouse.users, ROUTE_COL)
        .filter(col("departures") >= min_departures)
        .withColumn("on_time_share", safe_ratio())
    )
    order_by = [
        desc("on_time_share"),
        desc("departures"),
        *map(asc_nulls_last, OPERATOR_KEYS),
    ]
    return top_n_per_group(eligible_operators, [ROUTE_COL], order_by, places).select(
        ROUTE_COL, "place", *OPERATOR_KEYS, "departures", "on_time", "on_time_share"
    )


def route_adjusted_operators(
    spark: SparkSession, source: Source, *, month: Month = defaults.MONTH
) -> DataFrame:
    """Compare each operator with the overall on-time baseline for the same routes and hours.

    A ``performance_ratio`` above 1 means more on-time departures than expected for the operator's
    assignments, even if the unadjusted share is low.
    """
    warehouse = Warehouse.open(spark, source)
    departures = read_departures(warehouse, month).withColumn(
        "hour_of_day", hour("scheduled_at")
    )
    counts = count_classes(departures, "user_key", *ROUTE_HOUR_KEYS)
    baselines = roll_up_counts(counts, *ROUTE_HOUR_KEYS).select(
        *ROUTE_HOUR_KEYS, safe_ratio().alias("cell_share")
    )
    expected = join_null_safe(counts, baselines, ROUTE_HOUR_KEYS).withColumn(
        "expected_on_time", col("departures") * col("cell_share")
    )
    metric_cols = ("departures", "on_time", "expected_on_time")
    by_user = with_operators(
        roll_up_counts(expected, "user_key", columns=metric_cols), warehouse.users
    )
    return roll_up_counts(by_user, *OPERATOR_KEYS, columns=metric_cols).withColumn(
        "performance_ratio", safe_ratio("on_time", "expected_on_time")
    )
