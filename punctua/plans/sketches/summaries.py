"""Quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
)

from punctua.functions.punctuality import VARIANCE, is_late, total
from punctua.operators.departures import read_departures, drop_null_rows
from punctua.operators.lookups import (
    MONTH_NO_COL,
    OPERATOR_KEYS,
    with_dates,
    with_month_stamp,
    with_operators,
)
from punctua.sinks.publishing import publish_table
from punctua.sources.warehouse import Source, Warehouse

ALL_MONTHS = "ALL"
COUNTED_KEYS = {"trips": "trip_key", "users": "user_key", "vehicles": "vehicle_key"}
# 2**14 registers take 16 KB at most and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A KLL sketch of this size retains about 3,000 values, with 0.3% rank error at 99% confidence.
KLL_SIZE = 1000


def approx_variance_quantiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate each operator's schedule variance percentiles, in seconds, over the full history.

    Every estimate is a value observed for that operator, within 1% of the true rank. Sketches are
    built per user key and merged per operator, so only sketches are joined to the users table. They
    are randomised: above ``KLL_SIZE`` departures, two runs may differ within that error.
    """
    warehouse = Warehouse.open(spark, source)
    departures = read_departures(warehouse)
    user_sketches = departures.groupBy("user_key").agg(
        kll_sketch_agg_double(col(VARIANCE).cast("double"), KLL_SIZE).alias("sketch")
    )
    sketch = kll_merge_agg_double("sketch")
    quantiles = {
        f"p{percent:02d}_secs": kll_sketch_get_quantile_double(
            sketch, lit(percent / 100)
        )
        for percent in percents
    }
    variance_type = departures.schema[VARIANCE].dataType
    return (
        with_operators(user_sketches, warehouse.users)
        .groupBy(*OPERATOR_KEYS)
        .agg(
            kll_sketch_get_n_double(sketch).alias("departures"),
            *[
                quantile.cast(variance_type).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )


def summarize_route_months(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count facts and build a HyperLogLog sketch of each counted key, per route key and month."""
    sketches = [
        hll_sketch_agg(key, HLL_REGISTER_BITS).alias(name)
        for name, key in COUNTED_KEYS.items()
    ]
    by_route_month = with_dates(facts, dates).groupBy("route_key", MONTH_NO_COL)
    return with_month_stamp(
        by_route_month.agg(count("*").alias("fact_rows"), *sketches)
    )


def estimate_distinct(summaries: DataFrame) -> DataFrame:
    """Estimate each route's distinct counts from monthly sketches, per month and overall."""
    rollup_month = explode(array("month_stamp", lit(ALL_MONTHS)))
    return (
        summaries.withColumn("month_stamp", rollup_month)
        .groupBy("route_key", "month_stamp")
        .agg(
            total("fact_rows").alias("fact_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in COUNTED_KEYS
            ],
        )
    )


def approx_distinct_trips(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate the distinct trips, users and vehicles for each route, per month and overall.

    The sketches are written to the ``route_month_summaries`` table and all metrics are computed
    from it. Rows whose ``month_stamp`` is ``ALL`` count each value once across all months.
    """
    warehouse = Warehouse.open(spark, source)
    summaries = summarize_route_months(warehouse.facts(), warehouse.dates)
    return estimate_distinct(publish_table(summaries, output, "route_month_summaries"))


def approx_late_heavy_hitters(
    spark: SparkSession, source: Source, *, min_share: float = 0.0015
) -> DataFrame:
    """Find the route, timepoint and hour combinations with the most late departures.

    Keeps those with at least ``min_share`` of all late departures. Cardinality depends on the
    transit network rather than the number of facts, so an exact count is as cheap as a sketch.
    """
    group_keys = ("route_key", "timepoint_key")
    counts = (
        drop_null_rows(
            read_departures(Warehouse.open(spark, source)), *group_keys, "scheduled_at"
        )
        .filter(is_late())
        .groupBy(*group_keys, hour("scheduled_at").alias("hour_of_day"))
        .agg(count("*").alias("late_estimate"))
    )
    total_late = counts.agg(total("late_estimate")).scalar()
    return counts.filter(col("late_estimate") >= total_late * min_share)
