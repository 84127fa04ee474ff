"""Measure how invalid keys, exclusions and duplicate rows affect the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from punctua import defaults
from punctua.functions.punctuality import class_name, safe_ratio, total
from punctua.operators.counts import literal_rows, roll_up_counts
from punctua.operators.lookups import (
    MONTH_NO_COL,
    broadcast_if_small,
    join_on_numeric_key,
    with_dates,
    with_month_stamp,
)
from punctua.operators.versions import latest_facts
from punctua.periods import Month
from punctua.plans.monthly.operators import compare_operators
from punctua.rules import STANDARD_CLUB, ClubRule, Unmatched
from punctua.sources import schemas
from punctua.sources.warehouse import Source, Warehouse

DIMENSIONS = {
    "date_key": schemas.DATES,
    "pattern_key": schemas.PATTERNS,
    "user_key": schemas.USERS,
    "route_key": schemas.ROUTES,
}


def _count_key_usage(
    warehouse: Warehouse, key: str, dimension: schemas.TableSchema
) -> DataFrame:
    """Return partial row counts per join key value in the fact table and its dimension."""
    fact_counts = warehouse.facts().groupBy(key).count().selectExpr(key, "count", "0")
    dimension_counts = warehouse.table(dimension).selectExpr(key, "0", "1")
    usage = fact_counts.union(dimension_counts).toDF(
        "key", "fact_rows", "dimension_rows"
    )
    return usage.withColumn("dimension", lit(dimension.name))


def key_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit null, unmatched and duplicate join keys that would drop or fan out departures.

    Returns one row per dimension. Each foreign key column is scanned once, with no joins.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse.check(*schemas.STAR_TABLES)
    usage_dfs = [
        _count_key_usage(warehouse, key, table) for key, table in DIMENSIONS.items()
    ]
    dimension_names = literal_rows(
        spark, "dimension", [table.name for table in DIMENSIONS.values()]
    )
    usage = reduce(DataFrame.union, usage_dfs).unionByName(
        dimension_names, allowMissingColumns=True
    )
    fact_rows = col("fact_rows")
    dimension_rows = col("dimension_rows")
    return (
        roll_up_counts(
            usage, "dimension", "key", columns=["fact_rows", "dimension_rows"]
        )
        .groupBy("dimension")
        .agg(
            total(fact_rows, where=col("key").isNull()).alias("null_key_facts"),
            total(fact_rows, where=dimension_rows == 0).alias("unmatched_facts"),
            total(fact_rows, where=dimension_rows > 1).alias("multiplied_facts"),
            total(fact_rows * greatest(dimension_rows, lit(1))).alias("joined_rows"),
            count_if(dimension_rows > 1).alias("repeated_keys"),
            count_if((dimension_rows > 0) & (fact_rows == 0)).alias("unused_keys"),
        )
    )


def exclusion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count each month's facts by exclusion reason or, if not excluded, by punctuality class.

    Reasons are evaluated in this order: ``unknown_pattern``, ``no_flag``, ``deadhead``,
    ``unmeasured``. Each fact is counted once, so the counts sum to the table's row count.
    """
    warehouse = Warehouse.open(spark, source)
    patterns = warehouse.patterns.groupBy("pattern_key").agg(
        lit(True).alias("known"), bool_or(col("deadhead_ind") == 0).alias("in_service")
    )
    outcome = (
        when(col("known").isNull(), "unknown_pattern")
        .when(col("in_service").isNull(), "no_flag")
        .when(~col("in_service"), "deadhead")
        .otherwise(coalesce(class_name(), lit("unmeasured")))
    )
    facts = with_dates(warehouse.facts(), warehouse.dates, Unmatched.KEEP)
    outcome_counts = (
        join_on_numeric_key(facts, broadcast_if_small(patterns), "pattern_key", "left")
        .groupBy(MONTH_NO_COL, outcome.alias("outcome"))
        .agg(count("*").alias("fact_rows"))
    )
    month_total = F.sum("fact_rows").over(Window.partitionBy("month_stamp"))
    return with_month_stamp(outcome_counts).withColumn(
        "month_share", safe_ratio("fact_rows", month_total)
    )


def repeated_rows_impact(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    club: ClubRule = STANDARD_CLUB,
) -> DataFrame:
    """Show how duplicate facts inflate operator counts and affect club membership.

    The ``latest_`` columns count only the latest version of each event. A new version may move
    an event to another day, so facts are deduplicated across all months.
    """
    warehouse = Warehouse.open(spark, source)
    raw_facts = warehouse.facts(month)
    # Only this month's events matter. If keys are sequential, filtering by key range prunes history.
    min_key, max_key = raw_facts.agg(
        F.min("adherence_key"), F.max("adherence_key")
    ).first()
    versions = warehouse.facts().filter(
        col("adherence_key").between(lit(min_key), lit(max_key))
    )
    deduplicated = with_dates(
        latest_facts(versions), warehouse.dates.filter(month.holds())
    )
    return compare_operators(warehouse, raw_facts, deduplicated, "latest_", club)
