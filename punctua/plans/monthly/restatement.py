"""Restate published months to account for late-arriving facts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, to_date

from punctua.functions.punctuality import safe_ratio, club_totals
from punctua.operators.counts import count_by_route, roll_up_counts
from punctua.operators.departures import get_dated_departures
from punctua.operators.lookups import MONTH_NO_COL, ROUTE_COL, with_month_stamp
from punctua.scratch import checkpoint
from punctua.sinks.stored_table import StoredTable
from punctua.sources.warehouse import Source, Warehouse

logger = logging.getLogger(__name__)

TABLE_NAME = "route_months"
ROUTE_MONTH_KEYS = ("month_stamp", ROUTE_COL)
METRIC_COLUMNS = ("departures", "on_time")
FIRST_METRIC_COLUMNS = ("first_departures", "first_on_time")


def _build_first_edition(counts: DataFrame) -> DataFrame:
    """Aggregate facts loaded by month end into both the ``first_`` and current metric columns."""
    timely_counts = roll_up_counts(
        counts.filter("timely"), *ROUTE_MONTH_KEYS, columns=METRIC_COLUMNS
    )
    first_cols = [
        col(name).alias(alias)
        for name, alias in zip(METRIC_COLUMNS, FIRST_METRIC_COLUMNS, strict=True)
    ]
    return timely_counts.select(*ROUTE_MONTH_KEYS, *first_cols, *METRIC_COLUMNS)


def publish_new_months(table: StoredTable, first_edition: DataFrame) -> set[str]:
    """Append the first edition of months not yet in the table and return their month stamps."""
    new_months = table.partitions_of(first_edition) - set(table.partitions)
    if new_months:
        table.append(first_edition.filter(col("month_stamp").isin(new_months)))
    return new_months


def _build_current_edition(counts: DataFrame) -> DataFrame:
    """Compute current metrics from all facts and ``first_`` metrics from those loaded by month end."""
    return counts.groupBy(*ROUTE_MONTH_KEYS).agg(
        *club_totals(col("timely"), "first_"), *club_totals()
    )


def restate_changed_months(table: StoredTable, current: DataFrame) -> set[str]:
    """Overwrite the partitions that differ from ``current`` and return their month stamps."""
    combined = table.read().unionByName(current)
    changed_months = table.partitions_of(
        combined.groupBy(*current.columns).count().filter("count = 1")
    )
    if changed_months:
        table.replace(
            changed_months, current.filter(col("month_stamp").isin(changed_months))
        )
    return changed_months


def late_rows_restatement(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Restate published months with late-arriving facts and report the change for each route.

    A month is first published from the facts loaded by month end. The table stores those initial
    metrics alongside the current ones; both keep growing while the month is in progress. Only
    months whose metrics changed are overwritten, so a rerun without new facts writes nothing.
    Both editions are computed in a single pass over the facts.
    """
    warehouse = Warehouse.open(spark, source)
    is_timely = to_date("loaded_at") <= last_day("calendar_date")
    departures = get_dated_departures(warehouse).withColumn("timely", is_timely)
    route_counts = count_by_route(departures, warehouse.routes, MONTH_NO_COL, "timely")
    counts = checkpoint(with_month_stamp(route_counts))

    first_edition = _build_first_edition(counts)
    table = StoredTable.like(first_edition, output, TABLE_NAME, "month_stamp")
    published = publish_new_months(table, first_edition)
    restated = restate_changed_months(table, _build_current_edition(counts))
    logger.info("published %s; restated %s", sorted(published), sorted(restated))
    first_share = safe_ratio("first_on_time", "first_departures")
    return table.read().withColumn("share_change", safe_ratio() - first_share)
