"""Run the monthly close from tables maintained by the load jobs instead of from raw facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punctua import defaults
from punctua.operators.counts import roll_up_counts
from punctua.operators.lookups import with_dates
from punctua.periods import Month
from punctua.plans.loading import refresh
from punctua.plans.loading.daily_store import DailyStore
from punctua.plans.monthly.close import close_month, publish_monthly_reports
from punctua.plans.quality.coverage import Coverage
from punctua.rules import STANDARD_EDITION, Edition
from punctua.scratch import checkpoint, new_scratch_path
from punctua.sinks.publishing import open_output
from punctua.sources.pushdown import filter_by_keys
from punctua.sources.schemas import FACTS, STAR_TABLES
from punctua.sources.warehouse import Source, Warehouse


def stored_month_close(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    edition: Edition = STANDARD_EDITION,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Close a month incrementally from the daily store and return the records.

    The club and route files match those of ``monthly_close``. No facts are copied: ``store``
    aggregates the month's new facts and picks up dimension changes, and both reports read the same
    version of it. Republishing a month, or publishing another edition, therefore costs little more
    than checking for new data.
    """
    warehouse = Warehouse.open(spark, source)
    month = Month.before(run_date, edition.months_back)
    output_dir = open_output(spark, output)
    warehouse.check(*STAR_TABLES)
    daily_store = DailyStore(warehouse, store)
    daily_store.take_in(date.min, date.max, month)

    month_dates = warehouse.dates.filter(month.holds())
    fact_counts = with_dates(
        filter_by_keys(daily_store.tallies.read(), month_dates, "date_key"), month_dates
    )
    counts = checkpoint(
        roll_up_counts(daily_store.counts.read([month.stamp]), "user_key", "route_key")
    )
    coverage = Coverage.of(fact_counts, month)
    return publish_monthly_reports(
        warehouse, month, coverage, counts, output_dir.location, edition
    ).records()


def refreshed_month_close(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    edition: Edition = STANDARD_EDITION,
    label: str | None = None,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the warehouse refresh, close a month from its output and return the records.

    ``warehouse_refresh`` writes its tables to ``store``, and the close reads only that month's
    dates. The metrics therefore count deduplicated events, including the export lines and
    dispatch corrections.
    """
    warehouse = Warehouse.open(spark, source)
    store = store or new_scratch_path(spark)
    warehouse.check(*STAR_TABLES)
    refresh.warehouse_refresh(spark, warehouse, output=store)
    refreshed = warehouse.with_stored(FACTS, f"{store}/{refresh.TABLE_NAME}")
    return close_month(refreshed, run_date, output, edition, label).records()
