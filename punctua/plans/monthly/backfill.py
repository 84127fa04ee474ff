"""Backfill of the route report for a range of past months."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from punctua import defaults
from punctua.periods import Month, Period
from punctua.plans.monthly.layouts import route_layout
from punctua.plans.monthly.routes import count_by_route_key_month, build_route_report
from punctua.rules import Dialect, Unmatched
from punctua.scratch import checkpoint
from punctua.sinks.csv_files import read_reports, write_reports
from punctua.sinks.publishing import open_output
from punctua.sources.warehouse import Source, Warehouse

logger = logging.getLogger(__name__)


def monthly_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_month: Month | None = None,
    last_month: Month = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Publish missing monthly route reports and return all published records in the range.

    ``first_month`` defaults to January of ``last_month``'s year. A file gets its final name only
    once fully written, so the output folder tracks progress: a restart skips published months and
    computes the rest in a single pass over the facts.
    """
    first_month = first_month or Period.year(last_month.start.year).months()[0]
    months = first_month.through(last_month).months()
    if not months:
        raise ValueError(f"{first_month.stamp} is after {last_month.stamp}")
    folder = open_output(spark, output)
    layout = route_layout()

    pending_months = [
        month for month in months if not folder.exists(layout.file_name(month))
    ]
    logger.info(
        "%d of %d months are still to be published", len(pending_months), len(months)
    )
    if pending_months:
        warehouse = Warehouse.open(spark, source)
        period = pending_months[0].through(pending_months[-1])
        counts = count_by_route_key_month(warehouse, period)
        reports = checkpoint(
            build_route_report(counts, warehouse.routes, period, Unmatched.KEEP)
        )
        write_reports(reports, pending_months, layout, Dialect.QUOTED, folder.location)

    paths = [folder.path(layout.file_name(month)) for month in months]
    return read_reports(spark, paths, layout, Dialect.QUOTED)
