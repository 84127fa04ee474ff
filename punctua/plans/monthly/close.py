"""Monthly close job: check data coverage and publish the reports for a run date."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from punctua import defaults
from punctua.concurrency import run_concurrently
from punctua.functions.punctuality import total
from punctua.operators.counts import count_classes, literal_rows, roll_up_counts
from punctua.operators.departures import to_departures
from punctua.operators.lookups import OPERATOR_KEYS, with_operators
from punctua.periods import Month
from punctua.plans.monthly.layouts import CLUB_LAYOUT, ROUTE_COLUMNS, route_layout
from punctua.plans.monthly.operators import (
    build_club_report,
    build_detail_report,
    get_title_for_label,
)
from punctua.plans.monthly.routes import build_route_report
from punctua.plans.quality.coverage import Coverage, measure_coverage
from punctua.rules import BOARD_EDITION, MATCHED_EDITION, STANDARD_EDITION, Edition
from punctua.scratch import checkpoint, materialize, new_scratch_path, working_tables
from punctua.sinks.csv_files import (
    ReportLayout,
    read_exports,
    read_reports,
    write_export_file,
    write_reports,
)
from punctua.sinks.publishing import open_output
from punctua.sources.schemas import FACTS, STAR_TABLES
from punctua.sources.warehouse import Source, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedReport:
    """A report's rows and output path."""

    rows: DataFrame
    path: str


@dataclass(frozen=True)
class MonthCloseResult:
    """A run's coverage and published reports. The optional ``detail`` is read back from its file."""

    month: Month
    edition: Edition
    coverage: Coverage
    club: PublishedReport
    routes: PublishedReport
    detail: PublishedReport | None = None

    def records(self) -> DataFrame:
        """Union the club and route report records, filling missing columns with null."""
        club = self.club.rows.select(
            lit("club").alias("report"),
            col("user_report_label").alias("subject"),
            "logon_id",
            "departures",
            "on_time_pct",
        )
        routes = self.routes.rows.select(lit("routes").alias("report"), *ROUTE_COLUMNS)
        return club.unionByName(
            routes.withColumnRenamed("route", "subject"), allowMissingColumns=True
        )

    def receipt(self) -> DataFrame:
        """Read back each published file and return its row count and departure total."""
        spark = self.club.rows.sparkSession
        dialect = self.edition.dialect
        club = read_reports(spark, [self.club.path], CLUB_LAYOUT, dialect)
        layout = route_layout(self.edition.headings)
        routes = read_reports(spark, [self.routes.path], layout, dialect)
        report_names = ["club", "routes"]
        summaries = [
            _build_summary_rows(club, "club", 1, col("departures").cast("long")),
            _build_summary_rows(routes, "routes", 1, lit(0)),
            # The route file has only percentages, so take departures from the source total row.
            _build_summary_rows(
                self.routes.rows.filter("is_total"), "routes", 0, col("departures")
            ),
        ]
        if self.detail is not None:
            report_names.append("detail")
            summaries.append(_build_summary_rows(self.detail.rows, "detail", 1, lit(1)))

        summary_rows = reduce(DataFrame.unionByName, summaries).unionByName(
            literal_rows(spark, "report", report_names), allowMissingColumns=True
        )
        return summary_rows.groupBy("report").agg(
            lit(self.month.stamp).alias("month_stamp"),
            total("data_rows").alias("data_rows"),
            total("departures").alias("departures"),
            lit(self.coverage.complete).alias("month_complete"),
        )

    def control_totals(self) -> DataFrame:
        """Return the ``entries`` and ``covered_rows`` counts for each report, including coverage.

        ``entries`` counts days with facts (coverage), members (club), routes excluding the total
        row (routes) or departures (detail).
        """
        entry_count = col("data_rows") - (col("report") == "routes").cast("long")
        file_totals = self.receipt().select(
            "report", entry_count.alias("entries"), "departures"
        )
        daily_counts = [count for count in self.coverage.fact_rows.values() if count]
        coverage_totals = literal_rows(
            file_totals.sparkSession, "report", ["coverage"]
        ).select("report", lit(len(daily_counts)), lit(sum(daily_counts)))
        return file_totals.union(coverage_totals).withColumnRenamed(
            "departures", "covered_rows"
        )


def _build_summary_rows(
    df: DataFrame, report_name: str, data_rows: int, departures: Column
) -> DataFrame:
    return df.select(
        lit(report_name).alias("report"),
        lit(data_rows).alias("data_rows"),
        departures.alias("departures"),
    )


def _log_coverage(coverage: Coverage) -> None:
    for day, row_count in coverage.fact_rows.items():
        logger.info("%s: %d facts", day, row_count)
    if coverage.complete:
        logger.info("every day of the month has facts")
    else:
        missing_days = ", ".join(map(str, coverage.missing_days))
        logger.warning("reporting an incomplete month; no facts on %s", missing_days)


def snapshot_month(
    warehouse: Warehouse, month: Month, *, drill_down: bool = True
) -> Warehouse:
    """Snapshot the star schema, copying only the facts that a run needs.

    The coverage, club and route reports need the month's five required columns. With
    ``drill_down``, the snapshot includes all columns and the previous month to support
    investigation. Later loads into the fact or dimension tables do not affect the snapshot, so all
    reports built from it are consistent. A missing column in any of the five tables fails the run
    here, before anything is written.
    """
    warehouse.refresh()
    warehouse.check(*STAR_TABLES)
    if drill_down:
        facts = warehouse.facts(month.with_prior())
    else:
        facts = warehouse.facts(month).select(*FACTS.required)
    loaders = {table.name: partial(warehouse.pinned, table) for table in STAR_TABLES}
    loaders[FACTS.name] = partial(materialize, facts)
    snapshots = dict(zip(loaders, run_concurrently(warehouse.spark, *loaders.values())))
    return Warehouse.holding(warehouse.spark, snapshots)


def publish_monthly_reports(
    warehouse: Warehouse,
    month: Month,
    coverage: Coverage,
    counts: DataFrame,
    output: str,
    edition: Edition,
) -> MonthCloseResult:
    """Log coverage and publish a month's club and route reports from counts by user and route."""
    _log_coverage(coverage)

    def publish_report(report: DataFrame, layout: ReportLayout) -> PublishedReport:
        rows = checkpoint(report)
        return PublishedReport(
            rows, *write_reports(rows, [month], layout, edition.dialect, output)
        )

    def publish_club() -> PublishedReport:
        operator_counts = roll_up_counts(
            with_operators(counts, warehouse.users, edition.unmatched), *OPERATOR_KEYS
        )
        return publish_report(
            build_club_report(operator_counts, month, edition.club), CLUB_LAYOUT
        )

    def publish_routes() -> PublishedReport:
        monthly_counts = counts.withColumn("month_stamp", lit(month.stamp))
        report = build_route_report(
            monthly_counts, warehouse.routes, month, edition.unmatched
        )
        return publish_report(report, route_layout(edition.headings))

    published_reports = run_concurrently(warehouse.spark, publish_club, publish_routes)
    logger.info("filed %s in %s", month.stamp, output)
    return MonthCloseResult(month, edition, coverage, *published_reports)


def run_monthly_reports(
    warehouse: Warehouse,
    month: Month,
    output: str | None,
    edition: Edition = STANDARD_EDITION,
    label: str | None = None,
) -> MonthCloseResult:
    """Check a month's coverage and publish its club, route and optional drill-down reports.

    Missing days are logged but do not fail the run. The club and route reports share one pass over
    the month's facts. A rerun overwrites only this month's files, each atomically.
    """
    spark = warehouse.spark
    output = output or new_scratch_path(spark)
    facts = warehouse.facts(month)
    departures = to_departures(facts, warehouse.patterns)

    def publish_reports() -> MonthCloseResult:
        coverage, counts = run_concurrently(
            spark,
            lambda: measure_coverage(facts, warehouse.dates, month),
            lambda: checkpoint(count_classes(departures, "user_key", "route_key")),
        )
        return publish_monthly_reports(
            warehouse, month, coverage, counts, output, edition
        )

    def publish_detail() -> PublishedReport:
        report = build_detail_report(departures, warehouse, [label])
        path = write_export_file(
            report, month, get_title_for_label(spark, label), output
        )
        return PublishedReport(read_exports(spark, [path], report.columns), path)

    if label is None:
        return publish_reports()
    result, detail = run_concurrently(spark, publish_reports, publish_detail)
    return replace(result, detail=detail)


def close_month(
    warehouse: Warehouse,
    run_date: date,
    output: str | None,
    edition: Edition = STANDARD_EDITION,
    label: str | None = None,
) -> MonthCloseResult:
    """Snapshot the edition's reporting month, publish its reports, then delete the snapshot."""
    month = Month.before(run_date, edition.months_back)
    folder = open_output(warehouse.spark, output)
    with working_tables(warehouse.spark):
        snapshot = snapshot_month(warehouse, month, drill_down=label is not None)
        return run_monthly_reports(snapshot, month, folder.location, edition, label)


def monthly_close(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    label: str | None = defaults.DRILL_DOWN_LABEL,
    edition: Edition = STANDARD_EDITION,
    output: str | None = None,
) -> DataFrame:
    """Publish last month's club, route and drill-down reports and return a per-file summary."""
    return close_month(
        Warehouse.open(spark, source), run_date, output, edition, label
    ).receipt()


def monthly_close_matched(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    edition: Edition = MATCHED_EDITION,
    output: str | None = None,
) -> DataFrame:
    """Close the month before last for matched operators and routes only, and return the records.

    This edition also uses an exclusive club share threshold and minimal CSV quoting.
    """
    return close_month(
        Warehouse.open(spark, source), run_date, output, edition
    ).records()


def prior_month_board(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    edition: Edition = BOARD_EDITION,
    output: str | None = None,
) -> DataFrame:
    """Publish the public board's reports for the month before last, with the lower club minimum."""
    return close_month(
        Warehouse.open(spark, source), run_date, output, edition
    ).records()
