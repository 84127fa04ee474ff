"""Daily class counts, updated incrementally for new facts and dimension changes.

A store consists of three datasets in one directory:

- ``daily_tallies`` aggregates facts by load day and raw keys. It is independent of the dimensions,
  so it also covers facts whose calendar or pattern row has not arrived yet.
- ``daily_dimensions`` holds numbered snapshots of the dimensions the counts depend on: the calendar
  and the in-service patterns.
- ``daily_counts`` is one version of the tallies joined to one snapshot. The version and snapshot
  number are committed atomically with the rows.

Stale counts can therefore be detected from the store alone, wherever a run was interrupted. They
are recomputed from the tallies in whole load days, so a dimension change never rereads the facts.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from punctua.functions.dates import EPOCH
from punctua.functions.punctuality import COUNTS, class_counts, total
from punctua.operators.counts import roll_up_counts
from punctua.operators.departures import drop_null_rows, with_service_patterns
from punctua.operators.lookups import with_dates
from punctua.periods import Period
from punctua.scratch import materialize, new_scratch_path, working_tables
from punctua.sinks.partitioning import partition_by_month
from punctua.sinks.publishing import open_output, publish_table
from punctua.sinks.stored_table import BatchId, StoredTable
from punctua.sources.pushdown import (
    collect_keys_if_small,
    filter_by_keys,
    build_in_predicate,
)
from punctua.sources.schemas import DATES, FACTS, PATTERNS, require_columns
from punctua.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DAILY_KEYS = ("calendar_date", "user_key", "route_key")

_RAW_KEYS = ("date_key", "pattern_key", "user_key", "route_key")
_TALLIES = "daily_tallies"
_DIMENSIONS = "daily_dimensions"
_COUNTS = "daily_counts"
_LOAD_DAY = "to_date(loaded_at)"


def _is_between(column: str, first: date, last: date) -> Column:
    return expr(f"{column} >= DATE '{first}' AND {column} <= DATE '{last}'")


def _is_in_days(column: str, days: Collection[date]) -> Column:
    """Return whether ``column`` is in ``days``. The redundant range filter enables data skipping."""
    if not days:
        return lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return _is_between(column, min(days), max(days)) & expr(
        f"{column} IN ({date_literals})"
    )


def _get_month_partitions(days: Collection[date]) -> set[str]:
    """Return the ``daily_tallies`` partitions that contain the given load days."""
    return {str(day.year * 100 + day.month) for day in days}


def _collect_load_days(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select("load_day").distinct().collect()}


def _aggregate_facts(facts: DataFrame, version: int) -> DataFrame:
    """Count all facts, and measured facts per class, by load day and raw keys; tag with ``version``."""
    # Cast keys to long for a stable schema: the source may use any numeric type across runs.
    keys = [col(name).cast("long").alias(name) for name in _RAW_KEYS]
    return (
        facts.groupBy(expr(_LOAD_DAY).alias("load_day"), *keys)
        .agg(count("*").alias("fact_rows"), *class_counts())
        .withColumn("version", lit(version).cast("long"))
    )


def _snapshot_dimensions(warehouse: Warehouse) -> DataFrame:
    """Union the calendar and in-service patterns, keeping only the columns the counts need."""
    calendar = drop_null_rows(warehouse.dates, "calendar_date").select(*DATES.required)
    service_patterns = warehouse.patterns.filter("deadhead_ind = 0").select(
        *PATTERNS.required
    )
    return calendar.unionByName(service_patterns, allowMissingColumns=True)


def _select_dates(dimensions: DataFrame) -> DataFrame:
    return drop_null_rows(dimensions, "calendar_date").select(*DATES.required)


def _select_patterns(dimensions: DataFrame) -> DataFrame:
    return drop_null_rows(dimensions, "deadhead_ind").select(*PATTERNS.required)


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between snapshots. A duplicate pattern counts twice."""
    signed = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum("sign").alias("gain"))
        .filter("gain <> 0")
    )


def _resolve_daily_counts(tallies: DataFrame, dimensions: DataFrame) -> DataFrame:
    in_service = with_service_patterns(
        tallies.filter("departures > 0"), _select_patterns(dimensions)
    )
    return roll_up_counts(
        with_dates(in_service, _select_dates(dimensions)), *DAILY_KEYS, "load_day"
    )


class DailyStore:
    """A directory-backed store of daily counts, synced with the warehouse dimensions on open."""

    def __init__(self, warehouse: Warehouse, output: str | None) -> None:
        warehouse.refresh()
        warehouse.check(FACTS, DATES, PATTERNS)
        empty_facts = warehouse.facts(Period(EPOCH.date(), EPOCH.date()))
        require_columns(empty_facts, FACTS, "loaded_at")
        output = output or new_scratch_path(warehouse.spark)
        tallies = _aggregate_facts(empty_facts, 0)
        dimensions = _snapshot_dimensions(warehouse)

        self._warehouse = warehouse
        self._editions = open_output(warehouse.spark, f"{output}/{_DIMENSIONS}")
        self.tallies = StoredTable.like(
            tallies, output, _TALLIES, partition_by_month("load_day"), "load_day"
        )
        self.counts = StoredTable.like(
            _resolve_daily_counts(tallies, dimensions),
            output,
            _COUNTS,
            partition_by_month("calendar_date"),
        )
        self._follow(dimensions)

    def take_in(
        self, first_day: date, last_day: date, period: Period | None = None
    ) -> None:
        """Recompute the load days in the inclusive range whose fact count has increased.

        If ``period`` is given, only facts for its service days are read; the rest are left for a
        later call. Facts deleted from the warehouse stay counted until their load day's fact count
        exceeds the stored count.
        """
        date_keys = period and collect_keys_if_small(
            self._warehouse.dates.filter(period.holds()), "date_key"
        )
        if date_keys is None:
            facts = self._warehouse.facts()
            in_period = lit(True)
        else:
            facts = self._warehouse.facts(period)
            in_period = col("date_key").isNotNull() & expr(
                build_in_predicate("date_key", date_keys)
            )

        source_rows = facts.selectExpr(f"{_LOAD_DAY} AS load_day", "1 AS gain")
        negated_tallies = (
            self.tallies.read().filter(in_period).select("load_day", -col("fact_rows"))
        )
        deltas = source_rows.union(negated_tallies).filter(
            _is_between("load_day", first_day, last_day)
        )
        stale_days = _collect_load_days(
            roll_up_counts(deltas, "load_day", columns=["gain"]).filter("gain > 0")
        )
        if stale_days:
            months = _get_month_partitions(stale_days)
            unchanged = self.tallies.read(months).filter(
                ~(in_period & _is_in_days("load_day", stale_days))
            )
            recomputed = _aggregate_facts(
                facts.filter(_is_in_days(_LOAD_DAY, stale_days)),
                self.tallies.version + 1,
            )
            self.tallies.replace(months, unchanged.unionByName(recomputed))
            self._recount(stale_days, self._applied_edition())

    def _applied_edition(self) -> int:
        return max(self.counts.last_number(_DIMENSIONS), 0)

    def _edition(self, snapshot_id: int) -> DataFrame:
        return self._warehouse.spark.read.parquet(self._editions.path(str(snapshot_id)))

    def _follow(self, dimensions: DataFrame) -> None:
        """Recompute load days affected by dimension changes or left stale by an interrupted run."""
        snapshot_id = self._applied_edition()
        tallies = self.tallies.read()
        stale_days = set()
        if not self._editions.exists(str(snapshot_id)):
            publish_table(dimensions, self._editions.location, str(snapshot_id))
        elif not _diff_snapshots(self._edition(snapshot_id), dimensions).isEmpty():
            new_snapshot = publish_table(
                dimensions, self._editions.location, str(snapshot_id + 1)
            )
            changes = _diff_snapshots(self._edition(snapshot_id), new_snapshot)
            snapshot_id = snapshot_id + 1
            measured = tallies.filter("departures > 0")
            affected_by_dates = filter_by_keys(
                measured, _select_dates(changes), "date_key"
            )
            affected_by_patterns = filter_by_keys(
                measured, _select_patterns(changes), "pattern_key"
            )
            stale_days = _collect_load_days(
                affected_by_dates.union(affected_by_patterns)
            )

        applied_version = max(self.counts.last_number(_TALLIES), 0)
        if applied_version < self.tallies.version:
            stale_days |= _collect_load_days(
                tallies.filter(col("version") > applied_version)
            )
        if stale_days or snapshot_id > self._applied_edition():
            self._recount(stale_days, snapshot_id)

    def _recount(self, days: Collection[date], snapshot_id: int) -> None:
        """Recompute and atomically replace the counts for the given load days."""
        is_stale = _is_in_days("load_day", days)
        tallies = self.tallies.read(_get_month_partitions(days)).filter(is_stale)
        with working_tables(self._warehouse.spark):
            recomputed = materialize(
                _resolve_daily_counts(tallies, self._edition(snapshot_id))
            )
            months = self.counts.touched_by(
                self.counts.read().filter(is_stale).unionByName(recomputed)
            )
            self.counts.replace(
                months,
                self.counts.read(months).filter(~is_stale).unionByName(recomputed),
                BatchId(_TALLIES, self.tallies.version),
                BatchId(_DIMENSIONS, snapshot_id),
            )
        logger.info("recounted the load days [%s]", ", ".join(map(str, sorted(days))))


def compute_daily_totals(counts: DataFrame) -> DataFrame:
    """Return each day's class counts and number of distinct user-route pairs (``user_routes``)."""
    by_day = roll_up_counts(counts, *DAILY_KEYS).groupBy("calendar_date")
    return by_day.agg(
        count("*").alias("user_routes"), *[total(n).alias(n) for n in COUNTS]
    )
