"""Tables loaded incrementally from batches of facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from punctua import defaults
from punctua.functions.dates import timestamp_literal
from punctua.functions.punctuality import safe_ratio
from punctua.operators.counts import roll_up_counts
from punctua.operators.lookups import (
    OPERATOR_KEYS,
    broadcast_if_small,
    join_on_numeric_key,
    with_operators,
)
from punctua.operators.versions import latest_facts
from punctua.periods import Month, Period
from punctua.plans.loading.daily_store import DAILY_KEYS, DailyStore
from punctua.rules import STANDARD_CLUB, ClubRule
from punctua.sinks.partitioning import SINGLE_PARTITION
from punctua.sinks.stored_table import StoredTable
from punctua.sources.schemas import DATES, PATTERNS, READING_COLUMNS, TableSchema
from punctua.sources.warehouse import Source, Warehouse

_TICK = timedelta(microseconds=1)


@dataclass(frozen=True)
class LoadWindow:
    """A batch of facts with ``loaded_at`` in the half-open interval ``[start, end)``.

    An omitted bound leaves the window unbounded on that side.
    """

    start: datetime = datetime.min
    end: datetime = datetime.max

    @classmethod
    def parse(cls, text: str) -> LoadWindow:
        """Parse a window from ``<start>/<end>`` in ISO format; an omitted side is unbounded."""
        start, end = (
            datetime.fromisoformat(part) if part else None for part in text.split("/")
        )
        return cls(start or datetime.min, end or datetime.max)

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    def holds(self) -> Column:
        """Return whether a fact belongs to the batch."""
        loaded_at = col("loaded_at")
        start_filter = (loaded_at >= timestamp_literal(self.start)) | lit(
            self.start == datetime.min
        )
        return start_filter & (
            (loaded_at < timestamp_literal(self.end)) | lit(self.end == datetime.max)
        )

    def days(self) -> tuple[date, date]:
        """Return the first and last dates that overlap the window."""
        return self.start.date(), (max(self.end, datetime.min + _TICK) - _TICK).date()


def build_load_windows(*cutoffs: datetime) -> tuple[LoadWindow, ...]:
    """Build contiguous load windows split at ``cutoffs``; the first and last are unbounded."""
    boundaries = [datetime.min, *sorted(cutoffs), datetime.max]
    return tuple(LoadWindow(start, end) for start, end in pairwise(boundaries))


DEFAULT_BATCHES = build_load_windows(*defaults.LOAD_CUTOFFS)


def daily_store_merge(
    spark: SparkSession,
    source: Source,
    *,
    batches: Sequence[LoadWindow] = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Merge load batches into the ``daily_counts`` table so that reports need not reread the facts.

    Returns class counts by day, user key and route key; the table is also keyed by ``load_day``.
    Each batch expands to the whole load days it overlaps, and days whose fact count has increased
    are recomputed. Late-arriving facts are therefore picked up however old their ``loaded_at`` is,
    batches may repeat, overlap or arrive out of order, and a restart resumes after the last
    completed batch.

    Every run first diffs the calendar and patterns against the snapshot used for the current counts.
    A late-arriving, updated or deleted dimension row triggers a recompute of only the load days
    that contain its key. A run that finds no changes writes nothing.
    """
    store = DailyStore(Warehouse.open(spark, source), output)
    for batch in batches:
        store.take_in(*batch.days())
    return roll_up_counts(store.counts.read(), *DAILY_KEYS)


def waiting_facts(
    spark: SparkSession,
    source: Source,
    *,
    batches: Sequence[LoadWindow] = (LoadWindow(),),
    output: str | None = None,
) -> DataFrame:
    """List the date and pattern keys in the daily store that have no matching dimension row.

    Any batches are first loaded into the store in ``output``. Returns one row per ``dimension``
    and ``missing_key`` (including null), with its fact count, measured fact count and load days.
    These facts are added to the daily counts as soon as the dimension row is loaded.
    """
    warehouse = Warehouse.open(spark, source)
    store = DailyStore(warehouse, output)
    for batch in batches:
        store.take_in(*batch.days())

    def find_unmatched_keys(table: TableSchema, key: str) -> DataFrame:
        by_day = roll_up_counts(
            store.tallies.read(), key, "load_day", columns=["fact_rows", "departures"]
        )
        return (
            join_on_numeric_key(
                by_day, broadcast_if_small(warehouse.table(table)), key, "anti"
            )
            .groupBy(lit(table.name).alias("dimension"), col(key).alias("missing_key"))
            .agg(
                F.sum("fact_rows").alias("fact_rows"),
                F.sum("departures").alias("measured_rows"),
                count("*").alias("load_days"),
                F.min("load_day").alias("first_load_day"),
                F.max("load_day").alias("last_load_day"),
            )
        )

    return find_unmatched_keys(DATES, "date_key").union(
        find_unmatched_keys(PATTERNS, "pattern_key")
    )


def latest_version_upsert(
    spark: SparkSession,
    source: Source,
    *,
    batches: Sequence[LoadWindow] = DEFAULT_BATCHES,
    compact: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert load batches into ``latest_facts`` and return the latest version of each event.

    Each batch is deduplicated and appended without reading the table, so its cost is independent of
    the table size and the keys affected. Versions from different batches are merged on read.
    ``compact`` persists that merge, leaving one row per event in the table's files. Precedence
    depends only on row values, so batches may be replayed or arrive out of order.
    """
    facts = Warehouse.open(spark, source).facts().select(*READING_COLUMNS, "loaded_at")
    table = StoredTable.like(
        facts, output, "latest_facts", SINGLE_PARTITION, "adherence_key"
    )
    for batch in batches:
        table.append(latest_facts(facts.filter(batch.holds())))
    if not compact:
        return latest_facts(table.read())
    table.compact(latest_facts)
    return table.read()


def month_to_date_operators(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = defaults.RUN_DATE,
    club: ClubRule = STANDARD_CLUB,
    output: str | None = None,
) -> DataFrame:
    """Report month-to-date counts from the daily store and flag operators on course for the club.

    The store in ``output`` first syncs with the dimensions and loads this month's new facts,
    without reading facts for other months. ``projected_departures`` is a linear extrapolation to
    the full month from the days before ``run_date``.
    """
    warehouse = Warehouse.open(spark, source)
    month = Month.containing(run_date - timedelta(days=1))
    elapsed = Period(month.start, run_date)
    store = DailyStore(warehouse, output)
    store.take_in(date.min, date.max, month)
    by_user = roll_up_counts(
        store.counts.read([month.stamp]).filter(elapsed.holds()), "user_key"
    )
    projected = floor(col("departures") * month.days / elapsed.days)
    return roll_up_counts(
        with_operators(by_user, warehouse.users), *OPERATOR_KEYS
    ).withColumns(
        {
            "on_time_share": safe_ratio(),
            "projected_departures": projected,
            "on_course": (projected >= club.min_departures) & club.share_suffices(),
        }
    )
