"""Full refresh: merge three feeds into one fact table and reconcile the row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct

from punctua.concurrency import run_concurrently
from punctua.functions.punctuality import total
from punctua.operators.counts import count_classes, roll_up_counts
from punctua.operators.departures import to_departures
from punctua.operators.lookups import MONTH_NO_COL, with_dates, with_month_stamp
from punctua.operators.sifting import split_by_bloom_filter
from punctua.operators.versions import FACT_PRECEDENCE
from punctua.plans.loading.corrections import (
    UPDATE,
    is_deleted,
    get_rejected_corrections,
    with_corrections,
)
from punctua.plans.loading.export_lines import (
    parse_export_lines,
    split_accepted_and_rejected,
)
from punctua.rules import Unmatched
from punctua.scratch import checkpoint, materialize, working_tables
from punctua.sinks.fact_tables import store_facts
from punctua.sinks.publishing import open_output, publish_table
from punctua.sources.schemas import (
    CORRECTIONS,
    DATES,
    EXPORT_LINES,
    FACTS,
    PATTERNS,
    READING_COLUMNS,
    require_columns,
)
from punctua.sources.warehouse import Source, Warehouse

TABLE_NAME = "refreshed_facts"


class LoadReconciliationError(RuntimeError):
    """Raised when row counts fail to reconcile, before anything is published."""


def _find_duplicate_or_corrected_keys(
    received: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return event keys that are duplicated or referenced by a correction. Only keys are shuffled."""
    duplicate_keys = (
        received.groupBy("adherence_key").count().filter("count > 1").drop("count")
    )
    return duplicate_keys.union(corrections.select("adherence_key").distinct())


def _deduplicate_events(received: DataFrame) -> DataFrame:
    """Return each event's full highest-precedence row, with its input row count in ``versions``."""
    # Use the remaining schema columns as tiebreakers so that reruns are deterministic.
    tiebreaker_cols = [name for name in FACTS.optional if name in received.columns]
    rank_cols = dict.fromkeys([*FACT_PRECEDENCE, *tiebreaker_cols])
    rank = struct(*rank_cols, (~col("from_export")).alias("is_fact"))
    # The max rank struct already holds the selected row's ranking columns, so avoid a second copy.
    aggregates = [F.max(rank).alias("rank"), count("*").alias("versions")]
    select_exprs = {name: col("rank")[name] for name in rank_cols} | {
        "from_export": ~col("rank.is_fact")
    }
    if extra_cols := [name for name in received.columns if name not in select_exprs]:
        extra_struct = struct(*[f"`{name}`" for name in extra_cols])
        aggregates.append(max_by(extra_struct, rank).alias("rest"))
        select_exprs |= {name: col("rest")[name] for name in extra_cols}
    events = received.groupBy("adherence_key").agg(*aggregates)
    return events.select(
        *[select_exprs[name].alias(name) for name in received.columns], "versions"
    )


def _ledger(received: DataFrame, events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return monthly reconciliation counts of received rows and event outcomes."""

    def aggregate_by_date(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.groupBy("date_key").agg(
            *[expr.alias(name) for name, expr in metrics.items()]
        )

    active_events = events.filter(~is_deleted())
    partial_counts = [
        aggregate_by_date(received, received=count("*")),
        aggregate_by_date(
            events, versions=F.sum("versions"), deleted=count_if(is_deleted())
        ),
        aggregate_by_date(
            active_events,
            kept=count("*"),
            from_exports=count_if("from_export"),
            updated=count_if(col("change_type") == UPDATE),
        ),
        count_classes(
            to_departures(active_events, warehouse.patterns), "date_key"
        ).drop("early", "late"),
    ]
    daily_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_counts,
    )
    dated = with_dates(daily_counts, warehouse.dates, Unmatched.KEEP)
    return with_month_stamp(
        roll_up_counts(
            dated, MONTH_NO_COL, columns=daily_counts.drop("date_key").columns
        )
    )


def _refresh(warehouse: Warehouse, output: str) -> DataFrame:
    # Pin both tables: they are read several times, and the published rows must match the counts.
    facts = warehouse.pinned(FACTS)
    corrections = warehouse.pinned(CORRECTIONS)
    lines = materialize(parse_export_lines(warehouse.table(EXPORT_LINES)))
    readings, rejected_lines = split_accepted_and_rejected(lines)
    received = facts.withColumn("from_export", lit(False)).unionByName(
        readings.select(*READING_COLUMNS, lit(True).alias("from_export")),
        allowMissingColumns=True,
    )
    keys = materialize(_find_duplicate_or_corrected_keys(received, corrections))
    merge_candidates, passthrough_rows = split_by_bloom_filter(
        received, keys, "adherence_key"
    )
    merged = materialize(
        with_corrections(_deduplicate_events(merge_candidates), corrections)
    )
    passthrough_events = passthrough_rows.withColumns(
        {"versions": lit(1), "change_type": lit(None)}
    )
    events = merged.unionByName(passthrough_events, allowMissingColumns=True)

    superseded = col("received") - col("deleted") - col("kept")
    reconciliation = checkpoint(_ledger(received, events, warehouse))
    received_count, traced_count, overcounted_months = reconciliation.agg(
        total("received"), total("versions"), count_if(superseded < 0)
    ).first()
    if received_count != traced_count or overcounted_months:
        raise LoadReconciliationError(
            f"{received_count} rows were received and {traced_count} traced to an event"
        )

    active_events = events.filter(~is_deleted()).drop("versions", "change_type")
    run_concurrently(
        warehouse.spark,
        lambda: store_facts(active_events, warehouse.dates, output, TABLE_NAME),
        lambda: publish_table(rejected_lines, output, "quarantined_lines"),
        lambda: publish_table(
            get_rejected_corrections(merged, corrections),
            output,
            "quarantined_corrections",
        ),
    )
    outcome_cols = reconciliation.drop("month_stamp", "received", "versions").columns
    return reconciliation.select(
        "month_stamp", "received", superseded.alias("superseded"), *outcome_cols
    )


def warehouse_refresh(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge facts, export lines and corrections into one table and reconcile the row counts.

    Each event is deduplicated to its latest version; an export line has no load time and never
    replaces a fact. The latest correction then updates or deletes the event. The stored table
    ``refreshed_facts`` is replaced atomically, and only if the counts reconcile. Rejected records go
    to ``quarantined_lines`` and ``quarantined_corrections``. Returns one row per month (null for
    undated rows), in which ``received = superseded + deleted + kept``.

    The table is partitioned by service day, so a monthly report reads only that month's files.
    Most events have no duplicates or corrections and are shuffled only for that partitioning.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse.check(FACTS, EXPORT_LINES, CORRECTIONS, DATES, PATTERNS)
    require_columns(warehouse.facts(), FACTS, "adherence_key", "loaded_at")
    with working_tables(spark):
        return _refresh(warehouse, open_output(spark, output).location)
