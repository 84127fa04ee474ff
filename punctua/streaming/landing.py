"""Streaming ingestion into append-only tables, where new rows depend on all previous batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from punctua.concurrency import run_concurrently
from punctua.functions.dates import interval_literal
from punctua.functions.punctuality import VARIANCE
from punctua.operators.lookups import join_null_safe
from punctua.plans.loading.corrections import is_valid_correction
from punctua.scratch import materialize, new_scratch_path
from punctua.sinks.partitioning import SINGLE_PARTITION, partition_by_month
from punctua.sinks.stored_table import BatchId, StoredTable
from punctua.sources.pushdown import build_range_predicate
from punctua.sources.schemas import CORRECTIONS, FACTS, READING_COLUMNS
from punctua.sources.warehouse import Source, Warehouse
from punctua.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def _open_event_table(df: DataFrame, output: str | None, name: str) -> StoredTable:
    return StoredTable.like(df, output, name, SINGLE_PARTITION, sort_by="adherence_key")


def _read_by_key_ranges(table: StoredTable, df: DataFrame) -> DataFrame:
    """Read stored rows in the event key ranges of ``df``. Predicate pushdown skips the rest."""
    return (
        table.read().filter(build_range_predicate(df, "adherence_key"))
        if table.partitions
        else table.read()
    )


def _get_new_rows(df: DataFrame, table: StoredTable) -> DataFrame:
    """Return the distinct rows not yet in the table. Each task deduplicates locally first."""
    incoming = df.distinct()
    # Semi-joining first lets Spark broadcast a small batch instead of shuffling the table.
    existing = join_null_safe(
        _read_by_key_ranges(table, df), incoming, df.columns, "semi"
    )
    return join_null_safe(incoming, existing, df.columns, "anti")


def stream_drop_resent(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    compact: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate the fact stream and append new rows to the ``readings`` table.

    A row resent with a different value counts as a new reading. The table itself serves as the
    deduplication state, so duplicates may arrive arbitrarily late. Each batch appends new files;
    ``compact`` merges the files from previous runs before the stream starts.
    """
    facts = Warehouse.open(spark, source).stream(FACTS, pace.max_files, "adherence_key")
    readings = facts.select(*READING_COLUMNS)
    table = _open_event_table(readings, output, "readings")
    if compact:
        table.compact()

    def append_new_rows(batch_df: DataFrame, batch_id: BatchId) -> None:
        # The first batch has no stored rows to check, so it is read once and not materialized.
        table.append(
            _get_new_rows(
                materialize(batch_df) if table.partitions else batch_df, table
            ),
            batch_id,
        )

    return run_stream(readings, table, append_new_rows, pace)


def match_corrections(
    facts: DataFrame, corrections: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Join corrections to facts on the event key, within a time range around each fact's load."""
    delay = col("corrected_at") - col("loaded_at")
    return (
        facts.join(corrections, "adherence_key")
        .filter(delay.between(interval_literal(-before), interval_literal(after)))
        .select(
            "correction_key",
            "adherence_key",
            "change_type",
            "corrected_at",
            "loaded_at",
            "old_variance_secs",
            "new_variance_secs",
        )
    )


def stream_correction_matches(
    spark: SparkSession,
    source: Source,
    *,
    days_before: int = 1,
    days_after: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
    compact: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Join corrections to their facts in ``correction_audit``, regardless of arrival order.

    A correction matches the fact rows of its event if it was entered from ``days_before`` before
    to ``days_after`` after their load time. Both streams are persisted in state tables next to the
    audit table. Each batch appends new files to all three; ``compact`` merges the files from
    previous runs before the stream starts.
    """
    warehouse = Warehouse.open(spark, source)
    output = output or new_scratch_path(spark)
    time_bounds = timedelta(days=days_before), timedelta(days=days_after)
    facts = warehouse.stream(
        FACTS, pace.max_files, "adherence_key", "loaded_at"
    ).select("adherence_key", "loaded_at", col(VARIANCE).alias("old_variance_secs"))
    corrections = (
        warehouse.stream(CORRECTIONS, pace.max_files)
        .filter(is_valid_correction())
        .withColumnRenamed(VARIANCE, "new_variance_secs")
        .drop("user_key")
    )
    seen_facts = _open_event_table(facts, output, "seen_facts")
    seen_corrections = _open_event_table(corrections, output, "seen_corrections")
    matches = match_corrections(facts, corrections, *time_bounds)
    audit = StoredTable.like(
        matches, output, "correction_audit", partition_by_month("corrected_at")
    )
    if compact:
        run_concurrently(
            spark, seen_facts.compact, seen_corrections.compact, audit.compact
        )

    def append_matches(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_df = materialize(batch_df)
        is_fact = col("correction_key").isNull()
        new_facts = batch_df.filter(is_fact).select(facts.columns)
        incoming_corrections = batch_df.filter(~is_fact).select(corrections.columns)
        new_corrections = materialize(
            _get_new_rows(incoming_corrections, seen_corrections)
        )
        all_corrections = _read_by_key_ranges(seen_corrections, new_facts).unionByName(
            new_corrections
        )
        new_matches = match_corrections(
            new_facts, all_corrections, *time_bounds
        ).unionByName(
            match_corrections(
                _read_by_key_ranges(seen_facts, new_corrections),
                new_corrections,
                *time_bounds,
            )
        )
        # Write the audit table first: the state tables must not contain this batch until then.
        audit.append(new_matches, batch_id)
        seen_facts.append(new_facts, batch_id)
        seen_corrections.append(new_corrections, batch_id)

    return run_stream(
        facts.unionByName(corrections, allowMissingColumns=True),
        audit,
        append_matches,
        pace,
    )
