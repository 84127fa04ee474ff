"""Helpers for running streaming queries that write to a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from punctua.operators.versions import upsert
from punctua.scratch import checkpoint, working_tables
from punctua.sinks.stored_table import BatchId, StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Each micro-batch reads at most ``max_files`` files. Without ``every_secs`` the query stops after
    processing all available data; with it, the query polls at that interval until it is stopped.
    """

    max_files: int = 10_000
    every_secs: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    table: StoredTable,
    batch_handler: Callable[[DataFrame, BatchId], None],
    pace: TriggerConfig,
    output_mode: str = "append",
) -> DataFrame:
    """Call ``batch_handler`` on each micro-batch and return the table's rows when the query ends.

    On restart, Spark replays the unfinished batch with the same ID. The checkpoint is stored
    inside the table's directory, so their batch IDs always stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with working_tables(batch_df.sparkSession):
            batch_handler(batch_df, BatchId("stream", batch_number))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table.location}/_stream")
        .foreachBatch(process_batch)
    )
    if pace.every_secs is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=f"{pace.every_secs} seconds").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def run_aggregate_stream(
    aggregate_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    pace: TriggerConfig,
    keep: Column | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate, removing those that fail ``keep``.

    Changed rows contain full totals rather than deltas, so applying a batch is idempotent.
    """

    def upsert_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
        merged = upsert(existing, changes, keys)
        # Rebalance so the output file count does not depend on the number of state partitions.
        return (merged if keep is None else merged.filter(keep)).hint("rebalance")

    return run_stream(
        aggregate_df,
        table,
        lambda batch_df, _: table.merge(checkpoint(batch_df), upsert_changes),
        pace,
        "update",
    )
