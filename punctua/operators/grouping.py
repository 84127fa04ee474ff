"""Run several per-group operations with one shuffle, handling skewed groups separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    xxhash64,
)

from punctua.operators.lookups import join_null_safe
from punctua.scratch import materialize

# These tune parallelism and do not affect results. A task holds the sort buffers of all its steps
# at once, so partitions are sized by row count rather than compressed size.
ROWS_PER_TASK = 200_000
CROWD_ROWS = ROWS_PER_TASK // 10
MAX_SKEWED_GROUPS = 100_000
MAX_BUCKETS = 100_000
RANGES_PER_TASK = 4

# The task ID that ``apply_by_group`` assigns to a row. All rows of a group share the same ID.
TASK_COL = "_task"


def _assign_tasks_by_range(
    df: DataFrame, group_cols: Sequence[str], group_sizes: DataFrame, num_tasks: int
) -> DataFrame:
    """Split the groups into equal ranges of their first key and assign those to tasks round-robin.

    Each task gets several ranges, which spreads an expensive period across tasks. The boundaries
    come from ``group_sizes``, avoiding the sampling scan of ``repartitionByRange``. The first key's
    values are counted in at most ``MAX_BUCKETS`` buckets, which bounds the running total and its
    broadcast. If a bucket spans several ranges, its groups are distributed among them by hash.
    """
    first_key = group_cols[0]
    group_hash = xxhash64(*group_cols)
    bucket = pmod(xxhash64(first_key), lit(MAX_BUCKETS))
    buckets = (
        group_sizes.withColumn("_bucket", bucket)
        .groupBy("_bucket")
        .agg(F.min(first_key).alias(first_key), F.sum("_rows").alias("_rows"))
    )
    offsets = buckets.select(
        "_bucket",
        "_rows",
        (F.sum("_rows").over(Window.orderBy(first_key)) - col("_rows")).alias(
            "_before"
        ),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    position = (col("_before") + pmod(group_hash, col("_rows"))) / col("_total")
    range_id = floor(position * num_tasks * RANGES_PER_TASK)
    # Rows loaded after the groups were counted may have no matching bucket.
    task_id = pmod(coalesce(range_id, group_hash), lit(num_tasks))
    return (
        df.withColumn("_bucket", bucket)
        .join(broadcast(offsets), "_bucket", "left")
        .withColumn(TASK_COL, task_id.cast("int"))
        .drop(*offsets.columns)
        .repartitionById(num_tasks, TASK_COL)
    )


def apply_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, is_skewed)`` to regular and skewed groups, then union the results.

    Regular groups are partitioned by the new ``TASK_COL`` column, so aggregates and windows whose
    keys include it need no further shuffle. Skewed groups are not repartitioned and get a
    ``TASK_COL`` of 0; ``transform`` is responsible for distributing them across tasks.

    Tasks are assigned ranges of the first key, ideally a date or time: rows from the same hours
    share trips, times and loads, so their shuffle data compresses better than a mix of all days.

    ``df`` is scanned once to size the groups and once for each kind of group present. A group is
    skewed if it exceeds ``CROWD_ROWS``. That threshold scales with the input so that fewer than
    ``MAX_SKEWED_GROUPS`` groups can exceed it, which bounds the broadcast of their keys.
    """
    group_sizes = materialize(df.groupBy(*group_cols).agg(count("*").alias("_rows")))
    total_rows, max_size = (
        value or 0 for value in group_sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    skew_threshold = max(CROWD_ROWS, total_rows // MAX_SKEWED_GROUPS)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(2 * cores, ceil(total_rows / ROWS_PER_TASK))
    if max_size <= skew_threshold:
        return transform(
            _assign_tasks_by_range(df, group_cols, group_sizes, num_tasks), False
        )

    is_skewed = col("_rows") > skew_threshold
    skewed_keys = broadcast(group_sizes.filter(is_skewed).select(*group_cols))
    regular_df = join_null_safe(df, skewed_keys, group_cols, "anti")
    partitioned_df = _assign_tasks_by_range(
        regular_df, group_cols, group_sizes.filter(~is_skewed), num_tasks
    )
    skewed_df = join_null_safe(df, skewed_keys, group_cols, "semi").withColumn(
        TASK_COL, lit(0)
    )
    return transform(partitioned_df, False).unionByName(transform(skewed_df, True))
