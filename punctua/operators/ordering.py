"""Window operations that stay parallel on skewed groups.

A plain window sorts a whole group in one task. These operators process slices of a group
independently and then combine the results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from punctua.operators.lookups import join_null_safe
from punctua.scratch import checkpoint

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps
    only its local top rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each integer amount.

    ``order`` must have no ties. Rows are range-partitioned by sampling, so the number of tasks per
    group scales with its size. Each partition is summed locally and then offset by the total of
    the preceding partitions. Sampled boundaries differ between attempts, so the partitions are
    checkpointed before anything depends on them.
    """
    partitioned = df.repartitionByRange(*group_cols, *order)
    sliced = checkpoint(
        partitioned.withColumns({"_slice": spark_partition_id(), **amounts})
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in amounts}
    offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *group_cols,
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(offset)
                for name, offset in offset_cols.items()
            ],
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    slice_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = sliced.withColumns(
        {name: F.sum(name).over(slice_window) for name in amounts}
    )
    # Only a partition's first group can start earlier, so each partition has at most one offset.
    joined = join_null_safe(
        local_totals, broadcast(offsets), [*group_cols, "_slice"], "left"
    )
    totals = {
        name: col(name) + coalesce(offset, lit(0))
        for name, offset in offset_cols.items()
    }
    return joined.withColumns(totals).drop("_slice", *offset_cols.values())


def with_next_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    slice_by: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the group's next row, or null for its last row.

    ``order`` must have no ties, and ``slice_by`` must be non-null and non-decreasing in that order.
    ``lead`` is first computed within each slice, then across the group using only the first and
    last row of each slice. For groups known to be small, set ``slice_by`` to None to sort once
    instead of twice.
    """
    next_row = lead(struct(*columns))
    if slice_by is None:
        return df.withColumn(
            "next", next_row.over(Window.partitionBy(*group_cols).orderBy(*order))
        )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    sliced = df.withColumn("_slice", slice_by).withColumns(
        {
            "next": next_row.over(slice_window),
            "_place": F.row_number().over(slice_window),
        }
    )
    is_interior = (col("_place") > 1) & col("next").isNotNull()
    boundary_window = Window.partitionBy(
        *group_cols, when(is_interior, col("_slice"))
    ).orderBy(*order)
    linked = sliced.withColumn("next", coalesce("next", next_row.over(boundary_window)))
    return linked.drop("_slice", "_place")
