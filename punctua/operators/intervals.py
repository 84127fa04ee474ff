"""Overlaps and unions of time intervals, computed without comparing all pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from punctua.functions.dates import epoch_micros
from punctua.functions.punctuality import total
from punctua.operators.ordering import with_running_totals
from punctua.scratch import materialize

# Cell widths are powers of four, in microseconds, so there are at most 32 grid levels.
_BITS_PER_GRID = 2


def _grid_cell_index(micros: Column) -> Column:
    return call_function("shiftright", micros, col("_grid"))


def _explode_to_grid_cells(
    df: DataFrame, group_cols: Sequence[str], apart: str, side: str
) -> DataFrame:
    """Return one row per interval and ``_grid`` cell it overlaps, with the interval in the struct ``side``."""
    return df.select(
        *group_cols,
        "_grid",
        explode(
            sequence(_grid_cell_index(col("start")), _grid_cell_index(col("end") - 1))
        ).alias("_cell"),
        struct("row", "start", "end", "own_grid").alias(side),
        col("row")[apart].alias(f"{side}_party"),
    )


def find_overlapping_pairs(
    intervals_df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    apart: str,
) -> DataFrame:
    """Return pairs of intervals in each group that differ in ``apart`` and overlap for a positive duration.

    The result contains the grouping columns and both rows as structs: ``a`` is the row with the
    smaller value in the ``apart`` column and ``b`` is the other. Each pair appears once.

    Time is bucketed into grids of increasing cell width. On the ``host`` side of the self-join, an
    interval is assigned to the finest grid whose cell width exceeds its duration, so it overlaps at
    most two cells regardless of length. On the ``guest`` side, it is replicated to those cells and
    their enclosing cells in coarser grids. Rows join only when they share a cell and differ in
    ``apart``, so the work is partitioned by time and scales with the output size.
    """
    duration_bits = length(F.bin(col("end") - col("start")))
    indexed_df = materialize(
        intervals_df.filter(col(start_col) < col(end_col))
        .select(
            *group_cols,
            struct(
                *[name for name in intervals_df.columns if name not in group_cols]
            ).alias("row"),
            epoch_micros(col(start_col)).alias("start"),
            epoch_micros(col(end_col)).alias("end"),
        )
        .withColumn(
            "own_grid",
            (ceil(duration_bits / _BITS_PER_GRID) * _BITS_PER_GRID).cast("int"),
        )
    )
    grid_levels = lit(indexed_df.agg(collect_set("own_grid")).first()[0]).cast(
        "array<int>"
    )
    replicated_df = indexed_df.withColumn("_grid", explode(grid_levels)).filter(
        "_grid >= own_grid"
    )
    guest_cells_df = _explode_to_grid_cells(replicated_df, group_cols, apart, "guest")
    host_cells_df = _explode_to_grid_cells(
        indexed_df.withColumn("_grid", col("own_grid")), group_cols, apart, "host"
    )

    cell_keys = [*group_cols, "_grid", "_cell"]
    guest_keys_df = guest_cells_df.select(*cell_keys, "guest_party").distinct()
    candidate_hosts_df = materialize(
        host_cells_df.join(guest_keys_df, cell_keys).filter("host_party <> guest_party")
    )

    overlap_start = greatest("host.start", "guest.start")
    is_host_first = col("host_party") < col("guest_party")
    # Deduplicate: intervals at the same grid level match in both directions, and a pair may share two cells.
    is_canonical_match = (is_host_first | (col("guest.own_grid") < col("_grid"))) & (
        _grid_cell_index(overlap_start) == col("_cell")
    )
    return (
        guest_cells_df.join(candidate_hosts_df, [*cell_keys, "guest_party"])
        .filter(is_canonical_match & (overlap_start < least("host.end", "guest.end")))
        .select(
            *group_cols,
            when(is_host_first, col("host.row")).otherwise(col("guest.row")).alias("a"),
            when(is_host_first, col("guest.row")).otherwise(col("host.row")).alias("b"),
        )
    )


def compute_coverage_deltas(
    intervals_df: DataFrame,
    group_cols: Sequence[str],
    category_filters: Mapping[str, Column],
) -> DataFrame:
    """Return the boundaries of the union of each group's intervals, counting overlaps once.

    Intervals are half-open: ``[start, end)``. The result has one row per group and ``moment`` at
    which an interval starts or ends. Each category in ``category_filters`` gets a column that is 1
    where its coverage begins, -1 where it ends and 0 otherwise. Groups of any size are distributed
    across tasks.
    """
    boundary_events = stack(lit(2), "start", lit(1), "end", lit(-1)).alias(
        "moment", "step"
    )
    net_deltas_df = (
        intervals_df.select("*", boundary_events)
        .groupBy(*group_cols, "moment")
        .agg(
            *[
                total("step", condition).alias(category)
                for category, condition in category_filters.items()
            ]
        )
    )
    open_count_deltas = {
        f"_open_{category}": col(category) for category in category_filters
    }

    def coverage_delta(category: str) -> Column:
        open_count = col(f"_open_{category}")
        return (
            (open_count > 0).cast("int") - (open_count > col(category)).cast("int")
        ).alias(category)

    open_counts_df = with_running_totals(
        net_deltas_df, group_cols, ["moment"], open_count_deltas
    )
    return open_counts_df.select(
        *group_cols, "moment", *map(coverage_delta, category_filters)
    )
