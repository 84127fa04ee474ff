"""Exact percentiles of integer measures such as seconds and days.

Rows are first counted per value, so a task sorts only a group's distinct values. Their number is
bounded by the measure's range, regardless of the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``frequency``, cumulative ``at_or_below`` and ``group_rows`` per group and value."""
    histogram = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("frequency"), *aggregates
    )
    by_value = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = F.sum("frequency")
    return histogram.withColumns(
        {
            "at_or_below": frequency.over(running_window),
            "group_rows": frequency.over(group_window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value that covers ``percent`` of rows."""
    reaches_percentile = col("at_or_below") * 100 >= col("group_rows") * percent
    return F.min(when(reaches_percentile, col(value_col)))
