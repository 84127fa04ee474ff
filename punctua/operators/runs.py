"""Consecutive runs in ordered series (gaps and islands).

Each group is sorted in a single task, so callers must pass groups whose size is bounded by time:
one row per month or day, or one slice of a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, min_by, struct


def with_run_number(
    df: DataFrame, group_cols: Sequence[str], order: Column | str, condition: Column
) -> DataFrame:
    """Add a ``run_number`` shared by consecutive rows that satisfy ``condition``.

    A row that fails the condition gets the number of the run that follows it.
    """
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn("run_number", count_if(~condition).over(running_window))


def longest_run_start(length_col: str, start_col: str) -> Column:
    """Return an aggregate for the start of the longest run, breaking ties by earliest start."""
    return min_by(start_col, struct(-col(length_col), col(start_col)))
