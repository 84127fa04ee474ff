"""Running totals over a uniformly distributed sort key, for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, floor, lit, sqrt, struct


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    group_size: Column,
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows in each group.

    The first of ``order_cols`` must be uniformly distributed between 0 and 1, so that a group of
    ``n`` rows can be split into ``sqrt(n)`` buckets of about ``sqrt(n)`` rows without sampling. Each
    window sorts only one bucket's rows or one group's bucket totals. ``df`` is scanned twice.
    """
    bucket_id = floor(F.col(order_cols[0]) * ceil(sqrt(group_size))).alias("number")
    bucketed = df.withColumn("_slice", struct(*group_cols, bucket_id))
    preceding_buckets = (
        Window.partitionBy(*[F.col("_slice")[name] for name in group_cols])
        .orderBy("_slice.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy("_slice")
        .agg(F.sum(amount).alias("total"))
        .select("_slice", F.sum("total").over(preceding_buckets).alias("_carried"))
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = [
        coalesce(col, lit(0))
        for col in ("_carried", F.sum(amount).over(preceding_rows))
    ]
    result = bucketed.join(bucket_offsets, "_slice").withColumn(
        "before", subtotals[0] + subtotals[1]
    )
    return result.drop("_slice", "_carried")
