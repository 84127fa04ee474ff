"""Fact tables partitioned by service day, so that monthly reports can prune partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from punctua.operators.lookups import broadcast_if_small
from punctua.sinks.stored_table import StoredTable

_PARTITION_COL = "filed_under"
_DAY_PREFIX = "day_"


def rebalance_by_service_day(facts: DataFrame) -> DataFrame:
    """Cluster facts by ``date_key``. AQE splits a skewed day across several tasks."""
    return facts.hint("rebalance", "date_key").sortWithinPartitions("date_key")


def store_facts(
    facts: DataFrame, dates: DataFrame, output: str | None, table_name: str
) -> None:
    """Overwrite a stored table with ``facts``, partitioned by service day.

    Partitions are named by date key, so they stay valid if the date dimension changes later.
    Keys missing from the dimension share one partition, because their cardinality is unbounded.
    """
    partition_expr = concat(lit(_DAY_PREFIX), col("date_key").cast("long")).alias(
        _PARTITION_COL
    )
    partition_lookup = broadcast_if_small(
        dates.select("date_key", partition_expr).distinct()
    )
    partitioned_df = rebalance_by_service_day(
        facts.join(partition_lookup, "date_key", "left")
    )
    partitioned_df = partitioned_df.select(
        *[f"`{column}`" for column in facts.columns], _PARTITION_COL
    )
    StoredTable.like(partitioned_df, output, table_name, _PARTITION_COL).overwrite(
        partitioned_df
    )


def read_day_partitions(
    table: StoredTable, date_keys: Collection[int] | None = None
) -> DataFrame:
    """Read a stored table. If ``date_keys`` is given, prune the partitions of other days."""
    partitions = set(table.partitions)
    if date_keys is not None:
        requested = {f"{_DAY_PREFIX}{key}" for key in date_keys}
        partitions = {
            name
            for name in partitions
            if name in requested or not name.startswith(_DAY_PREFIX)
        }
    return table.read(sorted(partitions)).drop(_PARTITION_COL)
