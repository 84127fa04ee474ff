"""Build pushdown predicates for large table scans from the keys of a small DataFrame.

A literal ``IN`` list prunes partitions, Parquet row groups and database rows, whereas a join would
prune only partitions at best.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from punctua.operators.lookups import join_on_numeric_key

MAX_LISTED_KEYS = 1000
MAX_RANGES = 64


def collect_keys_if_small(df: DataFrame, key_col: str) -> set[int | None] | None:
    """Collect distinct numeric keys, or return ``None`` above ``MAX_LISTED_KEYS`` rows."""
    rows = df.select(key_col).limit(MAX_LISTED_KEYS + 1).collect()
    if len(rows) > MAX_LISTED_KEYS:
        return None
    return {None if value is None else int(value) for (value,) in rows}


def build_in_predicate(key_col: str, keys: Collection[int | None]) -> str:
    """Build a null-safe SQL predicate that matches ``key_col`` against ``keys``."""
    non_null_keys = sorted(key for key in keys if key is not None)
    conditions = (
        [f"{key_col} IN ({', '.join(map(str, non_null_keys))})"]
        if non_null_keys
        else ["1 = 0"]
    )
    if None in keys:
        conditions.append(f"{key_col} IS NULL")
    return " OR ".join(conditions)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Filter ``df`` to rows whose numeric key appears in ``keys_df``, using null-safe equality."""
    keys = collect_keys_if_small(keys_df, key_col)
    if keys is None:
        return join_on_numeric_key(df, keys_df.select(key_col), key_col, "semi")
    return df.filter(build_in_predicate(key_col, keys))


def build_range_predicate(df: DataFrame, key_col: str) -> str:
    """Build a SQL predicate of narrow ranges covering every non-null integer key in ``df``.

    The key range is split into ``MAX_RANGES`` buckets, each narrowed to its own min and max key.
    This keeps a few old keys in a batch of new ones from forcing a scan of everything in between.
    """
    min_key, max_key = df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return "1 = 0"
    bucket = expr(f"{key_col} div {(max_key - min_key) // MAX_RANGES + 1}")
    bounds = (
        df.filter(col(key_col).isNotNull())
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return " OR ".join(
        f"({key_col} >= {start} AND {key_col} <= {end})"
        for _, start, end in sorted(bounds)
    )
