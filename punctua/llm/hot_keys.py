"""Skew-aware join for tables where a few hot keys account for many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from punctua.functions.punctuality import total

MAX_HOT_KEYS = 50_000


def join_skewed(df: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join ``df`` to a materialized lookup table with one narrow row per key.

    A key is hot if its ``count`` exceeds ``1 / MAX_HOT_KEYS`` of the total, so there are fewer than
    ``MAX_HOT_KEYS`` hot keys. They are broadcast to avoid shuffling their rows. The other keys are
    shuffled, and none is frequent enough to cause a straggler task. ``df`` is scanned twice.
    """
    is_hot = col(count) > lookup.agg(total(count)).first()[0] / MAX_HOT_KEYS
    hot_keys = broadcast(lookup.filter(is_hot))
    cold_joined = df.join(hot_keys, key, "anti").join(lookup.filter(~is_hot), key)
    return df.join(hot_keys, key).unionByName(cold_joined)
