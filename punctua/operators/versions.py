"""Deduplicate and upsert versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from punctua.functions.punctuality import VARIANCE
from punctua.operators.lookups import join_null_safe
from punctua.sources.schemas import READING_COLUMNS

# The latest load of an event takes precedence; the other columns are deterministic tie-breakers.
FACT_PRECEDENCE = (
    "loaded_at",
    VARIANCE,
    "user_key",
    "pattern_key",
    "date_key",
    "route_key",
)


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of ``precedence`` columns per key, with nulls sorting lowest.

    Using an aggregate rather than a window reduces duplicates map-side, so the copies of a record
    are never all shuffled to a single task.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(struct(*precedence)).alias("_greatest"))
    return max_per_key.select(*keys, "_greatest.*")


def latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest reading of each event, with its load timestamp."""
    return deduplicate_by_precedence(facts, ["adherence_key"], FACT_PRECEDENCE).select(
        *READING_COLUMNS, "loaded_at"
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``, replacing rows that match on ``keys`` and adding the rest."""
    return join_null_safe(target, updates.select(*keys), keys, "anti").unionByName(
        updates
    )
