"""Deduplicate a trip's stop visits and pair consecutive stops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    get,
    posexplode,
    struct,
    when,
)

from punctua.functions.punctuality import VARIANCE
from punctua.operators.versions import deduplicate_by_precedence

VISIT_KEYS = ("trip_key", "stop_sequence")
PREVIOUS_VARIANCE = f"previous_{VARIANCE}"
_STOPS_PER_BLOCK = 8


def get_latest_visits(
    readings: DataFrame, visit_keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Keep the last loaded reading per visit; break ties by highest variance, then ``extra_cols``."""
    return deduplicate_by_precedence(
        readings, visit_keys, ["loaded_at", VARIANCE, *extra_cols]
    ).drop("loaded_at")


def get_visits_with_previous(
    readings: DataFrame, trip_keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Deduplicate like ``get_latest_visits`` and add the trip's visit at ``stop_sequence - 1``.

    That visit's columns have the prefix ``previous_`` and are null if it does not exist.

    A single aggregation deduplicates and pairs the readings. It groups by blocks of eight stop
    numbers, with one slot per stop and one for the stop before the block. Slots are filled
    map-side, so groups stay small even with many duplicates or extremely long trips.
    """
    stop_seq = col("stop_sequence").cast("long")
    reading_cols = (VARIANCE, *extra_cols)
    block_start = floor(stop_seq / _STOPS_PER_BLOCK) * _STOPS_PER_BLOCK
    block_starts = when(
        stop_seq + 1 == block_start + _STOPS_PER_BLOCK, array(block_start, stop_seq + 1)
    ).otherwise(array(block_start))
    slots = [
        f"max(if(stop_sequence - _start = {n}, _reading, NULL))"
        for n in range(-1, _STOPS_PER_BLOCK)
    ]
    blocks = (
        readings.withColumn("_reading", struct("loaded_at", *reading_cols))
        .withColumn("_start", explode(block_starts))
        .groupBy(*trip_keys, "_start")
        .agg(array(*map(expr, slots)).alias("_slots"))
    )
    previous = get("_slots", col("_slot") - 1)
    return (
        blocks.select("*", posexplode("_slots").alias("_slot", "_visit"))
        .filter("_slot > 0 AND _visit IS NOT NULL")
        .select(
            *trip_keys,
            (col("_start") + col("_slot") - 1).cast("int").alias("stop_sequence"),
            *[f"_visit.{name}" for name in reading_cols],
            *[previous[name].alias(f"previous_{name}") for name in reading_cols],
        )
    )
