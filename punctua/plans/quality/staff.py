"""Checks for departures attributed to the wrong operator or split across duplicate identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from punctua.functions.punctuality import total
from punctua.operators.components import with_components
from punctua.operators.departures import drop_null_rows
from punctua.operators.intervals import find_overlapping_pairs
from punctua.operators.lookups import OPERATOR_KEYS
from punctua.scratch import materialize
from punctua.sources.warehouse import Source, Warehouse

ASSIGNMENT_KEYS = ("user_key", "vehicle_key", "trip_key")


def overlapping_logons(spark: SparkSession, source: Source) -> DataFrame:
    """Find known users who are logged on to two vehicles at once.

    An assignment is one user's trip on one vehicle, from its first scheduled time to its last.
    Each row is a pair of overlapping assignments, where ``a`` has the smaller vehicle key.
    """
    warehouse = Warehouse.open(spark, source)
    assignments = (
        drop_null_rows(warehouse.facts(), *ASSIGNMENT_KEYS, "scheduled_at")
        .groupBy(*ASSIGNMENT_KEYS)
        .agg(F.min("scheduled_at").alias("start"), F.max("scheduled_at").alias("end"))
        .join(warehouse.users.select("user_key"), "user_key", "semi")
    )
    pairs = find_overlapping_pairs(
        assignments, ["user_key"], "start", "end", apart="vehicle_key"
    )
    return pairs.select(
        "user_key",
        col("a.vehicle_key").alias("vehicle_a"),
        col("a.trip_key").alias("trip_a"),
        col("b.vehicle_key").alias("vehicle_b"),
        col("b.trip_key").alias("trip_b"),
        greatest("a.start", "b.start").alias("overlap_start"),
        least("a.end", "b.end").alias("overlap_end"),
    )


def _build_shared_value_edges(users: DataFrame) -> DataFrame:
    """Link each key to the smallest key with the same label or logon, avoiding all-pairs edges."""
    string_cols = [col(name).cast("string").alias(name) for name in OPERATOR_KEYS]
    unpivoted = users.unpivot("user_key", string_cols, "field", "value").filter(
        col("value") != ""
    )
    hubs = unpivoted.groupBy("field", "value").agg(
        F.min("user_key").alias("hub"), F.max("user_key").alias("last_key")
    )
    shared_values = materialize(hubs.filter(col("hub") < col("last_key")))
    return unpivoted.join(shared_values, ["field", "value"]).select("user_key", "hub")


def operator_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve identities across logon and name changes to find operators split in the reports.

    Keys that share a logon or label, directly or transitively, form a connected component
    identified by its smallest key. Null and empty values never match.
    """
    warehouse = Warehouse.open(spark, source)
    users = drop_null_rows(warehouse.users, "user_key")
    fact_counts = warehouse.facts().groupBy("user_key").count()
    vertices = users.select("user_key").distinct().join(fact_counts, "user_key", "left")
    return with_components(
        vertices,
        "user_key",
        _build_shared_value_edges(users),
        F.min("user_key").alias("group_key"),
        count("*").alias("group_size"),
        total("count").alias("group_facts"),
    ).drop("count")
