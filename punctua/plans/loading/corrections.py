"""Apply the corrections that dispatch enters after reviewing a day's service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from punctua import defaults
from punctua.concurrency import run_concurrently
from punctua.functions.punctuality import VARIANCE
from punctua.operators.lookups import is_broadcastable
from punctua.operators.versions import deduplicate_by_precedence
from punctua.periods import Month
from punctua.plans.monthly.operators import compare_operators
from punctua.rules import STANDARD_CLUB, ClubRule
from punctua.scratch import materialize, working_tables
from punctua.sinks.fact_tables import rebalance_by_service_day
from punctua.sinks.publishing import open_output, publish_table
from punctua.sources.schemas import CORRECTIONS, READING_COLUMNS
from punctua.sources.warehouse import Source, Warehouse

UPDATE, DELETE = "U", "D"
CORRECTED_COLUMNS = ("user_key", VARIANCE)


def is_valid_correction() -> Column:
    """Return whether a correction has a fact key and a type of exactly ``U`` or ``D``. Never null."""
    is_valid_type = coalesce(col("change_type").isin(UPDATE, DELETE), lit(False))
    return col("adherence_key").isNotNull() & is_valid_type


def with_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge the values, key and ``change_type`` of each fact's latest valid correction, if any.

    Corrections are deduplicated to one row per event first, to avoid join fan-out.
    """
    change_cols = ("correction_key", "change_type", *CORRECTED_COLUMNS)
    valid_corrections = corrections.filter(is_valid_correction())
    latest = deduplicate_by_precedence(
        valid_corrections, ["adherence_key"], ["corrected_at", *change_cols]
    )
    changes = materialize(
        latest.select("adherence_key", struct(*change_cols).alias("change"))
    )

    if "correction_key" not in facts.columns:
        facts = facts.withColumn("correction_key", lit(None).cast("long"))
    has_correction = col("change").isNotNull()
    new_values = {
        name: when(has_correction, col("change")[name]).otherwise(col(name))
        for name in ("correction_key", *CORRECTED_COLUMNS)
    }
    return (
        facts.join(changes, "adherence_key", "left")
        .withColumns({**new_values, "change_type": col("change.change_type")})
        .drop("change")
    )


def is_deleted() -> Column:
    """Return whether a row from ``with_corrections`` is marked as deleted. Never null."""
    return col("change_type").eqNullSafe(DELETE)


def apply_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply each event's latest valid correction to all its rows and set ``correction_key``.

    Idempotent: reapplying the same corrections changes nothing.
    """
    return (
        with_corrections(facts, corrections).filter(~is_deleted()).drop("change_type")
    )


def get_rejected_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return rejected corrections with a ``reason``: null key, invalid type or no matching fact."""
    fact_keys, referenced_keys = (
        df.select("adherence_key").distinct() for df in (facts, corrections)
    )
    matched_keys = materialize(fact_keys.join(referenced_keys, "adherence_key", "semi"))
    reason = (
        when(col("adherence_key").isNull(), "no_key")
        .when(~is_valid_correction(), "bad_change_type")
        .when(col("found").isNull(), "unknown_fact")
    )
    return (
        corrections.join(
            matched_keys.withColumn("found", lit(True)), "adherence_key", "left"
        )
        .select(*corrections.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def corrections_merge(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply dispatch's updates and deletes to produce the facts used to rerun reports.

    Writes ``corrected_facts``, with all fact columns, and ``quarantined_corrections``. The source
    is not modified. Returns the corrected readings with their ``correction_key``.

    A small corrections feed is broadcast, which preserves the partitioning of the facts. A large one
    shuffles them by event key, so they are rebalanced by service day for the monthly reports.
    """
    warehouse = Warehouse.open(spark, source)
    facts = warehouse.facts()
    corrections = warehouse.table(CORRECTIONS)
    output = open_output(spark, output).location

    def write_facts() -> DataFrame:
        merged = apply_corrections(facts, corrections)
        partitioned = (
            merged
            if is_broadcastable(corrections)
            else rebalance_by_service_day(merged)
        )
        return publish_table(partitioned, output, "corrected_facts")

    def write_quarantine() -> None:
        publish_table(
            get_rejected_corrections(facts, corrections),
            output,
            "quarantined_corrections",
        )

    with working_tables(spark):
        corrected, _ = run_concurrently(spark, write_facts, write_quarantine)
    return corrected.select(*READING_COLUMNS, "correction_key")


def corrections_impact(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    club: ClubRule = STANDARD_CLUB,
) -> DataFrame:
    """Compare each operator's counts and club membership before and after corrections.

    Returns a row for every operator with departures in the month's original or corrected facts.
    """
    warehouse = Warehouse.open(spark, source)
    facts = warehouse.facts(month)
    corrected = apply_corrections(facts, warehouse.table(CORRECTIONS))
    return compare_operators(warehouse, facts, corrected, "corrected_", club)
