"""Row-level audit data for verifying a month's metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
)

from punctua import defaults
from punctua.functions.punctuality import VARIANCE, is_on_time
from punctua.operators.counts import count_classes, roll_up_counts
from punctua.operators.departures import get_dated_departures, read_departures
from punctua.operators.lookups import (
    OPERATOR_KEYS,
    join_null_safe,
    join_on_numeric_key,
    with_operators,
)
from punctua.operators.ordering import top_n_per_group, with_running_totals
from punctua.periods import Month
from punctua.rules import STANDARD_CLUB, ClubRule
from punctua.scratch import checkpoint, materialize
from punctua.sinks.csv_files import write_export
from punctua.sources.warehouse import Source, Warehouse

EVIDENCE_TITLE = "Club_Evidence"
EVIDENCE_ORDER = ("calendar_date", "scheduled_at", "adherence_key", VARIANCE)


def _get_member_user_keys(
    month_departures: DataFrame, users: DataFrame, club: ClubRule
) -> DataFrame:
    """Return the user keys and operator keys of club members, once per matching row in ``users``."""
    by_user = materialize(
        with_operators(count_classes(month_departures, "user_key"), users)
    )
    members = (
        roll_up_counts(by_user, *OPERATOR_KEYS)
        .filter(club.admits())
        .select(*OPERATOR_KEYS)
    )
    return join_null_safe(
        by_user.select("user_key", *OPERATOR_KEYS), members, OPERATOR_KEYS, "semi"
    )


def club_evidence_export(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    club: ClubRule = STANDARD_CLUB,
    output: str | None = None,
) -> DataFrame:
    """Export the departures of all club members, with running totals over the month.

    The totals in a member's last row match their counts in the club list.
    """
    warehouse = Warehouse.open(spark, source)
    month_departures = get_dated_departures(warehouse, month)
    members = _get_member_user_keys(month_departures, warehouse.users, club)
    member_rows = join_on_numeric_key(month_departures, members, "user_key").select(
        *OPERATOR_KEYS, *EVIDENCE_ORDER
    )
    # Add a unique tiebreaker so that even large groups of duplicate rows can be split across tasks.
    rows_with_id = checkpoint(
        member_rows.withColumn("copy_id", monotonically_increasing_id())
    )
    running_totals = with_running_totals(
        rows_with_id,
        OPERATOR_KEYS,
        [*map(asc_nulls_last, EVIDENCE_ORDER), "copy_id"],
        {"departure_no": lit(1), "on_time_so_far": is_on_time().cast("int")},
    )
    columns = (*OPERATOR_KEYS, "departure_no", *EVIDENCE_ORDER, "on_time_so_far")
    evidence = checkpoint(running_totals.select(*columns))
    write_export(evidence, month, EVIDENCE_TITLE, output)
    return evidence


def audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    size: int = 20,
) -> DataFrame:
    """Return a deterministic sample of each operator's departures for a manual audit of a month.

    Events are ranked by the SHA-256 digest of ``<yyyyMM>:<adherence_key>``, so the sample is
    reproducible and cannot be cherry-picked. ``candidates`` is the operator's eligible event count.
    """
    warehouse = Warehouse.open(spark, source)
    users = warehouse.users.select("user_key", *OPERATOR_KEYS).distinct()
    departures = with_operators(read_departures(warehouse, month), users)
    events = departures.select(*OPERATOR_KEYS, "adherence_key").distinct()
    sample_hash = sha2(
        concat(lit(f"{month.stamp}:"), col("adherence_key").cast("string")), 256
    )
    sampled = top_n_per_group(
        events, OPERATOR_KEYS, [sample_hash], size, name="draw_no"
    )
    candidate_counts = events.groupBy(*OPERATOR_KEYS).agg(
        count("*").alias("candidates")
    )
    return join_null_safe(sampled, candidate_counts, OPERATOR_KEYS).select(
        *OPERATOR_KEYS, "draw_no", "adherence_key", "candidates"
    )
