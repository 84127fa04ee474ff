"""A forward as-of join whose cost scales with the size of its output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_set,
    desc_nulls_last,
    explode,
    last,
    posexplode,
    struct,
    when,
)

from punctua.functions.dates import floor_timestamp, interval_literal
from punctua.scratch import materialize

SLOT = "slot"
_MIN_SLOT = timedelta(hours=1)


@dataclass(frozen=True)
class Reach:
    """The inclusive match range, from ``soonest`` to ``latest`` after the timestamp column ``at``."""

    at: str
    soonest: timedelta
    latest: timedelta

    @property
    def slot_length(self) -> timedelta:
        """The slot duration, sized so at most a quarter is within tolerance of each adjacent slot."""
        return max(_MIN_SLOT, 4 * abs(self.soonest), 4 * abs(self.latest))


def assign_time_slots(df: DataFrame, tolerance: Reach) -> DataFrame:
    """Assign each row a time ``slot``, replicating it to an adjacent slot whose rows could match it."""
    ts = col(tolerance.at)
    slot = col(SLOT)
    slot_length = interval_literal(tolerance.slot_length)
    prev_slot = when(ts - interval_literal(tolerance.latest) < slot, slot - slot_length)
    next_slot = when(
        ts - interval_literal(tolerance.soonest) >= slot + slot_length,
        slot + slot_length,
    )
    slotted = df.withColumn(SLOT, floor_timestamp(ts, tolerance.slot_length))
    # ``array_compact`` has no codegen support, so filter out the nulls after exploding.
    return slotted.withColumn(SLOT, explode(array(prev_slot, slot, next_slot))).filter(
        slot.isNotNull()
    )


def forward_as_of_join(
    df: DataFrame,
    join_keys: Sequence[str],
    group_col: str,
    tolerance: Reach,
    condition: Column,
    value_cols: Sequence[str],
    is_skewed: bool,
) -> DataFrame:
    """Match each row to the next candidate per ``group_col`` value, on ``join_keys`` and ``condition``.

    ``df`` must come from ``assign_time_slots``. This is a self-join: each row is also a candidate
    for its own ``group_col`` value, unless that is null. The result adds the matched group as
    ``offered``, which ``condition`` may reference, and an ``offer`` struct of the candidate's
    timestamp and ``value_cols``. Ties are broken by ``value_cols``, in order.

    Each row is sorted together with its slot's candidates in each group and takes the next one,
    which avoids a cross join. No shuffle is needed if the input is partitioned by slot and
    ``join_keys``. If ``is_skewed``, each group in a slot is repartitioned and sorted separately.
    """
    partition_cols = [SLOT, *join_keys]
    groups = collect_set(group_col)
    if is_skewed:
        df = materialize(df)
        df = df.join(
            materialize(df.groupBy(*partition_cols).agg(groups.alias("_choices"))),
            partition_cols,
        )
    else:
        df = df.withColumn("_choices", groups.over(Window.partitionBy(*partition_cols)))

    # Copy 0 of a row is the candidate. The others each probe one group, in the row's own slot only.
    copies = posexplode(array_prepend("_choices", col(group_col))).alias(
        "_copy", "offered"
    )
    ts = col(tolerance.at)
    is_candidate = col("_copy") == 0
    in_own_slot = (ts >= col(SLOT)) & (
        ts < col(SLOT) + interval_literal(tolerance.slot_length)
    )
    exploded = (
        df.select("*", copies)
        .filter(is_candidate | (in_own_slot & condition))
        .withColumn("offer", when(is_candidate, struct(ts, *value_cols)))
        .drop("_choices", "_copy")
    )
    if is_skewed:
        exploded = exploded.repartition(*partition_cols, "offered")

    is_probe = col("offer").isNull()
    sort_ts = when(is_probe, ts + interval_literal(tolerance.soonest)).otherwise(ts)
    descending_window = (
        Window.partitionBy(*partition_cols, "offered")
        .orderBy(sort_ts.desc(), desc_nulls_last("offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_candidate = last("offer", ignorenulls=True).over(descending_window)
    return (
        exploded.withColumn("_following", next_candidate)
        .filter(
            is_probe
            & (
                col("_following")[tolerance.at]
                <= ts + interval_literal(tolerance.latest)
            )
        )
        .withColumn("offer", col("_following"))
        .drop("_following", SLOT)
    )
