"""Mix sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. A source that would exceed the epoch limit is
capped, and its excess allocation is redistributed proportionally to the others. Each source is then
repeated for a whole number of epochs, plus a seeded sample of its documents for the remainder.

The sampling plan has one row per source, so applying it shuffles no text as long as the plan is
small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from punctua.llm.columns import seeded_uniform, unique_column_name, word_count
from punctua.llm.running import with_running_total
from punctua.operators.lookups import broadcast_if_small, join_null_safe
from punctua.operators.ordering import with_running_totals
from punctua.scratch import materialize, working_tables


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select("source").distinct()
    numbered = with_running_totals(
        sources, [], [asc_nulls_last("source")], {"place": lit(1)}
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def _solve_water_filling(sources: DataFrame, capacity: Column, share: float) -> float:
    """Return the words per unit weight that fill the budget, with sources capped at capacity."""
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity <= col("weight") * level
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _build_sampling_plan(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and partial-epoch cutoff ``last_draw``."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    source_sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    weighted = join_null_safe(source_sizes, source_weights, ["source"], "left")
    sources = materialize(weighted.withColumn("weight", greatest("weight", lit(0.0))))

    size = col("source_size")
    capacity = col("source_size") * max_epochs
    target = least(
        col("weight") * _solve_water_filling(sources, capacity, share), capacity
    )
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    targets = sources.withColumns({"target": target, "epochs": epochs})

    draw_sizes = doc_stats.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    draw_sizes = join_null_safe(draw_sizes, broadcast_if_small(targets), ["source"])
    remainder = col("target") - col("epochs") * size
    cumulative = with_running_total(
        draw_sizes.filter(remainder > 0),
        ["source"],
        col("documents"),
        ["draw"],
        col("size"),
    )
    cutoffs = (
        cumulative.filter(col("before") + col("size") / 2 < remainder)
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    return materialize(join_null_safe(targets, cutoffs, ["source"], "left"))


def _ledger(docs: DataFrame, draw: Column) -> DataFrame:
    doc_stats = docs.select(
        "doc_id", "source", word_count().alias("size"), draw.alias("draw")
    )
    return materialize(doc_stats)


def _with_plan(df: DataFrame, plan: DataFrame, plan_col: str) -> DataFrame:
    plan_structs = broadcast_if_small(plan).select(struct("*").alias(plan_col))
    return df.join(plan_structs, col("source").eqNullSafe(col(plan_col).source))


def _repeat_count(plan: Column, draw: Column) -> Column:
    return (plan.epochs + when(draw <= plan.last_draw, 1).otherwise(0)).cast("int")


def mixture_counts(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count for a mix of ``share`` times the corpus word count.

    ``weights`` has ``source`` and ``weight`` columns. Null is a valid source, and sources without a
    positive weight are not sampled. Returns one row per input row with ``doc_id``, ``size`` (in
    words), its source's ``source_size`` and ``target``, ``taken`` (words sampled), ``repeats`` and
    ``source``.

    Sampling depends only on the seed, id and text, so it is deterministic and duplicate rows get
    the same count. Each source's sampled word count is within half a document of its target,
    treating rows with the same id and text as one document of their combined size. If every source
    is capped, the mix falls short of the budget. Null or empty texts have size 0, and a source with
    only such texts is not sampled. Other columns are ignored. Empty input gives an empty result.
    """
    repeats = _repeat_count(col("plan"), col("draw"))
    sampled_words = (col("size") * repeats).alias("taken")
    metrics = [
        "size",
        "plan.source_size",
        "plan.target",
        sampled_words,
        repeats.alias("repeats"),
    ]
    with working_tables(docs.sparkSession) as persist:
        doc_stats = _ledger(docs, seeded_uniform(seed, "doc_id", "text"))
        planned = _with_plan(
            doc_stats,
            _build_sampling_plan(doc_stats, weights, share, max_epochs),
            "plan",
        )
        return persist(planned.select("doc_id", *metrics, "source"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated the number of times given by ``mixture_counts``."""
    draw = seeded_uniform(seed, "doc_id", "text")
    plan_col = unique_column_name(docs, "_plan")
    copy_col = unique_column_name(docs, "_copy")
    with working_tables(docs.sparkSession) as persist:
        sampling_plan = persist(
            _build_sampling_plan(_ledger(docs, draw), weights, share, max_epochs)
        )
    planned = _with_plan(docs, sampling_plan, plan_col)
    copies = explode(array_repeat(lit(0), _repeat_count(col(plan_col), draw)))
    return planned.withColumn(copy_col, copies).drop(plan_col, copy_col)
