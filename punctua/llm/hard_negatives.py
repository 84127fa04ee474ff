"""Hard negative mining: find rows of other labels scoring almost as high as an anchor's positives.

All vectors are indexed once with their per-segment means and deviations. Anchors are broadcast in
blocks of bounded size to query the index, first for positives and then for negatives. Each task
scores only the pairs that the summaries cannot prune, so the search is exact and does not shuffle
the indexed vectors.

The index is randomly split into tiers of geometrically increasing size. Matches from one tier raise
the score lower bounds for the next, so later tasks prune more pairs and emit few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    size,
    struct,
    transform,
)

from punctua.concurrency import run_concurrently
from punctua.llm.batches import to_list_array
from punctua.llm.columns import ceil_div, floor_div, seeded_uniform
from punctua.llm.segment_bounds import (
    SummarisedVectors,
    WindowSearch,
    summarise_segments,
)
from punctua.operators.ordering import top_n_per_group, with_running_totals
from punctua.scratch import materialize, working_tables

# Exclusive upper bound on squared norms, and therefore on scores.
_SCORE_LIMIT = 1 << 62
_TIER_GROWTH = 32
_MAX_FILES = 20_000
_MAX_CONCURRENT_BLOCKS = 4
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 512
_SUMMARY_COLUMNS = ("means", "deviations")
_HITS_SCHEMA = "anchor long, window int, id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria and performance settings for hard negative mining.

    Each component ``x`` is quantised to ``floor(scale * x)``, so scores are exact integers. An
    anchor gets up to ``positives`` rows with the same label. Each positive gets up to ``negatives``
    rows with other labels that score between ``min_percent`` and ``max_percent`` of its own score.

    The other settings do not affect results. Pruning bounds are tried for each count in
    ``segments`` in turn, an anchor block holds at most ``block_values`` components, and the first
    tier holds about ``tier_rows`` rows.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    segments: tuple[int, ...] = (4, 16, 32)
    block_values: int = 1 << 21
    tier_rows: int = 8192

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError(
                "min_percent must be below max_percent, and both from 0 to 100"
            )
        sizes = self.positives, self.negatives, self.block_values, self.tier_rows
        if not self.segments or min(*sizes, *self.segments) < 1:
            raise ValueError(
                "segments must be given, and they and all sizes be at least 1"
            )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows, each with a quantised integer ``vector`` and a unique ``row_no``."""

    def apply_scale(value: Column) -> Column:
        return value.cast("double") * scale

    # Null and NaN components fail the limit check: nulls propagate through the sum, and Spark
    # orders NaN above every number.
    norm_sq_bound = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + F.pow(F.abs(apply_scale(x)) + 1, 2)
    )
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return embeddings.filter(
        has_id_and_label & (size("embedding") > 0) & (norm_sq_bound < _SCORE_LIMIT)
    ).select(
        monotonically_increasing_id().alias("row_no"),
        col("vec_id").cast("long").alias("id"),
        "label",
        transform("embedding", lambda x: floor(apply_scale(x)).cast("int")).alias(
            "vector"
        ),
        size("embedding").alias("width"),
        is_anchor.alias("is_anchor"),
    )


def _split_batch(batch: pa.RecordBatch | pa.Table, chunk_size: int) -> list:
    return [
        batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
    ]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _add_summaries(
    batches: Iterator[pa.RecordBatch], mining: MiningConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim in pc.unique(batch["width"]):
            for chunk in _split_batch(
                batch.filter(pc.equal(batch["width"], dim)), _ROWS_AT_ONCE
            ):
                summaries = summarise_segments(
                    _to_matrix(chunk["vector"]), mining.segments
                )
                for name, matrix in zip(_SUMMARY_COLUMNS, summaries):
                    lengths = np.full(len(matrix), matrix.shape[1])
                    chunk = chunk.append_column(
                        name, to_list_array(matrix.ravel(), lengths)
                    )
                yield chunk


def _build_tiered_index(df: DataFrame, mining: MiningConfig) -> list[DataFrame]:
    """Split the rows into materialized tiers of increasing size, adding segment summaries."""
    schema = df.withColumns(
        dict.fromkeys(_SUMMARY_COLUMNS, lit(None).cast("array<float>"))
    ).schema
    n_rows = df.count()
    tiers = []
    start = 0
    end = mining.tier_rows
    position = floor(seeded_uniform(0, "row_no") * n_rows)
    while start <= n_rows:
        n_partitions = min(
            (min(end, n_rows + 1) - start - 1) // mining.tier_rows + 1, _MAX_FILES
        )
        tier = df.filter(position.between(start, end - 1)).repartition(
            n_partitions, "row_no"
        )
        tiers.append(
            materialize(tier.mapInArrow(partial(_add_summaries, mining=mining), schema))
        )
        start, end = end, end * _TIER_GROWTH
    return tiers


def _to_summarised_vectors(
    batch: pa.RecordBatch | pa.Table, mining: MiningConfig
) -> SummarisedVectors:
    matrices = [_to_matrix(batch[name]) for name in ("vector", *_SUMMARY_COLUMNS)]
    return SummarisedVectors.of(*matrices, mining.segments)


def _window_bounds(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors' lower and upper score bounds as matrices, padded with empty windows."""
    counts = pc.list_value_length(anchors["windows"]).to_numpy()
    windows = pc.list_flatten(anchors["windows"])
    has_window = np.arange(counts.max()) < counts[:, None]
    lower_bounds = np.full(has_window.shape, _SCORE_LIMIT)
    upper_bounds = np.full(has_window.shape, -_SCORE_LIMIT)
    lower_bounds[has_window] = pc.struct_field(windows, "floor").to_numpy()
    upper_bounds[has_window] = pc.struct_field(windows, "ceiling").to_numpy()
    return lower_bounds, upper_bounds


def _scan_partition(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    alike: bool,
    limit: int,
    mining: MiningConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``limit`` matches for each anchor and score window.

    If ``alike`` is true, matches share the anchor's label but not its id. Otherwise they have a
    different label.
    """
    labels = pc.unique(block.value["label"])
    anchor_chunks = _split_batch(block.value, _ANCHORS_AT_ONCE)

    def get_ids_and_label_codes(chunk: pa.RecordBatch | pa.Table) -> np.ndarray:
        return np.array(
            [chunk["id"], pc.index_in(chunk["label"], labels).fill_null(-1)]
        )

    searches = [
        (
            WindowSearch(
                _to_summarised_vectors(anchors, mining), *_window_bounds(anchors), limit
            ),
            *get_ids_and_label_codes(anchors),
        )
        for anchors in anchor_chunks
    ]
    for batch in batches:
        for chunk in _split_batch(batch, _ROWS_AT_ONCE):
            candidates, (ids, label_codes) = _to_summarised_vectors(
                chunk, mining
            ), get_ids_and_label_codes(chunk)
            for search, anchor_ids, anchor_label_codes in searches:
                same_label = anchor_label_codes[:, None] == label_codes
                search.offer(
                    candidates,
                    ids,
                    same_label & (anchor_ids[:, None] != ids) if alike else ~same_label,
                )
    for anchors, (search, *_) in zip(anchor_chunks, searches):
        anchor_idx, window_idx, ids, scores = search.best
        columns = [
            anchors["anchor"].to_numpy()[anchor_idx],
            window_idx.astype(np.int32),
            ids,
            scores,
        ]
        yield pa.record_batch(columns, names=["anchor", "window", "id", "score"])


def _anchor_block_filters(
    anchors: DataFrame, mining: MiningConfig
) -> Iterator[tuple[Column, Column]]:
    """Yield a ``width`` predicate and a ``place`` range predicate for each block of anchors."""
    for dim, n_anchors in anchors.groupBy("width").agg(F.max("place")).collect():
        block_size = max(mining.block_values // dim, 1)
        for start in range(1, n_anchors + 1, block_size):
            yield col("width") == dim, col("place").between(
                start, start + block_size - 1
            )


def _raise_window_floors(anchors: DataFrame, cutoff_hits: DataFrame) -> DataFrame:
    """Raise the lower bound of every full window to the score of its lowest-ranked match."""
    score_by_window = map_from_entries(collect_list(struct("window", "score")))
    cutoffs = cutoff_hits.groupBy("anchor").agg(score_by_window.alias("lasts"))

    def raise_floor(window: Column, window_idx: Column) -> Column:
        return window.withField(
            "floor", coalesce(col("lasts")[window_idx], window["floor"])
        )

    joined = anchors.join(cutoffs, "anchor", "left")
    return materialize(
        joined.withColumn("windows", transform("windows", raise_floor)).drop("lasts")
    )


def _find_top_matches(
    anchors: DataFrame, index: list[DataFrame], mining: MiningConfig, *, alike: bool
) -> DataFrame:
    """Return each window's top matches with their ``rank``: positives if ``alike``, else negatives."""
    spark = anchors.sparkSession
    limit = mining.positives if alike else mining.negatives

    def search_block(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        block = spark.sparkContext.broadcast(queries.toArrow())
        try:
            scan = partial(
                _scan_partition, block=block, alike=alike, limit=limit, mining=mining
            )
            return materialize(candidates.mapInArrow(scan, _HITS_SCHEMA))
        finally:
            block.destroy()

    block_filters = list(_anchor_block_filters(anchors, mining))
    top_hits = spark.createDataFrame([], _HITS_SCHEMA).limit(0)
    for tier_idx, tier in enumerate(index):
        queries = (
            _raise_window_floors(anchors, top_hits.filter(col("rank") == limit))
            if tier_idx
            else anchors
        )
        jobs = [
            partial(
                search_block,
                queries.filter(matches_dim & in_block),
                tier.filter(matches_dim),
            )
            for matches_dim, in_block in block_filters
        ]
        block_hits = run_concurrently(spark, *jobs, at_once=_MAX_CONCURRENT_BLOCKS)
        hits = reduce(DataFrame.union, block_hits, top_hits.drop("rank"))
        sort_order = [desc("score"), "id"]
        top_hits = materialize(
            top_n_per_group(hits, ["anchor", "window"], sort_order, limit, "rank")
        )
    return top_hits


def _score_window(lower_bound: Column, upper_bound: Column) -> Column:
    return struct(lower_bound.alias("floor"), upper_bound.alias("ceiling"))


def _anchors(index: list[DataFrame]) -> DataFrame:
    """Return the anchors, numbered within each ``width``, with one unbounded score window each."""
    anchors = (
        reduce(DataFrame.union, index)
        .filter("is_anchor")
        .withColumnRenamed("row_no", "anchor")
    )
    numbered = with_running_totals(anchors, ["width"], ["anchor"], {"place": lit(1)})
    unbounded_windows = array(_score_window(lit(-_SCORE_LIMIT), lit(_SCORE_LIMIT)))
    return materialize(numbered.withColumn("windows", unbounded_windows))


def _with_positives(
    anchors: DataFrame, index: list[DataFrame], mining: MiningConfig
) -> DataFrame:
    """Join anchors to their ``positives`` and derive each positive's score window for negatives."""

    def build_negative_window(positive: Column) -> Column:
        score = positive.score.cast("decimal(25)")
        return _score_window(
            ceil_div(score * mining.min_percent, 100),
            floor_div(score * mining.max_percent, 100),
        )

    positives = (
        _find_top_matches(anchors, index, mining, alike=True)
        .filter(col("score") >= 0)
        .groupBy("anchor")
        .agg(collect_list(struct("id", "score")).alias("positives"))
    )
    joined = anchors.join(positives, "anchor")
    return materialize(
        joined.withColumn("windows", transform("positives", build_negative_window))
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets for the anchors in a table of ``vec_id``, ``embedding`` and ``label``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with
    ties broken by ascending id. An anchor's positives are the top-ranked other rows with its label,
    and a positive's negatives are the top-ranked rows with other labels in its score window.
    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id`` and
    both scores. A positive that scores below zero has an empty window, and anchors or positives
    without negatives produce no rows.

    Rows with a null id or label are excluded, as are vectors that are null or empty, have a null
    or non-finite component, or are large enough to overflow a 64-bit score. Vectors may have any
    dimension, but are only compared with others of the same dimension. Duplicate rows are treated
    independently, except that a positive never has the same id as its anchor. Other columns are
    ignored, and empty input returns an empty result.
    """
    with working_tables(embeddings.sparkSession) as keep_result:
        index = _build_tiered_index(
            materialize(_quantise_embeddings(embeddings, is_anchor, mining.scale)),
            mining,
        )
        anchors = _with_positives(_anchors(index), index, mining)
        negatives = _find_top_matches(anchors, index, mining, alike=False)
        anchor_positives = anchors.select(
            "anchor", col("id").alias("anchor_id"), "positives"
        )
        positive = col("positives")[col("window")]
        return keep_result(
            negatives.join(anchor_positives, "anchor").select(
                "anchor_id",
                positive.id.alias("positive_id"),
                "rank",
                col("id").alias("negative_id"),
                positive.score.alias("positive_score"),
                col("score").alias("negative_score"),
            )
        )
