"""Pack document chunks into training sequences with hierarchical best-fit bin packing.

Groups of bounded size are packed independently, and their nearly full bins are finalised. Underfull
bins from several groups become the items of one group at the next level, until a single group
remains. When a bin is packed into another bin, all of its chunks move with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from punctua.llm.columns import floor_div, unique_column_name
from punctua.scratch import materialize

_PLACEMENT_SCHEMA = "group long, item long, bin long, offset long, open_load long"


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin ID (the index of the bin's first item) and its offset within the bin.
    """
    bins, offsets, open_bins = [], [], []
    for item, length in enumerate(lengths):
        best_idx = bisect_left(open_bins, (length, 0))
        free, bin_id = (
            open_bins.pop(best_idx) if best_idx < len(open_bins) else (capacity, item)
        )
        bins.append(bin_id)
        offsets.append(capacity - free)
        if free > length:
            insort(open_bins, (free - length, bin_id))
    return np.array(bins), np.array(offsets)


def _pack_group(group: pa.Table, capacity: int, min_load: float) -> pa.Table:
    """Pack one group, longest first, setting ``open_load`` on each underfull bin's first item."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = group["length"].to_numpy()
    bins, offsets = pack_best_fit(lengths.tolist(), capacity)
    loads = np.bincount(bins, lengths, len(group)).astype(np.int64)
    is_underfull = (bins == np.arange(len(group))) & (loads < min_load)
    return pa.table(
        {
            "group": group["group"],
            "item": group["item"],
            "bin": group["item"].take(bins),
            "offset": offsets,
            "open_load": pa.array(loads, mask=~is_underfull),
        }
    )


def _find_mergeable_bins(placements: DataFrame, capacity: int) -> DataFrame:
    """Return, as next-level items, the underfull bins with room for the smallest underfull bin."""
    bins = placements.select("group", "item", col("open_load").alias("length"))
    min_length = bins.agg(F.min("length")).first()[0] or 0
    return bins.filter(col("length") + min_length <= capacity)


def _compose_placements(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Remap the bins and offsets in ``inner`` using the bin placements in ``outer``."""
    joined = inner.join(outer.toDF("bin", "outer_bin", "shift"), "bin", "left")
    return joined.select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )


def with_sequences(
    chunks: DataFrame,
    *,
    capacity: int = 2048,
    min_fill: float = 0.99,
    group_items: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``. Chunks are contiguous from offset 0.

    The total ``length`` of a sequence is at most ``capacity``. A bin is finalised once its fill
    ratio reaches ``min_fill`` or no other open bin fits in its free space; the remaining bins move
    to the next level. Each group has about ``group_items`` items. Every ``fan_in`` groups merge
    into one or, if they have too many bins, are rehashed into as many groups as needed. Packing
    uses only the lengths, so the chunks themselves are shuffled once. The result reads from a
    materialized copy of the input, which an enclosing ``working_tables`` block cleans up.

    Every row, including duplicates, is placed exactly once; ties on length are broken by read
    order. Null and negative lengths count as 0, and a chunk longer than ``capacity`` gets its own
    sequence. Empty input produces empty output.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must be from 2 to group_items")
    id_col = unique_column_name(chunks, "_item")
    indexed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    n_groups = indexed.count() // group_items + 1
    items = indexed.select(
        pmod(xxhash64(id_col), lit(n_groups)).alias("group"),
        col(id_col).alias("item"),
        greatest("length", lit(0)).cast("long").alias("length"),
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, min_fill * capacity)

    levels = [materialize(items.groupBy("group").applyInArrow(pack, _PLACEMENT_SCHEMA))]
    while n_groups > 1:
        items = _find_mergeable_bins(levels[-1], capacity)
        n_parents = -(-n_groups // fan_in)
        n_needed = items.count() // group_items + 1
        if n_needed <= n_parents:
            n_groups, group = n_parents, floor_div(col("group"), fan_in)
        else:
            n_groups, group = n_needed, pmod(
                xxhash64(lit(len(levels)), "item"), lit(n_needed)
            )
        regrouped = items.withColumn("group", group).groupBy("group")
        levels.append(materialize(regrouped.applyInArrow(pack, _PLACEMENT_SCHEMA)))
    placements = reduce(
        _compose_placements,
        [level.select("item", "bin", "offset") for level in reversed(levels)],
    )
    return indexed.join(placements.toDF(id_col, "sequence_id", "offset"), id_col).drop(
        id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, chunk ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
