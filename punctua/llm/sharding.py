"""Sharding by proportional stratified interleaving, using only built-in functions.

Each source is shuffled by a seeded hash and its rows are spaced evenly from 0 to 1. Sorting all
rows by that fraction interleaves the sources, so any contiguous range, and therefore every shard,
has the same source distribution as the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from punctua.llm.columns import ceil_div, floor_div, seeded_uniform, unique_column_name
from punctua.llm.running import with_running_total
from punctua.operators.lookups import broadcast_if_small, join_null_safe
from punctua.scratch import materialize, working_tables

# Duplicates of a row are split into chunks of at most this size to avoid task skew.
_ROWS_PER_CHUNK = 4096


def _whole_row_key(docs: DataFrame) -> Column:
    """Build a key shared only by identical rows. Maps are unhashable, so cast them to strings."""
    values = []
    for name, dtype in docs.dtypes:
        value = col("`" + name.replace("`", "``") + "`")
        values += [value.isNull(), value.cast("string") if "map<" in dtype else value]
    return struct("doc_id", "source", xxhash64(*values).alias("row_hash"))


def _last_chunk_index(copies: Column) -> Column:
    return floor_div(copies - 1, _ROWS_PER_CHUNK)


def _ledger(row_counts: DataFrame, seed: int) -> DataFrame:
    """Return one entry per row occurrence, with a (row, chunk) ``key`` and its own random ``draw``."""
    chunks = row_counts.withColumn(
        "lot", explode(sequence(lit(0), _last_chunk_index(col("copies"))))
    )
    chunk_start = col("lot") * _ROWS_PER_CHUNK
    copy_indices = sequence(
        chunk_start, least(chunk_start + _ROWS_PER_CHUNK, col("copies")) - 1
    )
    entries = chunks.repartition("row", "lot").withColumn("copy", explode(copy_indices))
    key = struct("row", "lot")
    draw = seeded_uniform(seed, "row", "copy")
    return materialize(
        entries.select(key.alias("key"), "row.source", draw.alias("draw"))
    )


def _interleave(entries: DataFrame, total_rows: int, seed: int) -> DataFrame:
    """Return each entry's ``key`` with its zero-based interleaved position as ``before``."""
    source_counts = materialize(
        entries.groupBy("source").agg(count("*").alias("source_rows"))
    )
    with_counts = join_null_safe(entries, broadcast_if_small(source_counts), ["source"])
    ranked = with_running_total(
        with_counts, ["source"], col("source_rows"), ["draw", "key"], lit(1)
    )
    # Give each source a random offset so the smallest sources do not cluster in the middle.
    fraction = (col("before") + seeded_uniform(seed, "source")) / col("source_rows")
    fractions = materialize(ranked.select("key", fraction.alias("fraction")))
    return with_running_total(
        fractions, [], lit(total_rows), ["fraction", "key"], lit(1)
    )


def with_shards(docs: DataFrame, shards: int, *, seed: int = 0) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` in that shard.

    Shard sizes differ by at most one row. Only keys are ranked, in slices, so a skewed source is
    split across tasks and the full rows are shuffled once.

    The order depends on the seed and the row values, not on the input partitioning. Null sources,
    ids and texts are treated as regular values, and text length is ignored. Duplicate texts and
    rows are placed independently, so the epochs of a data mix are interleaved. With fewer rows
    than shards, some shards are empty. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = docs.drop("shard", "slot")
    key_col = unique_column_name(rows, "_row_key")
    chunk_col = unique_column_name(rows, "_lot")
    keyed = rows.withColumn(key_col, _whole_row_key(rows))
    with working_tables(docs.sparkSession) as persist_result:
        row_counts = materialize(keyed.groupBy(key_col).count().toDF("row", "copies"))
        hot_keys = row_counts.filter(col("copies") > _ROWS_PER_CHUNK)
        last_chunks = persist_result(
            hot_keys.select("row", _last_chunk_index(col("copies"))).toDF(
                key_col, chunk_col
            )
        )
        entries = _ledger(row_counts, seed)
        total_rows = max(entries.count(), 1)
        shard = floor_div(col("before") * shards, total_rows)
        slot = col("before") - ceil_div(shard * total_rows, shards)
        ordered = _interleave(entries, total_rows, seed).select(
            "key.*", shard.cast("int"), slot
        )
        assignments = persist_result(ordered.toDF(key_col, chunk_col, "shard", "slot"))

    # Deduplicate to one row per chunk; the join then replicates it for each assigned slot.
    extra_chunks = (
        keyed.join(broadcast_if_small(last_chunks), key_col)
        .dropDuplicates([key_col])
        .withColumn(chunk_col, explode(sequence(lit(1), col(chunk_col))))
    )
    chunks = (
        keyed.withColumn(chunk_col, lit(0))
        .unionByName(extra_chunks)
        .dropDuplicates([key_col, chunk_col])
    )
    return chunks.join(assignments, [key_col, chunk_col]).drop(key_col, chunk_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
