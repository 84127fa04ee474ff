"""Removing the lines that many documents share, such as menus, notices and licence texts.

Lines are counted as 128-bit hashes, so no text travels for that. What comes back to a document is
the list of its lines to drop, and it is put together again where it lies.

Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from punctua.llm.columns import ascii_lower, row_key, unique_column_name, text_or_empty
from punctua.llm.hot_keys import join_skewed
from punctua.operators.lookups import broadcast_if_small
from punctua.scratch import materialize, working_tables

_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineDedupConfig:
    """Which lines are too widespread to stay.

    A line's key is the line without ASCII white space at its ends, A to Z lower-cased. A key of at
    least ``min_length`` code points that ``min_documents`` or more hold loses all its lines. With
    ``keep_one`` they stay in the document with the largest id, so that no wording is lost outright.
    """

    min_length: int = 20
    min_documents: int = 3
    keep_one: bool = True


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _hashed_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """The ``document``, ``position`` and ``hash`` of every line long enough to be judged."""
    keys = transform(_lines(), lambda line: btrim(line, lit(_WHITE_SPACE)))
    halves = xxhash64("key").alias("low"), xxhash64(lit(1), "key").alias("high")
    return (
        docs.select(row_key().alias("document"), keys.alias("keys"))
        .select("document", posexplode_outer("keys").alias("position", "key"))
        .filter(length("key") >= rule.min_length)
        .withColumn("key", ascii_lower(col("key")))
        .select("document", "position", struct(*halves).alias("hash"))
    )


def _positions_to_drop(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Each ``document`` that loses lines, with their positions."""
    lines = materialize(_hashed_lines(docs, rule))
    widespread = materialize(
        lines.groupBy("hash")
        .agg(
            count_distinct("document").alias("documents"),
            F.max("document.doc_id").alias("keeper"),
            count("*").alias("uses"),
        )
        .filter(col("documents") >= rule.min_documents)
    )
    is_spared = lit(rule.keep_one) & col("document.doc_id").eqNullSafe(col("keeper"))
    return (
        join_skewed(lines, widespread, "hash", "uses")
        .filter(~is_spared)
        .groupBy("document")
        .agg(collect_set("position"))
    )


def _with_dedup_result(docs: DataFrame, rule: LineDedupConfig, name: str) -> DataFrame:
    """Add a struct of ``n_lines``, ``n_dropped`` and ``kept_text`` under a name of its own."""
    key = unique_column_name(docs, "_row_key")
    lines = unique_column_name(docs, "_lines")
    with working_tables(docs.sparkSession) as keep:
        losses = keep(_positions_to_drop(docs, rule).toDF(key, name))

    dropped = col(name)
    staying = array_except(sequence(lit(0), size(lines) - 1), dropped)
    reassembled = array_join(transform(staying, lambda place: col(lines)[place]), "\n")
    outcome = struct(
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
        when(dropped.isNull(), col("text")).otherwise(reassembled).alias("kept_text"),
    )
    joined = docs.withColumn(key, row_key()).join(
        broadcast_if_small(losses), key, "left"
    )
    return joined.withColumn(lines, _lines()).withColumn(name, outcome).drop(key, lines)


def with_deduplicated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Add each whole text's ``n_lines``, ``n_dropped`` and the ``kept_text`` that is left.

    Texts are cut at line feeds. The lines that stay are unchanged and in their order. A null or
    empty text is one empty line; a null one stays null unless the rule drops that line, and a text
    that loses every line becomes empty. A text of any length costs work in proportion to it.

    A line counts once for a document, however often that repeats it. Rows that repeat both id and
    text are one document and fare alike. Texts that tie for the largest id all keep their line, and
    a null id is the smallest. Other columns pass through, and an empty table stays empty.
    """
    name = unique_column_name(docs, "_outcome")
    added = {field: col(name)[field] for field in ("n_lines", "n_dropped", "kept_text")}
    return _with_dedup_result(docs, rule, name).withColumns(added).drop(name)


def drop_shared_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """The same rows and columns, with ``text`` replaced by what ``with_kept_lines`` keeps."""
    name = unique_column_name(docs, "_outcome")
    return (
        _with_dedup_result(docs, rule, name)
        .withColumn("text", col(name).kept_text)
        .drop(name)
    )
