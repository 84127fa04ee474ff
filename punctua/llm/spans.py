"""Find and replace text spans in linear time using built-in functions.

Offsets are zero-based code point positions, and a span's end is exclusive. Texts are identified by
a ``text_key`` column, which is the same for duplicate texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from punctua.llm.columns import floor_div

_BLOCK_SIZE = 512

Excerpt = Callable[[Column, Column], Column]


def text_key() -> Column:
    """Return a non-null 128-bit hash of the ``text`` column."""
    return struct(xxhash64("text").alias("low"), xxhash64(lit(1), "text").alias("high"))


def find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Find each pattern's leftmost non-overlapping matches. Zero-length matches are unsupported.

    Returns ``text_key``, ``kind``, ``value``, ``start``, ``end`` and the text's number of ``copies``.
    """

    def extract_matches(kind: str, pattern: str) -> Column:
        matches_with_gaps = zip_with(
            regexp_extract_all("text", lit(pattern), 0),
            split("text", pattern),
            lambda value, gap: struct(value.alias("value"), length(gap).alias("gap")),
        )
        return struct(lit(kind).alias("kind"), matches_with_gaps.alias("hits"))

    matches = (
        texts.select(
            "text_key",
            inline(array(*[extract_matches(*item) for item in patterns.items()])),
        )
        .select("text_key", "kind", posexplode("hits").alias("place", "hit"))
        .filter(col("hit.value").isNotNull())
        .groupBy("text_key", "kind", "place", "hit.value", "hit.gap")
        .agg(count("*").alias("copies"))
    )
    running_window = Window.partitionBy("text_key", "kind").orderBy("place")
    end = F.sum(col("gap") + length("value")).over(running_window).cast("int")
    start = col("end") - length("value")
    return matches.withColumn("end", end).select(
        "text_key", "kind", "value", start.alias("start"), "end", "copies"
    )


def with_excerpts(text: Column, callback: Callable[[Excerpt], Column]) -> Column:
    """Evaluate ``callback`` with a function that slices ``text`` by start and end offset.

    ``substring`` scans from the beginning of the text on every call. Splitting the text into
    blocks once makes the cost of each excerpt proportional to its own length.
    """

    def slice_blocks(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            floor_div(offset, _BLOCK_SIZE).cast("int") for offset in (start, end)
        )
        block_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return substring(block_text, start % _BLOCK_SIZE + 1, end - start)

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)
    return transform(
        array(blocks), lambda arr: callback(lambda *span: slice_blocks(arr, *span))
    )[0]


def with_covered_offset(spans: DataFrame, *tiebreakers: Column | str) -> DataFrame:
    """Add ``covered``, the maximum end of a text's preceding spans (by start, then longest first)."""
    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy("start", desc("end"), *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "covered", coalesce(F.max("end").over(preceding_window), lit(0))
    )


def collect_edits() -> Column:
    """Aggregate one text's spans, with ``covered`` and ``replacement``, for ``apply_edits``."""
    return sort_array(collect_list(struct("start", "covered", "end", "replacement")))


def apply_edits(text: Column, edits: Column) -> Column:
    """Replace each span. Overlapping spans are merged and use the first span's replacement."""

    def rewrite(slice_text: Excerpt) -> Column:
        leading_edits = F.filter(edits, lambda edit: edit.start >= edit.covered)
        parts = transform(
            leading_edits,
            lambda edit: concat(slice_text(edit.covered, edit.start), edit.replacement),
        )
        return concat(
            array_join(parts, ""), slice_text(array_max(edits.end), length(text))
        )

    return when(edits.isNull(), text).otherwise(with_excerpts(text, rewrite))
