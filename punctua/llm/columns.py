"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANDOM_BITS = 53


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a non-null composite join key from the document id and a hash of the text."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic uniform number in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _RANDOM_BITS)
    return bits / float(1 << _RANDOM_BITS)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute exact floor division of non-negative integers."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Compute exact ceiling division of non-negative integers."""
    return floor_div(dividend + (divisor - 1), divisor)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    tmp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(tmp_col, struct_col)
    fields = struct_df.schema[tmp_col].dataType.names
    return struct_df.withColumns({field: col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )
