"""Ingest facts from the raw lines of CSV exports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, length, lit, size, split, when

from punctua.concurrency import run_concurrently
from punctua.functions.csv_text import NULL_TEXT
from punctua.scratch import materialize, new_scratch_path
from punctua.sinks.publishing import publish_table
from punctua.sources.schemas import EXPORT_LINES, FACTS, READING_COLUMNS
from punctua.sources.warehouse import Source, Warehouse

LINE_KEYS = ("file_name", "line_no")
ACCEPTED = "ok"

# Stricter than a cast, which would accept padding and a plus sign.
_INTEGER_REGEX = r"\A-?[0-9]+\z"


def _strip_quotes(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) >= 2)
    return when(is_quoted, field.substr(lit(2), length(field) - 2)).otherwise(field)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into an ``outcome`` and, if ``ok``, six values. Malformed lines never raise.

    The rejection outcomes, in the order they are checked, are ``blank``, ``header``,
    ``field_count``, ``bad_number`` and ``no_key``. Rejected lines keep their ``raw_text``.
    """
    # Limit the split to one extra field, which is enough to detect lines with too many.
    fields = split("raw_text", ",", len(READING_COLUMNS) + 1)
    split_lines = lines.withColumn("fields", fields).withColumns(
        {
            name: _strip_quotes(get("fields", index))
            for index, name in enumerate(READING_COLUMNS)
        }
    )
    typed_lines = split_lines.withColumns(
        {
            f"{name}_value": when(col(name).rlike(_INTEGER_REGEX), col(name)).try_cast(
                FACTS.columns[name]
            )
            for name in READING_COLUMNS
        }
    )
    parse_failures = [
        col(f"{name}_value").isNull() & ~col(name).isin(*NULL_TEXT.values())
        for name in READING_COLUMNS
    ]
    outcome = (
        when(coalesce("raw_text", lit("")) == "", "blank")
        .when(col("adherence_key") == "adherence_key", "header")
        .when(size("fields") != len(READING_COLUMNS), "field_count")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(col("adherence_key_value").isNull(), "no_key")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("outcome") == ACCEPTED
    return typed_lines.withColumn("outcome", outcome).select(
        *LINE_KEYS,
        "outcome",
        *[
            when(is_accepted, col(f"{name}_value")).alias(name)
            for name in READING_COLUMNS
        ],
        when(~is_accepted, col("raw_text")).alias("raw_text"),
    )


def split_accepted_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into accepted readings and rejected lines with their ``reason``."""
    is_accepted = col("outcome") == ACCEPTED
    return (
        parsed.filter(is_accepted).select(*READING_COLUMNS, *LINE_KEYS),
        parsed.filter(~is_accepted).select(
            *LINE_KEYS, "raw_text", col("outcome").alias("reason")
        ),
    )


def export_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse raw export lines, load the valid rows and quarantine the rest with a rejection reason.

    Writes the tables ``exported_facts`` and ``quarantined_lines``, overwriting them on a rerun.
    Returns one row per input line.
    """
    parsed = materialize(
        parse_export_lines(Warehouse.open(spark, source).table(EXPORT_LINES))
    )
    accepted, rejected = split_accepted_and_rejected(parsed)
    output = output or new_scratch_path(spark)
    run_concurrently(
        spark,
        lambda: publish_table(accepted, output, "exported_facts"),
        lambda: publish_table(rejected, output, "quarantined_lines"),
    )
    return parsed.drop("raw_text")
