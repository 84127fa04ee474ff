"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from punctua.llm.jaccard import drop_near_duplicates
from punctua.llm.mixing import cyclic_weights, mix_sources
from punctua.llm.packing import assemble_sequences, with_sequences
from punctua.llm.pii import sanitise
from punctua.llm.quality import filter_by_quality
from punctua.llm.queries import SOURCE_WEIGHTS, TOKENIZER, read_table
from punctua.llm.tokens import tokenize_documents, resolve_tokenizer_path
from punctua.scratch import working_tables
from punctua.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or not natural-language prose.

    Long texts are not truncated. Duplicate rows get the same result, and a null id or ``lang`` is
    allowed. Ties between languages resolve to the first. Extra columns are preserved regardless
    of name, and empty input produces empty output.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Each group keeps the row with the smallest id, with nulls last and ties broken arbitrarily.
    Texts that are null or have no words are always kept, and long texts are not truncated. Extra
    columns are preserved regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and terms that could reveal it, and update ``n_chars`` if present.

    All rows are kept, including duplicates. Null texts stay null with their original ``n_chars``,
    empty texts stay empty and long texts are scanned in full. When spans start at the same offset,
    the longest is used. Extra columns are preserved regardless of name, and empty input produces
    empty output.
    """
    masked_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight sources by downsampling or upsampling documents. Copies keep the original id.

    A null source is treated as its own source and sorts last. Null or empty texts have zero weight,
    and long texts are never split. Rows with the same id and text get the same sampling decision.
    Extra columns are preserved regardless of name, and empty input produces empty output.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign the token chunks to sequences.

    Null or empty texts yield only the end token, long texts are split into chunks, and null ids
    stay null. Chunks of equal length are packed in input order. Extra columns are dropped
    regardless of name, and empty input produces no chunks.
    """
    chunks_df = tokenize_documents(docs, resolve_tokenizer_path(TOKENIZER))
    return with_sequences(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard", deduplicate),
    ("pii", remove_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages, dropping each intermediate table once it is consumed."""
    if not n_stages:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    with working_tables(spark) as save_result:
        return save_result(
            stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Stage outputs are materialized as Parquet in the shared directory. Only the final table is kept.
    """
    return _run_stages(spark, sf_dir, len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its sequences of token ids as a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where the table goes")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.folder)).write.parquet(args.output)


if __name__ == "__main__":
    main()
