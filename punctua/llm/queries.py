"""Queries that run each corpus operator on a table in a data directory, with per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from punctua.llm.columns import in_fold, text_or_empty
from punctua.llm.embedding_dedup import group_similar_embeddings
from punctua.llm.jaccard import group_by_jaccard
from punctua.llm.language_id import fit_language_model, with_language
from punctua.llm.line_dedup import with_deduplicated_lines
from punctua.llm.lm_scoring import score_documents
from punctua.llm.mixing import cyclic_weights, mixture_counts
from punctua.llm.packing import with_sequences
from punctua.llm.pii import IDENTIFIER_PATTERNS, with_personal_data
from punctua.llm.quality import fit_references, with_quality
from punctua.llm.sharding import with_shards
from punctua.llm.tokens import tokenize_documents, resolve_tokenizer_path
from punctua.llm.url_filter import (
    create_rule_table,
    compile_site_rules,
    standard_patterns,
    with_url_verdicts,
)
from punctua.scratch import working_tables

HELD_OUT_FOLD = 2
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
# Explicit allow/block rules, as (action, host, path).
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# DuckDB SQL equivalent of ``deduplicated_lines``.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), widespread AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id < keeper, false) AS dropped
    FROM keyed LEFT JOIN widespread USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(HELD_OUT_FOLD, 4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics against language references fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_quality(docs, fit_references(docs)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "nearest_lang",
        "char_distance",
        "word_distance",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return group_by_jaccard(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context tree model trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), in_fold(HELD_OUT_FOLD, 7)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's identifiers and disclosing terms as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ],
        sha2(format_spans(filter_spans(*IDENTIFIER_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mixture the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixture_counts(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's shard and slot, with a size and checksum for verifying the shards."""
    docs = read_table(spark, data_dir, "documents").withColumns(
        {
            "size": octet_length(text_or_empty()).cast("long") + 1,
            "text_crc32": crc32(text_or_empty()),
        }
    )
    return with_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each chunk's position in the packed sequences, replacing token IDs with a checksum."""
    chunks = tokenize_documents(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    with working_tables(spark) as keep:
        return keep(
            with_sequences(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
        )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``SITE_RULES``, falling back to the standard patterns."""
    site_rules = compile_site_rules(
        create_rule_table(spark, SITE_RULES, "action", "host", "path")
    )
    rules = site_rules.unionByName(standard_patterns(spark))
    return with_url_verdicts(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    digest = sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256")
    return with_deduplicated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", digest
    )
