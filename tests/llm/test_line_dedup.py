"""Tests that line deduplication removes shared lines and preserves all other content."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from punctua.llm import hot_keys
from punctua.llm.line_dedup import (
    LineDedupConfig,
    drop_shared_lines,
    with_deduplicated_lines,
)
from punctua.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from punctua.scratch import materialize
from tests.comparing import assert_matches_sql, sort_rows, get_query_plan, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    lower_ascii,
    with_colliding_columns,
)

BOILERPLATE_LINE = "All rights are reserved here"


def brute_force(rows, config=LineDedupConfig()):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))

    def should_keep(doc_id, line):
        max_doc_id = max(
            {other_id for other_id, _ in docs_by_line[normalize(line)]} - {None},
            default=None,
        )
        is_shared = len(docs_by_line[normalize(line)]) >= config.min_documents
        is_exempt = len(normalize(line)) < config.min_length or (
            config.keep_one and doc_id == max_doc_id
        )
        return is_exempt or not is_shared

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        kept_text = text if kept_lines == lines else "\n".join(kept_lines)
        results.append((doc_id, len(lines), len(lines) - len(kept_lines), kept_text))
    return sort_rows(results)


def run_line_dedup(spark, rows, config=LineDedupConfig()):
    result = with_deduplicated_lines(make_documents(spark, rows), config)
    return rows_of(result.select("doc_id", "n_lines", "n_dropped", "kept_text"))


def test_keeps_shared_line_only_in_document_with_max_id(spark):
    rows = [
        (1, f"first\n{BOILERPLATE_LINE}\nlast\n"),
        (5, f"\t{BOILERPLATE_LINE.upper()} \r\n{BOILERPLATE_LINE}"),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (4, "in two documents and no more\n" * 3),
        (2, "in two documents and no more"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, 4, 1, "first\nlast\n"),
        (2, 1, 0, rows[4][1]),
        (3, 2, 2, ""),
        (4, 4, 0, rows[3][1]),
        (5, 2, 0, rows[1][1]),
    ]


def test_dedup_keys_count_code_points_and_lowercase_only_ascii(spark):
    short_line = "😀" * 19
    long_line = "😀" * 20
    nbsp_line = " " + "é" * 20
    texts = [
        f" {short_line} \n{long_line}\n{last_line}"
        for last_line in ("é" * 20, "É" * 20, nbsp_line)
    ]
    assert [row[2] for row in run_line_dedup(spark, list(enumerate(texts)))] == [
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("rule", "max_hot_keys"),
    [
        (LineDedupConfig(), 50_000),
        (LineDedupConfig(), 8),
        (LineDedupConfig(0, 2, keep_one=False), 1),
    ],
)
def test_random_corpus_matches_brute_force(
    spark, monkeypatch, settings, rule, max_hot_keys
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", max_hot_keys)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(max_hot_keys)

    def generate_line():
        number = min(rng.randrange(400), rng.choice([2, 400]))
        body = rng.choice([str.upper, str.lower])(
            f"liné {number} " + "x" * (number % 9 + 8)
        )
        return (
            rng.choice(["", " ", "\t\v"])
            + rng.choice([body, body, ""])
            + rng.choice(["", "\r"])
        )

    ids = [rng.choice([number, number, number, 7, None]) for number in range(200)]
    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(12))))
        for doc_id in ids
    ]
    rows += [*rows[:20], (900, None), (901, ""), (None, None)]
    assert run_line_dedup(spark, rows, rule) == brute_force(rows, rule)


def test_duplicate_rows_count_as_one_document(spark):
    rows = [(1, BOILERPLATE_LINE), (1, BOILERPLATE_LINE), (2, BOILERPLATE_LINE)]
    assert [row[2] for row in run_line_dedup(spark, rows)] == [0, 0, 0]


def test_deduplicates_long_texts_without_truncation(spark):
    shared_lines = [
        f"a line that all of them have, {number}" for number in range(100_000)
    ]
    padded_line = " " * 2_000_000 + "x" * 2_000_000
    rows = [
        (n, "\n".join([*shared_lines, f"only {n}", padded_line, f"end {n}"]))
        for n in range(3)
    ]
    assert run_line_dedup(spark, rows)[:2] == [
        (n, 100_003, 100_001, f"only {n}\nend {n}") for n in (0, 1)
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    column_names = ("_lines", "_outcome", "document", "hash", "position", "n_lines")
    docs = with_colliding_columns(
        make_documents(spark, [(n, f"{n}\n{BOILERPLATE_LINE}") for n in range(3)]),
        *column_names,
    )
    cleaned = drop_shared_lines(docs)
    assert cleaned.columns == docs.columns
    first_row = cleaned.orderBy("doc_id").first()
    assert_colliding_columns_preserved(first_row)
    assert (first_row.text, *[first_row[name] for name in column_names]) == (
        "0",
        *["mine"] * len(column_names),
    )
    assert with_deduplicated_lines(docs).orderBy("doc_id").first().n_lines == 2
    assert with_deduplicated_lines(docs.limit(0)).isEmpty()


def test_hot_key_is_not_shuffled(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = hot_keys.join_skewed(
        skewed_df, materialize(skewed_df.groupBy("key").count()), "key", "count"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 30_000


def test_query_matches_reference_sql_without_python_udfs(spark, sample):
    result = deduplicated_lines(spark, sample)
    assert "Python" not in get_query_plan(result)
    assert assert_matches_sql(result, DEDUPLICATED_LINES_SQL, sample) > 0
