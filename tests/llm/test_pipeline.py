"""Tests for each stage of the corpus pipeline. The email address in the test data is synthetic."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from corpus_pipeline import STAGES, main, run
from punctua.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_prose,
    with_colliding_columns,
)
from tests.llm.test_packing import count_sequences, expected_chunks


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 150) for _ in range(59)] + [generate_prose(rng, 1500)]
    texts[0] += " write to made.up@example.org"
    texts += [texts[1], f"{texts[2]} and more", texts[3].upper(), "too short", None]
    rows = [
        (n, text, "en", "abc"[n % 3], len(text or "")) for n, text in enumerate(texts)
    ]

    docs, outputs = make_documents(spark, rows), []
    for _, stage in STAGES:
        assert docs.dtypes == make_documents(spark, []).dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs.append(sorted(docs.collect()))
    filtered, deduplicated, redacted, mixed, packed = outputs

    assert [row.doc_id for row in filtered] == list(range(62))
    assert deduplicated == filtered[:60]
    assert redacted[0].text == texts[0].replace("made.up@example.org", "[email]")
    assert (
        redacted[0].n_chars == len(redacted[0].text)
        and redacted[1:] == deduplicated[1:]
    )
    assert set(mixed) <= set(redacted)
    words_per_source = Counter(row.source for row in mixed for _ in row.text.split())
    assert words_per_source["a"] == pytest.approx(10_350 * 5 / 8, abs=75)
    assert_same_rows([row[:5] for row in packed], expected_chunks(mixed))
    assert count_sequences(packed) < len(packed) / 2


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [3, 3, 4]),
        ("ngram_jaccard", [None, 2, 3, 4]),
        ("pii", [None, 2, 3, 3, 4]),
        ("mixing", [None, 2, 3, 3, 4]),
        ("packing", [None, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, expected):
    rng = random.Random(2)
    duplicate_row = (3, generate_prose(rng, 80))
    rows = [
        (None, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        (4, generate_prose(rng, 150_000)),
    ]
    docs = with_colliding_columns(make_documents(spark, rows))
    result = dict(STAGES)[name](spark, docs, "")
    if name == "packing":
        actual = result.filter("piece = 0").collect()
    else:
        actual = result.collect()
        assert result.dtypes == docs.dtypes
        assert_colliding_columns_preserved(actual[0])
    assert Counter(row.doc_id for row in actual) == Counter(expected)


def test_run_accepts_missing_n_chars_and_cleans_up_intermediate_files(spark, tmp_path):
    rng = random.Random(3)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    docs = make_documents(
        spark, [(doc_id, generate_prose(rng, 60)) for doc_id in range(5)]
    ).drop("n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    packed = run(spark, str(tmp_path))
    assert packed.count() == 5
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert new_files == {Path(urlparse(uri).path) for uri in packed.inputFiles()}


def test_empty_corpus_produces_no_sequences(spark, tmp_path, output):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    main([str(tmp_path), str(output)])
    packed = spark.read.parquet(str(output))
    assert "sequence_id" in packed.columns and packed.collect() == []
