"""Tests for language identification, evaluated on held-out documents."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from punctua.llm.batches import HASH_MULTIPLIER
from punctua.llm.language_id import fit_language_model, with_language
from punctua.llm.queries import document_languages, read_table
from tests.comparing import rows_of
from tests.llm.corpus import (
    LANGUAGES,
    assert_colliding_columns_preserved,
    make_documents,
    generate_prose,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    rows = [
        (n, generate_prose(rng, 60, lang), lang)
        for n, lang in enumerate([*LANGUAGES] * 30)
    ]
    return [
        *rows,
        (200, None, "xx"),
        (201, "12 34", "yy"),
        (202, "no label", None),
        rows[0],
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_model(
        with_colliding_columns(make_documents(spark, labelled), "place", "view")
    )


def test_classifies_held_out_documents_accurately(spark, sample):
    labels_df = read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sample).join(labels_df, "doc_id").collect()
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, labelled):
    relabelled_rows = [
        (doc_id, text, "zz" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang in labelled
    ]
    make_documents(spark, relabelled_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predicted = {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    }
    assert predicted == {*LANGUAGES, "und"}


def test_fits_one_classifier_per_language_family(model):
    assert list(model.families.labels) == ["germanic", "romance"]
    assert [list(clf.labels) for clf in model.languages.values()] == [
        ["de", "en"],
        ["es", "fr"],
    ]


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    french = generate_prose(rng, 8, "fr")
    # Only the prefix is English, and the text exceeds the chunk size of a batch.
    long_text = generate_prose(rng, 2000, "en") + generate_prose(rng, 1000, "es") * 200
    rows = [
        (1, None),
        (2, ""),
        (3, "1 2 !"),
        (4, french, "de"),
        (4, french),
        (None, long_text),
    ]
    result = with_language(
        with_colliding_columns(make_documents(spark, rows), "score"), model
    ).drop("text")
    actual = result.collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "fr", "fr", "es"]
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert actual[3].score == pytest.approx(actual[4].score)
    assert_colliding_columns_preserved(actual[0])


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, labelled):
    single_partition_model, multi_partition_model = (
        fit_language_model(
            make_documents(spark, labelled, num_partitions),
            max_examples=40,
            family_of={},
        )
        for num_partitions in (1, 5)
    )
    assert len(single_partition_model.families.machines) == 6
    assert np.array_equal(
        single_partition_model.families.machines,
        multi_partition_model.families.machines,
    )
    with pytest.raises(ValueError, match="more than 3 values"):
        fit_language_model(make_documents(spark, labelled), max_examples=3)


@pytest.mark.parametrize("doc_id", ["1L", "id + 1000"])
def test_duplicate_texts_do_not_change_model(spark, labelled, model, doc_id):
    docs = make_documents(spark, labelled).select("doc_id", "text", "lang")
    duplicates = spark.range(50_000).select(expr(doc_id), *map(lit, labelled[1][1:]))
    refitted_model = fit_language_model(docs.union(duplicates))
    assert list(refitted_model.languages["germanic"].labels) == ["de", "en"]
    assert np.array_equal(refitted_model.families.machines, model.families.machines)


def test_handles_single_language_and_empty_input(spark, model):
    single_doc_df = make_documents(spark, [(1, "hei", "fi")])
    empty_df = make_documents(spark, [])
    for train_df, expected in ((single_doc_df, ("fi", 1.0)), (empty_df, ("und", 0.0))):
        result = with_language(single_doc_df, fit_language_model(train_df))
        assert rows_of(result.select("lang_pred", "score")) == [expected]
    assert with_language(empty_df, model).collect() == []


def expected_prediction(model, text):
    padded = b"  " + text.lower().encode() + b" "
    counts = np.zeros(4096)
    for end in range(3, len(padded) + 1):
        for ngram in (padded[end - width : end] for width in (1, 2, 3)):
            counts[
                int.from_bytes(ngram, "little") * int(HASH_MULTIPLIER) % 2**64 >> 52
            ] += 1

    def predict_one_vs_one(clf):
        probs = {label: [1] for label in clf.labels}
        for (first, second), weights in zip(combinations(clf.labels, 2), clf.machines):
            probs[first].append(
                1 / (1 + np.exp(-3 * weights @ np.sqrt(counts / counts.sum())))
            )
            probs[second].append(1 - probs[first][-1])
        scores = {
            label: (sum(p > 0.5 for p in label_probs), min(label_probs))
            for label, label_probs in probs.items()
        }
        best_label = max(scores, key=scores.get)
        return best_label, scores[best_label][1]

    family, family_confidence = predict_one_vs_one(model.families)
    language, language_confidence = predict_one_vs_one(model.languages[family])
    return language, pytest.approx(family_confidence * language_confidence, rel=1e-4)


def test_predictions_match_reference_one_vs_one_voting(spark, model):
    rng = random.Random(7)
    texts = [
        generate_prose(rng, num_words, lang).title()
        for lang in LANGUAGES
        for num_words in (1, 2, 5, 80)
    ]
    for row in with_language(make_documents(spark, enumerate(texts)), model).collect():
        assert (row.lang_pred, row.score) == expected_prediction(model, row.text)
