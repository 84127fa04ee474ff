"""Tests for language model scoring against a sequential context tree weighting (CTW) reference."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from punctua.llm.context_tree import code_lengths
from punctua.llm.lm_scoring import score_documents
from punctua.llm.queries import document_likelihoods, read_table
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    lower_ascii,
    generate_prose,
    with_colliding_columns,
    split_words,
)


def bits_with_context(text, depth):
    """Yield (context, bit prefix within the byte, bit) per bit; context is most recent byte first."""
    data = b"\n" * depth + " ".join(split_words(lower_ascii(text))).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield data[offset - depth : offset][::-1], bits[:bit_index], int(
                bits[bit_index]
            )


def build_context_tree_model(texts, depth):
    """Return a function scoring a bit as the log ratio of CTW probabilities with and without it."""
    bit_counts = defaultdict(lambda: [0, 0])
    kt_log_probs = defaultdict(float)
    children = defaultdict(set)

    def estimate_bit_log_prob(node, bit):
        return math.log((bit_counts[node][bit] + 0.5) / (sum(bit_counts[node]) + 1))

    for context, prefix, bit in (
        item for text in texts for item in bits_with_context(text, depth)
    ):
        for length in range(depth + 1):
            node = context[:length], prefix
            kt_log_probs[node] += estimate_bit_log_prob(node, bit)
            bit_counts[node][bit] += 1
            if length:
                children[context[: length - 1], prefix].add(node)

    def mix_log_probs(node, node_log_prob, children_log_prob):
        return (
            node_log_prob
            if len(node[0]) == depth
            else np.logaddexp(node_log_prob, children_log_prob) - math.log(2)
        )

    @cache
    def sum_child_log_probs(node):
        return sum(map(get_weighted_log_prob, children[node]))

    @cache
    def get_weighted_log_prob(node):
        return mix_log_probs(node, kt_log_probs[node], sum_child_log_probs(node))

    @cache
    def predict_log_prob(context, prefix, bit):
        log_ratio = 0.0
        for length in range(depth, -1, -1):
            node = context[:length], prefix
            updated_log_prob = mix_log_probs(
                node,
                kt_log_probs[node] + estimate_bit_log_prob(node, bit),
                sum_child_log_probs(node) + log_ratio,
            )
            log_ratio = updated_log_prob - get_weighted_log_prob(node)
        return log_ratio

    return predict_log_prob


def expected_unigram_scores(rows):
    tokenized_docs = [[*split_words(lower_ascii(text)), None] for _, text, _ in rows]
    counts = Counter(
        token
        for tokens, row in zip(tokenized_docs, rows)
        if not row[2]
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens, (doc_id, _, held_out) in zip(tokenized_docs, rows)
    ]


@pytest.mark.parametrize(("depth", "broadcast"), [(4, 300), (3, 0), (0, 1 << 20)])
def test_scores_match_sequential_context_tree(spark, depth, broadcast):
    rng = random.Random(1)
    texts = [generate_prose(rng, 25, lang) for lang in ["en", "fr"] * 6] + [
        None,
        "",
        " A\tb É🚌\0 ",
        "zq",
    ]
    rows = [(doc_id, text, doc_id % 3 == 0) for doc_id, text in enumerate(texts)]
    rows += [rows[1], (None, "the THE", False)]
    docs = with_colliding_columns(
        make_documents(spark, [row[:2] for row in rows]), "held_out"
    )
    result = score_documents(
        docs, col("doc_id") % 3 == 0, depth=depth, max_broadcast_keys=broadcast
    )

    predict_log_prob = build_context_tree_model(
        [text for _, text, held_out in rows if not held_out], depth
    )
    expected = []
    for unigram_scores, (_, text, _) in zip(expected_unigram_scores(rows), rows):
        log_probs = [predict_log_prob(*item) for item in bits_with_context(text, depth)]
        expected.append(
            (
                *unigram_scores,
                sum(log_probs) / math.log(10),
                -8 * np.mean(log_probs) / math.log(2),
            )
        )
    assert_same_rows(rows_of(result), expected)


def test_byte_probabilities_sum_to_one(spark):
    ngram_counts = [
        (byte << 16 | context, byte % 7 * context)
        for byte in range(256)
        for context in (0, 9)
    ]
    lengths = code_lengths(
        spark.createDataFrame(ngram_counts, "gram long, count long"), 2
    )
    totals = lengths.groupBy(col("gram") % 256).agg(F.sum(F.pow(2, -col("bits"))))
    assert_same_rows(rows_of(totals), [(0, 1.0), (9, 1.0)])


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    docs = make_documents(spark, [(1, "word " * 300_000)])
    expected = (1, True, 300_001, 0, 0, 0.0, -1_500_000 * 8 * math.log10(2), 8.0)
    assert_same_rows(rows_of(score_documents(docs, lit(True), depth=1)), [expected])


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents(spark, [])).collect() == []


def test_model_outperforms_byte_frequency_baseline_on_sample(spark, sample):
    docs = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    rows = [
        (doc_id, text, zlib.crc32(b"%d" % doc_id) % 7 == 2) for doc_id, text in docs
    ]
    actual = rows_of(document_likelihoods(spark, sample))
    assert_same_rows([row[:6] for row in actual], expected_unigram_scores(rows))

    byte_counts = np.array(
        list(Counter("".join(lower_ascii(row[1]) for row in rows).encode()).values())
    )
    entropy = -np.average(np.log2(byte_counts / byte_counts.sum()), weights=byte_counts)
    assert np.median([row[-1] for row in actual if row[1]]) < 0.6 * entropy
