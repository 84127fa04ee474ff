"""Tests that processing long texts in chunks preserves results and limits peak memory."""

import random
import tracemalloc
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from punctua.llm import batches, jaccard, language_id, lm_scoring, quality, tokens
from tests.llm.corpus import generate_prose

REFERENCE = quality.LanguageReference(
    "en", np.full(7, 1 / 7), ["of", "the"], np.full(4, 1 / 4)
)


def generate_text(num_words):
    rng = random.Random(0)
    vocabulary = generate_prose(rng, 3000).split(" ") + generate_prose(
        rng, 100, "fr"
    ).split(" ")
    return " ".join(rng.choices(vocabulary, k=num_words))


def make_tokenizer():
    """Return a tokenize function that simulates a worker with a warm word cache."""
    tokenizer = Tokenizer.from_file(
        str(tokens.resolve_tokenizer_path("word_bpe_49k.json"))
    )
    broadcast_stub = SimpleNamespace(value=(tokenizer, {}))

    def tokenize(texts):
        (batch,) = tokens._tokenize_and_split(
            [pa.record_batch({"doc_id": [1], "text": texts})], broadcast_stub, 2048, 0
        )
        return batch

    tokenize(pa.array(["the"]))
    return tokenize


def get_operator_workloads():
    """Map each operator name to the function that processes a batch of texts."""
    sample = pa.array([generate_text(200_000)])
    key_batches = [
        *lm_scoring._iter_ngram_keys(sample, 4),
        *lm_scoring._iter_token_keys(sample),
    ]
    keys = np.unique(np.concatenate([keys for keys, _ in key_batches]))
    broadcast_stub = SimpleNamespace(
        value=(pd.Index(keys), np.append(keys % 7 / 4, 0.0))
    )
    return {
        "language": language_id._feature_lists,
        "quality": partial(
            quality._compute_metrics,
            references=[REFERENCE],
            rules=quality.QualityRules(),
        ),
        "scoring": partial(lm_scoring._score_common, depth=4, common=broadcast_stub),
        "shingles": partial(jaccard._compute_shingle_fields, width=5, share=1.0),
        "tokens": make_tokenizer(),
    }


@pytest.fixture(
    scope="module", params=["language", "quality", "scoring", "shingles", "tokens"]
)
def measure(request):
    return get_operator_workloads()[request.param]


def test_chunked_results_match_unchunked(measure, monkeypatch):
    texts = pa.array(
        [
            f"{' ' * 300}{generate_text(3000)}{' ' * 300}{'é🚌' * 200} {generate_text(500)}\n"
        ]
    )
    expected = pa.table(measure(texts)).to_pylist()
    for module in (batches, quality):
        monkeypatch.setattr(module, "PIECE_BYTES", 97)
    assert len(list(batches.split_oversized_text(texts))) > 100
    assert pa.table(measure(texts)).to_pylist() == expected


def test_peak_memory_is_small_multiple_of_input_size(measure):
    texts = pa.array([generate_text(3_000_000)])
    tracemalloc.start()
    try:
        measure(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert texts.nbytes > 20_000_000 and peak_bytes < 6 * texts.nbytes
