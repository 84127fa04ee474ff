"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear SVMs trained on hashed byte n-grams. Each SVM within
a family is trained on only its two languages, so it learns the features that distinguish related
languages rather than the ones they share.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    posexplode,
    struct,
    substring,
    when,
)

from punctua.llm.batches import (
    HASH_MULTIPLIER,
    Fields,
    to_list_array,
    byte_windows,
    histograms,
    limit_arrow_batch_size,
    lengths_to_parent_indices,
    apply_text_udf,
)
from punctua.llm.columns import seeded_uniform, with_struct_fields
from punctua.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 200

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_OF = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

_LETTER = r"\p{L}"
_LONGEST_GRAM = 3
_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
_LONGEST_SNIPPET = 80
_EPOCHS = 12
_MAX_DUAL = 10.0
# Maps the SVM's target margin of 1 to 95% confidence.
_CONFIDENCE_SCALE = 3.0


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative n-gram frequencies."""
    counts = np.zeros((len(texts), _FEATURES), np.float32)
    for windows, lengths in byte_windows(pc.utf8_lower(texts), _LONGEST_GRAM, b" "):
        rows = lengths_to_parent_indices(lengths)
        for shift_bytes in range(_LONGEST_GRAM):
            bins = (windows >> 8 * shift_bytes).view(np.uint64)
            bins *= HASH_MULTIPLIER
            bins >>= 64 - _FEATURE_BITS
            counts += histograms(rows, bins.view(np.int64), len(texts), _FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_svm(features: np.ndarray, targets: np.ndarray, seed: int) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights = np.zeros(_FEATURES, np.float32)
    duals = np.zeros(len(targets), np.float32)
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(targets)):
            margin_violation = 1 - targets[row] * (features[row] @ weights)
            dual = min(max(duals[row] + margin_violation, 0), _MAX_DUAL)
            if dual != duals[row]:
                weights += (dual - duals[row]) * targets[row] * features[row]
                duals[row] = dual
    return weights


class OneVsOneClassifier(NamedTuple):
    """Multiclass classifier with one linear SVM per label pair, in ``combinations`` order."""

    labels: np.ndarray
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the label with the most votes for each row, and its lowest pairwise confidence.

        Ties are broken by that confidence, then by label order.
        """
        margins = features.astype(np.float64) @ self.machines.T
        probs = 1 / (1 + np.exp(-_CONFIDENCE_SCALE * margins))
        votes = np.zeros((len(features), len(self.labels)))
        confidence = np.ones_like(votes)
        for pair, prob in zip(combinations(range(len(self.labels)), 2), probs.T):
            for label, label_prob in zip(pair, (prob, 1 - prob)):
                votes[:, label] += label_prob > 0.5
                confidence[:, label] = np.minimum(confidence[:, label], label_prob)
        predicted = np.argmax(votes + confidence / 2, axis=1)
        return self.labels[predicted], confidence[np.arange(len(features)), predicted]


def _fit_one_vs_one(
    features: np.ndarray, labels: np.ndarray, seed: int
) -> OneVsOneClassifier:
    classes = np.unique(labels)
    weights = []
    for positive, negative in combinations(classes, 2):
        pair_mask = (labels == positive) | (labels == negative)
        targets = np.where(labels[pair_mask] == positive, 1, -1).astype(np.float32)
        weights.append(_fit_svm(features[pair_mask], targets, seed))
    return OneVsOneClassifier(classes, np.reshape(weights, (-1, _FEATURES)))


class LanguageModel(NamedTuple):
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> Fields:
        """Predict each text's language, scored by the product of both stages' confidences."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = _extract_features(texts)
            families, scores = self.families.decide(features)
            for family, classifier in self.languages.items():
                family_mask = families == family
                languages[family_mask], confidence = classifier.decide(
                    features[family_mask]
                )
                scores[family_mask] *= confidence
        return {"lang_pred": pa.array(languages, pa.string()), "score": scores}


def _stratified_sample(docs: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Return a seeded sample of distinct labelled texts, with an equal quota per language."""
    valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    candidates = valid_docs.select(
        "lang", "text", seeded_uniform(seed, "text").alias("draw")
    )
    sizes = dict(
        candidates.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"lang has more than {min(MAX_LANGUAGES, max_examples)} values"
        )
    quota = max_examples // max(len(sizes), 1)
    # Downsample first so only a few times the quota is ranked, however common the language is.
    rate = lit(0.0)
    if sizes:
        rates = [lit((2 * quota + 20) / size) for size in sizes.values()]
        rate = map_from_arrays(lit(list(sizes)), array(*rates))[col("lang")]
    return top_n_per_group(
        candidates.filter(col("draw") < rate).distinct(), ["lang"], ["draw"], quota
    )


def _feature_lists(texts: pa.Array) -> Fields:
    return {
        "features": to_list_array(
            _extract_features(texts).ravel(), np.full(len(texts), _FEATURES)
        )
    }


def fit_language_model(
    docs: DataFrame,
    *,
    family_of: Mapping[str, str] = FAMILY_OF,
    max_examples: int = 2000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    The sample is seeded and stratified evenly across up to ``MAX_LANGUAGES`` languages. Each
    document contributes its full text and a snippet that represents short texts; the two feature
    vectors take 32 KB on the driver. Rows with a null label or no letters are skipped, and if none
    remain the model always predicts ``und``. Duplicate texts and rows count as one example, so they
    cannot dominate their language's sample. Ids are ignored.
    """
    text = make_valid_utf8("text")
    snippet = substring(
        text, (length(text) / 2).cast("int"), col("place") % _LONGEST_SNIPPET
    )
    examples = _stratified_sample(docs, max_examples, seed).select(
        "lang", "place", posexplode(array(text, snippet)).alias("view", "text")
    )
    vectors = apply_text_udf(_feature_lists, "features array<float>")["features"].alias(
        "features"
    )
    valid_examples = examples.filter(col("text").rlike(_LETTER))
    table = valid_examples.select("lang", "place", "view", vectors).toArrow()
    order = pc.sort_indices(
        table, [(name, "ascending") for name in ("lang", "place", "view")]
    )

    features, labels = (
        table[name].to_numpy()[order.to_numpy()] for name in ("features", "lang")
    )
    families = np.array([family_of.get(label, label) for label in labels], object)
    language_classifiers = {
        family: _fit_one_vs_one(
            features[families == family], labels[families == family], seed
        )
        for family in np.unique(families)
    }
    return LanguageModel(
        _fit_one_vs_one(features, families, seed), language_classifiers
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full text.

    Texts that are null or have no letters get ``und`` and 0. Rows are classified independently with
    no shuffle, so duplicate rows get the same prediction and empty input gives an empty result.
    Very long texts are processed in chunks. Calls ``limit_arrow_batch_size`` on the session.
    """
    limit_arrow_batch_size(docs.sparkSession)
    predicted = apply_text_udf(
        model.predict, "lang_pred string, score double", make_valid_utf8("text")
    )
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return with_struct_fields(
        docs, when(col("text").rlike(_LETTER), predicted).otherwise(unknown)
    )
