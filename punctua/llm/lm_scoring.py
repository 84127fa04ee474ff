"""Score documents with a byte-level context tree model trained on the corpus.

A unigram word model provides a baseline. Each score is a sum of costs, one per n-gram or token in
the text. The cost table grows with the corpus, so only a bounded number of its most frequent keys
are broadcast. The remaining keys are looked up with a join, which therefore has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from punctua.llm.batches import (
    Fields,
    encode_utf8,
    to_list_array,
    byte_windows,
    limit_arrow_batch_size,
    lengths_to_offsets,
    apply_text_udf,
    iter_text_chunks,
    split_oversized_text,
    split_words,
)
from punctua.llm.context_tree import MAX_DEPTH, code_lengths
from punctua.scratch import materialize, working_tables

# N-grams and tokens share one key column: n-gram keys are non-negative, token hashes are negative.
_SIGN_BIT = np.uint64(1 << 63)
_END_TOKEN = -1
# Whitespace is normalised to single spaces, so a line feed can safely mark text boundaries.
_END_BYTE = b"\n"

_PARTIAL_SCORES_SCHEMA = (
    "n_bytes long, bits double, rare_grams array<long>, "
    "n_tokens long, log_counts double, n_known long, rare_tokens array<long>"
)

_KeyChunks = Iterator[tuple[np.ndarray, np.ndarray]]


def _iter_ngram_keys(texts: pa.Array, depth: int) -> _KeyChunks:
    """Yield n-gram keys and the key count per text. A single text may span several chunks."""
    chunks = [
        [b" ".join(text.lower().split()) for text in encode_utf8(chunk)]
        for chunk in split_oversized_text(texts)
    ]
    normalised = pa.array(
        [b" ".join(filter(None, parts)) for parts in zip(*chunks)], pa.large_binary()
    )
    return byte_windows(normalised, depth + 1, _END_BYTE)


def _iter_token_keys(texts: pa.Array) -> _KeyChunks:
    """Yield token keys and the key count per text, including an end token for each text.

    The end token goes in the first chunk, since order does not matter.
    """
    for chunk_index, chunk in enumerate(split_oversized_text(texts)):
        words = split_words(pc.ascii_lower(chunk))
        keys = (words.hashes() | _SIGN_BIT).view(np.int64)
        if chunk_index:
            yield keys, words.counts
        else:
            yield np.insert(
                keys, lengths_to_offsets(words.counts)[1:], _END_TOKEN
            ), words.counts + 1


def _count_keys(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Count each key's occurrences in all texts (``uses``) and in training texts (``count``)."""
    for batch in batches:
        for is_training in (False, True):
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.not_equal(batch["held_out"], is_training))
            ):
                for keys, _ in chain(
                    _iter_ngram_keys(texts, depth), _iter_token_keys(texts)
                ):
                    unique_keys, counts = np.unique(keys, return_counts=True)
                    yield pa.record_batch(
                        {
                            "key": unique_keys,
                            "uses": counts,
                            "count": counts * is_training,
                        }
                    )


def _compute_key_costs(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each key's ``cost``: code length for n-grams, ``log10(count + 1)`` for tokens."""
    tokens = counts.where(col("key") < 0)
    ngrams = counts.where(col("key") >= 0)
    ngram_costs = code_lengths(ngrams.withColumnRenamed("key", "gram"), depth).toDF(
        "key", "cost"
    )
    token_costs = tokens.withColumn("cost", log10(col("count") + 1))
    return materialize(
        ngrams.join(ngram_costs, "key").unionByName(token_costs).drop("count")
    )


def _broadcast_frequent_costs(costs: DataFrame, limit: int) -> Broadcast:
    """Broadcast the costs of up to ``limit`` of the most frequent keys.

    The frequency cutoff is a power of two, which avoids sorting the keys.
    """
    magnitude = floor(log2("uses")).alias("magnitude")
    buckets = sorted(costs.groupBy(magnitude).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in buckets)
    top_buckets = [
        row.magnitude for row, total in zip(buckets, running_totals) if total <= limit
    ]
    table = costs.where(magnitude.isin(top_buckets)).select("key", "cost").toArrow()
    # Missing keys get index -1, which selects the appended cost of 0.
    lookup = pd.Index(table["key"].to_numpy()), np.append(table["cost"].to_numpy(), 0.0)
    return costs.sparkSession.sparkContext.broadcast(lookup)


def _lookup_costs(
    chunks: _KeyChunks, common: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Look up keys in the broadcast cost table.

    Returns, per text, the key count, the total cost of the keys found, the number of those with a
    positive cost, and the rare keys that were not found.
    """
    (index, costs), rare_keys = common.value, []
    n_keys = total_cost = n_positive = n_rare = 0
    for keys, lengths in chunks:
        positions = index.get_indexer(keys)
        offsets = lengths_to_offsets(lengths)
        key_costs = np.append(costs[positions], 0.0)
        missing = np.flatnonzero(positions < 0)
        n_keys += lengths
        total_cost += np.add.reduceat(key_costs, offsets[:-1])
        n_positive += np.add.reduceat(key_costs > 0, offsets[:-1], dtype=np.int64)
        n_rare += np.diff(np.searchsorted(missing, offsets))
        rare_keys.append(keys[missing])
    return (
        n_keys,
        total_cost,
        n_positive,
        to_list_array(np.concatenate(rare_keys), n_rare),
    )


def _score_common(texts: pa.Array, depth: int, common: Broadcast) -> Fields:
    n_bytes, bits, _, rare_grams = _lookup_costs(_iter_ngram_keys(texts, depth), common)
    n_tokens, log_counts, n_known, rare_tokens = _lookup_costs(
        _iter_token_keys(texts), common
    )
    return {
        "n_bytes": n_bytes,
        "bits": bits,
        "rare_grams": rare_grams,
        "n_tokens": n_tokens,
        "log_counts": log_counts,
        "n_known": n_known,
        "rare_tokens": rare_tokens,
    }


def _add_rare_costs(scored: DataFrame, costs: DataFrame) -> DataFrame:
    is_token, cost = col("key") < 0, col("cost")
    aggregations = {
        "bits": F.sum(when(~is_token, cost)),
        "log_counts": F.sum(when(is_token, cost)),
        "n_known": count_if(is_token & (cost > 0)),
    }
    rare_costs = (
        scored.select(
            "row_no", explode(concat("rare_grams", "rare_tokens")).alias("key")
        )
        .join(costs, "key")
        .groupBy("row_no")
        .agg(*[expr.alias(f"more_{name}") for name, expr in aggregations.items()])
    )
    totals = {
        name: col(name) + coalesce(f"more_{name}", lit(0)) for name in aggregations
    }
    return scored.join(rare_costs, "row_no", "left").withColumns(totals)


def _score(texts: DataFrame, depth: int, max_broadcast_keys: int) -> DataFrame:
    counts = materialize(
        texts.mapInArrow(
            partial(_count_keys, depth=depth), "key long, uses long, count long"
        )
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )
    vocab = counts.where((col("key") < 0) & (col("count") > 0))
    train_tokens, vocab_size = vocab.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    costs = _compute_key_costs(counts, depth)

    score_fn = partial(
        _score_common,
        depth=depth,
        common=_broadcast_frequent_costs(costs, max_broadcast_keys),
    )
    scored = materialize(
        texts.withColumn(
            "partial", apply_text_udf(score_fn, _PARTIAL_SCORES_SCHEMA)
        ).select(
            "doc_id",
            "held_out",
            "partial.*",
            monotonically_increasing_id().alias("row_no"),
        )
    )
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return _add_rare_costs(scored, costs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    depth: int = 4,
    max_broadcast_keys: int = 1 << 20,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document's full text.

    Each text is ASCII-lowercased, its words are joined with single spaces, and an end marker is
    appended. A null or empty text consists of just the end marker. Returns for each row:

    - ``doc_id`` and ``held_out``, where null is treated as false;
    - ``n_tokens`` (words plus the end marker), ``n_known`` (tokens seen in training),
      ``train_tokens`` and ``base_score``, the log10 unigram probability with add-one smoothing;
    - ``score``, the log10 probability under a context tree with ``depth`` bytes of context, and the
      equivalent ``bits_per_byte``.

    Duplicate rows each count in training and are each scored. With no training texts, every byte
    costs 8 bits. Other columns are ignored. Empty input gives an empty result. Words are compared
    as 63-bit hashes. ``max_broadcast_keys`` affects the query plan but not the results. Very long
    texts are scored in chunks. Calls ``limit_arrow_batch_size`` on the session.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    limit_arrow_batch_size(docs.sparkSession)
    with working_tables(docs.sparkSession) as persist:
        return persist(_score(texts, depth, max_broadcast_keys))
