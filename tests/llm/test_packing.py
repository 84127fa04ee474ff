"""Tests that sequence packing preserves the exact tokenizer output for each text."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from punctua.llm.packing import assemble_sequences, pack_best_fit, with_sequences
from punctua.llm.queries import TOKENIZER, packing_manifest, read_table
from punctua.llm.tokens import tokenize_documents, resolve_tokenizer_path
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_prose,
    with_colliding_columns,
)


def expected_chunks(rows, tokenizer_name=TOKENIZER, capacity=2048):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    chunks = []
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    for row, encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append((row[0], chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_sequences(packed, capacity=2048):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets = pack_best_fit([6, 7, 7, 3, 3, 4, 1], 10)
    assert list(zip(bins, offsets)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 7),
        (2, 7),
        (0, 6),
        (6, 0),
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_tokenizer_output(spark, name):
    rng = random.Random(1)
    fragments = [
        *" \t\n\v\f\r^!'Σİé🚌\u0301\u00a0\x1c\x85\0",
        "it's",
        "A",
        "12",
        "<|endoftext|>",
    ]
    fragments += [*".,JÉß×", ". ", ", ", " Ab", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [None, "", " ", "a " * 63, "a " * 64, generate_prose(rng, 2000, "de") * 60]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1])]
    docs = with_colliding_columns(make_documents(spark, rows), "length")
    chunks = tokenize_documents(docs, resolve_tokenizer_path(name), max_length=64)
    assert_same_rows(rows_of(chunks), expected_chunks(rows, name, 64))


def test_sequences_contain_every_chunk_at_its_offset(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_prose(rng, rng.randrange(60))) for doc_id in range(200)
    ] + [(None, None)] * 2
    chunks = tokenize_documents(
        make_documents(spark, rows), resolve_tokenizer_path(TOKENIZER), max_length=100
    )
    sequences = assemble_sequences(with_sequences(chunks, capacity=100))
    unpacked = []
    for _, token_ids, doc_ids, offsets in sequences.collect():
        segments = np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        unpacked += [
            (doc_id, segment.tobytes()) for doc_id, segment in zip(doc_ids, segments)
        ]
    assert_same_rows(
        unpacked,
        [(chunk[0], chunk[-1]) for chunk in expected_chunks(rows, capacity=100)],
    )


def test_underfull_bins_are_merged_hierarchically(spark):
    chunks = with_colliding_columns(
        spark.range(1000).selectExpr("1L AS length"), "offset", "sequence_id"
    )
    packed = with_sequences(chunks, capacity=1000, group_items=60, fan_in=3).collect()
    assert len(packed) == 1000 and count_sequences(packed, 1000) == 1
    assert_colliding_columns_preserved(packed[0])


def test_single_group_matches_reference_best_fit_decreasing(spark):
    rng, bins = random.Random(3), []
    lengths = [rng.randint(1, 70) for _ in range(400)]
    for length in sorted(lengths, reverse=True):
        if candidate_bins := [
            bin_items for bin_items in bins if sum(bin_items) + length <= 100
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    chunks = spark.createDataFrame(zip(lengths), "length long")
    sequences = defaultdict(list)
    for row in with_sequences(chunks, capacity=100).orderBy("offset").collect():
        sequences[row.sequence_id].append(row.length)
    assert sorted(sequences.values()) == sorted(bins)


@pytest.mark.parametrize("lengths", [range(45, 95), [*range(51, 60)] * 9 + [1, 41]])
def test_no_mergeable_sequences_remain(spark, lengths):
    chunks = spark.createDataFrame(
        zip(random.Random(4).choices(lengths, k=1500)), "length long"
    )
    packed = with_sequences(chunks, capacity=100, group_items=20, fan_in=16).collect()
    sequence_lengths = Counter()
    for row in packed:
        sequence_lengths[row.sequence_id] += row.length
    assert len(packed) == 1500 and count_sequences(packed, 100) == len(sequence_lengths)
    assert sum(sorted(sequence_lengths.values())[:2]) > 100


def test_chunks_over_half_capacity_get_separate_sequences(spark):
    chunks = spark.range(500).selectExpr("6L AS length")
    packed = with_sequences(chunks, capacity=10, group_items=100, fan_in=8).collect()
    assert len(packed) == count_sequences(packed, 10) == 500


def test_handles_null_and_oversized_lengths_and_empty_input(spark):
    packed = with_sequences(
        spark.sql("VALUES (NULL), (15), (4) AS t(length)"), capacity=10
    )
    (
        (_, null_seq_id, null_offset),
        (_, short_seq_id, short_offset),
        (_, oversized_seq_id, oversized_offset),
    ) = rows_of(packed)
    assert null_seq_id == short_seq_id != oversized_seq_id and (
        short_offset,
        null_offset,
        oversized_offset,
    ) == (0, 4, 0)
    for rows in ([], [(1, None)]):
        chunks = tokenize_documents(
            make_documents(spark, rows), resolve_tokenizer_path(TOKENIZER)
        )
        assert with_sequences(chunks).count() == len(rows)


def test_sample_sequence_count_is_near_lower_bound(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    packed = packing_manifest(spark, sample).collect()
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks(rows)]
    assert_same_rows([row[:5] for row in packed], expected)
    assert count_sequences(packed) <= 1.01 * sum(row.length for row in packed) / 2048
