"""Test that shards are balanced, contiguously numbered, stratified by source and deterministic."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map

from punctua.llm import sharding
from punctua.llm.columns import seeded_uniform
from punctua.llm.queries import read_table, shard_manifest
from punctua.llm.sharding import with_shards, write_shards
from tests.comparing import assert_same_rows, get_query_plan, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    capture_returned_rows,
    with_colliding_columns,
)


def assert_sharded(sharded_rows, shards):
    sizes = Counter(row.shard for row in sharded_rows)
    assert set(sizes) <= set(range(shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(shards)) <= 1
    positions = sorted((row.shard, row.slot) for row in sharded_rows)
    assert positions == [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    counts = Counter((row.source, row.shard) for row in sharded_rows)
    for source, total in Counter(row.source for row in sharded_rows).items():
        for shard in range(shards):
            assert counts[source, shard] == pytest.approx(
                total / shards, abs=2, rel=0.03
            )


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 1500 + ["b"] * 400 + [None] * 90 + ["rare"] * 3 + list("vwxyz")
    regular = [
        (n, "copy" if n % 3 else f"text {n}", None, name)
        for n, name in enumerate(sources)
    ]
    edge_cases = [
        (None, None, None, "b"),
        (-1, "", None, "b"),
        (-2, "é" * 600_000, None, "b"),
    ]
    return [
        *regular,
        *edge_cases,
        regular[0],
        regular[0],
        (0, "text 0", "other", "hot"),
    ]


def test_shards_are_stratified_and_independent_of_input_layout(spark, rows):
    actual = with_shards(make_documents(spark, rows), 7).collect()
    assert_sharded(actual, 7)
    assert_same_rows([row[:4] for row in actual], rows)
    reordered_df = with_shards(make_documents(spark, rows[::-1], 5), 7)
    assert_same_rows(rows_of(reordered_df), list(map(tuple, actual)))
    assert rows_of(with_shards(make_documents(spark, rows), 7, seed=1)) != rows_of(
        reordered_df
    )


def test_duplicates_are_distributed_evenly_across_shards(spark):
    duplicate_rows = [(7, "repeated", "en", "a", 0)] * 9000
    null_id_rows = [(None, "nameless", "en", "a", n) for n in range(3000)]
    rows = [
        *duplicate_rows,
        *null_id_rows,
        *[(n, "plain", "en", "a", 0) for n in range(6000)],
    ]
    actual = with_shards(make_documents(spark, rows), 6).collect()
    assert_sharded(actual, 6)
    assert Counter(row[:5] for row in actual) == Counter(rows)
    counts = Counter((row.text, row.shard) for row in actual)
    for text, total in Counter(row[1] for row in rows).items():
        assert [counts[text, shard] for shard in range(6)] == [
            pytest.approx(total / 6, rel=0.2)
        ] * 6


def test_writes_rows_in_slot_order(spark, rows, output):
    write_shards(with_shards(make_documents(spark, rows), 3), str(output))
    written = []
    for shard in range(3):
        part_files = sorted((output / f"shard={shard}").glob("*.parquet"))
        records = [
            record for part in part_files for record in pq.read_table(part).to_pylist()
        ]
        assert [record["slot"] for record in records] == list(range(len(records)))
        written += [tuple(record.values())[:4] for record in records]
    assert_same_rows(written, rows)


def test_handles_fewer_rows_than_shards_with_map_and_colliding_columns(spark):
    docs = with_colliding_columns(
        make_documents(spark, [(1, "a"), (2, "b")]), "shard", "slot"
    )
    actual = with_shards(
        docs.withColumn("tags", create_map("text", "doc_id")), 8
    ).collect()
    assert_sharded(actual, 8)
    assert_colliding_columns_preserved(actual[0])
    assert with_shards(make_documents(spark, []), 8).collect() == []


def test_manifest_matches_sample_documents(spark, sample):
    manifest = shard_manifest(spark, sample)
    assert "Python" not in get_query_plan(manifest)
    actual = manifest.collect()
    assert_sharded(actual, 8)
    texts = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (key, len(text.encode()) + 1, zlib.crc32(text.encode())) for key, text in texts
    ]
    assert_same_rows([row[:3] for row in actual], expected)


def test_order_matches_global_sort_by_fractional_rank(spark, rows, monkeypatch):
    docs = make_documents(spark, rows[:1998])
    key_rows = capture_returned_rows(monkeypatch, sharding, "_ledger")
    actual = rows_of(with_shards(docs, 9, seed=3).select("shard", "slot", "doc_id"))
    fractional_ranks = {}
    for source, offset in (
        docs.select("source", seeded_uniform(3, "source")).distinct().collect()
    ):
        shuffled = sorted(
            (row.draw, row.key.row.doc_id) for row in key_rows if row.source == source
        )
        for rank, (_, doc_id) in enumerate(shuffled):
            fractional_ranks[doc_id] = (rank + offset) / len(shuffled)
    sorted_ids = sorted(fractional_ranks, key=fractional_ranks.get)
    assert actual == [
        (*divmod(index, 222), doc_id) for index, doc_id in enumerate(sorted_ids)
    ]
