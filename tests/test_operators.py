"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from punctua.operators.components import with_components
from punctua.operators.intervals import find_overlapping_pairs
from punctua.operators.lookups import join_on_numeric_key
from punctua.operators.ordering import with_next_row, with_running_totals
from punctua.operators.sifting import split_by_bloom_filter
from punctua.operators.two_way import fit_two_way
from punctua.scratch import materialize
from tests.comparing import assert_same_rows, rows_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_numeric_key_join_distinguishes_null_from_zero(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    left = spark.sql("VALUES (NULL), (0L), (1L), (2L) AS t(key)")
    right = spark.sql(
        "VALUES (NULL, 'null'), (0L, 'zero'), (1L, 'a'), (1L, 'b') AS t(key, name)"
    )
    joined = rows_of(join_on_numeric_key(left, right, "key", "left"))
    assert joined == [(None, "null"), (0, "zero"), (1, "a"), (1, "b"), (2, None)]


@pytest.mark.parametrize("kind", ["int", "bigint", "decimal(22, 2)", "double"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, kind):
    df = spark.range(-5000, 5000).selectExpr("nullif(id, 1) AS key")
    keys_df = df.filter("key % 10 = 0 OR key IS NULL").select(col("key").cast(kind))
    candidates, unmatched = map(rows_of, split_by_bloom_filter(df, keys_df, "key"))
    assert_same_rows(candidates + unmatched, rows_of(df))
    assert set(rows_of(keys_df)) <= set(candidates) and len(candidates) < 1500


@pytest.mark.parametrize(
    ("wanted", "taken"), [(0, 0), (1000, 2000)], ids=["empty", "full"]
)
def test_split_with_empty_or_saturated_bloom_filter(spark, monkeypatch, wanted, taken):
    monkeypatch.setattr("punctua.operators.sifting.MAX_WORDS", 2)
    splits = split_by_bloom_filter(spark.range(2000), spark.range(wanted), "id")
    assert [df.count() for df in splits] == [taken, 2000 - taken]


def test_running_totals_continue_across_range_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, None, "a", "b"]), n, rng.randrange(-3, 9))
        for n in range(500)
    ]
    df = spark.createDataFrame(rows, "owner string, n int, amount int")
    result = with_running_totals(df, ["owner"], [desc("n")], {"so_far": col("amount")})
    assert_same_rows(
        rows_of(result),
        [
            (*row, sum(r[2] for r in rows if r[0] == row[0] and r[1] >= row[1]))
            for row in rows
        ],
    )


def test_next_row_is_found_across_buckets(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, "a"]), n) for n in rng.sample(range(400), 120)]
    df = spark.createDataFrame(rows, "owner string, n int")
    result = with_next_row(df, ["owner"], ["n"], floor(col("n") / 15), ["n"])
    assert_same_rows(
        rows_of(result.select("owner", "n", "next.n")),
        [
            (o, n, min((m for p, m in rows if p == o and m > n), default=None))
            for o, n in rows
        ],
    )


def test_next_row_is_found_without_buckets(spark):
    df = spark.sql("VALUES (NULL, 3), ('a', 2), (NULL, 1) AS t(owner, n)")
    result = with_next_row(df, ["owner"], ["n"], None, ["n"])
    assert rows_of(result) == [(None, 1, (3,)), (None, 3, None), ("a", 2, None)]


def test_overlapping_pairs_are_found_once_for_any_interval_length(spark):
    rng = random.Random(3)
    intervals = []
    for interval_id in range(300):
        unit = timedelta(
            microseconds=rng.choice([1, 4**5, 10**6, 6 * 10**7, 10**11, 10**15])
        )
        start = datetime(1970, 1, 1) + unit * rng.randrange(-12, 12)
        end = start + unit * (interval_id % 6)
        intervals.append((rng.randrange(2), rng.randrange(3), interval_id, start, end))
    schema = "owner int, party int, n int, start timestamp_ntz, end timestamp_ntz"
    df = spark.createDataFrame(intervals, schema)

    pairs_df = find_overlapping_pairs(df, ["owner"], "start", "end", apart="party")
    expected = [
        (a[2], b[2])
        for a, b in product(intervals, intervals)
        if a[0] == b[0] and a[1] < b[1] and max(a[3], b[3]) < min(a[4], b[4])
    ]
    assert_same_rows(rows_of(pairs_df.select("a.n", "b.n")), expected)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    star_df = spark.range(400).selectExpr("200L", "id")
    chain_df = spark.range(402, 100_000).selectExpr("id", "id + 1")
    edges_df = chain_df.union(star_df).union(star_df)
    nodes_df = with_components(
        spark.range(100_001), "id", edges_df, F.min("id"), F.count("*")
    )
    assert Counter(row[1:] for row in nodes_df.collect()) == {
        (0, 400): 400,
        (400, 1): 1,
        (401, 1): 1,
        (402, 99_599): 99_599,
    }


@pytest.mark.parametrize("max_direct_columns", [4, 3], ids=["direct", "iterative"])
def test_two_way_effects_equal_dense_least_squares(spark, max_direct_columns):
    rng = random.Random(4)
    cells = [
        (row, column, rng.randrange(1, 900), rng.uniform(-40, 40))
        for row, column in rng.sample(list(product(range(9), range(9, 13))), 28)
    ]
    normal_matrix = 5.0 * np.eye(13)
    rhs = np.zeros(13)
    for row, column, count, residual in cells:
        normal_matrix[np.ix_([row, column], [row, column])] += count
        rhs[[row, column]] += residual

    df = spark.createDataFrame(
        cells, "row long, column long, cases long, residual double"
    )
    row_effects_df, column_effects_df = fit_two_way(
        materialize(df), 5.0, max_direct_columns
    )
    fitted = [effect for _, effect in rows_of(row_effects_df.union(column_effects_df))]
    assert fitted == pytest.approx(np.linalg.solve(normal_matrix, rhs), abs=1e-9)
