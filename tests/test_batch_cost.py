"""Test that incremental load cost scales with batch size rather than target table size."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from punctua.plans.loading.stores import LoadWindow, latest_version_upsert
from punctua.sinks.partitioning import SINGLE_PARTITION
from punctua.sinks.stored_table import StoredTable
from punctua.sources.pushdown import build_range_predicate
from punctua.sources.schemas import FACTS
from punctua.streaming.landing import stream_correction_matches, stream_drop_resent
from punctua.streaming.runner import TriggerConfig
from punctua.streaming.shifts import stream_operator_shifts
from tests.building import add_parquet_file, fact, write_warehouse
from tests.comparing import rows_of

DAYS, PER_DAY = 100, 100
FIRST_DAY = date(2020, 4, 1)
LAST_LOAD = LoadWindow(start=datetime(2020, 4, 1) + timedelta(days=DAYS))


def count_rows_written(output):
    return sum(
        pq.read_metadata(part).num_rows for part in output.glob("*/data/**/*.parquet")
    )


def count_rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("scattered", [False, True], ids=["sequential", "scattered"])
@pytest.mark.parametrize(
    "job",
    [
        latest_version_upsert,
        stream_drop_resent,
        stream_correction_matches,
        stream_operator_shifts,
    ],
)
def test_incremental_load_has_no_write_amplification(
    spark, tmp_path, output, job, scattered
):
    rng = random.Random(1)
    facts = [
        fact(
            FIRST_DAY + timedelta(days=i // PER_DAY),
            adherence_key=rng.randrange(-(2**63), 2**63) if scattered else i,
            user_key=i % 20,
        )
        for i in range((DAYS + 1) * PER_DAY)
    ]
    source = write_warehouse(tmp_path, facts[:-PER_DAY])
    job(spark, source, output=output)
    initial_count = count_rows_written(output)

    redelivered_fact = {**facts[0], "loaded_at": facts[-1]["loaded_at"]}
    add_parquet_file(source, FACTS, [*facts[-PER_DAY:], redelivered_fact])
    options = {"batches": [LAST_LOAD]} if job is latest_version_upsert else {}
    job(spark, source, output=output, **options)
    assert 0 < count_rows_written(output) - initial_count <= PER_DAY + 1


def test_repeated_appends_write_only_new_rows(spark, output):
    table = StoredTable.like(
        spark.range(1), output, "events", SINGLE_PARTITION, sort_by="id"
    )
    table.append(spark.range(100_000))
    for batch_number in range(1, 41):
        table.append(spark.range(0, 10, 1, 1))
        assert count_rows_written(output) == 100_000 + 10 * batch_number


@pytest.mark.parametrize(
    ("job", "name"),
    [(stream_drop_resent, "readings"), (stream_correction_matches, "seen_facts")],
)
def test_stream_resumes_after_compaction(spark, tmp_path, output, job, name):
    facts = [fact(adherence_key=key) for key in range(3)]
    corrections = [(key, key, "U", 1, 9, datetime(2020, 7, 2)) for key in range(3)]
    source = write_warehouse(tmp_path, facts[:1], corrections=corrections)
    add_parquet_file(source, FACTS, facts[1:2])
    job(spark, source, pace=TriggerConfig(max_files=1), output=output)
    add_parquet_file(source, FACTS, facts[1:])
    compacted_df = job(spark, source, compact=True, output=output)
    assert rows_of(compacted_df) == rows_of(job(spark, source))
    assert len(StoredTable(spark, output / name).partitions["all"]) == 2


def test_range_predicate_skips_unrelated_parquet_pages(spark, output):
    history_df = spark.range(0, 1_000_000, 1, 1).selectExpr(
        "id * 7919 % 1000000 AS event"
    )
    table = StoredTable.like(history_df, output, "events", "'all'", sort_by="event")
    table.append(history_df)
    batch_df = spark.range(999_990, 1_010_000).union(spark.range(5, 6)).toDF("event")
    filtered_df = table.read().filter(build_range_predicate(batch_df, "event"))
    assert filtered_df.count() == 11
    assert count_rows_scanned(filtered_df) <= 50_000


def test_range_predicate_covers_extreme_keys(spark):
    keys = [(-(2**63),), (-1,), (0,), (2**63 - 1,)]
    batch_df = spark.createDataFrame([*keys, (None,)], "event long")
    assert rows_of(batch_df.filter(build_range_predicate(batch_df, "event"))) == keys
    assert batch_df.filter(build_range_predicate(batch_df.limit(0), "event")).isEmpty()
