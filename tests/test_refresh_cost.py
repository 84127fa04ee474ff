"""Test that a full refresh shuffles only the events that need it and still resolves all events."""

from datetime import datetime

import pytest
from pyspark.sql.functions import create_map, lit

from punctua import scratch
from punctua.definitions import load_definitions
from punctua.functions.punctuality import VARIANCE
from punctua.plans.loading import refresh
from punctua.plans.monthly.stored_closes import refreshed_month_close
from punctua.sinks.stored_table import StoredTable
from punctua.sources.schemas import FACTS
from punctua.sources.warehouse import Warehouse
from tests.building import date_key, fact, write_warehouse
from tests.comparing import assert_matches_sql, rows_of

DEFINITIONS = load_definitions()
EVENT_COUNT = 4000


@pytest.fixture
def source(tmp_path):
    """Write a warehouse with 5% of events in July and a few corrected or resent with a new date."""
    noon = datetime(2020, 8, 2, 12)
    facts = [
        fact("2020-06-01" if n % 20 else "2020-07-01", adherence_key=n)
        for n in range(EVENT_COUNT)
    ]
    facts += [
        fact("2020-07-02", 400, adherence_key=n) for n in range(0, EVENT_COUNT, 101)
    ]
    corrections = [
        (n, n, "UD"[n % 2], 2, 5, noon) for n in range(0, EVENT_COUNT + 303, 303)
    ]
    lines = [
        ("a.csv", n, f"{n},{date_key('2020-07-03')},1,1,1,0") for n in (7, EVENT_COUNT)
    ]
    return write_warehouse(tmp_path, facts, corrections=corrections, lines=lines)


def test_refreshed_close_does_not_checkpoint_all_facts(
    spark, source, output, monkeypatch
):
    row_counts, original_write = [], scratch._write

    def spy_write(*args):
        df = original_write(*args)
        if VARIANCE in df.columns:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "_write", spy_write)
    result_df = refreshed_month_close(spark, source, store=str(output))
    assert_matches_sql(result_df, DEFINITIONS["refreshed_month_close"], source)
    assert sum(row_counts) < EVENT_COUNT / 5

    stored_df = (
        StoredTable(spark, output / refresh.TABLE_NAME).read().select("adherence_key")
    )
    assert rows_of(stored_df) == [
        (n,) for n in range(EVENT_COUNT + 1) if n % 606 != 303
    ]
    quarantined_df = spark.read.parquet(str(output / "quarantined_corrections"))
    assert rows_of(quarantined_df.select("adherence_key", "reason")) == [
        (4242, "unknown_fact")
    ]


def get_shuffle_bytes(df):
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("dataSize").value()


def test_deduplication_shuffles_each_column_once(spark, settings, source):
    settings({"spark.sql.adaptive.enabled": "false"})
    facts_df = (
        Warehouse.open(spark, source).facts().withColumn("from_export", lit(False))
    )
    baseline_bytes = get_shuffle_bytes(facts_df.repartition("adherence_key"))
    assert (
        get_shuffle_bytes(refresh._deduplicate_events(facts_df)) < 1.5 * baseline_bytes
    )


@pytest.mark.parametrize("words", [1, EVENT_COUNT], ids=["full_filter", "roomy_filter"])
def test_refresh_keeps_selected_rows_intact_for_any_filter_size(
    spark, source, output, monkeypatch, words
):
    monkeypatch.setattr("punctua.operators.sifting.MAX_WORDS", words)
    warehouse = Warehouse.open(spark, source)
    tagged_df = warehouse.facts().withColumn(
        "unit.tags", create_map(lit("day"), "date_key")
    )
    result_df = refresh.warehouse_refresh(
        spark, warehouse.replacing(FACTS, tagged_df), output=output
    )
    assert_matches_sql(result_df, DEFINITIONS["warehouse_refresh"], source)

    stored_df = StoredTable(spark, output / refresh.TABLE_NAME).read()
    untagged_df = stored_df.filter("`unit.tags`['day'] IS DISTINCT FROM date_key")
    assert rows_of(untagged_df.select("adherence_key", "from_export")) == [
        (EVENT_COUNT, True)
    ]
