"""Test that the daily store reflects dimension changes and recomputes only affected data."""

import random
from datetime import date, datetime

import pytest

from punctua.operators.counts import roll_up_counts
from punctua.plans.loading.daily_store import (
    DAILY_KEYS,
    DailyStore,
    compute_daily_totals,
)
from punctua.plans.loading.stores import (
    LoadWindow,
    daily_store_merge,
    month_to_date_operators,
    waiting_facts,
)
from punctua.sinks.stored_table import StoredTable
from punctua.sources.schemas import DATES, FACTS, PATTERNS
from punctua.sources.warehouse import Warehouse
from tests.building import (
    add_parquet_file,
    make_date_rows,
    date_key,
    fact,
    write_warehouse,
)
from tests.comparing import assert_same_rows, read_files_recursively, rows_of
from tests.failing import fail_after_rename, fail_before_rename, version_file_suffix
from tests.hostile import generate_hostile_tables
from tests.test_loading import expected_daily_counts

MAY_1, JUNE_1, JULY_1, JULY_9 = (
    date(2020, *day) for day in [(5, 1), (6, 1), (7, 1), (7, 9)]
)
FULL_LOAD = [LoadWindow()]


@pytest.fixture
def facts():
    """Return facts where pattern 8 runs in June and July, with one July 1 fact loaded on July 9."""
    return [
        fact(MAY_1),
        fact(MAY_1, None, pattern_key=8),
        fact(JUNE_1, 300, pattern_key=8),
        fact(JULY_1, -60),
        fact(JULY_1, pattern_key=8, loaded_at=datetime(2020, 7, 9)),
    ]


@pytest.fixture
def update(spark, tmp_path_factory, facts, output):
    """Provide a helper that merges `facts` with given dimensions into one store and returns its rows."""

    def merge(patterns, dates=None, batches=FULL_LOAD):
        source_dir = tmp_path_factory.mktemp("edition")
        source = write_warehouse(source_dir, facts, patterns=patterns, dates=dates)
        merged_df = daily_store_merge(spark, source, batches=batches, output=output)
        return rows_of(merged_df.select("calendar_date", "departures"))

    return merge


@pytest.fixture
def recounted(monkeypatch):
    """Return a list that records the load dates passed to each `DailyStore._recount` call."""
    calls, original_recount = [], DailyStore._recount

    def recount_spy(store, days, edition):
        calls.append(sorted(days))
        original_recount(store, days, edition)

    monkeypatch.setattr(DailyStore, "_recount", recount_spy)
    return calls


def read_daily_departures(spark, output):
    counts_df = StoredTable(spark, output / "daily_counts").read()
    return rows_of(roll_up_counts(counts_df, "calendar_date", columns=["departures"]))


def test_recomputes_for_late_duplicate_and_deadhead_patterns(
    spark, update, recounted, output
):
    assert update([(1, 0)]) == [(MAY_1, 1), (JULY_1, 1)]
    may_partition = StoredTable(spark, output / "daily_counts").partitions["202005"]

    assert update([(1, 0), (8, 0)]) == [(MAY_1, 1), (JUNE_1, 1), (JULY_1, 2)]
    assert update([(1, 0), (8, 0), (8, 0)]) == [(MAY_1, 1), (JUNE_1, 2), (JULY_1, 3)]
    assert update([(1, 0), (8, 1)]) == [(MAY_1, 1), (JULY_1, 1)]
    assert recounted[1:] == [[JUNE_1, JULY_9]] * 3
    assert (
        StoredTable(spark, output / "daily_counts").partitions["202005"]
        == may_partition
    )


def test_recomputes_on_date_dimension_insert_update_and_delete(update, recounted):
    patterns = [(1, 0), (8, 0)]
    other_dates = [day for day in make_date_rows() if day[1] != JULY_1]
    assert update(patterns, other_dates) == [(MAY_1, 1), (JUNE_1, 1)]
    assert update(patterns) == [(MAY_1, 1), (JUNE_1, 1), (JULY_1, 2)]
    assert update(patterns, [*other_dates, (date_key(JULY_1), JUNE_1)]) == [
        (MAY_1, 1),
        (JUNE_1, 3),
    ]
    assert update(patterns, other_dates) == [(MAY_1, 1), (JUNE_1, 1)]
    assert recounted[1:] == [[JULY_1, JULY_9]] * 3


def test_run_on_unchanged_tables_writes_nothing(update, recounted, output):
    rows = update([(1, 0), (8, 0, "old label")])
    initial_files = read_files_recursively(output)
    assert update([(8, 0, "new label"), (1, 0), (5, 1)]) == rows
    assert read_files_recursively(output) == initial_files

    assert update([(1, 0), (8, 0), (9, 0)], make_date_rows(days=900)) == rows
    assert recounted[1:] == [[]]


def test_dimension_change_does_not_require_source_facts(update, facts):
    update([(1, 0)])
    facts.clear()
    assert update([(8, 0)], batches=[]) == [(JUNE_1, 1), (JULY_1, 1)]


@pytest.mark.parametrize(
    "patterns", [[(1, 0)], [(8, 0)]], ids=["change_undone", "change_kept"]
)
def test_failed_recompute_preserves_last_committed_state(
    spark, update, output, patterns
):
    initial_rows = update([(1, 0)])
    with fail_before_rename(version_file_suffix("daily_counts", 2)):
        update([(8, 0)])
    assert read_daily_departures(spark, output) == initial_rows
    assert update(patterns) == (
        initial_rows if patterns == [(1, 0)] else [(JUNE_1, 1), (JULY_1, 1)]
    )


def test_restart_applies_pre_aggregates_committed_by_failed_run(
    spark, update, facts, output
):
    initial_rows = update([(1, 0)])
    facts.append(fact(MAY_1, loaded_at=datetime(2020, 8, 1)))
    with fail_after_rename(version_file_suffix("daily_tallies", 2)):
        update([(1, 0)])
    assert read_daily_departures(spark, output) == initial_rows
    assert update([(1, 0)], batches=[]) == [(MAY_1, 2), (JULY_1, 1)]


@pytest.mark.parametrize("max_listed_keys", [1000, 1], ids=["listed", "joined"])
def test_random_changes_match_full_recompute(
    spark, tmp_path, output, monkeypatch, max_listed_keys
):
    monkeypatch.setattr("punctua.sources.pushdown.MAX_LISTED_KEYS", max_listed_keys)
    rng = random.Random(max_listed_keys)
    full_tables = generate_hostile_tables()
    for step, fraction in enumerate([0.5, 0.5, 1]):
        tables = {
            "facts": full_tables["facts"][: int(fraction * len(full_tables["facts"]))],
            "dates": rng.sample(
                full_tables["dates"], len(full_tables["dates"]) * 3 // 4
            ),
            "patterns": rng.choices(
                full_tables["patterns"], k=len(full_tables["patterns"])
            ),
        }
        source = write_warehouse(tmp_path / str(step), **tables)
        merged_df = daily_store_merge(spark, source, batches=FULL_LOAD, output=output)
        assert_same_rows(rows_of(merged_df), expected_daily_counts(tables))


def test_facts_stay_pending_until_dimension_rows_arrive(spark, tmp_path, facts, output):
    date_rows = [day for day in make_date_rows() if day[1] != JULY_1]
    source = write_warehouse(tmp_path, facts, dates=date_rows)
    warehouse = Warehouse.open(spark, source)
    assert rows_of(waiting_facts(spark, warehouse, output=output)) == [
        ("dim_date", date_key(JULY_1), 2, 2, 2, JULY_1, JULY_9),
        ("dim_pattern", 8, 3, 2, 3, MAY_1, JULY_9),
    ]
    add_parquet_file(source, DATES, make_date_rows(JULY_1, 1))
    add_parquet_file(source, PATTERNS, [(8, 0)])
    assert waiting_facts(spark, warehouse, batches=[], output=output).isEmpty()
    assert rows_of(
        compute_daily_totals(StoredTable(spark, output / "daily_counts").read())
    ) == [
        (MAY_1, 1, 1, 1, 0, 0),
        (JUNE_1, 1, 1, 0, 0, 1),
        (JULY_1, 1, 2, 1, 1, 0),
    ]


def test_month_to_date_includes_late_patterns_and_prunes_other_months(
    spark, tmp_path, facts, output
):
    source = write_warehouse(tmp_path, facts)
    partitioned_path = tmp_path / "warehouse" / "by_day.parquet"
    Warehouse.open(spark, source).facts().write.partitionBy("date_key").parquet(
        str(partitioned_path)
    )
    # Leave the first file intact because Spark infers the table schema from it.
    other_files = sorted(partitioned_path.glob("*/*.parquet"))[1:]
    corrupt_files = [
        part
        for part in other_files
        if part.parent.name != f"date_key={date_key(JULY_1)}"
    ]
    for part in corrupt_files:
        part.write_text("deliberately corrupted for the test, so that reading it fails")
    warehouse = Warehouse.open(spark, source, {FACTS.name: "by_day"})

    def compute_departures():
        report_df = month_to_date_operators(
            spark, warehouse, run_date=JULY_9, output=output
        )
        return rows_of(report_df.select("departures"))

    assert corrupt_files and compute_departures() == [(1,)]
    add_parquet_file(source, PATTERNS, [(8, 0)])
    assert compute_departures() == [(2,)]

    full_load_df = daily_store_merge(spark, source, batches=FULL_LOAD, output=output)
    assert rows_of(full_load_df.select(*DAILY_KEYS, "departures")) == [
        (MAY_1, 1, 1, 1),
        (JUNE_1, 1, 1, 1),
        (JULY_1, 1, 1, 2),
    ]
