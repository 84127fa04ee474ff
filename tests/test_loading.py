"""Tests for the loading jobs: stored output, idempotency and failure recovery."""

from collections import Counter, defaultdict
from datetime import date, datetime
from functools import partial

import pytest

from punctua.definitions import load_definitions
from punctua.functions.punctuality import VARIANCE
from punctua.operators.counts import roll_up_counts
from punctua.plans.loading import refresh
from punctua.plans.loading.corrections import corrections_impact, corrections_merge
from punctua.plans.loading.daily_store import DAILY_KEYS
from punctua.plans.loading.export_lines import export_ingest
from punctua.plans.loading.stores import (
    DEFAULT_BATCHES,
    LoadWindow,
    daily_store_merge,
    latest_version_upsert,
    month_to_date_operators,
)
from punctua.plans.monthly.close import monthly_close
from punctua.plans.monthly.operators import operator_report
from punctua.rules import ClubRule
from punctua.sinks.stored_table import StoredTable
from punctua.sources.schemas import FACTS
from punctua.sources.warehouse import Warehouse
from tests.building import add_parquet_file, fact, write_warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    list_published,
    rows_of,
)
from tests.failing import fail_before_rename, version_file_suffix
from tests.hostile import generate_hostile_tables

DEFINITIONS = load_definitions()
FIRST, SECOND, REST = DEFAULT_BATCHES


def expected_daily_counts(tables):
    """Compute the expected daily store rows in plain Python."""
    dates_by_key = {key: day for key, day, _ in tables["dates"]}
    in_service_patterns = Counter(row[0] for row in tables["patterns"] if row[1] == 0)
    counts = defaultdict(Counter)
    for row in tables["facts"]:
        secs = row[VARIANCE]
        if (
            secs is not None
            and row["date_key"] in dates_by_key
            and row["pattern_key"] in in_service_patterns
        ):
            status = "early" if secs <= -60 else "late" if secs >= 300 else "on_time"
            key = dates_by_key[row["date_key"]], row["user_key"], row["route_key"]
            counts[key][status] += in_service_patterns[row["pattern_key"]]
    return [
        (*key, c.total(), c["on_time"], c["early"], c["late"])
        for key, c in counts.items()
    ]


def test_daily_store_handles_failed_commit_and_overlapping_batches(
    spark, hostile, output
):
    with fail_before_rename(version_file_suffix("daily_counts", 2)):
        daily_store_merge(spark, hostile, batches=[SECOND, FIRST], output=output)
    tables = generate_hostile_tables()
    merged = [
        row for row in tables["facts"] if SECOND.start <= row["loaded_at"] < SECOND.end
    ]
    committed_df = roll_up_counts(
        StoredTable(spark, output / "daily_counts").read(), *DAILY_KEYS
    )
    assert_same_rows(
        rows_of(committed_df), expected_daily_counts({**tables, "facts": merged})
    )

    stored_df = daily_store_merge(
        spark, hostile, batches=[LoadWindow(), REST], output=output
    )
    assert_same_rows(rows_of(stored_df), expected_daily_counts(tables))


@pytest.mark.parametrize(
    "batch", [LoadWindow(), LoadWindow(end=datetime(2020, 9, 1))], ids=str
)
def test_rerunning_incomplete_batch_picks_up_new_rows(spark, tmp_path, output, batch):
    source = write_warehouse(tmp_path, [fact("2020-07-01"), fact("2020-08-02")])
    daily_store_merge(spark, source, batches=[batch], output=output)
    before = StoredTable(spark, output / "daily_counts").partitions

    add_parquet_file(
        source, FACTS, [fact("2020-07-01", 300, loaded_at=datetime(2020, 8, 3))]
    )
    assert rows_of(
        daily_store_merge(spark, source, batches=[batch], output=output)
    ) == [
        (date(2020, 7, 1), 1, 1, 2, 1, 0, 1),
        (date(2020, 8, 2), 1, 1, 1, 1, 0, 0),
    ]
    assert (
        StoredTable(spark, output / "daily_counts").partitions["202008"]
        == before["202008"]
    )


@pytest.mark.parametrize(
    "loaded_at", [datetime(2020, 7, 1, 23), datetime(2020, 6, 2)], ids=str
)
def test_file_with_equal_or_older_load_time_is_counted_once(
    spark, tmp_path, output, loaded_at
):
    source = write_warehouse(tmp_path, [fact("2020-07-01")])
    daily_store_merge(spark, source, output=output)
    add_parquet_file(source, FACTS, [fact("2020-07-01", 300, loaded_at=loaded_at)])
    split_batches = [LoadWindow(end=loaded_at), LoadWindow(start=loaded_at)]
    for batches in (DEFAULT_BATCHES, DEFAULT_BATCHES, split_batches):
        stored_df = daily_store_merge(spark, source, batches=batches, output=output)
        assert rows_of(stored_df) == [(date(2020, 7, 1), 1, 1, 2, 1, 0, 1)]
    assert StoredTable(spark, output / "daily_counts").version == 2


def test_month_to_date_projects_from_elapsed_days(spark, tmp_path, output):
    days = ["2020-07-31", "2020-08-01", "2020-08-02", "2020-08-10", "2020-08-11"]
    source = write_warehouse(
        tmp_path, [*map(fact, days), fact("2020-08-05", user_key=2)]
    )
    options = {
        "run_date": date(2020, 8, 11),
        "club": ClubRule(min_departures=9),
        "output": output,
    }
    # Three departures in 10 days extrapolate to 9.3 over the 31-day month.
    assert rows_of(month_to_date_operators(spark, source, **options)) == [
        ("Baker, B", "102", 1, 1, 0, 0, 1.0, 3, False),
        ("Zane, Z", "101", 3, 3, 0, 0, 1.0, 9, True),
    ]
    add_parquet_file(source, FACTS, [fact("2020-08-02", 300)])
    updated_rows = rows_of(month_to_date_operators(spark, source, **options))
    assert updated_rows[1] == ("Zane, Z", "101", 4, 3, 0, 1, 0.75, 12, False)


def test_load_windows_are_parsed():
    assert LoadWindow.parse("2020-08-01/") == LoadWindow.parse(str(REST)) == REST


def test_upsert_handles_out_of_order_batches_replays_and_failures(
    spark, sample, output
):
    upsert_batches = partial(latest_version_upsert, spark, sample, output=output)
    with fail_before_rename(version_file_suffix("latest_facts", 2)):
        upsert_batches(batches=[REST, SECOND])
    stored_df = upsert_batches(batches=[REST, SECOND, FIRST])
    assert_matches_sql(stored_df, DEFINITIONS["latest_version_upsert"], sample)
    upsert_batches(batches=[], compact=True)
    compacted_df = StoredTable(spark, output / "latest_facts").read()
    assert_matches_sql(compacted_df, DEFINITIONS["latest_version_upsert"], sample)


def test_ingest_loads_and_quarantines_each_line_once(spark, tmp_path, output):
    # Synthetic, deliberately malformed lines.
    rejects = [
        (None, "blank"),
        ('"adherence_key",date_key', "header"),
        ("1,2,3,4,5,6,", "field_count"),
        ("1,2,3,4,5,2147483648", "bad_number"),
        ("1,2,3,4,5,6\n", "bad_number"),
        ("NA,2,3,4,5,6", "no_key"),
    ]
    lines = [("a.csv", line_no, text) for line_no, (text, _) in enumerate(rejects)]
    source = write_warehouse(
        tmp_path, [], lines=[*lines, ("b.csv", 1, '"007",-0,NA,,"",-6')]
    )
    for _ in range(2):
        export_ingest(spark, source, output=output)

    loaded_df, quarantined_df = (
        spark.read.parquet(str(output / name)) for name in list_published(output)
    )
    assert rows_of(loaded_df) == [(7, 0, None, None, None, -6, "b.csv", 1)]
    assert rows_of(quarantined_df) == [
        ("a.csv", n, *reject) for n, reject in enumerate(rejects)
    ]


def test_corrections_are_applied_or_quarantined(spark, tmp_path, output):
    noon = datetime(2020, 7, 2, 12)
    later = datetime(2020, 7, 2, 13)
    facts = [fact(secs=400, adherence_key=key) for key in (1, 1, 2, 3)]
    corrections = [
        (10, 1, "U", 2, 0, later),
        (11, 1, "D", None, None, noon),
        (12, 2, "U", 2, 0, noon),
        (13, 2, "D", None, None, noon),
        (14, 3, "d", None, None, noon),
        (15, None, "U", 2, 0, noon),
        (16, 9, "U", 2, 0, noon),
    ]
    warehouse = Warehouse.open(
        spark, write_warehouse(tmp_path, facts, corrections=corrections)
    )
    merged = rows_of(corrections_merge(spark, warehouse, output=output))
    assert [(row[0], *row[3:]) for row in merged] == [(1, 2, 1, 0, 10)] * 2 + [
        (3, 1, 1, 400, None)
    ]

    corrected_df, quarantined_df = (
        spark.read.parquet(str(output / name)) for name in list_published(output)
    )
    reasons = rows_of(quarantined_df.select("correction_key", "reason"))
    assert reasons == [(14, "bad_change_type"), (15, "no_key"), (16, "unknown_fact")]

    corrected_warehouse = warehouse.replacing(FACTS, corrected_df)
    assert rows_of(corrections_merge(spark, corrected_warehouse)) == merged
    report_df = operator_report(spark, corrected_warehouse).select(
        "logon_id", "on_time", "late"
    )
    assert rows_of(report_df) == [("101", 0, 1), ("102", 2, 0)]


def test_corrections_move_departures_between_operators(spark, tmp_path):
    noon = datetime(2020, 7, 2, 12)
    readings = enumerate([0, 400, 400, 400, None])
    facts = [fact(secs=secs, adherence_key=key) for key, secs in readings]
    corrections = [
        (1, 1, "D", 1, 0, noon),
        (2, 2, "U", 1, 5, noon),
        (3, 3, "U", 2, 400, noon),
    ]
    source = write_warehouse(
        tmp_path, facts, corrections=[*corrections, (4, 4, "U", 1, 0, noon)]
    )
    assert rows_of(
        corrections_impact(spark, source, club=ClubRule(min_departures=3))
    ) == [
        ("Baker, B", "102", 0, 0, 1, 0, False, False),
        ("Zane, Z", "101", 4, 1, 3, 3, False, True),
    ]


@pytest.fixture
def three_feeds(tmp_path):
    noon = datetime(2020, 7, 9, 12)
    facts = [
        fact("2020-06-30", 400, adherence_key=1),
        fact("2020-07-01", 0, adherence_key=1, trip_key=7),
        fact(adherence_key=2),
        fact(adherence_key=3, date_key=None),
    ]
    july_key = facts[1]["date_key"]
    # The last line is synthetic and deliberately malformed.
    texts = [
        f"1,{july_key},1,1,1,999",
        f"4,{july_key},1,1,1,500",
        f"4,{july_key},1,1,1,400",
        "5,x",
    ]
    corrections = [
        (1, 2, "D", 1, 0, noon),
        (2, 4, "U", 2, 10, noon),
        (3, 5, "U", 1, 0, noon),
    ]
    lines = [("a.csv", line_no, text) for line_no, text in enumerate(texts)]
    return write_warehouse(tmp_path, facts, corrections=corrections, lines=lines)


def test_refresh_reconciles_row_counts_and_feeds_reports(spark, three_feeds, output):
    run_refresh = partial(refresh.warehouse_refresh, spark, three_feeds, output=output)
    expected_counts = [
        (None, 1, 0, 0, 1, 0, 0, 1, 1),
        ("202006", 1, 1, 0, 0, 0, 0, 0, 0),
        ("202007", 5, 2, 1, 2, 1, 1, 2, 2),
    ]
    assert rows_of(run_refresh()) == rows_of(run_refresh()) == expected_counts
    for name, reason in [("lines", "field_count"), ("corrections", "unknown_fact")]:
        quarantined_df = spark.read.parquet(str(output / f"quarantined_{name}"))
        assert rows_of(quarantined_df.select("reason")) == [(reason,)]

    add_parquet_file(three_feeds, FACTS, [fact(adherence_key=6)])
    with fail_before_rename(version_file_suffix("refreshed_facts", 3)):
        run_refresh()
    refreshed = Warehouse.open(
        spark, three_feeds, {FACTS.name: f"stored:{output}/refreshed_facts"}
    )
    committed_df = refreshed.facts().select("adherence_key", "trip_key", VARIANCE)
    assert rows_of(committed_df) == [(1, 7, 0), (3, 1, 0), (4, None, 10)]
    report_df = operator_report(spark, refreshed).select("logon_id", "on_time")
    assert rows_of(report_df) == [("101", 1), ("102", 1)]


def test_refresh_publishes_nothing_if_reconciliation_fails(
    spark, three_feeds, output, monkeypatch
):
    original = refresh.with_corrections
    monkeypatch.setattr(
        refresh,
        "with_corrections",
        lambda *args: original(*args).filter("adherence_key > 1"),
    )
    with pytest.raises(
        refresh.LoadReconciliationError, match="7 rows were received and 4 traced"
    ):
        refresh.warehouse_refresh(spark, three_feeds, output=output)
    assert not output.exists()
