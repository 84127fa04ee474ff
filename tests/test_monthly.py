"""Tests for the monthly reports and their files, using boundary values for every threshold."""

from dataclasses import replace
from datetime import date, datetime
from hashlib import sha256

import pytest

from punctua.periods import Month
from punctua.plans.monthly.backfill import monthly_backfill
from punctua.plans.monthly.close import (
    monthly_close,
    monthly_close_matched,
    prior_month_board,
)
from punctua.plans.monthly.operators import (
    ninety_percent_club,
    operator_csv_dialects,
    operator_detail,
    operator_detail_files,
    operator_report,
)
from punctua.plans.monthly.restatement import late_rows_restatement
from punctua.plans.monthly.routes import route_report_with_total, system_report
from punctua.plans.monthly.stored_closes import (
    refreshed_month_close,
    stored_month_close,
)
from punctua.rules import BOARD_EDITION, MATCHED_EDITION, ClubRule, Unmatched
from punctua.sinks.stored_table import StoredTable
from punctua.sources.schemas import FACTS, PATTERNS, ROUTES, SchemaError
from punctua.sources.warehouse import Warehouse
from tests.building import add_parquet_file, fact, write_warehouse
from tests.comparing import read_csv_records, list_published, rows_of
from tests.failing import fail_before_rename

# Row count, date, schedule variance in seconds, pattern key, user key and route key.
EDGE_FACTS = [
    (675, "2020-07-01", 0, 1, 1, 1),
    (674, "2020-07-31", -59, 1, 2, 1),
    (716, "2020-07-02", 299, 1, 3, 2),
    (42, "2020-07-02", -60, 1, 3, 2),
    (42, "2020-07-02", 300, 1, 3, 2),
    (715, "2020-07-03", 10, 1, 4, 3),
    (85, "2020-07-03", 301, 1, 4, 3),
    (400, "2020-07-04", 0, 1, 5, 1),
    (324, "2020-07-04", 0, None, 6, 1),
    (76, "2020-07-04", -61, 1, 6, 1),
    (700, "2020-07-05", 0, 1, 99, 99),
    # The rows below are not July departures. Counting any one would qualify user 2 for the club.
    (5, "2020-07-06", 0, 2, 2, 1),
    (5, "2020-07-06", 0, 3, 2, 1),
    (5, "2020-07-06", 0, 99, 2, 1),
    (5, "2020-07-06", None, 1, 2, 1),
    (8, "2020-06-30", 0, 1, 2, 1),
    (9, "2020-08-01", 0, 1, 2, 1),
]
MAY = Month.parse("202005")
JUNE = Month.parse("202006")
CLUB_FILE = "202007_Ninety_Percent_Club.csv"
ROUTE_FILE = "202007_Route_OTP.csv"

QUOTED_CLUB_CSV = """\
"Operator","LogonID","Actual Departures","On-Time Departures","Early Departures",\
"Late Departures","OTP"
"Cole, C","103",800,716,42,42,"90%"
"Zane, Z","101",675,675,0,0,"100%"
"de Vry, ""D""\","105",800,724,76,0,"90%"
NA,NA,700,700,0,0,"100%"
"""
QUOTED_ROUTES_CSV = """\
"ROUTE","ON-TIME %","EARLY %","LATE %"
"2","96%","4%","0%"
"10","89%","3%","8%"
NA,"100%","0%","0%"
"TOTAL","94%","3%","3%"
"""
MATCHED_CLUB_CSV = """\
Operator,LogonID,Actual Departures,On-Time Departures,Early Departures,Late Departures,OTP
"Zane, Z",101,675,675,0,0,100%
"de Vry, ""D""\",105,800,724,76,0,90%
"""
MATCHED_ROUTES_CSV = """\
Route,On-Time %,Early %,Late %
2,96%,4%,0%
10,89%,3%,8%
TOTAL,93%,3%,3%
"""


def build_detail_filename(year_month, surname, label):
    return f"{year_month}_Operator_Detail_{surname}_{sha256(label.encode()).hexdigest()[:24]}.csv"


@pytest.fixture(scope="module")
def edge(tmp_path_factory):
    facts = [
        fact(day, secs, pattern_key=pattern, user_key=user, route_key=route)
        for row_count, day, secs, pattern, user, route in EDGE_FACTS
        for _ in range(row_count)
    ]
    return write_warehouse(tmp_path_factory.mktemp("edge"), facts)


def test_operator_report_groups_by_label_and_logon(spark, edge):
    assert rows_of(operator_report(spark, edge, unmatched=Unmatched.DROP)) == [
        ("Baker, B", "102", 674, 674, 0, 0, 1.0),
        ("Cole, C", "103", 800, 716, 42, 42, 0.895),
        ("Cole, C", "104", 800, 715, 0, 85, 0.89375),
        ("Zane, Z", "101", 675, 675, 0, 0, 1.0),
        ('de Vry, "D"', "105", 800, 724, 76, 0, 0.905),
    ]


def test_club_is_numbered_and_written_in_byte_order(spark, edge, output):
    club_df = ninety_percent_club(spark, edge, output=output).select(
        "row_no", "logon_id"
    )
    assert rows_of(club_df) == [(1, "103"), (2, "101"), (3, "105"), (4, None)]
    assert (output / CLUB_FILE).read_bytes() == QUOTED_CLUB_CSV.encode()


def test_report_files_are_written_for_empty_month(spark, edge, output):
    assert rows_of(ninety_percent_club(spark, edge, month=MAY, output=output)) == []
    routes_df = route_report_with_total(spark, edge, month=MAY, output=output)
    assert rows_of(routes_df) == [(1, "TOTAL", None, None, None)]
    club_lines, route_lines = (
        (output / n).read_text().splitlines() for n in list_published(output)
    )
    assert club_lines == QUOTED_CLUB_CSV.splitlines()[:1]
    assert route_lines[1:] == ['"TOTAL",NA,NA,NA']


def test_close_retry_overwrites_only_target_month(spark, edge, output, caplog):
    output.mkdir()
    for name in (
        "202006_Route_OTP.csv",
        CLUB_FILE,
        build_detail_filename("202007", "cole", "Cole, C"),
    ):
        (output / name).write_text("earlier\nissue\n")

    with fail_before_rename(ROUTE_FILE):
        monthly_close(spark, edge, label="Cole, C", output=output)
    assert ROUTE_FILE not in list_published(output)

    assert rows_of(monthly_close(spark, edge, label="Cole, C", output=output)) == [
        ("club", "202007", 4, 2975, False),
        ("detail", "202007", 1600, 1600, False),
        ("routes", "202007", 4, 4449, False),
    ]
    assert "no facts on 2020-07-07, 2020-07-08" in caplog.text
    assert (output / CLUB_FILE).read_bytes() == QUOTED_CLUB_CSV.encode()
    assert (output / ROUTE_FILE).read_bytes() == QUOTED_ROUTES_CSV.encode()
    assert (
        len(
            read_csv_records(
                output / build_detail_filename("202007", "cole", "Cole, C")
            )
        )
        == 1600
    )
    assert (output / "202006_Route_OTP.csv").read_text() == "earlier\nissue\n"
    assert (output / "_previous" / CLUB_FILE / "0001").read_text() == "earlier\nissue\n"
    assert not list(output.glob("_drafts*"))


def test_matched_edition_uses_strict_threshold_and_drops_unmatched_rows(
    spark, edge, output
):
    monthly_close_matched(spark, edge, run_date=date(2020, 9, 30), output=output)
    assert list_published(output) == [CLUB_FILE, ROUTE_FILE]
    assert (output / CLUB_FILE).read_bytes() == MATCHED_CLUB_CSV.encode()
    assert (output / ROUTE_FILE).read_bytes() == MATCHED_ROUTES_CSV.encode()


def test_board_month_and_min_departures_are_configurable(spark, edge):
    edition = replace(BOARD_EDITION, months_back=3, club=ClubRule(min_departures=8))
    assert rows_of(
        prior_month_board(spark, edge, run_date=date(2020, 9, 1), edition=edition)
    ) == [
        ("club", "Baker, B", "102", 8, "100%", None, None),
        ("routes", "2", None, None, "100%", "0%", "0%"),
        ("routes", "TOTAL", None, None, "100%", "0%", "0%"),
    ]


def test_stored_close_writes_same_bytes_and_handles_late_arriving_pattern(
    spark, edge, tmp_path
):
    output = tmp_path / "output"
    options = {"store": tmp_path / "store"}
    warehouse = Warehouse.open(spark, edge)
    incomplete_warehouse = warehouse.replacing(
        PATTERNS, warehouse.patterns.filter("pattern_key IS NOT NULL")
    )
    stored_month_close(spark, incomplete_warehouse, output=output, **options)
    assert "de Vry" not in (output / CLUB_FILE).read_text()

    stored_month_close(spark, edge, output=output, **options)
    assert (output / CLUB_FILE).read_bytes() == QUOTED_CLUB_CSV.encode()
    assert (output / ROUTE_FILE).read_bytes() == QUOTED_ROUTES_CSV.encode()

    options |= {"run_date": date(2020, 9, 30), "edition": MATCHED_EDITION}
    stored_month_close(spark, edge, output=output, **options)
    assert (output / CLUB_FILE).read_bytes() == MATCHED_CLUB_CSV.encode()
    assert StoredTable(spark, tmp_path / "store" / "daily_tallies").version == 1


def test_refreshed_close_deduplicates_events_and_applies_corrections(spark, tmp_path):
    duplicate_fact = fact(secs=-60)
    late_fact = fact(secs=400)
    corrections = [(1, late_fact["adherence_key"], "U", 1, 0, datetime(2020, 7, 2))]
    lines = [("a.csv", 1, f"-5,{duplicate_fact['date_key']},1,1,2,300")]
    facts = [duplicate_fact] * 9 + [late_fact]
    source = write_warehouse(tmp_path, facts, corrections=corrections, lines=lines)
    assert rows_of(
        refreshed_month_close(spark, source).drop("logon_id", "departures")
    ) == [
        ("routes", "10", "0%", "0%", "100%"),
        ("routes", "2", "50%", "50%", "0%"),
        ("routes", "TOTAL", "33%", "33%", "33%"),
    ]


def test_close_fails_on_missing_column_before_writing(spark, edge, output):
    warehouse = Warehouse.open(spark, edge)
    invalid_warehouse = warehouse.replacing(
        ROUTES, warehouse.routes.drop("route_farebox_id")
    )
    with pytest.raises(
        SchemaError, match="dim_route lacks required columns: route_farebox_id"
    ):
        monthly_close(spark, invalid_warehouse, output=output)
    assert not output.exists()


def test_detail_passes_unknown_columns_through(spark, edge, output):
    warehouse = Warehouse.open(spark, edge)
    facts_df = warehouse.facts().selectExpr(
        "*", "'wet' AS note", "X'0AFF' AS raw", "array(1) AS door"
    )
    patterns_df = warehouse.patterns.selectExpr("*", "'a, b' AS note")
    extended = warehouse.replacing(FACTS, facts_df).replacing(PATTERNS, patterns_df)

    assert (
        operator_detail(
            spark, extended, label="Baker, B", month=JUNE, output=output
        ).count()
        == 8
    )
    record = read_csv_records(
        output / build_detail_filename("202006", "baker", "Baker, B")
    )[0]
    cols = (
        "note",
        "raw",
        "door",
        "note_pattern",
        "pattern_label",
        "calendar_date",
        "on_time",
    )
    assert [record[name] for name in cols] == [
        "wet",
        "0AFF",
        "[1]",
        "a, b",
        "",
        "2020-06-30",
        "1",
    ]
    assert "coordinate_list" not in record


def read_exported_bytes(output):
    return {
        name: [
            (output / name / part).read_bytes()
            for part in list_published(output / name)
        ]
        for name in list_published(output)
    }


def test_large_drill_down_is_published_without_copying(
    spark, edge, output, settings, monkeypatch
):
    settings({"spark.sql.files.maxRecordsPerFile": "500"})
    export_path = output / build_detail_filename("202007", "cole", "Cole, C")
    with monkeypatch.context() as patch:
        patch.setattr(
            "punctua.folder.Folder.write", lambda *_, **__: pytest.fail("copied")
        )
        operator_detail(spark, edge, label="Cole, C", output=output)
        assert (
            len(list_published(export_path)) == 4
            and len(read_csv_records(export_path)) == 1600
        )
        manifest_df = operator_detail_files(
            spark, edge, labels=["Cole, C"], output=output
        )
        assert rows_of(manifest_df) == [
            ("Cole, C", export_path.name, 1600, 1431, 42, 127)
        ]

    monthly_close(spark, edge, label="Cole, C", output=output)
    assert export_path.is_file() and len(read_csv_records(export_path)) == 1600
    assert (
        len(read_csv_records(output / "_previous" / export_path.name / "0002")) == 1600
    )


def test_empty_drill_down_writes_directory_with_header_only_file(spark, edge, output):
    detail_df = operator_detail(spark, edge, label="Cole, C", month=MAY, output=output)
    header = f"{','.join(detail_df.columns)}\n".encode()
    assert read_exported_bytes(output) == {
        build_detail_filename("202005", "cole", "Cole, C"): [header]
    }


def test_each_label_is_exported_to_a_unique_file(spark, tmp_path, output):
    surnames = {"Lee, A": "lee", "lee, a": "lee", "Lee, A ": "lee", "": ""}
    surnames["é/../" + "x" * 99] = "x" * 20
    labels = [*surnames, "Lee, A", None, "Idle"]
    users = [(key, str(key), label) for key, label in enumerate(labels)]
    facts = [fact(user_key=key) for key in (*range(7), 99)] + [
        fact(secs=300, user_key=0)
    ]
    source = write_warehouse(tmp_path, facts, users=users)
    filenames = {
        label: build_detail_filename("202007", surname, label)
        for label, surname in surnames.items()
    }

    manifest = rows_of(operator_detail_files(spark, source, output=output))
    assert manifest == [
        (
            label,
            filenames[label],
            *((3, 2, 0, 1) if label == "Lee, A" else (1, 1, 0, 0)),
        )
        for label in sorted(filenames)
    ]
    before = read_exported_bytes(output)
    assert set(before) == set(filenames.values())

    operator_detail(spark, source, label="lee, a", output=output)
    assert (
        rows_of(operator_detail_files(spark, source, labels=[""], output=output))
        == manifest[:1]
    )
    assert read_exported_bytes(output) == before
    assert set(list_published(output / "_previous")) == {
        filenames[""],
        filenames["lee, a"],
    }
    assert rows_of(spark.read.parquet(str(output / "_exports" / "202007"))) == manifest


def test_system_report_aggregates_with_and_without_unmatched_routes(spark, edge):
    monthly_rows = rows_of(system_report(spark, edge))
    assert len(monthly_rows) == 24
    assert monthly_rows[0] == ("202001", "drop", 0, 0, 0, 0, None, None, None)
    assert monthly_rows[12:14] == [
        ("202007", "drop", 3749, 3504, 118, 127, "93%", "3%", "3%"),
        ("202007", "keep", 4449, 4204, 118, 127, "94%", "3%", "3%"),
    ]


def test_backfill_resumes_with_the_unfinished_months(spark, edge, output):
    with fail_before_rename(ROUTE_FILE):
        monthly_backfill(spark, edge, first_month=MAY, output=output)
    assert list_published(output) == ["202005_Route_OTP.csv", "202006_Route_OTP.csv"]

    resumed = rows_of(monthly_backfill(spark, edge, first_month=MAY, output=output))
    assert resumed == rows_of(monthly_backfill(spark, edge, first_month=MAY))
    assert (output / ROUTE_FILE).read_bytes() == QUOTED_ROUTES_CSV.encode()
    assert not (output / "_previous").exists()


def test_restatement_rewrites_only_months_with_late_arriving_facts(
    spark, tmp_path, output
):
    midnight = datetime(2020, 7, 1)
    facts = [
        fact("2020-05-31"),
        fact("2020-06-30"),
        fact("2020-06-30", 300, loaded_at=midnight),
    ]
    source = write_warehouse(tmp_path, facts)

    def run_restatement():
        rows = rows_of(late_rows_restatement(spark, source, output=output))
        return rows, StoredTable(spark, output / "route_months").partitions

    rows, partitions = run_restatement()
    assert rows == [("202005", 2, 1, 1, 1, 1, 0.0), ("202006", 2, 1, 1, 2, 1, -0.5)]
    assert run_restatement() == (rows, partitions)

    add_parquet_file(
        source, FACTS, [fact("2020-05-02", route_key=2, loaded_at=midnight)]
    )
    updated_rows, updated_partitions = run_restatement()
    assert updated_rows == [rows[0], ("202005", 10, 0, 0, 1, 1, None), rows[1]]
    assert updated_partitions["202006"] == partitions["202006"]


def test_first_edition_includes_new_facts_while_month_is_open(spark, tmp_path, output):
    source = write_warehouse(tmp_path, [fact("2020-07-01"), fact("2020-08-10")])
    late_rows_restatement(spark, source, output=output)
    july_partition = StoredTable(spark, output / "route_months").partitions["202007"]

    add_parquet_file(source, FACTS, [fact("2020-08-20", 300)])
    rows = rows_of(late_rows_restatement(spark, source, output=output))
    assert rows == [("202007", 2, 1, 1, 1, 1, 0.0), ("202008", 2, 2, 1, 2, 1, 0.0)]
    assert (
        StoredTable(spark, output / "route_months").partitions["202007"]
        == july_partition
    )


def test_csv_files_match_returned_records_for_both_dialects(spark, hostile, output):
    records = rows_of(operator_csv_dialects(spark, hostile, output=output))
    headers = {
        "quoted": '"Operator","LogonID","Actual Departures","On-Time Departures"\n',
        "minimal": "Operator,LogonID,Actual Departures,On-Time Departures\n",
    }
    for dialect, year_month in {record[:2] for record in records}:
        text = (output / dialect / f"{year_month}_Operators.csv").read_bytes().decode()
        lines = [
            f"{record[2]}\n"
            for record in records
            if record[:2] == (dialect, year_month)
        ]
        assert text == headers[dialect] + "".join(
            sorted(lines, key=lambda x: text.index("\n" + x))
        )
