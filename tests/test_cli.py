"""Test the command-line interface."""

from datetime import date

import pytest

from punctua.cli import main, parse_arguments
from punctua.jobs import JOBS
from punctua.rules import CLUB_MINIMUM_CHANGES, MATCHED_EDITION
from tests.building import fact, write_warehouse
from tests.comparing import list_published, rows_of

TODAY = date(2021, 1, 31)


@pytest.mark.parametrize("job", sorted(set(JOBS) - {"operator_detail"}))
def test_job_defaults_derive_from_current_date(job):
    _, arguments = parse_arguments([job, "somewhere"], TODAY)
    assert arguments.get("run_date", TODAY) == TODAY
    assert str(arguments.get("month", "202012")) == "202012"


def test_operator_detail_requires_label(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["operator_detail", "somewhere"], TODAY)
    assert "--label" in capsys.readouterr().err


def test_options_override_default_edition():
    options = (
        "--months-back 2 --strict --unmatched drop --headings title --dialect minimal"
    )
    _, arguments = parse_arguments(
        ["monthly_close", "somewhere", *options.split()], TODAY
    )
    assert arguments["edition"] == MATCHED_EDITION


def test_parses_each_item_of_list_option():
    command = "club_history somewhere --minimum-changes 2020-07-02=300 2020-08-28=675"
    _, arguments = parse_arguments(command.split(), TODAY)
    assert tuple(arguments["minimum_changes"]) == CLUB_MINIMUM_CHANGES


def test_job_publishes_report_and_saves_result(spark, tmp_path, output):
    source = write_warehouse(tmp_path, [fact("2020-06-01", 300)])
    save_path = str(tmp_path / "saved")
    options = ["--month", "202006", "--output", str(output), "--save", save_path]
    assert main(["route_report_with_total", source, *options]) == 0
    assert list_published(output) == ["202006_Route_OTP.csv"]
    assert rows_of(spark.read.parquet(save_path))[-1] == (
        2,
        "TOTAL",
        "0%",
        "0%",
        "100%",
    )


def test_missing_columns_produce_one_line_error(spark, empty, capsys):
    assert main(["operator_report", empty, "--table", "dim_user=dim_route"]) == 1
    assert "punctua: dim_user lacks required columns" in capsys.readouterr().err
