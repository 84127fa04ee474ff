"""Test club analyses with non-default membership rules."""

import pytest

from punctua.plans.club.evidence import club_evidence_export
from punctua.plans.club.membership import club_history, club_streaks, club_turnover
from punctua.plans.club.rankings import route_adjusted_operators
from punctua.plans.club.thresholds import (
    club_shortfall,
    club_threshold_grid,
    rule_reconciliation,
)
from punctua.rules import ClubRule, MinimumChange
from tests.building import fact, write_warehouse
from tests.comparing import read_csv_records, rows_of

SMALL_CLUB = ClubRule(min_departures=4, min_share=0.75)


def make_operator_facts(day, user_key, on_time, late=0):
    return [fact(day, secs, user_key=user_key) for secs in [0] * on_time + [300] * late]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    member_days = ["2019-12-05", "2020-01-05", "2020-03-05", "2020-06-05", "2020-07-05"]
    facts = [row for day in member_days for row in make_operator_facts(day, 1, 3, 1)]
    facts += make_operator_facts("2020-06-05", 2, 4)
    facts += make_operator_facts("2020-06-05", 3, 4) + make_operator_facts(
        "2020-07-05", 3, 3
    )
    facts += make_operator_facts("2020-06-05", 4, 4) + make_operator_facts(
        "2020-07-05", 4, 3, 4
    )
    facts += make_operator_facts("2020-07-05", 99, 5)
    return write_warehouse(tmp_path_factory.mktemp("club"), facts)


def test_streak_spans_year_boundary_and_ties_resolve_to_earliest(spark, source):
    streaks = rows_of(club_streaks(spark, source, club=SMALL_CLUB))
    assert streaks[-1] == ("Zane, Z", "101", 5, "202007", 2, "201912")


def test_turnover_classifies_membership_changes(spark, source):
    turnover_df = club_turnover(spark, source, club=SMALL_CLUB).select(
        "logon_id", "movement"
    )
    assert rows_of(turnover_df) == [
        (None, "joined"),
        ("101", "stayed"),
        ("102", "left_idle"),
        ("103", "left_volume"),
        ("104", "left_share"),
    ]


def test_new_minimum_applies_on_effective_date(spark, source):
    changes = [MinimumChange.parse("2020-08-15=3"), MinimumChange.parse("2020-01-16=9")]
    history_df = club_history(spark, source, club=SMALL_CLUB, minimum_changes=changes)
    assert rows_of(history_df.select("month_stamp", "logon_id", "min_departures")) == [
        ("201912", "101", 4),
        ("202007", None, 3),
        ("202007", "101", 3),
        ("202007", "103", 3),
    ]


@pytest.mark.parametrize(
    "club", [SMALL_CLUB, ClubRule(4, 0.75, strict=True), ClubRule(4, 1.0)]
)
def test_shortfall_is_minimum_needed_to_qualify(spark, source, club):
    def qualifies(departures, on_time):
        margin = on_time / departures - club.min_share
        return departures >= club.min_departures and (
            margin > 0 if club.strict else margin >= 0
        )

    rows = rows_of(club_shortfall(spark, source, club=club))
    assert len(rows) >= 2
    for _, _, n, on_time, to_add, to_convert in rows:
        assert to_add == next(
            (x for x in range(99) if qualifies(n + x, on_time + x)), None
        )
        assert to_convert == next(
            (x for x in range(n - on_time + 1) if qualifies(n, on_time + x)), None
        )


def test_evidence_export_contains_running_counts(spark, source, output):
    club_evidence_export(spark, source, club=SMALL_CLUB, output=output)
    records = read_csv_records(output / "202007_Club_Evidence")
    actual = sorted(
        (r["logon_id"], r["departure_no"] + r["on_time_so_far"]) for r in records
    )
    assert actual == [
        *[("", counts) for counts in ("11", "22", "33", "44", "55")],
        *[("101", counts) for counts in ("11", "22", "33", "43")],
    ]


def test_editions_differ_at_share_threshold_and_on_unknown_users(run):
    operator_counts = [(1, 716, 84), (2, 717, 83), (3, 674, 0), (99, 675, 0)]
    facts = [
        row
        for counts in operator_counts
        for row in make_operator_facts("2020-07-05", *counts)
    ]
    assert run(rule_reconciliation, facts) == [
        ("202007", None, None, 675, 675, 0, 0, True, False),
        ("202007", "Baker, B", "102", 800, 717, 800, 717, True, True),
        ("202007", "Zane, Z", "101", 800, 716, 800, 716, True, False),
    ]


def test_grid_counts_operators_at_threshold_as_non_strict_members_only(run):
    facts = make_operator_facts("2020-07-05", 1, 716, 84) + make_operator_facts(
        "2020-07-05", 2, 270, 30
    )
    grid = {row[1:3]: row[3:] for row in run(club_threshold_grid, facts)}
    shares = (850, 895, 900, 950)
    assert [grid[300, share] for share in shares] == [
        (2, 2, 2),
        (2, 2, 1),
        (2, 1, 0),
        (2, 0, 0),
    ]
    assert [grid[675, share] for share in shares] == [
        (1, 1, 1),
        (1, 1, 0),
        (1, 0, 0),
        (1, 0, 0),
    ]
    assert len(grid) == 16 and grid[900, 850] == (0, 0, 0)


def test_difficult_assignment_lowers_expected_on_time_count(run):
    hard_facts = make_operator_facts("2020-07-05", 1, 2, 2) + make_operator_facts(
        "2020-07-05", 2, 0, 4
    )
    easy_fact = fact(at="09:00", user_key=2)
    late_route_fact = fact(secs=300, user_key=3, route_key=2)
    assert run(route_adjusted_operators, [*hard_facts, easy_fact, late_route_fact]) == [
        ("Baker, B", "102", 5, 1, 2.0, 0.5),
        ("Cole, C", "103", 1, 0, 0.0, None),
        ("Zane, Z", "101", 4, 2, 1.0, 2.0),
    ]
