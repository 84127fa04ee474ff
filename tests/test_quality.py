"""Test the data quality checks against hand-computed results."""

from datetime import date, datetime, timedelta

from punctua.plans.quality.coverage import (
    daily_volume_check,
    date_coverage,
    route_coverage_gaps,
)
from punctua.plans.quality.feeds import (
    clock_faults,
    load_lag_profile,
    unmeasured_vehicles,
)
from punctua.plans.quality.integrity import key_integrity_audit, repeated_rows_impact
from punctua.plans.quality.legacy_windows import legacy_window_audit
from punctua.plans.quality.missing_stops import missing_timepoints
from punctua.plans.quality.staff import operator_identity_groups, overlapping_logons
from tests.building import make_date_rows, fact, write_warehouse
from tests.comparing import rows_of


def date_range(start, end):
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def test_date_coverage_lists_missing_days_in_leap_year(spark, tmp_path):
    days = set(date_range(date(2020, 2, 1), date(2020, 3, 30))) - {date(2020, 3, 9)}
    facts = [fact(day, None, pattern_key=2) for day in days]
    months = rows_of(date_coverage(spark, write_warehouse(tmp_path, facts)))
    assert len(months) == 12
    assert months[0][:4] == ("202001", 31, 0, False)
    assert months[1] == ("202002", 29, 29, True, "")
    assert months[2] == ("202003", 31, 29, False, "2020-03-09,2020-03-31")


def test_volume_check_flags_doubled_partial_and_empty_days(spark, tmp_path):
    holiday = date(2020, 7, 3)
    saturday = date(2020, 8, 8)
    empty_day = date(2020, 6, 30)
    partial_day = date(2020, 7, 15)
    days = date_range(date(2020, 6, 1), date(2020, 8, 14))
    row_counts = {day: 10 if day.weekday() < 5 else 6 for day in days}
    row_counts |= {holiday: 12, saturday: 12, empty_day: 0, partial_day: 4}
    dates = [
        (key, day, "Holiday" if day == holiday else day_type)
        for key, day, day_type in make_date_rows()
    ]
    facts = [fact(day) for day, count in row_counts.items() for _ in range(count)]

    result = rows_of(
        daily_volume_check(spark, write_warehouse(tmp_path, facts, dates=dates))
    )
    assert [row[0] for row in result] == days
    assert [row for row in result if row[-1] != "normal"] == [
        (empty_day, "Weekday", 0, 39, 10.0, 0.0, "low"),
        (holiday, "Holiday", 12, 0, None, None, "too_few_peers"),
        (partial_day, "Weekday", 4, 38, 10.0, 0.4, "low"),
        (saturday, "Saturday", 12, 4, 6.0, 2.0, "high"),
    ]


def test_clock_faults_are_distinguished_from_real_delays(spark, tmp_path):
    variances = [
        0,
        1800,
        2000,
        3600 + 299,
        3600 + 300,
        -3600 - 59,
        86_400 - 60,
        -86_400,
        4501,
    ]
    facts = [fact(secs=secs) for secs in variances] + [fact(secs=1800, vehicle_key=2)]
    faults_df = clock_faults(spark, write_warehouse(tmp_path, facts))
    assert rows_of(faults_df) == [(1, "202007", 9, 7, 3, 2, 3)]


def test_missing_timepoints_reports_stops_served_by_most_trips_in_pattern(
    spark, tmp_path
):
    # Stop 5 appears in exactly half of the four trips, so it is not an expected stop.
    trips = {1: [1, 2, 5, 900], 2: [2, 5, 900], 3: [1, 900, 900], 4: [1, 2]}
    timepoints = {(1, 1): 30, (3, 1): 20, (1, 900): 50, (2, 900): 50, (3, 900): 40}
    facts = [
        fact(
            secs=None,
            trip_key=trip,
            stop_sequence=stop,
            timepoint_key=timepoints.get((trip, stop)),
        )
        for trip, stops in trips.items()
        for stop in stops
    ]
    assert rows_of(missing_timepoints(spark, write_warehouse(tmp_path, facts))) == [
        (1, 2, 1, 20, "start", 1),
        (1, 3, 2, None, "middle", 1),
        (1, 4, 900, 50, "end", 1),
    ]


def test_legacy_offset_windows_cover_zero_one_or_two_months(run):
    days = ["2020-06-30", *["2020-07-01"] * 2, *["2021-01-31"] * 4, *["2021-02-01"] * 8]
    result = run(legacy_window_audit, [*map(fact, days), fact(date_key=-1)])
    windows = {(str(row[0]), row[1]): (*map(str, row[2:6]), *row[6:]) for row in result}
    expected = {
        ("2020-08-15", "offset_30"): (
            "2020-06-01",
            "2020-07-01",
            "2020-08-01",
            "202007",
            1,
            2,
            1,
        ),
        ("2020-08-15", "offset_59"): (
            "2020-06-01",
            "2020-06-01",
            "2020-07-01",
            "202006",
            1,
            1,
            0,
        ),
        ("2020-08-31", "offset_30"): (
            "2020-07-01",
            "2020-08-01",
            "2020-08-01",
            "202008",
            0,
            0,
            2,
        ),
        ("2021-03-01", "offset_30"): (
            "2020-12-01",
            "2021-01-01",
            "2021-03-01",
            "202101",
            2,
            12,
            0,
        ),
    }
    assert {key: windows[key] for key in expected} == expected


def test_coverage_gaps_combine_all_keys_of_a_route(run):
    route_days = [(1, 1), (1, 2), (1, 6), (2, 1), (3, 2), (2, 3), (98, 1), (99, 3)]
    facts = [
        fact(date(2020, 7, day), None, route_key=route) for route, day in route_days
    ]
    assert run(route_coverage_gaps, facts) == [
        (None, date(2020, 7, 2), date(2020, 7, 2), 1),
        (2, date(2020, 7, 3), date(2020, 7, 5), 3),
    ]


def test_invalid_keys_are_counted_per_dimension(run):
    facts = [
        fact(),
        fact(pattern_key=None, user_key=None),
        fact(date_key=-1, route_key=9),
    ]
    users = [(1, "1", "A")] * 3 + [(2, "2", "B")] * 2
    dates = make_date_rows(date(2020, 7, 1), 5)
    assert run(key_integrity_audit, facts, users=users, dates=dates) == [
        ("dim_date", 0, 1, 0, 3, 0, 4),
        ("dim_pattern", 1, 0, 0, 3, 0, 2),
        ("dim_route", 0, 1, 0, 3, 0, 3),
        ("dim_user", 1, 1, 2, 7, 2, 1),
    ]


def test_duplicate_facts_change_club_membership_in_both_directions(run):
    on_time = fact()
    late = fact(secs=300, user_key=2)
    superseded = fact(user_key=3)
    facts = [fact(user_key=user) for user in (1, 2) for _ in range(673)] + [
        fact(user_key=2)
    ]
    newer = fact("2020-08-01", user_key=3, adherence_key=superseded["adherence_key"])
    assert run(
        repeated_rows_impact,
        [*facts, on_time, on_time, *[late] * 100, superseded, newer],
    ) == [
        ("Baker, B", "102", 774, 674, 675, 674, False, True),
        ("Cole, C", "103", 1, 1, 0, 0, False, False),
        ("Zane, Z", "101", 675, 675, 674, 674, True, False),
    ]


def test_unmeasured_streak_spans_idle_days_and_ends_on_half_measured_day(run):
    days = {1: [None], 5: [None, None, 0], 6: [None, 0], 7: [None], 8: [None]}
    facts = [
        fact(date(2020, 7, day), secs)
        for day, variances in days.items()
        for secs in variances
    ]
    assert run(
        unmeasured_vehicles, [*facts, fact(vehicle_key=2), fact(vehicle_key=None)]
    ) == [
        (1, 8, 6, 5, 4, 2, date(2020, 7, 1)),
        (2, 1, 0, 1, 0, 0, None),
    ]


def test_load_lag_reports_days_until_99_percent_loaded(run):
    lags = [-1, *[1] * 96, 7, 8, 30]
    facts = [
        fact(loaded_at=datetime(2020, 7, 1, 23, 59) + timedelta(days=lag))
        for lag in lags
    ]
    assert run(load_lag_profile, facts) == [(date(2020, 7, 1), 100, 97, 98, 30, 8)]


def test_logon_overlap_requires_different_vehicles_and_positive_duration(run):
    logons = [
        (2, 1, "08:00", "09:00"),
        (1, 2, "08:30", "10:00"),
        (1, 3, "09:00", "09:30"),
    ]
    facts = [
        fact(at=at, user_key=user, vehicle_key=vehicle, trip_key=trip)
        for user in (1, 99)
        for vehicle, trip, *times in logons
        for at in times
    ]
    overlap = datetime(2020, 7, 1, 8, 30), datetime(2020, 7, 1, 9)
    assert run(overlapping_logons, facts) == [(1, 1, 2, 2, 1, *overlap)]


def test_identity_groups_link_logon_and_name_changes_transitively(run):
    users = [
        (5, "01", "Ash"),
        (3, "02", "Ash"),
        (4, "02", "Oak"),
        (6, "1", ""),
        (7, None, ""),
    ]
    facts = [fact(user_key=user) for user in (5, 4, 4, 6, None)]
    assert run(operator_identity_groups, facts, users=[*users, (None, "1", "Oak")]) == [
        *[(key, 3, 3, 3) for key in (3, 4, 5)],
        (6, 6, 1, 1),
        (7, 7, 1, 0),
    ]
