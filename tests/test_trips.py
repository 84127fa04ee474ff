"""Test the trip and vehicle jobs against hand-computed results."""

from datetime import date, datetime

from punctua.plans.trips.progress import segment_delay_gain, trip_outcomes
from punctua.plans.trips.supply import service_supplied
from punctua.plans.trips.transfers import missed_connections
from punctua.plans.trips.vehicles import (
    headway_bunching,
    late_episodes,
    layover_recovery,
)
from tests.building import PATTERN_FLAGS, fact, write_warehouse
from tests.comparing import rows_of


def make_trip_facts(trips):
    return [
        fact(secs=secs, trip_key=trip, stop_sequence=stop, timepoint_key=10 * stop)
        for trip, variances in trips.items()
        for stop, secs in enumerate(variances, 1)
    ]


def test_trips_are_classified_by_outcome(spark, tmp_path):
    trips = {
        1: [0, 299],
        2: [300, 0, 400],
        3: [-60, 300],
        4: [0, 300, 0],
        5: [0, -60],
        6: [900, 0],
    }
    resent_fact = fact(secs=5, trip_key=6, loaded_at=datetime(2020, 7, 5))
    source = write_warehouse(tmp_path, [*make_trip_facts(trips), resent_fact])
    assert rows_of(trip_outcomes(spark, source)) == [
        (1, 2, 0, 299, "on_time"),
        (2, 3, 300, 400, "stayed_late"),
        (3, 2, -60, 300, "fell_late"),
        (4, 3, 0, 0, "recovered"),
        (5, 2, 0, -60, "ran_early"),
        (6, 2, 5, 0, "on_time"),
    ]


def test_segment_delay_gain_uses_only_adjacent_measured_stops(spark, tmp_path):
    trips = {1: [0, 100, 90], 2: [10, 310, 400], 3: [0, None, 50]}
    assert rows_of(
        segment_delay_gain(spark, write_warehouse(tmp_path, make_trip_facts(trips)))
    ) == [
        (10, 20, 2, 200.0, 100, 1),
        (20, 30, 2, 40.0, -10, 0),
    ]


def test_delay_propagates_across_short_layover(spark, tmp_path):
    stops = [
        *[(1, "08:00", 0), (1, "08:58", 400), (2, "09:00", 300), (2, "09:30", 500)],
        *[(3, "09:45", 0), (3, "10:15", 0), (4, "10:30", 350)],
    ]
    facts = [fact(secs=secs, at=at, trip_key=trip) for trip, at, secs in stops]
    layovers_df = layover_recovery(spark, write_warehouse(tmp_path, facts))
    assert rows_of(layovers_df) == [(2, 1, 1, 1), (15, 2, 1, 0)]


def test_late_episode_spans_hour_boundary(spark, tmp_path):
    stops = [
        ("08:40", 0),
        ("08:50", 300),
        ("09:05", 700),
        ("09:10", 299),
        ("11:00", 310),
    ]
    facts = [
        fact(secs=secs, at=at, timepoint_key=n) for n, (at, secs) in enumerate(stops)
    ]
    times = [row["scheduled_at"] for row in facts]
    assert [
        row[2:]
        for row in rows_of(late_episodes(spark, write_warehouse(tmp_path, facts)))
    ] == [
        (times[1], times[2], 1, 2, 700, True),
        (times[4], times[4], 4, 1, 310, False),
    ]


def test_headways_detect_bunching_and_overtaking(spark, tmp_path):
    # Scheduled headways are 600 seconds; actual headways are 150, 1100, 100, 1300 and -100.
    readings = zip(
        ["08:30", "08:40", "08:50", "09:00", "09:10", "09:20"], [450, 0, 500, 0, 700, 0]
    )
    facts = [
        fact(secs=secs, at=at, trip_key=n) for n, (at, secs) in enumerate(readings)
    ]
    headways_df = headway_bunching(spark, write_warehouse(tmp_path, facts))
    assert rows_of(headways_df) == [(1, 1, 5, 2, 1, 570.0)]


def test_connections_match_first_departure_in_transfer_window(spark, tmp_path):
    facts = [
        fact("2020-07-01", 300, "23:50", route_key=1),
        # Route 2's first visit is before the window. Of the next two, the lower trip key departs early.
        fact("2020-07-01", 900, "23:51:59", route_key=2),
        fact("2020-07-01", -60, "23:52", route_key=2, trip_key=5),
        fact("2020-07-01", 900, "23:52", route_key=2, trip_key=6),
        # Route 3 departs at the same time as route 1's feeder; route 4 is one second past its window.
        fact("2020-07-02", -1500, "00:20", route_key=3),
        fact("2020-07-02", 0, "00:20:01", route_key=4),
    ]
    assert rows_of(missed_connections(spark, write_warehouse(tmp_path, facts))) == [
        (1, 1, 2, 1, 1, 1, 1),
        (1, 1, 3, 1, 0, 0, 0),
        (1, 2, 3, 3, 2, 2, 2),
        (1, 2, 4, 3, 0, 0, 0),
    ]


def test_service_counts_overlaps_once_and_finds_first_peak(spark, tmp_path):
    def make_trip(vehicle_key, trip_key, start, end, pattern=1, day="2020-03-08"):
        keys = {"vehicle_key": vehicle_key, "trip_key": trip_key}
        first_stop = fact(day, None, start, pattern_key=2, **keys)
        return [
            first_stop,
            first_stop,
            fact(day, None, end, pattern_key=pattern, **keys),
        ]

    past_midnight = fact(
        "2020-03-08", vehicle_key=3, scheduled_at=datetime(2020, 3, 9, 0, 10)
    )
    facts = [
        *make_trip(1, 1, "01:30", "02:00", pattern=2),
        *make_trip(1, 2, "01:50", "02:30"),
        *make_trip(1, 3, "02:20", "03:00", pattern=None),
        *make_trip(2, 1, "02:15:00.9", "02:16:00.1"),
        *make_trip(2, 2, "02:40", "03:00"),
        *make_trip(3, 2, "03:00", "03:10"),
        *make_trip(3, 1, "23:50", "23:55"),
        past_midnight,
        *make_trip(4, 1, "02:15:30", "02:15:30"),
        *make_trip(None, 1, "02:00", "04:00"),
        *make_trip(1, 1, "08:00", "08:01", pattern=3, day="2020-03-09"),
    ]
    source = write_warehouse(tmp_path, facts, patterns=[*PATTERN_FLAGS, (1, 0)])
    assert rows_of(service_supplied(spark, source)) == [
        (
            date(2020, 3, 8),
            4,
            7,
            60 * (70 + 21 + 30),
            60 * 20,
            2,
            datetime(2020, 3, 8, 2, 15),
        ),
        (date(2020, 3, 9), 1, 0, 0, 60, 0, None),
    ]
