"""A randomized warehouse covering the edge cases its schema allows. All data is synthetic.

Keys include collisions, duplicates, zeros, nulls and boundary values. Timestamps include ties,
fractional seconds and values in a DST gap. Text is deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.building import make_date_rows, date_key, write_warehouse

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

DAYS = [
    *[
        "2019-12-30",
        "2019-12-31",
        "2020-01-01",
        "2020-01-31",
        "2020-03-08",
        "2020-03-09",
    ],
    *["2020-06-01", "2020-06-02", "2020-06-10", "2020-06-30"],
    *[
        "2020-07-01",
        "2020-07-02",
        "2020-07-07",
        "2020-07-28",
        "2020-07-29",
        "2020-07-31",
    ],
    *["2020-08-01", "2020-08-14", "2020-08-15", "2020-11-01"],
]
# A second surrogate key for a date already in the dimension.
SPARE_DATE = (20_000, date(2020, 7, 7), None)

EDGE_CASE_STAFF = [
    (0, "007", "Quorvane, Ilzabet"),
    (1, "008", "Quorvane, Ilzabet"),
    (1, "008", "Quorvane, Ilzabet"),
    (2, "7", '#1 "Ace",\r\nof\\ 🚌'),
    (2, None, "ｚ wide"),
    (3, "", ""),
    (4, None, None),
    (5, "NA", "NA"),
    (6, "7", "quorvane, ilzabet"),
    (7, "009", "Quorvane, Ilzabet "),
    (8, "", "🚌"),
    (None, "007", " Nobody\r"),
    (LONG_MAX, "009", "Last\nLine"),
    (LONG_MIN, "010", "Last\nLine"),
]
EDGE_CASE_PATTERNS = [
    (0, 0, 'a, "b"\nc', "Inbound", datetime(2020, 3, 8, 2, 30)),
    (1, 0, "", "Outbound"),
    (2, 0, None, "Outbound"),
    (2, 0, None, None),
    (3, 0),
    (3, 1),
    (4, 1),
    (5, None),
    (6, 2),
    (6, None),
    (7, 0),
    (7, 0),
    (None, 0),
]
EDGE_CASE_ROUTES = [
    (0, 10),
    (1, 2),
    (2, 2),
    (3, None),
    (4, -1),
    (4, INT_MAX),
    (5, 0),
    (None, 7),
    (6, 99),
]
EDGE_CASE_FIELDS = [
    *[
        "",
        "NA",
        '"NA"',
        '""',
        '"',
        '"5"',
        '""5""',
        "-",
        "+5",
        " 5",
        "5 ",
        "5\n",
        "5.0",
        "1e3",
        "٥",
    ],
    *["-0", "0" * 30 + "7", "adherence_key", '"adherence_key"', "na"],
    *map(
        str,
        [INT_MIN, INT_MIN - 1, INT_MAX, INT_MAX + 1, LONG_MIN, LONG_MAX, LONG_MAX + 1],
    ),
]


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, chance: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_fact(rng: random.Random) -> dict:
    day = datetime.fromisoformat(rng.choice(DAYS))
    user = _maybe_edge_case(
        rng, rng.choice([0, 1, 2, 2, -1, -1]), 3, 4, 5, 6, 8, None, LONG_MAX, chance=0.2
    )
    vehicle = _maybe_edge_case(rng, rng.randrange(4), None, 8, 9, LONG_MIN)
    trip, stop = rng.randrange(900), rng.randrange(6)
    timepoint = _maybe_edge_case(rng, trip % 12 * 4 + stop, None, LONG_MAX, chance=0.02)
    is_rush_trip = trip % 40 == 0
    off_schedule_prob = (
        0.8
        if is_rush_trip
        else 0.25 if timepoint in range(8, 16) or user == 3 else 0.03
    )
    on_time_secs = _maybe_edge_case(rng, rng.randrange(-59, 300), -59, 299)
    secs = _maybe_edge_case(
        rng, on_time_secs, -60, 300, 301, 420, 600, 900, chance=off_schedule_prob
    )
    secs = _maybe_edge_case(
        rng, secs, -120, -1800, 1801, 3650, -86400, INT_MIN, INT_MAX, chance=0.01
    )
    secs = _maybe_edge_case(rng, secs, None, chance=0.55 if vehicle == 9 else 0.04)
    base_time = day + timedelta(minutes=trip % 40 * 7 + stop * 3)
    offsets = [
        timedelta(microseconds=1),
        timedelta(seconds=-0.5),
        timedelta(minutes=30),
    ]
    scheduled = _maybe_edge_case(
        rng, base_time, None, *[base_time + offset for offset in offsets]
    )
    return {
        "adherence_key": _maybe_edge_case(
            rng, rng.randrange(60_000), 0, LONG_MIN, LONG_MAX, chance=0.01
        ),
        "date_key": _maybe_edge_case(
            rng, date_key(day.date()), None, -1, SPARE_DATE[0]
        ),
        "pattern_key": _maybe_edge_case(
            rng, rng.randrange(4), 4, 5, 6, -1, None, chance=0.1
        ),
        "user_key": user,
        "route_key": _maybe_edge_case(rng, rng.randrange(6), None, -1),
        "depart_time_variance_secs": secs,
        "trip_key": _maybe_edge_case(rng, trip + day.day % 3 * 1000, None, LONG_MAX),
        "vehicle_key": vehicle,
        "timepoint_key": timepoint,
        "stop_sequence": _maybe_edge_case(
            rng, stop + [1, -3, 1021, INT_MIN, INT_MAX - 5][trip % 5], None
        ),
        "scheduled_at": _maybe_edge_case(
            rng, scheduled, datetime(1969, 12, 31, 23, 59), chance=0.002
        ),
        "loaded_at": day
        + timedelta(days=_maybe_edge_case(rng, rng.randrange(2), -3, 7, 8, 40)),
    }


def _random_regular_fact(rng: random.Random) -> dict:
    """Generate a fact for the one pattern whose few trips mostly share the same stops."""
    return _random_fact(rng) | {
        "pattern_key": 7,
        "trip_key": rng.randrange(16),
        "stop_sequence": rng.choice([INT_MIN, -1, 255, 256, 700, INT_MAX, None]),
        "timepoint_key": rng.choice([None, None, 1, 2, LONG_MIN]),
    }


def _random_correction(rng: random.Random, key: int, target_fact: dict) -> tuple:
    boundary_delays = [timedelta(days=-1), timedelta(0), timedelta(days=30)]
    delay = rng.choice(boundary_delays) + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1])
    )
    return (
        key,
        _maybe_edge_case(rng, target_fact["adherence_key"], None, -99),
        _maybe_edge_case(rng, rng.choice("UUD"), "u", "D ", "", None, chance=0.1),
        rng.choice([0, 2, 3, None]),
        rng.choice([0, 400, None]),
        target_fact["loaded_at"] + delay,
    )


def _random_export_line(rng: random.Random) -> str | None:
    num_fields = _maybe_edge_case(rng, 6, 0, 1, 5, 7, 9, chance=0.2)
    fields = [
        _maybe_edge_case(rng, str(rng.randrange(99)), *EDGE_CASE_FIELDS, chance=0.2)
        for _ in range(num_fields)
    ]
    return _maybe_edge_case(rng, ",".join(fields), None, chance=0.01)


def generate_hostile_tables(seed: int = 1, size: int = 24_000) -> dict[str, list]:
    """Generate the rows of each table, as keyword arguments for ``write_warehouse``."""
    rng = random.Random(seed)
    facts = [_random_fact(rng) for _ in range(size)]
    facts += rng.choices(facts[: size // 50], k=size // 20)
    rng.shuffle(facts)
    target_facts = facts[: size // 60]
    corrections = [
        _random_correction(rng, key, rng.choice(target_facts))
        for key in range(size // 30)
    ]
    corrections += rng.choices(corrections, k=size // 200)
    return {
        "facts": facts + [_random_regular_fact(rng) for _ in range(size // 200)],
        "users": EDGE_CASE_STAFF,
        "patterns": EDGE_CASE_PATTERNS,
        "routes": EDGE_CASE_ROUTES,
        "dates": [row for row in make_date_rows() if row[1] != date(2020, 7, 20)]
        + [SPARE_DATE],
        "corrections": corrections,
        "lines": [
            (f"export{line % 3}.csv", line, _random_export_line(rng))
            for line in range(size // 10)
        ],
    }


def write_hostile_warehouse(folder: Path) -> str:
    """Write the edge-case warehouse and return the source path to pass to a job."""
    return write_warehouse(folder, **generate_hostile_tables())
