"""Builders for small test warehouses. All names and figures are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from punctua.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
FACT_COLUMNS = {
    "adherence_key": "bigint",
    **schemas.FACTS.columns,
    "coordinate_list": "string",
    "timepoint_geom": "binary",
}

STAFF = (
    (1, "101", "Zane, Z"),
    (2, "102", "Baker, B"),
    (3, "103", "Cole, C"),
    (4, "104", "Cole, C"),
    (5, "105", 'de Vry, "D"'),
    (6, "105", 'de Vry, "D"'),
    (7, "107", "Idle, I"),
)
PATTERN_FLAGS = ((1, 0), (2, 1), (3, None), (None, 0))
ROUTE_NUMBERS = ((1, 2), (2, 10), (3, 10), (4, 8))

_event_keys = count(1)


def date_key(day: date | str) -> int:
    """Return a date's surrogate key. Like a real key, it is opaque and not in date order."""
    return date.fromisoformat(str(day)).toordinal() * 7919 % 10007


def make_date_rows(
    start_date: date = date(2019, 11, 1), days: int = 500
) -> list[tuple]:
    """Build rows for the date dimension."""
    day_types = ["Weekday"] * 5 + ["Saturday", "Sunday"]
    dates = (start_date + timedelta(days=offset) for offset in range(days))
    return [(date_key(day), day, day_types[day.weekday()]) for day in dates]


def fact(
    day: date | str = "2020-07-01", secs: int | None = 0, at: str = "08:00", **values
) -> dict:
    """Build an in-service fact with a new event key, loaded on its service day."""
    defaults = {
        "adherence_key": next(_event_keys),
        "date_key": date_key(day),
        "depart_time_variance_secs": secs,
        "scheduled_at": datetime.fromisoformat(f"{day} {at}"),
        "loaded_at": datetime.fromisoformat(f"{day} 23:00"),
    }
    dimensions = ("pattern", "user", "route", "trip", "vehicle", "timepoint")
    return {
        **defaults,
        **{f"{name}_key": 1 for name in dimensions},
        "stop_sequence": 1,
        **values,
    }


def add_parquet_file(
    source: str | Path, table: schemas.TableSchema, rows: Iterable[dict | Sequence]
) -> None:
    """Add one Parquet file to a table. Tuple rows fill the leading columns; the rest are null."""
    columns = FACT_COLUMNS if table is schemas.FACTS else table.columns
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    folder = Path(source) / f"{table.name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(folder.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"_{name}")
    (folder / f"_{name}").rename(folder / name)


def write_warehouse(
    folder: Path,
    facts: Iterable[dict],
    users: Iterable = STAFF,
    patterns: Iterable = PATTERN_FLAGS,
    routes: Iterable = ROUTE_NUMBERS,
    dates: Iterable | None = None,
    corrections: Iterable = (),
    lines: Iterable = (),
) -> str:
    """Write all seven tables under ``folder`` and return the source path to pass to a job."""
    source = folder / "warehouse"
    add_parquet_file(source, schemas.FACTS, facts)
    add_parquet_file(
        source, schemas.DATES, make_date_rows() if dates is None else dates
    )
    add_parquet_file(source, schemas.USERS, users)
    add_parquet_file(source, schemas.PATTERNS, patterns)
    add_parquet_file(source, schemas.ROUTES, routes)
    add_parquet_file(source, schemas.CORRECTIONS, corrections)
    add_parquet_file(source, schemas.EXPORT_LINES, lines)
    return str(source)
