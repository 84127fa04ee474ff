"""Filter facts to departures: facts of in-service trips with a measured departure time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from punctua.functions.punctuality import VARIANCE
from punctua.operators.lookups import (
    broadcast_if_small,
    join_on_numeric_key,
    with_dates,
)
from punctua.periods import Period
from punctua.sources.schemas import DATES, FACTS, PATTERNS
from punctua.sources.warehouse import Warehouse


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to scans."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def _service_patterns(patterns: DataFrame) -> DataFrame:
    return broadcast_if_small(patterns).filter("deadhead_ind = 0")


def with_service_patterns(facts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Inner join facts to in-service patterns, producing one row per match.

    Facts with a deadhead flag, a null flag or an unknown pattern are dropped. Pattern columns whose
    names collide with fact columns get the suffix ``_pattern``.
    """
    fact_cols = {name.lower() for name in facts.columns} - {"pattern_key"}
    service_patterns = _service_patterns(patterns)
    for name in patterns.columns:
        if name.lower() in fact_cols:
            service_patterns = service_patterns.withColumnRenamed(
                name, f"{name}_pattern"
            )
    return join_on_numeric_key(facts, service_patterns, "pattern_key")


def to_departures(facts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Select the departures from batch or streaming facts, without deduplicating them."""
    return with_service_patterns(drop_null_rows(facts, VARIANCE), patterns)


def read_departures(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Read the departures in ``period``. Without a period, read all, including undated ones."""
    warehouse.check(FACTS, PATTERNS, *([DATES] if period else []))
    return to_departures(warehouse.facts(period), warehouse.patterns)


def get_dated_departures(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Return the departures that have a service day, adding its date, month and day type."""
    warehouse.check(FACTS, PATTERNS, DATES)
    return with_dates(read_departures(warehouse, period), warehouse.dates)


def get_in_service_facts(warehouse: Warehouse, *required_cols: str) -> DataFrame:
    """Return in-service facts with no nulls in ``required_cols``.

    This uses a semi join, so unlike departures the rows do not fan out on duplicate pattern keys.
    That suits jobs that track vehicle movement.
    """
    warehouse.check(FACTS, PATTERNS)
    facts = drop_null_rows(warehouse.facts(), *required_cols)
    return join_on_numeric_key(
        facts, _service_patterns(warehouse.patterns), "pattern_key", "semi"
    )


def get_in_service_readings(warehouse: Warehouse, *required_cols: str) -> DataFrame:
    """Return the rows of ``get_in_service_facts`` that have a measured variance."""
    return get_in_service_facts(warehouse, VARIANCE, *required_cols)
