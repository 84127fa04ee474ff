"""Test reporting months, date and time arithmetic, and percentage formatting."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from punctua.functions.dates import timestamp_literal, date_range, seconds_between
from punctua.functions.punctuality import format_percent, safe_ratio
from punctua.periods import Month, Period
from punctua.rules import ClubRule
from tests.comparing import rows_of


def test_every_run_date_maps_to_previous_calendar_month():
    for offset in range(731):
        run_date = date(2020, 1, 1) + timedelta(days=offset)
        month = Month.before(run_date)
        assert (month.start.day, month.end) == (1, run_date.replace(day=1))
        assert 28 <= month.days <= 31
        assert month.with_prior().months() == [Month.before(run_date, 2), month]
        assert Month.parse(month.stamp) == month


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="cannot end"):
        Period(date(2020, 2, 1), date(2020, 1, 1))
    with pytest.raises(ValueError, match="fraction"):
        ClubRule(min_share=89.5)


def test_format_percent_rounds_half_to_even_after_division(spark):
    percent_df = spark.range(201).select(
        "id", format_percent(safe_ratio("id", lit(200)))
    )
    assert rows_of(percent_df) == [(n, f"{round(n / 200 / 0.01)}%") for n in range(201)]


@pytest.mark.parametrize("offset", [-1.5, -1, -0.000001, 0, 0.999999, 2400])
def test_seconds_between_rounds_down_and_ignores_daylight_saving(spark, offset):
    start = datetime(2020, 3, 8, 2, 30)
    seconds = seconds_between(
        timestamp_literal(start), timestamp_literal(start + timedelta(seconds=offset))
    )
    assert spark.range(1).select(seconds).first()[0] == math.floor(offset)


def test_reversed_date_range_is_empty(spark):
    start = lit(date(2020, 2, 28))
    end = lit(date(2020, 3, 1))
    ranges_df = spark.range(1).select(date_range(start, end), date_range(end, start))
    assert rows_of(ranges_df) == [([date(2020, 2, 28), date(2020, 2, 29)], [])]
