"""Test that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest

from punctua.plans.sketches.summaries import (
    approx_distinct_trips,
    approx_variance_quantiles,
    estimate_distinct,
)
from tests.building import fact, write_warehouse
from tests.comparing import run_sql, sort_rows, rows_of


@pytest.mark.parametrize("warehouse", ["sample", "hostile", "empty"])
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, warehouse
):
    source = request.getfixturevalue(warehouse)
    exact = run_sql(
        "SELECT user_report_label, logon_id, list(v) FROM operator_departures GROUP BY 1, 2",
        source,
    )
    estimates = {
        row[:2]: row[2:] for row in rows_of(approx_variance_quantiles(spark, source))
    }
    assert len(estimates) == len(exact)
    for label, logon, values in exact:
        (n, *quantiles), values = estimates[label, logon], np.array(values)
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.01) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * n - 1


@pytest.mark.parametrize("warehouse", ["large_sample", "hostile", "empty"])
def test_distinct_counts_are_within_five_percent(spark, request, warehouse, output):
    source = request.getfixturevalue(warehouse)
    exact = run_sql(
        """SELECT route_key, coalesce(month_stamp, 'ALL'), count(*), count(DISTINCT trip_key),
                  count(DISTINCT user_key), count(DISTINCT vehicle_key)
           FROM facts WHERE month_stamp IS NOT NULL GROUP BY route_key, ROLLUP (month_stamp)""",
        source,
    )
    estimates = rows_of(approx_distinct_trips(spark, source, output=output))
    for estimate, expected in zip(estimates, sort_rows(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)
    stored_df = spark.read.parquet(str(output / "route_month_summaries"))
    assert rows_of(estimate_distinct(stored_df)) == estimates


def test_distinct_counts_are_zero_for_all_null_keys(spark, tmp_path):
    source = write_warehouse(
        tmp_path, [fact(trip_key=None, user_key=None, route_key=None)]
    )
    estimates = rows_of(approx_distinct_trips(spark, source))
    assert estimates == [(None, "202007", 1, 0, 0, 1), (None, "ALL", 1, 0, 0, 1)]
