"""Test that every job with a SQL definition returns the same results as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from punctua.definitions import load_definitions
from punctua.jobs import JOBS
from tests.comparing import assert_matches_sql, get_query_plan

DEFINITIONS = load_definitions()
WAREHOUSES = ("sample", "hostile", "empty")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(job, source):
        result_df = JOBS[job](spark, source)
        assert not re.search(
            "Cartesian|NestedLoop|Python|coordinate_list", get_query_plan(result_df)
        )
        return assert_matches_sql(result_df, DEFINITIONS[job], source)

    selected = [
        (item.callspec.params["job"], item.callspec.params["warehouse"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    sources = {
        warehouse: request.getfixturevalue(warehouse) for _, warehouse in selected
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (job, name): pool.submit(compare, job, sources[name]) for job, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", DEFINITIONS)
@pytest.mark.parametrize("warehouse", WAREHOUSES)
def test_job_matches_sql_definition(comparisons, job, warehouse):
    rows_compared = comparisons[job, warehouse].result()
    assert rows_compared > 0 or warehouse == "empty"
