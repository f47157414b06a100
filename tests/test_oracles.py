"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same, data_dir, duck
from wattline.plans import (daily_runs, features, loads
                            )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_daily_runs_match_reference_sql(spark):
    """On the smallest tables, as every past day is a run of its own."""
    small = data_dir("sf0.001")
    assert_same(daily_runs.daily_market_runs(spark, small), duck(small), daily_runs.DAILY_MARKET_RUNS_SQL)
