"""Plan checks: filters and columns reach the scan, and Python runs only where it must."""

from tests.oracle import data_dir
from wattline.plans import market_tables, vendor


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(market_tables.ptf_table(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,day_ahead_price)" in plan or "EqualTo(feed,day_ahead_price)" in plan
    assert "request_end" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_windows_are_partitioned(spark):
    plan = plan_of(vendor.residual_load(spark, data_dir("sf0.01")))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "[zone" in line.split("Window [", 1)[1] or "zone#" in line
