"""Approximate aggregates against their exact counterparts."""

import math

from tests.oracle import data_dir, duck
from wattline.plans.prices import PRICE_SPINE_SQL, price_percentile_rows, spine_rows
from wattline.sources.tables import read_table


def test_percentiles_are_present_prices_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    groups = {}
    for zone, month, p in con.execute(f"select zone, strftime(date, '%Y-%m'), ptf from ({PRICE_SPINE_SQL}) where ptf is not null").fetchall():
        groups.setdefault((zone, month), []).append(p)
    got = price_percentile_rows(spine_rows(read_table(spark, folder, "market_responses"))).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["zone"], r["month"])])
        n = len(vals)
        for level, v in zip((0.05, 0.5, 0.95), (r["p05"], r["p50"], r["p95"])):
            exact_rank = max(1, math.ceil(level * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "value is not a price of the group"
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
