"""Outage records, revisions and point-in-time inputs, worked by hand. All inputs are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.operators.asof import join_as_known
from wattline.plans.features import holdout_split, spliced_target

D = dt.datetime
RESPONSE = "response_id long, feed string, zone string, request_start string, fetched_at timestamp_ntz, status int, body string"


def response(i, feed, start, fetched, field, values):
    """One response with hourly values from the request's first hour on."""
    items = ", ".join(f'{{"date": "{start + dt.timedelta(hours=h):%Y-%m-%dT%H:%M:%S}+03:00", "{field}": {"null" if v is None else v}}}'
                      for h, v in enumerate(values))
    return i, feed, "Z", f"{start:%Y-%m-%dT%H:%M:%S}+03:00", fetched, 200, f'{{"items": [{items}]}}'


def test_spliced_target_is_as_each_run_knew_it(spark):
    day = lambda n, h=0: D(2024, 1, n, h)
    rows = [response(1, "order_summary_up", day(1), day(2, 1), "net", [5, 0]), response(2, "order_summary_up", day(1), day(4, 1), "net", [99, 99]),
            response(3, "order_summary_up", day(3), day(3, 23), "net", [7, 7]),      # yesterday, but fetched before the run day
            response(4, "order_summary_up", day(3), day(4, 2), "net", [1, 0, 2, None, 0])]
    got = spliced_target(spark.createDataFrame(rows, RESPONSE), dt.date(2024, 1, 4)).orderBy("date").collect()
    assert [(r["date"], r["system_direction"], r["part"]) for r in got] == [
        (day(1, 0), 5.0, "stored"), (day(1, 1), 0.0, "stored"), (day(3, 0), 1.0, "fresh"), (day(3, 1), 0.0, "fresh"), (day(3, 2), 2.0, "fresh")]


def test_join_as_known(spark):
    moments = spark.createDataFrame([("A", 5, "x"), ("A", 1, "y"), ("B", 9, "z"), (None, 9, "n")], "k string, at int, name string")
    facts = spark.createDataFrame([("A", 2, 7), ("A", 5, 3), ("A", 6, 99), (None, 1, 1), ("C", 1, 1)], "k string, known int, v int")
    got = {r["name"]: (r["latest"], r["most"]) for r in join_as_known(moments, facts, ["k"], "at", "known", {
        "latest": F.struct("known", "v"), "most": F.col("v")}).collect()}
    assert got == {"x": ((5, 3), 7), "y": (None, None), "z": (None, None), "n": (None, None)}


@pytest.fixture(scope="module")
def market(spark):
    """Ten days of prices and a target that repeats every day but for a step on the last two."""
    rows = []
    for n in range(1, 11):
        start = D(2024, 1, n)
        rows.append(response(n, "day_ahead_price", start, start, "price", [10] * 24))
        if n < 10:
            rows.append(response(100 + n, "order_summary_up", start, start, "net", [h + 1 + 10 * (n >= 8) for h in range(24)]))
    return spark.createDataFrame(rows, RESPONSE)


def test_holdout_reaches_to_the_last_price(spark, market, tmp_path):
    market.write.parquet(f"{tmp_path}/market_responses.parquet")
    counts = {r["split"]: (r["count"], r["last"]) for r in holdout_split(spark, str(tmp_path)).groupBy("split").agg(
        F.count("*").alias("count"), F.max("date").alias("last")).collect()}
    assert counts == {"train": (144, D(2024, 1, 6, 23)), "val": (72, D(2024, 1, 9, 23)), "test": (24, D(2024, 1, 10, 23))}
