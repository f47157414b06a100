"""Periods of market values, on hand-worked responses made up for these tests."""

import datetime as dt
import json

from wattline.plans import market_history
from wattline.plans.market_history import value_periods

D = dt.datetime


def test_tasks_grow_with_the_bodies(spark, monkeypatch):
    monkeypatch.setattr(market_history, "SHARE", 100)
    row = (1, "day_ahead_price", "Z", "2024-03-01", D(2024, 3, 1), 200, "x" * 5000)
    table = spark.createDataFrame([row], "response_id long, feed string, zone string, request_start string, fetched_at timestamp_ntz, status int, body string")
    assert value_periods(table).rdd.getNumPartitions() == 51


def test_periods_of_values(spark):
    def response(i, minute, *values, status=200):
        items = [{"date": f"2024-03-01T0{h}:00:00+03:00", "hour": "x", "price": v} for h, v in values]
        return i, "day_ahead_price", "Z", "2024-03-01", D(2024, 3, 1, 0, minute), status, json.dumps({"items": items})

    rows = [response(1, 0, (0, 5), (1, 7)), response(2, 10, (0, "5.0"), (1, 8), (1, None)), response(3, 20, (0, 9), status=500),
            response(4, 30, (1, None)), response(5, 40, (0, 1)), response(6, 40, (0, 5), (1, 7))]
    table = spark.createDataFrame(rows[::-1] + rows[:2], "response_id long, feed string, zone string, request_start string, fetched_at timestamp_ntz, status int, body string")
    got = {(r["date"].hour, r["known_from"].minute, r["value"], r["known_to"] and r["known_to"].minute) for r in value_periods(table).collect()}
    assert got == {(0, 0, 5.0, 30), (0, 40, 5.0, None), (1, 0, 7.0, 10), (1, 10, None, 40), (1, 40, 7.0, None)}
