"""Hand-worked cases for the semantic traps: small inputs built here, with odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions.numeric import round_float32
from wattline.operators.store import TableStore
from wattline.operators.sets import anti_join_null_safe
from wattline.operators.windows import trailing_mean, trim_trailing_zeros
from wattline.plans import loads
from wattline.plans.features import calendar_columns
from wattline.plans.vendor import band_target_day, latest_value_rows, null_forecasts
from wattline.sources.market import rejection_reason

D = dt.datetime


def test_replace_by_key_golden_and_rerun(spark, tmp_path):
    h = lambda i: D(2024, 1, 1, i)
    stored = spark.createDataFrame([("Z", h(0), 1.0), ("Z", h(1), 2.0)], "zone string, date timestamp_ntz, v double")
    batch = spark.createDataFrame([("Z", h(1), 5.0), ("Z", h(1), 6.0), ("Z", h(2), 7.0)],
                                  "zone string, date timestamp_ntz, v double")
    store = TableStore(spark, str(tmp_path))
    want = sorted([(h(0), 1.0), (h(1), 5.0), (h(1), 6.0), (h(2), 7.0)])
    for rows in (stored, batch, batch):
        with store.change() as change:
            change.replace("t", rows.withColumn("day", F.to_date("date")), ["zone", "date"])
        got = sorted((r["date"], r["v"]) for r in store.read("t").collect())
        assert got == want or rows is stored


def test_anti_join_null_equals_null(spark):
    stored = spark.createDataFrame([(None,), (1,)], "x int")
    batch = spark.createDataFrame([(1,), (None,), (3,), (3,)], "x int")
    assert sorted(r["x"] for r in anti_join_null_safe(batch, stored).collect()) == [3, 3]


def test_append_once_writes_nothing_for_a_stored_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change() as change:
        change.append("band", spark.createDataFrame([("Z", dt.date(2024, 1, 1), 1.0)], "zone string, day date, v double"), ["day"])
    batch = spark.createDataFrame([("Z", dt.date(2024, 1, 1), 2.0), ("Z", dt.date(2024, 1, 2), 3.0)],
                                  "zone string, day date, v double")
    with store.change() as change:
        new = change.missing("band", batch, ["zone", "day"], ["day"])
        assert [r["v"] for r in new.collect()] == [3.0]
        change.append("band", new, ["day"])
    with store.change() as change:
        assert change.missing("band", batch, ["zone", "day"], ["day"]).count() == 0
    assert sorted(r["v"] for r in store.read("band").collect()) == [1.0, 3.0]


def test_expiry_removes_only_the_day_fourteen_back(spark, tmp_path):
    t = dt.date(2024, 1, 20)
    days = [t - dt.timedelta(days=n) for n in (15, 14, 13)]
    responses = spark.createDataFrame(
        [(i, "supply_demand", "Z", f"{d}T00:00:00+03:00", D(2024, 1, 21), 200, f'{{"items": [{{"date": "{d}T00:00:00+03:00", "price": {i}}}]}}')
         for i, d in enumerate([*days, t])],
        "response_id long, feed string, zone string, request_start string, fetched_at timestamp_ntz, status int, body string")
    for day in [*days, t]:
        loads.run_curve_load(responses, day, str(tmp_path / "store"), str(tmp_path / str(day)))
    stored = TableStore(spark, str(tmp_path / "store")).read("supply_demand").collect()
    assert sorted(r["day"] for r in stored) == [days[0], days[2], t]


def test_trailing_mean_needs_a_full_window(spark):
    vals = [1, 2, 3, None, 5, 6, 7, 8]
    df = spark.createDataFrame([("Z", i, float(v) if v is not None else None) for i, v in enumerate(vals)],
                               "zone string, t int, v double")
    got = [r["m"] for r in df.select("t", trailing_mean("v", 3, ["zone"], "t").alias("m")).orderBy("t").collect()]
    assert got == [None, None, None, 2.0, None, None, None, 6.0]


def test_trim_trailing_zeros(spark):
    df = spark.createDataFrame([("A", 0, 5.0), ("A", 1, 0.0), ("A", 2, -3.0), ("A", 3, 0.0), ("A", 4, None),
                                ("B", 0, 0.0), ("B", 1, 0.0), ("B", 2, 0.0)], "zone string, t int, v double")
    got = trim_trailing_zeros(df, ["zone"], "t", "v").orderBy("zone", "t").collect()
    assert [(r["zone"], r["v"]) for r in got] == [("A", 5.0), ("A", 0.0), ("A", -3.0),
                                                  ("B", 0.0), ("B", 0.0), ("B", 0.0)]


def test_round_float32_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,)], "x float")
    assert [r[0] for r in df.select(round_float32("x", 1)).collect()] == [0.2, 0.2, 0.3]


def test_store_value_truncates_and_passes_over_nulls(spark):
    cols = "zone string, series string, valid_from string, issued_at timestamp_ntz, received_at timestamp_ntz, forecast double"
    ok = spark.createDataFrame([("Z", "wind", "2024-01-01 00:00", D(2024, 1, 1), D(2024, 1, 1), 12.7),
                                ("Z", "wind", "2024-01-01 01:00", D(2024, 1, 1), D(2024, 1, 1), -12.7),
                                ("Z", "price", "2024-01-01 00:00", D(2024, 1, 1), D(2024, 1, 1), 12.345)], cols)
    got = sorted((r["series"], r["value"]) for r in latest_value_rows(ok).collect())
    assert got == [("price", 12.35), ("wind", -12.0), ("wind", 12.0)]
    # The newest issue has no forecast for the first hour, and no issue has one for the second.
    gaps = spark.createDataFrame([("Z", "wind", "2024-01-01 00:00", D(2024, 1, 1), D(2024, 1, 1), 7.9),
                                  ("Z", "wind", "2024-01-01 00:00", D(2024, 1, 2), D(2024, 1, 2), None),
                                  ("Z", "wind", "2024-01-01 01:00", D(2024, 1, 2), D(2024, 1, 2), None)], cols)
    assert [(r["issued_at"], r["value"]) for r in latest_value_rows(gaps).collect()] == [(D(2024, 1, 1), 7.0)]
    assert null_forecasts(gaps).count() == 2 and null_forecasts(gaps, D(2024, 1, 1)).count() == 0


def test_band_routing_by_hour():
    assert band_target_day(D(2024, 1, 1, 7, 59)) is None
    assert band_target_day(D(2024, 1, 1, 8, 0)) == (1, dt.date(2024, 1, 2))
    assert band_target_day(D(2024, 1, 1, 12, 0)) == (2, dt.date(2024, 1, 3))
    assert band_target_day(D(2024, 1, 1, 15, 0)) is None


def test_peak_bands_and_week_parts(spark):
    hours = [9, 10, 17, 18]
    df = spark.createDataFrame([("Z", D(2024, 1, 6, h)) for h in hours], "zone string, date timestamp_ntz")
    empty_h = spark.createDataFrame([], "day date, name string, kind string")
    empty_r = spark.createDataFrame([], "day date, fast_day int, is_eve int, season string")
    out = calendar_columns(df, empty_h, empty_r).orderBy("date").collect()
    bands = [("off-peak1" if r["is_peak_off_peak1"] else "off-peak2" if r["is_peak_off_peak2"] else "peak") for r in out]
    assert bands == ["off-peak1", "off-peak2", "off-peak2", "peak"]
    assert all(r["week_part_saturday"] == 1.0 and r["is_holiday"] == 0.0 for r in out)


def test_rejection_reasons(spark):
    # Made-up response bodies for the test, some deliberately broken.
    rows = [(429, None), (200, None), (200, '{"items":[{"date":"2024'), (200, '{"items":null}'),
            (200, '{"page":1}'), (200, '[1,2]'), (200, '{"items":[]}'), (200, '{"items":[{"price":"12.7"}]}')]
    df = spark.createDataFrame(rows, "status int, body string")
    got = [r[0] for r in df.select(rejection_reason(F.col("status"), F.col("body"))).collect()]
    assert got == ["status", "no_body", "malformed", "no_items", "no_items", "no_items", None, None]
