"""Studies over several tables, on hand-worked rows made up for these tests."""

import datetime as dt

import pytest

from wattline.plans import market_studies as studies
from wattline.plans.market_tables import FUEL_COLUMNS

D = dt.datetime
HOUR = D(2024, 3, 2, 5)


def test_an_hour_counts_for_a_fuel_with_all_three_values(spark):
    def table(*rows):
        columns = ", ".join(f"{f} double" for f in FUEL_COLUMNS)
        full = [("Z", D(2024, 3, 1, h), *(x.get(f) for f in FUEL_COLUMNS)) for h, x in enumerate(rows)]
        return spark.createDataFrame(full, f"zone string, date timestamp_ntz, {columns}")

    plan = table({"wind": 10.0, "sun": 0.0}, {"wind": 20.0}, {"wind": 5.0})
    capacity = table({"wind": 40.0, "sun": 0.0}, {"wind": 40.0}, {"wind": None})
    made = table({"wind": 12.0, "sun": 1.0}, {"wind": 16.0}, {"wind": 5.0})
    got = {r["fuel"]: tuple(r)[3:] for r in studies.utilisation_rows(plan, capacity, made).collect()}
    assert got == {"wind": (2, 30.0, 80.0, 28.0, 0.35, 0.2), "sun": (1, 0.0, 0.0, 1.0, None, None)}


def test_forecasts_are_traded_as_known_at_noon_before(spark):
    at = lambda h, series, value, received: ("Z", series, HOUR.isoformat() + "+03:00", D(2024, 3, 1, h), received, value)
    noon = D(2024, 3, 1, 12)
    rows = [at(8, "demand", 100.0, noon), at(9, "demand", None, noon), at(10, "demand", 130.0, D(2024, 3, 1, 12, 1)),
            at(8, "wind", 30.0, noon), at(8, "licensed_solar", 4.0, noon), at(8, "unlicensed_solar", 6.0, noon)]
    forecasts = spark.createDataFrame(rows * 2, "zone string, series string, valid_from string, issued_at timestamp_ntz, received_at timestamp_ntz, forecast double")
    traded = studies.traded_rows(forecasts)
    assert {(r["series"], r["date"], r["forecast"]) for r in traded.collect()} == {("demand", HOUR, 100.0), ("wind", HOUR, 30.0), ("solar", HOUR, 10.0)}
    assert studies.traded_rows(forecasts.where("series <> 'licensed_solar'")).where("series = 'solar'").count() == 0
    actual = spark.createDataFrame([("Z", HOUR, "demand", 110.0), ("Z", HOUR, "wind", 35.0), ("Z", HOUR, "solar", None)],
                                   "zone string, date timestamp_ntz, series string, actual double")
    spine = spark.createDataFrame([("Z", HOUR, 50.0, 70.0)], "zone string, date timestamp_ntz, ptf double, smf double")
    got = {r["series"]: tuple(r)[3:] for r in studies.imbalance_rows(traded, actual, spine).collect()}
    assert got == {"demand": (1, 100.0, 10.0, 200.0, 2.0), "wind": (1, 30.0, 5.0, -100.0, pytest.approx(-100 / 30))}


def test_missing_capacity_is_offered_at_every_price(spark):
    curve = [("Z", HOUR, p, d, s) for p, d, s in ((10.0, 100.0, 60.0), (20.0, 90.0, 80.0), (30.0, 80.0, 95.0), (5.0, None, 500.0))]
    curves = spark.createDataFrame(curve + [("Z", D(2024, 3, 2, 6), 1.0, 1.0, 1.0)], "zone string, date timestamp_ntz, price double, demand double, supply double")
    out = lambda mw: spark.createDataFrame([("Z", HOUR, mw)], "zone string, date timestamp_ntz, mw_out double")
    assert [tuple(r)[2:] for r in studies.price_impact_rows(curves, out(10.0)).collect()] == [(10.0, 30.0, 20.0, 10.0)]
    assert [tuple(r)[2:] for r in studies.price_impact_rows(curves, out(40.0)).collect()] == [(40.0, 30.0, 10.0, 20.0)]
    assert studies.price_impact_rows(curves, out(0.0)).count() == 0


def test_similar_days_look_back_only(spark):
    """Days 1 and 2 are equally far from day 4; day 3 lacks an hour."""
    load = {1: 10.0, 2: 12.0, 3: 11.0, 4: 11.0, 5: 12.0}
    rows = [("Z", D(2024, 3, d, h), x) for d, x in load.items() for h in range(24) if (d, h) != (3, 7)]
    residual = spark.createDataFrame(rows, "zone string, date timestamp_ntz, demand_renewable_diff double")
    target = spark.createDataFrame([("Z", D(2024, 3, 2, 0), 4.0), ("Z", D(2024, 3, 2, 1), None), ("Z", D(2024, 3, 2, 2), 8.0)],
                                   "zone string, date timestamp_ntz, system_direction double")
    got = [(r["day"].day, r["rank"], r["similar_day"].day, round(r["distance"] ** 2), r["mean_direction"])
           for r in studies.similar_day_rows(residual, target, 2).orderBy("day", "rank").collect()]
    assert got == [(2, 1, 1, 96, None), (4, 1, 2, 24, 6.0), (4, 2, 1, 24, None), (5, 1, 2, 0, 6.0), (5, 2, 4, 24, None)]


def test_blend_weighs_sources_by_errors_two_days_back(spark):
    at = lambda day, *x: ("Z", D(2024, 3, day, 5), *x)
    hours = spark.createDataFrame([at(1, 12.0, 9.0, None), at(2, 50.0, None, None), at(3, 30.0, 60.0, 90.0), at(4, None, None, 7.0), at(5, 10.0, 20.0, 40.0)],
                                  "zone string, date timestamp_ntz, point double, ens double, ensext double")
    used = spark.createDataFrame([at(1, 10.0), at(2, 50.0), at(3, 90.0)], "zone string, date timestamp_ntz, consumption double")
    got = {r["date"].day: r["blend"] for r in studies.blend_rows(hours, used).collect()}
    # Day 3 knows day 1 only: errors 4 and 1. On day 5 the last source has been faultless.
    assert got == {1: 10.5, 2: 50.0, 3: pytest.approx((30 / 4 + 60) / 1.25), 4: 7.0, 5: 40.0}
