"""Vendor forecasts: one row per hourly value of one issue of a feed.

``valid`` is the start of the hour the value is for (``valid_from`` read as
wall clock); ``issued_at`` identifies the vintage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import wall_clock
from wattline.operators.windows import latest_per_group

POINT_SERIES = ("demand", "wind", "unlicensed_solar", "licensed_solar", "dam_hydro", "runofriver_hydro", "price")
BAND_SERIES = "price_band"

# Minute past the hour at which each series is issued on schedule.
SLOT_MINUTES = {"demand": 15, "wind": 14, "unlicensed_solar": 13, "licensed_solar": 13, "dam_hydro": 20,
                "runofriver_hydro": 50, "price": 30, "price_band": 40}

# The pinned 11:mm issues of the daily snapshot, as (hour, minute) of the issue day.
PINNED_ISSUES = {"demand": (11, 15), "unlicensed_solar": (11, 13), "licensed_solar": (11, 13),
                 "wind": (11, 14), "runofriver_hydro": (11, 50)}
SNAPSHOT_COLUMNS = {"demand": "demand_forecast", "unlicensed_solar": "unlicensed_solar_forecast",
                    "licensed_solar": "licensed_solar_forecast", "wind": "wind_forecast",
                    "runofriver_hydro": "runofriver_forecast"}


def with_valid(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumn("valid", wall_clock("valid_from"))


def distinct_rows(forecasts: DataFrame) -> DataFrame:
    """Exact repeated rows once, with ``valid``."""
    return with_valid(forecasts.dropDuplicates())


def latest_issue_per_hour(forecasts: DataFrame, series=None, as_of=None) -> DataFrame:
    """Per (zone, series, valid) the row of the latest issue known at ``as_of``
    (received at or before it); ties to the later receipt, then the larger value.
    Identical repeats cannot change the winner, so no deduplication is needed."""
    df = forecasts
    if series is not None:
        df = df.where(F.col("series").isin(list(series)))
    if as_of is not None:
        df = df.where(F.col("received_at") <= F.lit(as_of))
    order = [F.col("issued_at").desc(), F.col("received_at").desc(), F.col("forecast").desc()]
    return latest_per_group(with_valid(df), ["zone", "series", "valid"], order)


def whole_value(series: F.Column, forecast: F.Column) -> F.Column:
    """Stored value: MW truncated toward zero; price keeps two decimals."""
    trunc = F.when(forecast >= 0, F.floor(forecast)).otherwise(F.ceil(forecast)).cast("double")
    return F.when(series == "price", F.round(forecast, 2)).otherwise(trunc)
