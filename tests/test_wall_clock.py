"""Wall-clock results don't depend on the session time zone, and single files stream like folders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.functions.time import ceil_hour, floor_hour, hours_between, utc_wall_clock
from wattline.operators.grid import regular_grid
from wattline.operators.windows import value_hours_before
from wattline.streaming.outages import stream_outage_messages


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_across_a_clock_change(spark, zone):
    row = spark.sql("select timestamp_ntz'2023-03-12 01:30:00' a, timestamp_ntz'2023-03-12 04:00:00' b, 1678588200L s").select(
        hours_between("a", "b").alias("hours"), floor_hour("a").cast("string").alias("down"), ceil_hour("a").cast("string").alias("up"),
        utc_wall_clock("s").alias("t"))
    assert dict(row.dtypes)["t"] == "timestamp_ntz"
    assert tuple(row.first()) == (2.5, "2023-03-12 01:00:00", "2023-03-12 02:00:00", dt.datetime(2023, 3, 12, 2, 30))


def test_grid_has_every_hour_of_a_clock_change(spark, zone):
    rows = spark.sql("select 'a' k, timestamp_ntz'2023-03-12 00:00:00' date, 1 v union all select 'a', timestamp_ntz'2023-03-12 05:00:00', 2")
    grid = regular_grid(rows, ["k"], "date", ["v"])
    assert [r[0] for r in grid.orderBy("date").select(F.hour("date")).collect()] == [0, 1, 2, 3, 4, 5]
    before = grid.withColumn("w", value_hours_before("v", 5, ["k"], "date"))
    assert [r[0] for r in before.orderBy("date").select("w").collect()] == [None] * 5 + [1]


def test_a_table_stored_as_a_folder_streams_whole(spark, tmp_path):
    import os

    whole = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "outage_messages.parquet"))
    whole.repartition(3).write.parquet(f"{tmp_path}/folder/outage_messages.parquet")
    one = stream_outage_messages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert stream_outage_messages(spark, f"{tmp_path}/folder").count() == one.count() > 0
