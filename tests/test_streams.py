"""Streams equal the batch result, whatever order responses land in and across restarts."""

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_same, data_dir, duck
from wattline.sources.tables import read_table
from wattline.plans import market_tables
from wattline.streaming.market import STREAM_MARKET_REVISIONS_SQL, revision_state, run_revision_stream, stored_values
from wattline.streaming.outages import STREAM_OUTAGE_MESSAGES_SQL, run_message_stream, stored_messages


def test_revisions_out_of_order_and_restarted(spark, tmp_path):
    folder = data_dir("sf0.01")
    responses = read_table(spark, folder, "market_responses")
    landing = str(tmp_path / "landing")
    # Land the newest fetches first, so later micro-batches carry older, superseded responses.
    lo, hi = responses.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    cut1, cut2 = lo + (hi - lo) / 3, lo + 2 * (hi - lo) / 3
    responses.where(F.col("fetched_at") >= cut2).write.parquet(f"{landing}/part=1")
    responses.where(F.col("fetched_at") < cut1).write.parquet(f"{landing}/part=2")
    args = dict(source=landing, schema=responses.schema, glob="*.parquet", store=str(tmp_path / "tables"),
                checkpoint=str(tmp_path / "ckpt"), max_files=1)
    run_revision_stream(spark, **args)
    # Stopped; the rest lands; restart from the checkpoint.
    responses.where((F.col("fetched_at") >= cut1) & (F.col("fetched_at") < cut2)).write.parquet(f"{landing}/part=3")
    run_revision_stream(spark, **args)
    run_revision_stream(spark, **args)
    assert_same(revision_state(spark, str(tmp_path / "tables")), duck(folder), STREAM_MARKET_REVISIONS_SQL)
    values = stored_values(spark, str(tmp_path / "tables"))
    for table in ("yal", "sales_offer", "realtime_generation", "ptf"):
        batch = getattr(market_tables, f"{table}_table")(spark, folder)
        measures = [c for c in batch.columns if c not in ("zone", "date")]
        want = batch.unpivot(["zone", "date"], measures, "measure", "value")
        got = values.where(F.col("table_name") == table).drop("table_name")
        assert want.count() == got.count() > 0
        assert want.exceptAll(got).count() == 0


def test_newer_response_replaces_the_older_one_whole(spark, tmp_path):
    schema = ("response_id long, feed string, zone string, request_start string, fetched_at timestamp_ntz, status int, body string")
    price = '{"items": [{"date": "2024-01-0%dT0%d:00:00+03:00", "price": %s}]}'
    start = "2024-01-0%dT00:00:00+03:00"
    landed = [
        [(1, "day_ahead_price", "A", start % 1, dt.datetime(2024, 1, 1, 1), 200, price % (1, 0, "10.5")),
         (4, "day_ahead_price", "A", start % 2, dt.datetime(2024, 1, 2, 5), 200, price % (2, 3, "7"))],
        [(2, "day_ahead_price", "A", start % 1, dt.datetime(2024, 1, 1, 2), 200, '{"items": []}'),
         (3, "day_ahead_price", "A", start % 2, dt.datetime(2024, 1, 2, 4), 200, price % (2, 1, "9"))],
    ]
    for rows in landed:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "landing"))
        run_revision_stream(spark, str(tmp_path / "landing"), spark.createDataFrame([], schema).schema, "*.parquet",
                            str(tmp_path / "tables"), str(tmp_path / "ckpt"))
    assert [tuple(r) for r in stored_values(spark, str(tmp_path / "tables")).collect()] == [
        ("ptf", "A", dt.datetime(2024, 1, 2, 3), "price", 7.0)]


def test_messages_in_poll_order_with_restart(spark, tmp_path):
    folder = data_dir("odd")
    messages = read_table(spark, folder, "outage_messages")
    landing = str(tmp_path / "landing")
    lo, hi = messages.agg(F.min("polled_at"), F.max("polled_at")).first()
    mid = lo + (hi - lo) / 2
    messages.where(F.col("polled_at") < mid).write.parquet(f"{landing}/part=1")
    args = dict(source=landing, schema=messages.schema, glob="*.parquet", store=str(tmp_path / "tables"),
                checkpoint=str(tmp_path / "ckpt"), max_files=1)
    run_message_stream(spark, **args)
    messages.where(F.col("polled_at") >= mid).write.parquet(f"{landing}/part=2")
    run_message_stream(spark, **args)
    assert_same(stored_messages(spark, str(tmp_path / "tables")), duck(folder), STREAM_OUTAGE_MESSAGES_SQL)
