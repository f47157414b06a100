"""The table store: changes appear together or not at all."""

import datetime as dt
import json

import pytest

from wattline.operators.store import TableStore, partition_folder
from wattline.plans.daily_runs import replay_daily_runs, stored_run_values

DAY = dt.date(2024, 1, 1)


def rows(spark, *values, schema="k int, v int, day date"):
    return spark.createDataFrame([(*v, DAY + dt.timedelta(days=v[0] // 10)) for v in values], schema)


def content(store, name):
    return sorted((r["k"], r["v"]) for r in store.read(name).collect())


def test_a_stop_inside_a_change_loses_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change() as change:
        change.replace("a", rows(spark, (1, 1), (2, 1), (11, 1)), ["k"])
        change.replace("b", rows(spark, (1, 1)), ["k"])
    with pytest.raises(RuntimeError, match="power cut"), store.change() as change:
        change.replace("a", rows(spark, (1, 2)), ["k"])
        change.drop("b", day=DAY)
        raise RuntimeError("power cut")
    assert content(store, "a") == [(1, 1), (2, 1), (11, 1)] and content(store, "b") == [(1, 1)]
    with store.change() as change:
        change.replace("a", rows(spark, (1, 2)), ["k"])
        assert content(store, "a") == [(1, 1), (2, 1), (11, 1)]  # readers see the last version until the end
    assert content(store, "a") == [(1, 2), (2, 1), (11, 1)]


def test_the_second_of_two_writers_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="exist"), store.change() as late:
        late.append("a", rows(spark, (1, 1)), ["day"])
        with store.change() as first:
            first.append("a", rows(spark, (2, 2)), ["day"])
    assert content(store, "a") == [(2, 2)]


def test_vanished_rows_and_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change() as change:
        change.replace("a", rows(spark, (1, 1), (11, 1), (12, 1)), ["k"])
    with store.change() as change:  # key 1 has no rows any more, and with it its day; 11 has two
        change.replace("a", rows(spark, (11, 5), (11, 6)), ["k"], gone=rows(spark, (1, 0)))
    assert content(store, "a") == [(11, 5), (11, 6), (12, 1)]
    with pytest.raises(KeyError):
        store.read("b")


def test_partition_names():
    assert partition_folder(["day", "n"], [DAY, None]) == "day=2024-01-01/n=__HIVE_DEFAULT_PARTITION__"
    with pytest.raises(ValueError, match="no partition"):
        partition_folder(["x"], ["a/b"])


def test_turns_made_at_once_publish_every_version(spark, tmp_path):
    """Three turns over a store with one row; the middle version has the second turn's rows but not the third's."""
    day, turn = dt.date(2024, 1, 1), [dt.date(2024, 1, k) for k in (2, 3, 4)]
    rows = [("a", 1, turn[0]), ("b", 2, turn[1]), ("b", 3, turn[1]), ("a", 4, turn[2])]
    batch = spark.createDataFrame([(*r, day) for r in rows], "key string, value int, turn date, day date")
    store = TableStore(spark, str(tmp_path / "store"))
    with store.change() as change:
        change.replace("t", spark.createDataFrame([("b", 0, None, day), ("c", 0, None, day)], batch.schema), ["key"])
    store.replace_in_turn({"t": (batch, ["key"], "turn")}, turn)
    versions = [json.loads((tmp_path / f"store/_versions/{k:012d}.json").read_text())["t"] for k in range(1, 5)]
    got = [sorted((r["key"], r["value"]) for r in store._rows("t", v, v["partitions"]).collect()) for v in versions]
    assert got == [[("b", 0), ("c", 0)], [("a", 1), ("b", 0), ("c", 0)], [("a", 1), ("b", 2), ("b", 3), ("c", 0)], [("a", 4), ("b", 2), ("b", 3), ("c", 0)]]


def test_runs_keep_hours_that_newer_responses_lack(spark, tmp_path):
    """Reserve prices are loaded for the next day only. Worked by hand; the responses are made up."""
    price = lambda *hours: '{"items": [%s]}' % ", ".join(f'{{"date": "2024-01-03T{h:02d}:00:00+03:00", "price": {p}}}' for h, p in hours)
    landed = [(1, dt.datetime(2024, 1, 2, 9), 200, price((0, 10), (1, 11))),
              (2, dt.datetime(2024, 1, 2, 14), 200, price((1, 12), (2, 13), (2, 14))),   # the run of the 2nd takes this one
              (3, dt.datetime(2024, 1, 2, 14), 500, None),
              (4, dt.datetime(2024, 1, 3, 9), 200, price((1, 99)))]                       # its hours have left the window
    responses = spark.createDataFrame([(i, "sfc_price", "Z", "2024-01-03T00:00:00+03:00", *more) for i, *more in landed],
                                      "response_id long, feed string, zone string, request_start string, fetched_at timestamp_ntz, status int, body string")
    store = TableStore(spark, str(tmp_path / "store"))
    want = [(dt.datetime(2024, 1, 3, 1), 12.0), (dt.datetime(2024, 1, 3, 2), 13.0), (dt.datetime(2024, 1, 3, 2), 14.0)]
    for again in range(2):
        replay_daily_runs(responses, store, str(tmp_path / f"staging-{again}"))
        got = stored_run_values(store).collect()
        assert sorted((r["date"], r["value"]) for r in got) == want
        assert {(r["table_name"], r["run_day"]) for r in got} == {("sfc_price", dt.date(2024, 1, 2))}
    assert [r["response_id"] for r in store.read("quarantine").collect()] == [3]
