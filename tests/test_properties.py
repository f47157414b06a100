"""Properties: stored changes are idempotent and set operations agree with a plain Python model."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattline.operators.sets import anti_join_null_safe
from wattline.operators.store import TableStore

small = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 3))), max_size=12)
SCHEMA = "z string, v int"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=small, stored=small)
def test_anti_join_matches_python_model(spark, batch, stored):
    got = Counter(tuple(r) for r in anti_join_null_safe(spark.createDataFrame(batch, SCHEMA),
                                                        spark.createDataFrame(stored, SCHEMA)).collect())
    keep = set(stored)
    want = Counter(r for r in batch if r not in keep)
    assert got == want


hours = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 47), st.integers(0, 9)), max_size=15)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=hours, batch=hours)
def test_replace_by_key_is_idempotent_and_keeps_other_hours(spark, tmp_path_factory, stored, batch):
    base = dt.datetime(2024, 1, 1)
    mk = lambda rows: spark.createDataFrame([(z, base + dt.timedelta(hours=h), v) for z, h, v in rows],
                                            "zone string, date timestamp_ntz, v int").withColumn("day", F.to_date("date"))
    store = TableStore(spark, str(tmp_path_factory.mktemp("k1")))
    if stored:
        with store.change() as change:
            change.append("t", mk(stored), ["day"])
    keys = {(z, h) for z, h, _ in batch}
    want = Counter([(z, h, v) for z, h, v in stored if (z, h) not in keys] + list(batch))
    for attempt in range(2):
        if not batch:
            break
        with store.change() as change:
            change.replace("t", mk(batch), ["zone", "date"])
        rows = store.read("t").collect()
        got = Counter((r["zone"], int((r["date"] - base).total_seconds() // 3600), r["v"]) for r in rows)
        assert got == want
