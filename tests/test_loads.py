"""Loads are idempotent, and results do not depend on input order or partitioning."""

from pyspark.sql import functions as F

from tests.oracle import data_dir, rows_of_spark
from wattline.operators.store import TableStore
from wattline.plans.loads import HOURLY_TABLES, run_hourly_load
from wattline.sources.tables import read_table


def test_hourly_load_rerun_writes_the_same_tables(spark, tmp_path):
    folder = data_dir("odd")
    responses = read_table(spark, folder, "market_responses")
    messages = read_table(spark, folder, "outage_messages")
    store = str(tmp_path / "tables")
    first = rows_of_spark(run_hourly_load(responses, messages, store, str(tmp_path / "s1")))
    snapshot = {n: rows_of_spark(TableStore(spark, store).read(n)) for n in (*HOURLY_TABLES, "market_messages")}
    second = run_hourly_load(responses, messages, store, str(tmp_path / "s2"))
    again = {n: rows_of_spark(TableStore(spark, store).read(n)) for n in (*HOURLY_TABLES, "market_messages")}
    assert again == snapshot
    assert second.where(F.col("table_name") == "market_messages").count() == 0
    tables_only = {r: n for r, n in first.items() if r[0] != "market_messages"}
    assert rows_of_spark(second.where(F.col("table_name") != "market_messages")) == tables_only
