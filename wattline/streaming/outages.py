"""Append polled outage messages, each payload once, from a stream of polls.

The stored messages are partitioned by the day on which their outage starts. A micro-batch
collapses its own repeats and is compared with the stored messages of its start days only (NULL
equal to NULL), however long the history is. New payloads are appended. A payload that an earlier
poll, landing late, had already returned gets that poll's time. Each micro-batch is published in
one step and finds nothing new when it is replayed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.functions.time import wall_clock
from wattline.operators import sinks
from wattline.operators.store import TableStore
from wattline.session import run_folder
from wattline.sources.outages import PAYLOAD, distinct_payloads

TABLE = "market_messages"


def append_batch(batch: DataFrame, store: TableStore, staging: str) -> None:
    """Store the payloads of one micro-batch that are new or were polled earlier than known."""
    polled = sinks.stage(distinct_payloads(batch).withColumn("day", F.to_date(wall_clock("case_start"))), f"{staging}/polled")
    with store.change() as change:
        stored = change.read(TABLE, polled)
        if stored is None:
            change.append(TABLE, polled, ["day"])
            return
        known = stored.select(*[F.col(c).alias(f"_{c}") for c in PAYLOAD], F.col("first_polled").alias("_known"))
        same = reduce(lambda a, b: a & b, [polled[c].eqNullSafe(known[f"_{c}"]) for c in PAYLOAD])
        news = polled.join(known, same, "left").where("_known is null or first_polled < _known").select(*polled.columns, "_known")
        news = sinks.stage(news, f"{staging}/news")
        change.append(TABLE, news.where("_known is null").drop("_known"), ["day"])
        earlier = news.where("_known is not null").drop("_known")
        if not earlier.isEmpty():
            change.replace(TABLE, earlier, PAYLOAD)


def run_message_stream(spark: SparkSession, source: str, schema: StructType, glob: str | None, store: str,
                       checkpoint: str, max_files: int | None = None) -> None:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    q = (stream.writeStream
               .foreachBatch(lambda df, i: append_batch(df, TableStore(spark, store), f"{store}/_staging/{i}"))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stored_messages(spark: SparkSession, store: str) -> DataFrame:
    return TableStore(spark, store).read(TABLE).drop("day")


def stream_outage_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream outage polls into the append-only message table."""
    run = run_folder(spark, "stream_outage_messages")
    schema = spark.read.parquet(f"{folder}/outage_messages.parquet").schema
    source = f"{folder}/outage_messages.parque[t]"  # a stream reads a single file only through a pattern
    run_message_stream(spark, source, schema, None, f"{run}/tables", f"{run}/checkpoint")
    return stored_messages(spark, f"{run}/tables")


STREAM_OUTAGE_MESSAGES_SQL = """
select message_id, unit_name, plant_name, zone, case_start, case_end, operator_power, capacity_at_case,
       message_type, reason, min(polled_at) as first_polled
from outage_messages group by all
"""
