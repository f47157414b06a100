"""Keep the hourly market tables current as responses land.

The store holds the ten hourly tables, the five sales feeds that one of them joins, and for every
(feed, zone, request_start) which usable response won and the hours it covers. In each micro-batch
the later fetch (ties to the larger response_id) replaces the older response whole, whatever order
responses land in, and one without items leaves none of the older hours. Rows carry the request
they come from, so only partitions with new or vanished hours are read and written, and the joined
sales table is made anew for the changed hours alone. All tables are published together. A response
that already won changes nothing, so a micro-batch replayed after a failure does no harm; progress is
checkpointed by the file source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.functions.time import wall_clock
from wattline.operators import sinks
from wattline.operators.store import Change, TableStore, as_values
from wattline.plans.loads import concurrently
from wattline.plans.market_tables import (FUEL_TABLES, SALES_COLUMNS, SINGLE_MEASURE_TABLES, fuel_of, join_sales_feeds,
                                          single_measure_of, yal_of)
from wattline.session import run_folder
from wattline.sources.market import FEEDS, RESPONSE_KEY, explode_items, feed_rows, latest_usable

ITEM_FIELDS = ("date", *dict.fromkeys(m for feed in FEEDS.values() for m in feed.measures))
# A feed's month of request days: a micro-batch of a daily run touches two months per feed at most.
WINNER_PARTITIONS = ("feed", "month")
# Rows of the hourly tables keep the request that they come from.
REQUEST = ("zone", "request_start")

# Feed and builder of each table that comes from one feed.
HOURLY: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "yal": ("order_summary_up", lambda items: yal_of(items, REQUEST)),
    **{table: (feed, lambda items, feed=feed: fuel_of(items, feed, REQUEST)) for table, feed in FUEL_TABLES.items()},
    **{table: (feed, lambda items, table=table: single_measure_of(items, table, REQUEST))
       for table, (feed, _) in SINGLE_MEASURE_TABLES.items()},
}
SALES_PARTS = {feed: f"sales_{feed}" for feed in SALES_COLUMNS}


def winning_responses(responses: DataFrame) -> DataFrame:
    """The winning responses with their parsed items, possibly none, and the hours these are for."""
    return latest_usable(responses, fields=ITEM_FIELDS).select(
        *RESPONSE_KEY, "fetched_at", "response_id", "items", F.date_format(wall_clock("request_start"), "yyyy-MM").alias("month"),
        F.array_distinct(F.transform("items", lambda item: wall_clock(item["date"]))).alias("hours"))


def newly_won(change: Change, batch: DataFrame) -> DataFrame:
    """Responses of the batch that replace a stored one or are the first for their request, with the ``old_hours`` they replace."""
    stored = change.read("winners", batch, WINNER_PARTITIONS)
    if stored is None:
        return batch.withColumn("old_hours", F.array().cast("array<timestamp_ntz>"))
    old = stored.select(*RESPONSE_KEY, F.struct("fetched_at", "response_id").alias("_old"), F.col("hours").alias("old_hours"))
    newer = F.col("_old").isNull() | (F.struct("fetched_at", "response_id") > F.col("_old"))
    return (batch.join(old, list(RESPONSE_KEY), "left").where(newer).drop("_old")
            .withColumn("old_hours", F.coalesce("old_hours", F.array().cast("array<timestamp_ntz>"))))


def update_sales(change: Change, won: DataFrame) -> None:
    """Join the five sales feeds anew for the hours that the newly won responses brought or took away."""
    hours = (won.where(F.col("feed").isin(list(SALES_COLUMNS))).select("zone", F.explode(F.array_union("hours", "old_hours")).alias("date"))
             .where(F.col("date").isNotNull()).distinct().withColumn("day", F.to_date("date")))
    days = hours.select("day").distinct().collect()
    parts = {feed: change.read(name, hours).join(hours.select("zone", "date"), ["zone", "date"], "left_semi").drop("request_start", "day")
             for feed, name in SALES_PARTS.items()}
    change.replace("sales_offer", join_sales_feeds(parts).withColumn("day", F.to_date("date")), ["zone", "date"], gone=hours, within=days)


def apply_batch(batch_responses: DataFrame, store: TableStore, staging: str) -> None:
    """Bring all tables up to date with one micro-batch."""
    batch = sinks.stage(winning_responses(batch_responses), f"{staging}/batch")
    with store.change() as change:
        won = sinks.stage(newly_won(change, batch.drop("items")), f"{staging}/won")
        change.replace("winners", won.drop("old_hours"), RESPONSE_KEY, WINNER_PARTITIONS)
        items = explode_items(batch.join(won.select("response_id"), "response_id", "left_semi"), keep=("feed", *REQUEST))
        items = sinks.stage(items, f"{staging}/items", ["feed"])
        days: dict[str, list] = {feed: [] for feed in FEEDS}
        for feed, day in won.select("feed", F.explode(F.array_union("hours", "old_hours")).alias("hour")).select("feed", F.to_date("hour")).distinct().collect():
            days[feed].append([day])

        def job(name: str, feed: str, rows: DataFrame) -> Callable[[], None]:
            gone = won.where(F.col("feed") == feed).select(*REQUEST, F.explode("old_hours").alias("hour")).select(
                *REQUEST, F.to_date("hour").alias("day")).distinct()
            return lambda: change.replace(name, rows.withColumn("day", F.to_date("date")), REQUEST, gone=gone, within=days[feed])
        tables = {name: (feed, build(items)) for name, (feed, build) in HOURLY.items()}
        tables |= {SALES_PARTS[feed]: (feed, feed_rows(items, feed, columns, REQUEST)) for feed, columns in SALES_COLUMNS.items()}
        # A table that the batch has nothing for is made once, empty, and then left alone.
        concurrently({name: job(name, feed, rows) for name, (feed, rows) in tables.items() if days[feed] or change.read(name) is None})
        update_sales(change, won)


def run_revision_stream(spark: SparkSession, source: str, schema: StructType, glob: str | None, store: str,
                        checkpoint: str, max_files: int | None = None) -> None:
    """Process every landed response file available now, then stop."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)

    def each(df: DataFrame, batch_id: int) -> None:
        apply_batch(df, TableStore(spark, store), f"{store}/_staging/{batch_id}")

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    q.awaitTermination()


def revision_state(spark: SparkSession, store: str) -> DataFrame:
    """One row per (feed, zone, hour) of the stored tables, with the winning response."""
    return TableStore(spark, store).read("winners").select("feed", "zone", F.explode("hours").alias("date"), "fetched_at", "response_id").distinct()


def stored_values(spark: SparkSession, store: str) -> DataFrame:
    """(table_name, zone, date, measure, value): every measure of the stored hourly tables."""
    tables = TableStore(spark, store)
    return as_values({name: tables.read(name).drop("request_start", "day") for name in (*HOURLY, "sales_offer")})


def _streamed(spark: SparkSession, folder: str, job: str) -> str:
    """Stream all landed market responses into a new store and return its path."""
    run = run_folder(spark, job)
    schema = spark.read.parquet(f"{folder}/market_responses.parquet").schema
    source = f"{folder}/market_responses.parque[t]"  # a stream reads a single file only through a pattern
    run_revision_stream(spark, source, schema, None, f"{run}/tables", f"{run}/checkpoint")
    return f"{run}/tables"


def stream_market_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Which response each stored hour comes from, after streaming the landed responses."""
    return revision_state(spark, _streamed(spark, folder, "stream_market_revisions"))


def stream_market_values(spark: SparkSession, folder: str) -> DataFrame:
    """All prices and volumes of the hourly tables, after streaming the landed responses."""
    return stored_values(spark, _streamed(spark, folder, "stream_market_values"))


STREAM_MARKET_REVISIONS_SQL = """
with w as (select * from (select *, row_number() over (partition by feed, zone, request_start
                                                       order by fetched_at desc, response_id desc) rn
           from market_responses where status = 200 and json_valid(body) and json_type(body, '$.items') = 'ARRAY')
           where rn = 1)
select distinct w.feed, w.zone, try_cast(substr(json_extract_string(i.value, '$.date'), 1, 19) as timestamp) as date,
       w.fetched_at, w.response_id
from w, json_each(w.body, '$.items') i
"""
