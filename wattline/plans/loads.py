"""Loading landed responses into stored hourly tables.

A load parses and stages every table's batch first (nothing is written to a
stored table until every response has been read), then replaces the stored rows
of the batch's hours and sets unusable responses aside. All tables of a load are
published together at its end, so a load stopped part-way has changed nothing
and can be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.time import wall_clock
from wattline.operators import sinks
from wattline.operators.store import Change, TableStore
from wattline.plans.market_quality import quarantine_rows
from wattline.plans import market_tables as mt
from wattline.plans.market_tables import SALES_FEEDS, fuel_of, sales_offer_of, single_measure_of, yal_of
from wattline.plans.prices import CURVE_COLUMNS
from wattline.session import run_folder
from wattline.sources.market import feed_items, winning_items
from wattline.sources.outages import PAYLOAD
from wattline.sources.tables import read_table

# A table builder takes the winning items of the load's feeds and, if not zone alone, their id columns.
Builder = Callable[..., DataFrame]

# The daily load's feeds, and how each table is built from their winning items.
DAILY_FEEDS = ("order_summary_up", *SALES_FEEDS, "production_plan", "available_capacity", "sfc_reserve", "sfc_price")
DAILY_TABLES: dict[str, Builder] = {
    "yal": yal_of,
    "sales_offer": sales_offer_of,
    "production_plan": lambda i, *ids: fuel_of(i, "production_plan", *ids),
    "available_capacity": lambda i, *ids: fuel_of(i, "available_capacity", *ids),
    "sfc_reserve": lambda i, *ids: single_measure_of(i, "sfc_reserve", *ids),
    "sfc_price": lambda i, *ids: single_measure_of(i, "sfc_price", *ids),
}
# The hourly load's replace-by-key tables.
HOURLY_FEEDS = ("realtime_generation", "realtime_consumption", "system_marginal_price")
HOURLY_TABLES: dict[str, Builder] = {
    "realtime_generation": lambda i: fuel_of(i, "realtime_generation"),
    "realtime_consumption": lambda i: single_measure_of(i, "realtime_consumption"),
    "smf": lambda i: single_measure_of(i, "smf"),
}

MANIFEST_COLUMNS = ("table_name", "zone", "day", "rows")


def manifest_of(name: str, batch: DataFrame, day_col: str = "day") -> DataFrame:
    return batch.groupBy("zone", F.col(day_col).alias("day")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "zone", "day", "rows")


def concurrently(jobs: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from driver threads so their stages share the
    cluster; results keep the order of ``jobs``. The first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def stage_batches(tables: dict[str, Builder], feeds, responses: DataFrame, staging: str) -> dict[str, DataFrame]:
    """Stage the winning items of all ``feeds`` in one pass over the bodies, then
    build and stage every table's batch from them, with its ``day`` column."""
    items = sinks.stage(winning_items(responses, feeds), f"{staging}/items", ["feed"])

    def job(name: str, build: Builder) -> Callable[[], DataFrame]:
        return lambda: sinks.stage(build(items).withColumn("day", F.to_date("date")), f"{staging}/{name}/batch")
    return concurrently({name: job(name, build) for name, build in tables.items()})


def replace_tables(change: Change, batches: dict[str, DataFrame], keys: Sequence[str] = ("zone", "date"), **more) -> None:
    """Replace the batch hours in each table of the change, all tables at once."""

    def job(name: str, batch: DataFrame) -> Callable[[], None]:
        return lambda: change.replace(name, batch, keys, **more)
    concurrently({name: job(name, batch) for name, batch in batches.items()})


def run_daily_load(responses: DataFrame, store: str, staging: str) -> DataFrame:
    """The daily market load; returns the manifest of rows written per table, zone and day."""
    batches = stage_batches(DAILY_TABLES, DAILY_FEEDS, responses, staging)
    unusable = sinks.stage(quarantine_rows(responses).withColumn("day", F.to_date("fetched_at")), f"{staging}/quarantine")
    with TableStore(responses.sparkSession, store).change() as change:
        replace_tables(change, batches)
        change.replace("quarantine", unusable, ["response_id"])
    return reduce(DataFrame.unionByName, [manifest_of(n, b) for n, b in batches.items()])


def market_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six daily market tables from the landed responses."""
    run = run_folder(spark, "market_daily_load")
    return run_daily_load(read_table(spark, folder, "market_responses"), f"{run}/tables", f"{run}/staging")


def message_rows(messages: DataFrame) -> DataFrame:
    """Outage message payloads, each once, with the day of their start."""
    return messages.select(*PAYLOAD).distinct().withColumn("day", F.to_date(wall_clock("case_start")))


def run_hourly_load(responses: DataFrame, messages: DataFrame, store: str, staging: str) -> DataFrame:
    """The hourly market load: three tables replaced by hour, messages appended when new."""
    batches = stage_batches(HOURLY_TABLES, HOURLY_FEEDS, responses, staging)
    msgs = sinks.stage(message_rows(messages), f"{staging}/market_messages")
    with TableStore(responses.sparkSession, store).change() as change:
        replace_tables(change, batches)
        new = sinks.stage(change.missing("market_messages", msgs, PAYLOAD, ["day"]), f"{staging}/new_messages")
        change.append("market_messages", new, ["day"])
    parts = [manifest_of(n, b) for n, b in batches.items()] + [manifest_of("market_messages", new)]
    return reduce(DataFrame.unionByName, parts)


def market_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load realtime generation, consumption, balancing price and outage messages."""
    run = run_folder(spark, "market_hourly_load")
    return run_hourly_load(read_table(spark, folder, "market_responses"),
                           read_table(spark, folder, "outage_messages"), f"{run}/tables", f"{run}/staging")


EXPIRY_DAYS = 14


def curve_day_rows(responses: DataFrame, day: dt.date) -> DataFrame:
    """The day's winning supply-demand responses as curve points."""
    r = responses.where(F.col("request_start").startswith(day.isoformat()))
    return feed_items(r, "supply_demand", CURVE_COLUMNS)


def run_curve_load(responses: DataFrame, day: dt.date, store: str, staging: str) -> DataFrame:
    """Append the day's curve points after dropping the stored day fourteen days back."""
    batch = sinks.stage(curve_day_rows(responses, day), f"{staging}/batch")
    expire = day - dt.timedelta(days=EXPIRY_DAYS)
    with TableStore(responses.sparkSession, store).change() as change:
        change.drop("supply_demand", day=expire)
        change.append("supply_demand", batch.withColumn("day", F.to_date("date")), ["day"])
    return batch


def last_curve_day(responses: DataFrame) -> dt.date:
    last = responses.where(F.col("feed") == "supply_demand").agg(F.max("request_start")).first()[0]
    return dt.date.fromisoformat(last[:10])


def supply_demand_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gather the last day's 24 hourly curve responses into the curve table."""
    responses = read_table(spark, folder, "market_responses")
    run = run_folder(spark, "supply_demand_load")
    return run_curve_load(responses, last_curve_day(responses), f"{run}/tables", f"{run}/staging")


def _manifest_sql(name: str, sql: str) -> str:
    return f"select '{name}' as table_name, zone, cast(date as date) as day, count(*) as \"rows\" from ({sql}) group by 2, 3"


def _daily_sql() -> str:
    parts = {"yal": mt.YAL_TABLE_SQL, "sales_offer": mt.SALES_OFFER_TABLE_SQL,
             "production_plan": mt.PRODUCTION_PLAN_TABLE_SQL, "available_capacity": mt.AVAILABLE_CAPACITY_TABLE_SQL,
             "sfc_reserve": mt.SFC_RESERVE_TABLE_SQL, "sfc_price": mt.SFC_PRICE_TABLE_SQL}
    return "\nunion all\n".join(_manifest_sql(n, s) for n, s in parts.items())


def _hourly_sql() -> str:
    parts = {"realtime_generation": mt.REALTIME_GENERATION_TABLE_SQL,
             "realtime_consumption": mt.REALTIME_CONSUMPTION_TABLE_SQL, "smf": mt.SMF_TABLE_SQL}
    tables = "\nunion all\n".join(_manifest_sql(n, s) for n, s in parts.items())
    msgs = (f"select 'market_messages' as table_name, zone, cast(try_cast(substr(case_start, 1, 19) as timestamp) as date) "
            f"as day, count(*) as \"rows\" from (select distinct {', '.join(PAYLOAD)} from outage_messages) group by 2, 3")
    return f"{tables}\nunion all\n{msgs}"


MARKET_DAILY_LOAD_SQL = _daily_sql()
MARKET_HOURLY_LOAD_SQL = _hourly_sql()
SUPPLY_DEMAND_LOAD_SQL = """
with d as (select substr(max(request_start), 1, 10) as day from market_responses where feed = 'supply_demand'),
w as (select * from (select *, row_number() over (partition by feed, zone, request_start
                                                  order by fetched_at desc, response_id desc) rn
      from market_responses, d where feed = 'supply_demand' and starts_with(request_start, d.day) and status = 200
        and json_valid(body) and json_type(body, '$.items') = 'ARRAY') where rn = 1)
select w.zone, try_cast(substr(json_extract_string(i.value, '$.date'), 1, 19) as timestamp) as date,
       try_cast(json_extract_string(i.value, '$.price') as double) as price,
       try_cast(json_extract_string(i.value, '$.demand') as double) as demand,
       try_cast(json_extract_string(i.value, '$.supply') as double) as supply
from w, json_each(w.body, '$.items') i
"""
