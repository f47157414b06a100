"""The daily market load run by run, as a scheduler calls it.

A run at some moment loads the days of its refresh window only, from the responses that had
landed by then, into the store that the run before it left. Hours that a newer response lacks keep
their older rows, and revisions that land after an hour has left the window are never loaded.
Replaying past runs shows what the store held, and fills a new store from a landing archive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.time import wall_clock
from wattline.operators import sinks
from wattline.operators.store import TableStore, as_values
from wattline.plans.loads import DAILY_FEEDS, DAILY_TABLES, concurrently
from wattline.plans.market_quality import REFRESH_WINDOWS, quarantine_rows, refresh_bounds
from wattline.plans.market_sql import ITEM_DATE, item_num
from wattline.plans.market_tables import FUEL_COLUMNS, SALES_COLUMNS, SALES_OFFER_COLUMNS, SINGLE_MEASURE_TABLES, YAL_COLUMNS
from wattline.session import run_folder
from wattline.sources.market import FEEDS, RESPONSE_KEY, explode_items, usable
from wattline.sources.tables import read_table

RUN_HOUR = 15


def landed_items(responses: DataFrame, feeds: Sequence[str], staging: str) -> DataFrame:
    """Every item of the usable responses, by ``day``, with the time in which its response counts:
    from ``fetched_at`` until the next response for the same feed, zone and request has landed."""
    fields = ("date", *dict.fromkeys(m for f in feeds for m in FEEDS[f].measures))
    landed = sinks.stage(usable(responses, fields, feeds), f"{staging}/landed").where(F.col("items").isNotNull())
    later = Window.partitionBy(*RESPONSE_KEY).orderBy("fetched_at", "response_id")
    landed = landed.withColumn("until", F.lead("fetched_at").over(later))
    items = explode_items(landed, keep=("feed", "zone", "fetched_at", "until")).withColumn("day", F.to_date(wall_clock("date")))
    return sinks.stage(items, f"{staging}/items", ["day"])


def windows_of(spark: SparkSession, days: Sequence[dt.date]) -> DataFrame:
    """(run_day, as_of, feed, day): every day that the runs at 15:00 of ``days`` load of each daily feed."""
    runs = [dt.datetime.combine(day, dt.time(RUN_HOUR)) for day in days]
    rows = [(t.date(), t, feed, *refresh_bounds(t)[feed]) for t in runs for feed in DAILY_FEEDS]
    frame = spark.createDataFrame(rows, "run_day date, as_of timestamp_ntz, feed string, first date, last date")
    return frame.select("run_day", "as_of", "feed", F.explode(F.sequence("first", "last")).alias("day"))


def run_days(responses: DataFrame) -> list[dt.date]:
    """The calendar days on which anything was fetched, in order."""
    return sorted(r[0] for r in responses.select(F.to_date("fetched_at")).distinct().collect())


def replay_daily_runs(responses: DataFrame, store: TableStore, staging: str, days: Sequence[dt.date] | None = None) -> None:
    """Run the daily load at 15:00 of each of the ``days`` (default: all days with a fetch), in order.

    A run replaces the hours of its refresh window in the six tables, and the quarantine of its day.
    It publishes all of them together in a version of its own. The batches of all runs are built in
    one pass, as a run's batch depends on what had landed and not on the store."""
    days = run_days(responses) if days is None else days
    items = landed_items(responses, DAILY_FEEDS, staging)
    windows = F.broadcast(windows_of(responses.sparkSession, days))
    chosen = items.join(windows, ["feed", "day"]).where("fetched_at <= as_of and (until is null or until > as_of)")
    chosen = sinks.stage(chosen.drop("day", "fetched_at", "until", "as_of"), f"{staging}/chosen", ["feed"])
    unusable = quarantine_rows(responses).withColumn("day", F.to_date("fetched_at")).where(F.col("day").isin(list(days)))
    batches = {name: build(chosen, ("zone", "run_day")).withColumn("day", F.to_date("date")) for name, build in DAILY_TABLES.items()}
    staged = concurrently({name: partial(sinks.stage, batch, f"{staging}/{name}") for name, batch in (batches | {"quarantine": unusable}).items()})
    turns = {name: (staged[name], ["zone", "date"], "run_day") for name in batches}
    store.replace_in_turn(turns | {"quarantine": (staged["quarantine"], ["response_id"], "day")}, days)


def stored_run_values(store: TableStore) -> DataFrame:
    """(table_name, zone, date, measure, value, run_day): the stored tables, with the run that last wrote each row."""
    tables = {name: store.read(name).drop("day") for name in store.tables() if name in DAILY_TABLES}
    return as_values(tables, ("zone", "date", "run_day")).select("table_name", "zone", "date", "measure", "value", "run_day")


def daily_market_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All stored market values after replaying every daily run over the landed responses."""
    responses = read_table(spark, folder, "market_responses")
    run = run_folder(spark, "daily_market_runs")
    store = TableStore(spark, f"{run}/tables")
    replay_daily_runs(responses, store, f"{run}/staging")
    return stored_run_values(store)


def _runs_sql() -> str:
    windows = ", ".join(f"('{f}', {lo}, {hi + from_next})" for f, (lo, hi, from_next) in REFRESH_WINDOWS.items() if f in DAILY_FEEDS)
    tables = {"yal": ("order_summary_up", YAL_COLUMNS), "production_plan": ("production_plan", FUEL_COLUMNS),
              "available_capacity": ("available_capacity", FUEL_COLUMNS), "sfc_reserve": SINGLE_MEASURE_TABLES["sfc_reserve"],
              "sfc_price": SINGLE_MEASURE_TABLES["sfc_price"]}
    single = {name: f"""select i.zone, i.date, i.run, {", ".join(f"{item_num(src)} as {out}" for out, src in columns.items())}
        {", yal0 + yal1 + yal2 as yal_total" if name == "yal" else ""} from p i where feed = '{feed}'
        qualify run = max(run) over (partition by zone, date)""" for name, (feed, columns) in tables.items()}
    parts = " join ".join(f"(select zone, date, run, {', '.join(f'{item_num(src)} as {out}' for out, src in columns.items())} from p i "
                          f"where feed = '{feed}')" + (" using (zone, date, run)" if k else "") for k, (feed, columns) in enumerate(SALES_COLUMNS.items()))
    single["sales_offer"] = f"""select zone, date, run, total_sales_offer, total_sales_matched_offer, price_independent_sales,
        unmatched_block_sales, matched_block_sales, total_sales_offer - total_sales_matched_offer - unmatched_block_sales as unmatched_hourly_sales,
        total_sales_matched_offer - price_independent_sales - matched_block_sales - matched_flexible_sales as matched_hourly_sales,
        matched_flexible_sales from ({parts}) qualify run = max(run) over (partition by zone, date)"""
    measures = {name: [*columns, *(["yal_total"] if name == "yal" else [])] for name, (_, columns) in tables.items()}
    measures["sales_offer"] = SALES_OFFER_COLUMNS
    values = "\nunion all\n".join(f"""select '{name}' as table_name, zone, date, unnest({measures[name]}) as measure,
        unnest([{", ".join(measures[name])}]) as value, run as run_day from ({sql})""" for name, sql in single.items())
    return f"""
with runs as (select distinct cast(fetched_at as date) as run from market_responses),
spec(feed, lo, hi) as (values {windows}),
u as (select *, lead(fetched_at) over (partition by feed, zone, request_start order by fetched_at, response_id) as until
      from market_responses where status = 200 and json_valid(body) and json_type(body, '$.items') = 'ARRAY'),
items as (select u.feed, u.zone, u.fetched_at, u.until, i.value, {ITEM_DATE} as date from u join spec using (feed), json_each(u.body, '$.items') i),
p as (select items.*, run from items join spec using (feed) join runs
      on run + interval {RUN_HOUR} hour >= fetched_at and (until is null or run + interval {RUN_HOUR} hour < until)
     and cast(date as date) between run + lo and run + hi)
{values}
"""


# The same rows without a replay: the last run that had an hour in its window and its responses.
DAILY_MARKET_RUNS_SQL = _runs_sql()
