"""Every hourly market value with the period in which it was the current one.

Rows with known_from <= t and a known_to that is NULL or later are what was known at t, so
the inputs of any past run can be rebuilt from one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.numeric import to_double
from wattline.functions.time import wall_clock
from wattline.operators.windows import latest_per_group
from wattline.plans.market_sql import ITEM_DATE
from wattline.sources.market import HOURLY_FEEDS, RESPONSE_KEY, usable
from wattline.sources.tables import read_table

#: Item fields that place an hour or describe the item.
NO_MEASURES = ("date", "hour", "time", "revision")
#: Bytes of response bodies whose values one task sorts; they take about ten times as much memory there.
SHARE = 16 << 20


def value_periods(responses: DataFrame) -> DataFrame:
    """(feed, zone, request_start, date, measure, value, known_from, known_to).

    A usable response replaces the one before it whole, from its fetch until the next. A
    value that the next response repeats goes on; one that returns after a gap starts anew.
    All windows share the shuffle by feed, zone and request, into as many tasks as the bodies need."""
    size = responses.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    responses = responses.repartition(max(size // SHARE + 1, responses.sparkSession.sparkContext.defaultParallelism), *RESPONSE_KEY)
    following = F.expr(f"""lead(if(items is not null, fetched_at, null)) ignore nulls over (
        partition by {', '.join(RESPONSE_KEY)} order by fetched_at, response_id)""")
    held = usable(responses, feeds=HOURLY_FEEDS).withColumn("until", following).where("items is not null and not until <=> fetched_at")
    items = held.select(*RESPONSE_KEY, "fetched_at", "until", F.posexplode("items").alias("place", "item")).withColumn("date", wall_clock(F.col("item")["date"]))
    hours = latest_per_group(items, [*RESPONSE_KEY, "date", "fetched_at"], [F.col("place").desc()])
    values = hours.select(*RESPONSE_KEY, "date", "fetched_at", "until", F.explode("item").alias("measure", "text")).where(
        ~F.col("measure").isin(*NO_MEASURES)).withColumn("value", to_double("text"))
    line = Window.partitionBy(*RESPONSE_KEY, "date", "measure").orderBy("fetched_at")
    goes_on = lambda near, here, there: F.coalesce(near(there).over(line) == F.col(here), F.lit(False)) & near("value").over(line).eqNullSafe(F.col("value"))
    ends = values.withColumns({"first": ~goes_on(F.lag, "fetched_at", "until"), "last": ~goes_on(F.lead, "until", "fetched_at")}).where("first or last")
    ends = ends.withColumn("known_to", F.when(F.col("last"), F.col("until")).otherwise(F.lead("until").over(line)))
    return ends.where("first").select(*RESPONSE_KEY, "date", "measure", "value", F.col("fetched_at").alias("known_from"), "known_to")


def market_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly market value and when it was the current one."""
    return value_periods(read_table(spark, folder, "market_responses"))


MARKET_VALUE_HISTORY_SQL = f"""
with u as (select distinct feed, zone, request_start, fetched_at, response_id, body from market_responses
           where feed <> 'supply_demand' and status = 200 and json_valid(body) and json_type(body, '$.items') = 'ARRAY'),
o as (select * from u qualify row_number() over (partition by feed, zone, request_start, fetched_at order by response_id desc) = 1),
r as (select *, row_number() over w as n, lead(fetched_at) over w as until from o window w as (partition by feed, zone, request_start order by fetched_at)),
i as (select r.*, {ITEM_DATE} as date, i.value as item from r, json_each(r.body, '$.items') i
      qualify row_number() over (partition by feed, zone, request_start, n, date order by cast(i.key as int) desc) = 1),
v as (select feed, zone, request_start, date, n, fetched_at, until, f.key as measure, try_cast(f.value ->> '$' as double) as value
      from i, json_each(i.item) f where f.key not in {NO_MEASURES}),
c as (select *, case when lag(n) over w = n - 1 and lag(value) over w is not distinct from value then 0 else 1 end as new
      from v window w as (partition by feed, zone, request_start, date, measure order by n)),
g as (select *, sum(new) over (partition by feed, zone, request_start, date, measure order by n) as period from c)
select feed, zone, request_start, date, measure, any_value(value), min(fetched_at), arg_max_null(until, n)
from g group by feed, zone, request_start, date, measure, period
"""
