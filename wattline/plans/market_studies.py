"""Studies over several landed tables: how the fleet was used, what forecast errors cost,
how much outages raised the price, which earlier days a day resembles, and a demand forecast
blended from several by their past errors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.time import month_label
from wattline.plans.archives import reference_rows
from wattline.plans.features import TARGET_SERIES_SQL, target_rows
from wattline.plans.market_sql import feed_items_sql
from wattline.plans.market_tables import (AVAILABLE_CAPACITY_TABLE_SQL, FUEL_COLUMNS, PRODUCTION_PLAN_TABLE_SQL, REALTIME_CONSUMPTION_TABLE_SQL,
                                          REALTIME_GENERATION_TABLE_SQL, fuel_of, single_measure_of, single_measure_rows)
from wattline.plans.outages import OUTAGE_HOURLY_UNAVAILABLE_SQL, hourly_unavailable_rows
from wattline.plans.prices import CURVE_COLUMNS, PRICE_SPINE_SQL, SPINE_FEEDS, curve_rows, spine_of
from wattline.plans.vendor import RESIDUAL_LOAD_SQL, generation_rows, residual_rows
from wattline.session import ship_package
from wattline.sources.market import winning_items
from wattline.sources.tables import read_table
from wattline.sources.vendor import latest_issue_per_hour, with_valid


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


# -- use of the fleet ---------------------------------------------------------

def utilisation_rows(plan: DataFrame, capacity: DataFrame, generation: DataFrame) -> DataFrame:
    """Energy planned, available and generated per zone, month and fuel.

    Each table has zone, date and a column for each fuel. An hour counts for a fuel if
    all three have a value; other fuels' gaps play no part."""
    wide = None
    for name, table in (("planned", plan), ("available", capacity), ("generated", generation)):
        held = table.select("zone", "date", F.struct(*FUEL_COLUMNS).alias(name))
        wide = held if wide is None else wide.join(held, ["zone", "date"])
    each = F.array(*(F.struct(F.lit(f).alias("fuel"), *(F.col(f"{t}.{f}").alias(t) for t in ("planned", "available", "generated")))
                     for f in FUEL_COLUMNS))
    rows = wide.select("zone", month_label("date").alias("month"), F.inline(each)).dropna()
    sums = rows.groupBy("zone", "month", "fuel").agg(
        F.count("*").alias("hours"), F.sum("planned").alias("planned_mwh"), F.sum("available").alias("available_mwh"),
        F.sum("generated").alias("generated_mwh"), F.sum(F.abs(F.col("generated") - F.col("planned"))).alias("off"))
    return sums.select("zone", "month", "fuel", "hours", "planned_mwh", "available_mwh", "generated_mwh",
                       _ratio(F.col("generated_mwh"), F.col("available_mwh")).alias("utilisation"),
                       _ratio(F.col("off"), F.col("planned_mwh")).alias("plan_deviation"))


def fuel_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """How the power fleet was used per zone, month and fuel."""
    feeds = ["production_plan", "available_capacity", "realtime_generation"]
    items = winning_items(read_table(spark, folder, "market_responses"), feeds)
    return utilisation_rows(*(fuel_of(items, feed) for feed in feeds))


# -- cost of forecast errors --------------------------------------------------

def known_before(forecasts: DataFrame, series: tuple[str, ...], hours: int) -> DataFrame:
    """The newest forecast of every hour that was received ``hours`` before its day began; NULL ones are passed over."""
    return latest_issue_per_hour(with_valid(forecasts).where(
        F.col("series").isin(*series) & F.col("forecast").isNotNull()
        & (F.col("received_at") <= F.expr(f"cast(to_date(valid) as timestamp_ntz) - interval {hours} hours"))))


def traded_rows(forecasts: DataFrame) -> DataFrame:
    """(zone, date, series, forecast): demand, wind and solar as known at noon of the day before."""
    solar = F.col("series").endswith("solar")
    return (known_before(forecasts, ("demand", "wind", "unlicensed_solar", "licensed_solar"), 12)
            .groupBy("zone", F.col("valid").alias("date"), F.when(solar, "solar").otherwise(F.col("series")).alias("series"))
            .agg(F.sum("forecast").alias("forecast"), F.count("*").alias("parts"))
            .where("parts = if(series = 'solar', 2, 1)").drop("parts"))


def imbalance_rows(traded: DataFrame, actual: DataFrame, spine: DataFrame) -> DataFrame:
    """What the difference between traded and actual volumes cost per zone, series and month.

    A zone is short when it uses more or makes less than forecast, and buys that at the
    balancing price instead of the day-ahead price."""
    rows = traded.join(actual, ["zone", "date", "series"]).join(spine, ["zone", "date"]).dropna(subset=["actual", "ptf", "smf"])
    more = F.col("actual") - F.col("forecast")
    rows = rows.withColumn("short", F.when(F.col("series") == "demand", more).otherwise(-more))
    sums = rows.groupBy("zone", "series", month_label("date").alias("month")).agg(
        F.count("*").alias("hours"), F.sum("forecast").alias("traded_mwh"), F.sum(F.abs("short")).alias("imbalance_mwh"),
        F.sum(F.col("short") * (F.col("smf") - F.col("ptf"))).alias("cost"))
    return sums.withColumn("cost_per_mwh", _ratio(F.col("cost"), F.col("traded_mwh")))


def forecast_imbalance_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What vendor forecast errors cost when forecasts are traded a day ahead."""
    items = winning_items(read_table(spark, folder, "market_responses"), [*SPINE_FEEDS, "realtime_consumption", "realtime_generation"])
    made = fuel_of(items, "realtime_generation").select("zone", "date", F.inline(F.array(*(
        F.struct(F.lit(series).alias("series"), F.col(fuel).alias("actual")) for series, fuel in (("wind", "wind"), ("solar", "sun"))))))
    used = single_measure_of(items, "realtime_consumption").select("zone", "date", F.lit("demand").alias("series"), F.col("consumption").alias("actual"))
    return imbalance_rows(traded_rows(read_table(spark, folder, "vendor_forecasts")), used.unionByName(made), spine_of(items))


# -- outages and prices -------------------------------------------------------

def price_impact_rows(curves: DataFrame, unavailable: DataFrame) -> DataFrame:
    """Each hour's curve cleared as it is, and as if the missing megawatts were offered at every price."""
    points = curves.select("zone", "date", "price", "demand", "supply").dropna()
    rows = points.join(unavailable.where("mw_out > 0").select("zone", "date", "mw_out"), ["zone", "date"])
    cleared = rows.groupBy("zone", "date").agg(
        F.max("mw_out").alias("mw_out"), F.min(F.when(F.col("supply") >= F.col("demand"), F.col("price"))).alias("clearing_price"),
        F.min(F.when(F.round(F.col("supply") + F.col("mw_out"), 3) >= F.round("demand", 3), F.col("price"))).alias("price_without_outages"))
    return cleared.withColumn("impact", F.col("clearing_price") - F.col("price_without_outages"))


def outage_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much outages raised the market price per zone and hour."""
    return price_impact_rows(curve_rows(read_table(spark, folder, "market_responses")),
                             hourly_unavailable_rows(read_table(spark, folder, "outage_messages")))


# -- similar days -------------------------------------------------------------

def _most_similar(days: pd.DataFrame, most: int) -> pd.DataFrame:
    """The nearest earlier days of each day of one zone, one day against all before it at a time."""
    days = days.sort_values("day", ignore_index=True)
    profile, found = np.array(days["profile"].tolist(), float), []
    for i in range(1, len(days)):
        distance = np.sqrt(((profile[:i] - profile[i]) ** 2).sum(axis=1))
        near = np.lexsort((-np.arange(i), distance))[:most]
        found += [(days["zone"][i], days["day"][i], k + 1, days["day"][j], distance[j]) for k, j in enumerate(near.tolist())]
    return pd.DataFrame(found, columns=["zone", "day", "rank", "similar_day", "distance"])


def similar_day_rows(residual: DataFrame, target: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` earlier days with the nearest residual load, and the mean system direction on them.

    A day without all 24 hours has no profile. A zone's days, one short row each, are
    compared in one task: they grow with the span of time, not with the rows landed."""
    ship_package(residual.sparkSession)
    hours = residual.where("demand_renewable_diff is not null").groupBy("zone", F.to_date("date").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("date", "demand_renewable_diff"))).alias("hours"))
    days = hours.where("size(hours) = 24").select("zone", "day", F.col("hours.demand_renewable_diff").alias("profile"))
    near = days.groupBy("zone").applyInPandas(lambda x: _most_similar(x, most), "zone string, day date, rank int, similar_day date, distance double")
    mean = target.groupBy("zone", F.to_date("date").alias("similar_day")).agg(F.avg("system_direction").alias("mean_direction"))
    return near.join(mean, ["zone", "similar_day"], "left").select("zone", "day", "rank", "similar_day", "distance", "mean_direction")


def similar_days(spark: SparkSession, folder: str) -> DataFrame:
    """For each zone and day, the five earlier days with the most similar residual load."""
    return similar_day_rows(residual_rows(generation_rows(read_table(spark, folder, "vendor_forecasts"))),
                            target_rows(read_table(spark, folder, "market_responses")))


# -- blended demand -----------------------------------------------------------

SOURCES = ("point", "ens", "ensext")


def blend_rows(hours: DataFrame, consumption: DataFrame) -> DataFrame:
    """``hours`` (zone, date and a column for each source) with ``blend``, their mean weighted by accuracy.

    A source weighs one over its mean squared error on the hours up to two days before, the
    last that are known when the forecast is made. Sources without an error count only if
    no other has one; faultless ones push out the rest."""
    day = F.to_date("date")
    squares = [(F.col(s) - F.col("consumption")) ** 2 for s in SOURCES]
    daily = hours.join(consumption.select("zone", "date", "consumption"), ["zone", "date"], "left").groupBy("zone", day.alias("day")).agg(
        *(F.sum(x).alias(f"sum_{s}") for s, x in zip(SOURCES, squares)), *(F.count(x).alias(f"n_{s}") for s, x in zip(SOURCES, squares)))
    past = Window.partitionBy("zone").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -2)
    errors = daily.select("zone", "day", *(_ratio(F.sum(f"sum_{s}").over(past), F.sum(f"n_{s}").over(past)).alias(f"error_{s}") for s in SOURCES))
    given = F.filter(F.array(*(F.struct(F.col(s).alias("value"), F.col(f"error_{s}").alias("error")) for s in SOURCES)), lambda x: x.value.isNotNull())
    weight = (F.when(F.exists("given", lambda y: y.error == 0), F.lit("best")).when(F.exists("given", lambda y: y.error.isNotNull()), "error"))
    rows = hours.withColumn("day", day).join(errors, ["zone", "day"]).withColumn("given", given).withColumn("by", weight)
    weighed = F.transform("given", lambda x: F.struct(x.value.alias("value"), F.coalesce(
        F.when(F.col("by") == "best", (x.error == 0).cast("double")).when(F.col("by") == "error", 1 / F.nullif(x.error, F.lit(0.0))).otherwise(1.0),
        F.lit(0.0)).alias("weight")))
    total = lambda f: F.aggregate("given", F.lit(0.0), lambda t, x: t + f(x))
    return rows.withColumn("given", weighed).select(
        "zone", "date", *SOURCES, (total(lambda x: x.value * x.weight) / total(lambda x: x.weight)).alias("blend"))


def demand_forecast_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead demand per zone from the vendor's three products, each weighted by how accurate it has been."""
    point = known_before(read_table(spark, folder, "vendor_forecasts"), ("demand",), 0).select(
        "zone", F.col("valid").alias("date"), F.col("forecast").alias("point"))
    bands = reference_rows(read_table(spark, folder, "forecast_archives")).where("lead_day = 1").select(
        "zone", "date", F.col("forecast_ens_avg").alias("ens"), F.col("forecast_ensext_avg").alias("ensext"))
    hours = point.join(bands, ["zone", "date"], "full").where("coalesce(point, ens, ensext) is not null")
    return blend_rows(hours, single_measure_rows(read_table(spark, folder, "market_responses"), "realtime_consumption"))


_FUELS = " union all ".join(f"select zone, date, '{f}' as fuel, p.{f} as p, a.{f} as a, g.{f} as g from plan p join cap a using (zone, date) "
                            f"join gen g using (zone, date)" for f in FUEL_COLUMNS)
FUEL_UTILISATION_SQL = f"""
with plan as materialized ({PRODUCTION_PLAN_TABLE_SQL}), cap as materialized ({AVAILABLE_CAPACITY_TABLE_SQL}),
gen as materialized ({REALTIME_GENERATION_TABLE_SQL})
select zone, strftime(date, '%Y-%m') as month, fuel, count(*) as hours, sum(p), sum(a), sum(g), sum(g) / nullif(sum(a), 0),
       sum(abs(g - p)) / nullif(sum(p), 0)
from ({_FUELS}) where p is not null and a is not null and g is not null group by 1, 2, 3
"""
FORECAST_IMBALANCE_COST_SQL = f"""
with v as (select *, try_cast(left(valid_from, 19) as timestamp) as valid from vendor_forecasts where forecast is not null),
k as (select * from v where received_at <= date_trunc('day', valid) - interval 12 hour
      qualify row_number() over (partition by zone, series, valid order by issued_at desc, received_at desc, forecast desc) = 1),
f as (select zone, valid as date, series, forecast from k where series in ('demand', 'wind')
      union all select a.zone, a.valid, 'solar', a.forecast + b.forecast from k a join k b using (zone, valid)
      where a.series = 'unlicensed_solar' and b.series = 'licensed_solar'),
g as materialized ({REALTIME_GENERATION_TABLE_SQL}),
t as (select zone, date, 'demand' as series, consumption as actual from ({REALTIME_CONSUMPTION_TABLE_SQL})
      union all select zone, date, 'wind', wind from g union all select zone, date, 'solar', sun from g),
h as (select zone, series, strftime(date, '%Y-%m') as month, forecast, smf - ptf as spread,
             case series when 'demand' then actual - forecast else forecast - actual end as short
      from f join t using (zone, date, series) join ({PRICE_SPINE_SQL}) using (zone, date))
select zone, series, month, count(*), sum(forecast), sum(abs(short)), sum(short * spread), sum(short * spread) / nullif(sum(forecast), 0)
from h where short is not null and spread is not null group by 1, 2, 3
"""
OUTAGE_PRICE_IMPACT_SQL = f"""
with p as (select distinct zone, date, price, demand, supply from ({feed_items_sql('supply_demand', CURVE_COLUMNS)})
           where price is not null and demand is not null and supply is not null),
c as (select zone, date, mw_out, min(price) filter (supply >= demand) as now,
             min(price) filter (round(supply + mw_out, 3) >= round(demand, 3)) as without
      from p join ({OUTAGE_HOURLY_UNAVAILABLE_SQL}) using (zone, date) where mw_out > 0 group by 1, 2, 3)
select zone, date, mw_out, now, without, now - without from c
"""
SIMILAR_DAYS_SQL = f"""
with p as materialized (select zone, cast(date as date) as day, list(demand_renewable_diff order by date) as v from ({RESIDUAL_LOAD_SQL})
      where demand_renewable_diff is not null group by 1, 2 having count(*) = 24),
n as (select a.zone, a.day, b.day as similar_day, list_distance(a.v, b.v) as distance from p a join p b on a.zone = b.zone and b.day < a.day),
r as (select *, row_number() over (partition by zone, day order by distance, similar_day desc) as rank from n),
t as (select zone, cast(date as date) as similar_day, avg(system_direction) as mean_direction from ({TARGET_SERIES_SQL}) group by 1, 2)
select zone, day, rank, similar_day, distance, mean_direction from r left join t using (zone, similar_day) where rank <= 5
"""
