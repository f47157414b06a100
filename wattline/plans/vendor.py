"""Vendor forecast jobs: the stored latest vintage, point-in-time views,
revision and completeness statistics, generation features, the price band and
forecast errors against realised market values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.time import day_start, hours_between, lead_days, month_label
from wattline.operators import sinks
from wattline.operators.store import TableStore
from wattline.operators.scores import error_stats
from wattline.operators.windows import latest_per_group, value_hours_before
from wattline.plans.market_tables import (PTF_TABLE_SQL, REALTIME_CONSUMPTION_TABLE_SQL,
                                          REALTIME_GENERATION_TABLE_SQL, fuel_rows, ptf_rows, single_measure_rows)
from wattline.session import run_folder
from wattline.sources.tables import read_table
from wattline.sources.vendor import (BAND_SERIES, PINNED_ISSUES, POINT_SERIES, SLOT_MINUTES, SNAPSHOT_COLUMNS,
                                     latest_issue_per_hour, whole_value, with_valid)


def _forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_forecasts")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_responses")


def receipt_midpoint(forecasts: DataFrame) -> dt.datetime:
    """The hour halfway through the receipts: the default moment of point-in-time views."""
    lo, hi = forecasts.agg(F.min("received_at"), F.max("received_at")).first()
    mid = lo + (hi - lo) / 2
    return mid.replace(minute=0, second=0, microsecond=0)


# -- stored latest vintage --------------------------------------------------

def latest_value_rows(forecasts: DataFrame, as_of=None, series=POINT_SERIES) -> DataFrame:
    """The stored value of each (zone, series, valid): that of the latest issue with a
    forecast for the hour, received by ``as_of``. A NULL forecast replaces nothing."""
    latest = latest_issue_per_hour(forecasts.where(F.col("forecast").isNotNull()), series, as_of)
    return latest.select("zone", "series", "valid", "issued_at", whole_value(F.col("series"), F.col("forecast")).alias("value"))


def null_forecasts(forecasts: DataFrame, as_of=None) -> DataFrame:
    """Rows of the point feeds without a forecast, each once: set aside to ask the vendor for them again."""
    rows = forecasts.where(F.col("series").isin(list(POINT_SERIES)) & F.col("forecast").isNull())
    if as_of is not None:
        rows = rows.where(F.col("received_at") <= F.lit(as_of))
    return with_valid(rows).select("zone", "series", "valid", "issued_at", "received_at").distinct()


def run_forecast_load(forecasts: DataFrame, store: str, staging: str, as_of=None) -> DataFrame:
    """Store the latest values, one table per series, and set the rows without a forecast aside. Returns the values."""
    spark = forecasts.sparkSession
    batch = sinks.stage(latest_value_rows(forecasts, as_of).withColumn("day", F.to_date("valid")), f"{staging}/values")
    aside = sinks.stage(null_forecasts(forecasts, as_of).withColumn("day", F.to_date("valid")), f"{staging}/aside")
    with TableStore(spark, store).change() as change:
        for series in POINT_SERIES:
            change.replace(f"vendor_{series}", batch.where(F.col("series") == series).drop("series"), ["zone", "valid"])
        change.replace("vendor_null_forecasts", aside, ["zone", "series", "valid", "issued_at", "received_at"])
    return batch.drop("day")


def vendor_forecast_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the latest vendor forecast per zone, series and valid hour."""
    run = run_folder(spark, "vendor_forecast_load")
    return run_forecast_load(_forecasts(spark, folder), f"{run}/tables", f"{run}/staging")


def as_of_rows(forecasts: DataFrame, as_of: dt.datetime) -> DataFrame:
    latest = latest_issue_per_hour(forecasts, as_of=as_of)
    return latest.select("zone", "series", "valid", "issued_at", "forecast",
                         hours_between("issued_at", "valid").alias("lead_hours"))


def latest_vintage_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast known halfway through the receipts, per zone, series and valid hour."""
    f = _forecasts(spark, folder)
    return as_of_rows(f, receipt_midpoint(f))


# -- revisions and completeness ---------------------------------------------

def revision_rows(forecasts: DataFrame) -> DataFrame:
    """How much each later issue revises the previous issue of the same valid hour."""
    f = with_valid(forecasts.where(F.col("series").isin(list(POINT_SERIES)) & F.col("forecast").isNotNull()))
    issues = latest_per_group(f, ["zone", "series", "valid", "issued_at"],
                              [F.col("received_at").desc(), F.col("forecast").desc()])
    w = Window.partitionBy("zone", "series", "valid").orderBy("issued_at")
    rev = (issues.withColumn("revision", F.col("forecast") - F.lag("forecast").over(w))
                 .where(F.col("revision").isNotNull())
                 .withColumn("lead_day", lead_days("issued_at", "valid")))
    return rev.groupBy("zone", "series", "lead_day").agg(
        F.count(F.lit(1)).alias("revisions"), F.avg(F.abs("revision")).alias("mean_abs_revision"),
        F.max(F.abs("revision")).alias("max_abs_revision"))


def forecast_revision_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Revision size per zone, series and lead day across successive issues."""
    return revision_rows(_forecasts(spark, folder))


def _slot_minute():
    pairs = []
    for s, m in SLOT_MINUTES.items():
        pairs += [F.lit(s), F.lit(m)]
    return F.try_element_at(F.create_map(*pairs), F.col("series"))


def completeness_rows(forecasts: DataFrame) -> DataFrame:
    """Issues per zone, series and issue day, those off their slot minute, and the longest delay."""
    off = F.when(F.minute("issued_at") != _slot_minute(), F.col("issued_at"))
    delay = hours_between("issued_at", "received_at") * F.lit(60.0)
    return forecasts.groupBy("zone", "series", F.to_date("issued_at").alias("day")).agg(
        F.count_distinct("issued_at").alias("issues"), F.count_distinct(off).alias("off_slot"),
        F.max(delay).alias("max_delay_minutes"))


def vendor_issue_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Which scheduled vendor issues arrived per zone, series and day, and how late."""
    return completeness_rows(_forecasts(spark, folder))


# -- generation features -----------------------------------------------------

GENERATION_SERIES = ("demand", "wind", "dam_hydro", "runofriver_hydro", "unlicensed_solar", "licensed_solar")


def generation_rows(forecasts: DataFrame) -> DataFrame:
    """Hourly demand, wind, hydro and solar per zone from the stored latest values;
    an hour missing from any of the six feeds is absent. One aggregate replaces
    the six-way join: keys are unique per series after the latest-issue pick."""
    vals = latest_value_rows(forecasts, series=GENERATION_SERIES)
    aggs = [F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in GENERATION_SERIES]
    aggs.append(F.count_distinct("series").alias("_feeds"))
    wide = vals.groupBy("zone", F.col("valid").alias("date")).agg(*aggs).where(F.col("_feeds") == len(GENERATION_SERIES))
    return wide.select("zone", "date", "demand", "wind",
                       (F.col("dam_hydro") + F.col("runofriver_hydro")).alias("hydro"),
                       (F.col("unlicensed_solar") + F.col("licensed_solar")).alias("solar"))


def generation_forecast_join(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly demand, wind, hydro and solar forecasts per zone."""
    return generation_rows(_forecasts(spark, folder))


def residual_rows(generation: DataFrame) -> DataFrame:
    """Demand left after wind, solar and hydro, and demand change over 24 hours."""
    return generation.select(
        "zone", "date",
        (F.col("demand") - F.col("wind") - F.col("solar") - F.col("hydro")).alias("demand_renewable_diff"),
        (F.col("demand") - value_hours_before("demand", 24, ["zone"], "date")).alias("demand_diff24"))


def residual_load(spark: SparkSession, folder: str) -> DataFrame:
    """Demand for dispatchable plants per zone and hour."""
    return residual_rows(generation_rows(_forecasts(spark, folder)))


# -- price band ---------------------------------------------------------------

def band_target_day(as_of: dt.datetime) -> tuple[int, dt.date] | None:
    """Lead (1 or 2) and target day of a band run at ``as_of``: 08-11 h load T+1,
    12-14 h load T+2, other hours nothing."""
    if 8 <= as_of.hour <= 11:
        return 1, as_of.date() + dt.timedelta(days=1)
    if 12 <= as_of.hour <= 14:
        return 2, as_of.date() + dt.timedelta(days=2)
    return None


def band_rows(forecasts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The target day's hours of each zone's latest band issue at ``as_of``."""
    target = band_target_day(as_of)
    bands = with_valid(forecasts.where((F.col("series") == BAND_SERIES) & (F.col("issued_at") <= F.lit(as_of))))
    if target is None:
        bands = bands.where(F.lit(False))
        day = as_of.date()
    else:
        day = target[1]
    latest = bands.groupBy("zone").agg(F.max("issued_at").alias("issued_at"))
    rows = bands.join(latest, ["zone", "issued_at"], "left_semi").where(F.to_date("valid") == F.lit(day))
    rows = latest_per_group(rows, ["zone", "valid"], [F.col("received_at").desc(), F.col("average").desc()])
    return rows.select("zone", F.col("valid").alias("date"), F.col("bottom").alias("min_price"),
                       F.col("average").alias("avg_price"), F.col("top").alias("max_price"))


def store_band(rows: DataFrame, as_of: dt.datetime, store: str, staging: str) -> DataFrame:
    """Append the band to the T+1 or T+2 table; a (zone, target day) already
    written by an earlier run is not written again."""
    target = band_target_day(as_of)
    if target is None:
        return rows
    batch = rows.withColumn("day", F.to_date("date"))
    name = f"price_band_d{target[0]}"
    with TableStore(rows.sparkSession, store).change() as change:
        new = sinks.stage(change.missing(name, batch, ["zone", "day"], ["day"]), f"{staging}/new")
        change.append(name, new, ["day"])
    return new.drop("day")


def last_band_run(forecasts: DataFrame) -> dt.datetime:
    """13:00 of the last band issue day: a run routed to T+2."""
    last = forecasts.where(F.col("series") == BAND_SERIES).agg(F.max("issued_at")).first()[0]
    return dt.datetime.combine(last.date(), dt.time(13, 0))


def price_band_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the next price band for a run at 13:00 of the last issue day."""
    f = _forecasts(spark, folder)
    run = run_folder(spark, "price_band_load")
    as_of = last_band_run(f)
    return store_band(band_rows(f, as_of), as_of, f"{run}/tables", f"{run}/staging")


def band_coverage_rows(forecasts: DataFrame, responses: DataFrame) -> DataFrame:
    """Share of hours whose realised day-ahead price fell inside the band issued
    before the hour's day started."""
    bands = with_valid(forecasts.where(F.col("series") == BAND_SERIES))
    bands = bands.where(F.col("issued_at") < day_start(F.to_date("valid")))
    band = latest_per_group(bands, ["zone", "valid"], [F.col("issued_at").desc(), F.col("received_at").desc(),
                                                      F.col("average").desc()])
    ptf = ptf_rows(responses).select("zone", F.col("date").alias("valid"), "price")
    pairs = (band.join(ptf, ["zone", "valid"])
                 .where(F.col("bottom").isNotNull() & F.col("top").isNotNull() & F.col("price").isNotNull()))
    inside = (F.col("price") >= F.col("bottom")) & (F.col("price") <= F.col("top"))
    g = pairs.groupBy("zone", month_label("valid").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(inside).alias("inside"),
        F.count_if(F.col("price") < F.col("bottom")).alias("below"),
        F.count_if(F.col("price") > F.col("top")).alias("above"))
    return g.withColumn("share_inside", F.col("inside") / F.col("hours"))


def price_band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often the day-ahead price fell inside the vendor band, per zone and month."""
    return band_coverage_rows(_forecasts(spark, folder), _responses(spark, folder))


# -- forecast errors ----------------------------------------------------------

def _scored(forecasts: DataFrame, actuals: DataFrame, by) -> DataFrame:
    pairs = (forecasts.join(actuals, ["zone", "valid"]).where(F.col("actual").isNotNull())
                      .withColumn("lead_day", lead_days("issued_at", "valid")))
    return error_stats(pairs, by)


def _point(forecasts: DataFrame, series: str) -> DataFrame:
    """Non-null forecasts of one series, exact repeats once. The deduplication
    combines copies map-side before its shuffle, so a row repeated many times
    never lands whole in one task."""
    f = with_valid(forecasts.where((F.col("series") == series) & F.col("forecast").isNotNull()))
    f = f.dropDuplicates()
    return f.select("zone", "issued_at", "valid", "forecast")


def price_error_rows(forecasts: DataFrame, responses: DataFrame) -> DataFrame:
    actual = ptf_rows(responses).select("zone", F.col("date").alias("valid"), F.col("price").alias("actual"))
    return _scored(_point(forecasts, "price"), actual, ["zone", "lead_day"])


def price_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor day-ahead price forecast error against the cleared price per zone and lead day."""
    return price_error_rows(_forecasts(spark, folder), _responses(spark, folder))


def demand_error_rows(forecasts: DataFrame, responses: DataFrame) -> DataFrame:
    actual = single_measure_rows(responses, "realtime_consumption").select(
        "zone", F.col("date").alias("valid"), F.col("consumption").alias("actual"))
    return _scored(_point(forecasts, "demand"), actual, ["zone", "lead_day"])


def demand_forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor demand forecast error against realised consumption per zone and lead day."""
    return demand_error_rows(_forecasts(spark, folder), _responses(spark, folder))


def renewable_error_rows(forecasts: DataFrame, responses: DataFrame) -> DataFrame:
    """Wind, and solar as unlicensed plus licensed of the same issue and hour,
    against realtime wind and sun generation."""
    wind = _point(forecasts, "wind").withColumn("series", F.lit("wind"))
    unl = _point(forecasts, "unlicensed_solar").withColumnRenamed("forecast", "u")
    lic = _point(forecasts, "licensed_solar").withColumnRenamed("forecast", "l")
    solar = (unl.join(lic, ["zone", "issued_at", "valid"])
                .select("zone", "issued_at", "valid", (F.col("u") + F.col("l")).alias("forecast"),
                        F.lit("solar").alias("series")))
    gen = fuel_rows(responses, "realtime_generation").select("zone", F.col("date").alias("valid"), "wind", "sun")
    actual = gen.select("zone", "valid", F.explode(F.array(
        F.struct(F.lit("wind").alias("series"), F.col("wind").alias("actual")),
        F.struct(F.lit("solar").alias("series"), F.col("sun").alias("actual")))).alias("a")).select(
        "zone", "valid", "a.series", "a.actual")
    pairs = (wind.unionByName(solar).join(actual, ["zone", "valid", "series"]).where(F.col("actual").isNotNull())
                 .withColumn("lead_day", lead_days("issued_at", "valid")))
    return error_stats(pairs, ["zone", "series", "lead_day"])


def renewable_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor wind and solar forecast error against realtime generation per zone, series and lead day."""
    return renewable_error_rows(_forecasts(spark, folder), _responses(spark, folder))


# -- pinned-vintage snapshots -------------------------------------------------

def _is_pinned(series: F.Column, issued_at: F.Column) -> F.Column:
    cond = F.lit(False)
    for s, (h, m) in PINNED_ISSUES.items():
        cond = cond | ((series == s) & (F.hour(issued_at) == h) & (F.minute(issued_at) == m)
                       & (F.second(issued_at) == 0))
    return cond


def snapshot_history_rows(forecasts: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Per issue day T (or only ``day``) and zone, the pinned 11:mm issues of five
    series for valid hours on T and T+1, aligned on the hour; each zone's
    earliest hour of a snapshot is dropped."""
    f = forecasts.where(F.col("series").isin(list(PINNED_ISSUES)))
    if day is not None:
        f = f.where(F.to_date("issued_at") == F.lit(day))
    f = with_valid(f).where(_is_pinned(F.col("series"), F.col("issued_at")))
    f = f.withColumn("snapshot_day", F.to_date("issued_at"))
    f = f.where(F.to_date("valid").between(F.col("snapshot_day"), F.date_add("snapshot_day", 1)))
    aggs = [F.max(F.when(F.col("series") == s, F.col("forecast"))).alias(c) for s, c in SNAPSHOT_COLUMNS.items()]
    wide = f.groupBy("snapshot_day", "zone", F.col("valid").alias("date")).agg(*aggs)
    first = F.min("date").over(Window.partitionBy("snapshot_day", "zone"))
    return (wide.withColumn("_first", first).where(F.col("date") > F.col("_first"))
                .select("snapshot_day", "zone", "date", *SNAPSHOT_COLUMNS.values()))


def vintage_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """The pinned-vintage snapshot backfilled for every issue day at once."""
    return snapshot_history_rows(_forecasts(spark, folder))


def last_issue_day(forecasts: DataFrame) -> dt.date:
    return forecasts.agg(F.max("issued_at")).first()[0].date()


def vintage_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of the last issue day's pinned vintages, stored with hours replaced by key."""
    f = _forecasts(spark, folder)
    rows = snapshot_history_rows(f, last_issue_day(f)).drop("snapshot_day")
    run = run_folder(spark, "vintage_snapshot_load")
    batch = rows.withColumn("day", F.to_date("date"))
    batch = sinks.stage(batch, f"{run}/staging/batch")
    with TableStore(spark, f"{run}/tables").change() as change:
        change.replace("historical_forecast", batch, ["zone", "date"])
    return batch.drop("day")


# -- reference SQL --------------------------------------------------------------

_VF = "(select distinct * from vendor_forecasts)"
_VALID = "try_cast(valid_from as timestamp)"
_POINTS = ", ".join(repr(s) for s in POINT_SERIES)


def _latest_sql(where: str) -> str:
    return f"""(select * from (select *, {_VALID} as valid, row_number() over (
        partition by zone, series, {_VALID} order by issued_at desc, received_at desc, forecast desc nulls last) as rn
      from vendor_forecasts where {where}) where rn = 1)"""


def _whole_sql(v: str = "forecast") -> str:
    return f"case when series = 'price' then round({v}, 2) else trunc({v}) end"


def _midpoint_sql() -> str:
    return ("(select date_trunc('hour', min(received_at) + (max(received_at) - min(received_at)) / 2) "
            "from vendor_forecasts)")


VENDOR_FORECAST_LOAD_SQL = f"""
select zone, series, valid, issued_at, {_whole_sql()} as value
from {_latest_sql(f"series in ({_POINTS}) and forecast is not null")}
"""
LATEST_VINTAGE_AS_OF_SQL = f"""
select zone, series, valid, issued_at, forecast, (epoch(valid) - epoch(issued_at)) / 3600.0 as lead_hours
from {_latest_sql(f"received_at <= {_midpoint_sql()}")}
"""
FORECAST_REVISION_STATS_SQL = f"""
with f as (select *, {_VALID} as valid from {_VF} where series in ({_POINTS}) and forecast is not null),
i as (select * from (select *, row_number() over (partition by zone, series, valid, issued_at
                                                  order by received_at desc, forecast desc) rn from f) where rn = 1),
r as (select zone, series, valid, issued_at, forecast - lag(forecast) over (partition by zone, series, valid order by issued_at) as revision from i)
select zone, series, cast(floor((epoch(valid) - epoch(issued_at)) / 3600.0 / 24) as int) as lead_day,
       count(*) revisions, avg(abs(revision)) mean_abs_revision, max(abs(revision)) max_abs_revision
from r where revision is not null group by 1, 2, 3
"""
_SLOTS = ", ".join(f"('{s}', {m})" for s, m in SLOT_MINUTES.items())
VENDOR_ISSUE_COMPLETENESS_SQL = f"""
with slot(series, minute) as (values {_SLOTS})
select v.zone, v.series, cast(v.issued_at as date) as day, count(distinct v.issued_at) as issues,
       count(distinct case when minute(v.issued_at) <> slot.minute then v.issued_at end) as off_slot,
       max((epoch(v.received_at) - epoch(v.issued_at)) / 60.0) as max_delay_minutes
from vendor_forecasts v left join slot using (series) group by 1, 2, 3
"""
_GEN = ", ".join(repr(s) for s in GENERATION_SERIES)
GENERATION_FORECAST_JOIN_SQL = f"""
with l as (select zone, valid, series, {_whole_sql()} as value from {_latest_sql(f"series in ({_GEN}) and forecast is not null")}),
w as (select zone, valid as date,
         max(case when series = 'demand' then value end) demand, max(case when series = 'wind' then value end) wind,
         max(case when series = 'dam_hydro' then value end) dam, max(case when series = 'runofriver_hydro' then value end) ror,
         max(case when series = 'unlicensed_solar' then value end) unl, max(case when series = 'licensed_solar' then value end) lic,
         count(distinct series) n
      from l group by 1, 2)
select zone, date, demand, wind, dam + ror as hydro, unl + lic as solar from w where n = 6
"""
RESIDUAL_LOAD_SQL = f"""
with g as ({GENERATION_FORECAST_JOIN_SQL})
select a.zone, a.date, a.demand - a.wind - a.solar - a.hydro as demand_renewable_diff, a.demand - b.demand as demand_diff24
from g a left join g b on a.zone = b.zone and b.date = a.date - interval 24 hour
"""
PRICE_BAND_LOAD_SQL = """
with run as (select cast(cast(max(issued_at) as date) as timestamp) + interval 13 hour as t from vendor_forecasts where series = 'price_band'),
b as (select distinct *, try_cast(valid_from as timestamp) as valid from vendor_forecasts, run
      where series = 'price_band' and issued_at <= run.t),
l as (select zone, max(issued_at) as issued_at from b group by zone),
r as (select b.* from b join l using (zone, issued_at), run where cast(b.valid as date) = cast(run.t as date) + 2),
k as (select * from (select *, row_number() over (partition by zone, valid order by received_at desc, average desc) rn from r) where rn = 1)
select zone, valid as date, bottom as min_price, average as avg_price, top as max_price from k
"""
PRICE_BAND_COVERAGE_SQL = f"""
with b as (select *, {_VALID} as valid from {_VF} where series = 'price_band'),
k as (select * from (select *, row_number() over (partition by zone, valid order by issued_at desc, received_at desc, average desc) rn
      from b where issued_at < cast(cast(valid as date) as timestamp)) where rn = 1),
p as ({PTF_TABLE_SQL}),
j as (select k.zone, k.valid, k.bottom, k.top, p.price from k join p on p.zone = k.zone and p.date = k.valid
      where k.bottom is not null and k.top is not null and p.price is not null)
select zone, strftime(valid, '%Y-%m') as month, count(*) as "hours",
       count(*) filter (where price >= bottom and price <= top) as inside,
       count(*) filter (where price < bottom) as below, count(*) filter (where price > top) as above,
       (count(*) filter (where price >= bottom and price <= top)) / count(*) as share_inside
from j group by 1, 2
"""


def _error_sql(series: str, actual_sql: str, actual_col: str) -> str:
    return f"""
with f as (select zone, issued_at, {_VALID} as valid, forecast from {_VF} where series = '{series}' and forecast is not null),
a as (select zone, date as valid, {actual_col} as actual from ({actual_sql})),
p as (select f.*, a.actual, cast(floor((epoch(f.valid) - epoch(f.issued_at)) / 3600.0 / 24) as int) as lead_day
      from f join a using (zone, valid) where a.actual is not null)
select zone, lead_day, count(*) n, avg(abs(forecast - actual)) mae, sqrt(avg((forecast - actual) ^ 2)) rmse,
       avg(forecast - actual) bias from p group by 1, 2
"""


PRICE_FORECAST_ERROR_SQL = _error_sql("price", PTF_TABLE_SQL, "price")
DEMAND_FORECAST_ERROR_BY_LEAD_SQL = _error_sql("demand", REALTIME_CONSUMPTION_TABLE_SQL, "consumption")
RENEWABLE_FORECAST_ERROR_SQL = f"""
with v as (select zone, series, issued_at, {_VALID} as valid, forecast from {_VF} where forecast is not null),
f as (select zone, issued_at, valid, forecast, 'wind' as series from v where series = 'wind'
      union all
      select u.zone, u.issued_at, u.valid, u.forecast + l.forecast, 'solar'
      from (select * from v where series = 'unlicensed_solar') u
      join (select * from v where series = 'licensed_solar') l using (zone, issued_at, valid)),
g as ({REALTIME_GENERATION_TABLE_SQL}),
a as (select zone, date as valid, 'wind' as series, wind as actual from g
      union all select zone, date, 'solar', sun from g),
p as (select f.*, a.actual, cast(floor((epoch(f.valid) - epoch(f.issued_at)) / 3600.0 / 24) as int) as lead_day
      from f join a using (zone, valid, series) where a.actual is not null)
select zone, series, lead_day, count(*) n, avg(abs(forecast - actual)) mae, sqrt(avg((forecast - actual) ^ 2)) rmse,
       avg(forecast - actual) bias from p group by 1, 2, 3
"""
_PIN = " or ".join(f"(series = '{s}' and strftime(issued_at, '%H:%M:%S') = '{h:02d}:{m:02d}:00')"
                   for s, (h, m) in PINNED_ISSUES.items())
VINTAGE_SNAPSHOT_HISTORY_SQL = f"""
with f as (select *, {_VALID} as valid, cast(issued_at as date) as snapshot_day from {_VF} where {_PIN}),
w as (select snapshot_day, zone, valid as date,
        max(case when series = 'demand' then forecast end) demand_forecast,
        max(case when series = 'unlicensed_solar' then forecast end) unlicensed_solar_forecast,
        max(case when series = 'licensed_solar' then forecast end) licensed_solar_forecast,
        max(case when series = 'wind' then forecast end) wind_forecast,
        max(case when series = 'runofriver_hydro' then forecast end) runofriver_forecast
      from f where cast(valid as date) between snapshot_day and snapshot_day + 1 group by 1, 2, 3)
select * exclude (first_date) from (select *, min(date) over (partition by snapshot_day, zone) as first_date from w)
where date > first_date
"""
VINTAGE_SNAPSHOT_LOAD_SQL = f"""
select * exclude (snapshot_day) from ({VINTAGE_SNAPSHOT_HISTORY_SQL})
where snapshot_day = (select cast(max(issued_at) as date) from vendor_forecasts)
"""
