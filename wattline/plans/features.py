"""The hourly feature table per zone and its parts: the target series, its
trailing means, calendar columns, outage MW per hour and the holdout split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.time import hours_between, wall_clock
from wattline.operators.grid import regular_grid
from wattline.operators.store import TableStore
from wattline.operators.windows import lag_rows, trailing_mean, trim_trailing_zeros
from wattline.plans.market_sql import ITEM_DATE, item_num
from wattline.plans.market_tables import PTF_TABLE_SQL, YAL_TABLE_SQL, single_measure_of, yal_of, yal_rows
from wattline.plans.outages import DAILY_OUTAGE_SQL, daily_outage_rows
from wattline.plans.prices import PRICE_SPINE_SQL, REGULAR_HOURLY_GRID_SQL, SPINE_FEEDS, spine_of, spine_rows
from wattline.plans.vendor import GENERATION_FORECAST_JOIN_SQL, generation_rows
from wattline.plans.weather import WEATHER_LOAD_SQL, weather_rows
from wattline.session import run_folder
from wattline.sources.market import winning_items
from wattline.sources.tables import read_table

BY = ["zone"]
TS = "date"
WARM_UP_HOURS = 168
MARKET_OFFSET_HOURS = 3
HOLDOUT_HOURS = 72
MEAN_WINDOWS = (3, 6, 12)
# Market feeds the feature table reads: both prices and the up-regulation summary.
FEATURE_FEEDS = (*SPINE_FEEDS, "order_summary_up")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_responses")


def target_of(items: DataFrame) -> DataFrame:
    """Net balancing volume per zone and hour, trailing zeros after the last
    published value removed, from winning items including order_summary_up."""
    net = yal_of(items).select("zone", "date", F.col("net").alias("system_direction"))
    return trim_trailing_zeros(net, BY, TS, "system_direction")


def target_rows(responses: DataFrame) -> DataFrame:
    return target_of(winning_items(responses, ["order_summary_up"]))


def target_series(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly net balancing volume per zone."""
    return target_rows(_responses(spark, folder))


def latest_request_day(responses: DataFrame) -> dt.date:
    """The last day that up-regulation summaries were requested for."""
    last = responses.where(F.col("feed") == "order_summary_up").agg(F.max(F.to_date(wall_clock("request_start")))).first()[0]
    return last


def spliced_target(responses: DataFrame, run_day: dt.date) -> DataFrame:
    """The target as a run on ``run_day`` works on it: (zone, date, system_direction, part).

    ``stored`` hours, before the day before the run, are as the responses of earlier days had them;
    ``fresh`` ones come from requests for the last two days that were fetched on the run day, without
    the zeros after the last published value. Repeated rows stay."""
    yesterday = run_day - dt.timedelta(days=1)
    fetched, requested = F.to_date("fetched_at"), F.to_date(wall_clock("request_start"))
    earlier = responses.where(fetched < F.lit(run_day))
    today = responses.where((fetched == F.lit(run_day)) & requested.between(F.lit(yesterday), F.lit(run_day)))
    net = lambda rows: yal_rows(rows).select("zone", "date", F.col("net").alias("system_direction"))
    stored = net(earlier).where(F.to_date("date") < F.lit(yesterday)).withColumn("part", F.lit("stored"))
    return stored.unionByName(trim_trailing_zeros(net(today), BY, TS, "system_direction").withColumn("part", F.lit("fresh")))


def target_history_splice(spark: SparkSession, folder: str) -> DataFrame:
    """The target series of a forecast run on the day after the last requested one."""
    responses = _responses(spark, folder)
    last = latest_request_day(responses)
    return spliced_target(responses, (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1))


def target_grid(target: DataFrame) -> DataFrame:
    """The target on each zone's gapless hourly grid from its first to last hour."""
    return regular_grid(target, BY, TS, ["system_direction"], unique=False)


def trailing_mean_rows(grid: DataFrame) -> DataFrame:
    return grid.select("zone", "date", lag_rows("system_direction", 1, BY, TS).alias("system_direction_lag1"),
                       *[trailing_mean("system_direction", n, BY, TS).alias(f"system_direction_ma{n}")
                         for n in MEAN_WINDOWS])


def target_trailing_means(spark: SparkSession, folder: str) -> DataFrame:
    """Lag-1 and trailing 3, 6 and 12-hour means of the target per zone."""
    return trailing_mean_rows(target_grid(target_rows(_responses(spark, folder))))


def holiday_days(holidays: DataFrame) -> DataFrame:
    return holidays.select("day").distinct()


def calendar_columns(df: DataFrame, holidays: DataFrame, ramadan: DataFrame) -> DataFrame:
    """Add hour, peak band and week part as 0/1 columns, the holiday flag and the
    fasting-month columns. The calendars are fixed small tables and are broadcast."""
    h = F.hour(TS)
    dow = F.dayofweek(TS)
    flag = lambda cond: F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
    out = df.withColumns({
        "hour": h.cast("double"),
        "is_peak_off_peak1": flag(h <= 9),
        "is_peak_off_peak2": flag((h >= 10) & (h <= 17)),
        "is_peak_peak": flag(h >= 18),
        "week_part_saturday": flag(dow == 7),
        "week_part_sunday": flag(dow == 1),
        "week_part_weekday": flag((dow >= 2) & (dow <= 6)),
        "_day": F.to_date(TS)})
    hol = F.broadcast(holiday_days(holidays).select(F.col("day").alias("_day"), F.lit(1.0).alias("is_holiday")))
    ram = F.broadcast(ramadan.select(F.col("day").alias("_day"), "fast_day", "is_eve"))
    out = out.join(hol, "_day", "left").join(ram, "_day", "left")
    return out.withColumn("is_holiday", F.coalesce("is_holiday", F.lit(0.0))).drop("_day")


CALENDAR_COLUMNS = ("hour", "is_peak_off_peak1", "is_peak_off_peak2", "is_peak_peak", "week_part_saturday",
                    "week_part_sunday", "week_part_weekday", "is_holiday", "fast_day", "is_eve")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar columns per zone and price hour."""
    spine = spine_rows(_responses(spark, folder)).select("zone", "date")
    cal = calendar_columns(spine, read_table(spark, folder, "holidays"), read_table(spark, folder, "ramadan_days"))
    return cal.select("zone", "date", *CALENDAR_COLUMNS)


def missing_target_rows(spine: DataFrame, target: DataFrame) -> DataFrame:
    """Per zone: the spine's first and last hour and the grid hours between them
    without a target. Counted without building the grid: hours in the span minus
    distinct hours that have a target."""
    bounds = spine.groupBy("zone").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    known = (target.where(F.col("system_direction").isNotNull()).select("zone", "date").distinct()
                   .join(bounds, "zone")
                   .where(F.col("date").between(F.col("first_date"), F.col("last_date")))
                   .groupBy("zone").agg(F.count(F.lit(1)).alias("_known")))
    span = (hours_between("first_date", "last_date") + 1).cast("long")
    return (bounds.join(known, "zone", "left")
                  .select("zone", "first_date", "last_date", (span - F.coalesce("_known", F.lit(0))).alias("missing")))


def feature_target_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Hours without a target per zone, over the price spine's span."""
    items = winning_items(_responses(spark, folder), FEATURE_FEEDS)
    return missing_target_rows(spine_of(items), target_of(items))


def split_rows(grid: DataFrame, holdout_hours: int = HOLDOUT_HOURS) -> DataFrame:
    """train, val or test per grid hour: test after the last known target, val
    the ``holdout_hours`` before and at it, train the rest."""
    last = F.max(F.when(F.col("system_direction").isNotNull(), F.col(TS))).over(Window.partitionBy(*BY))
    g = grid.withColumn("_last", last)
    split = (F.when(F.col("_last").isNull() | (F.col(TS) > F.col("_last")), F.lit("test"))
              .when(F.col(TS) > F.col("_last") - F.expr(f"INTERVAL {holdout_hours} HOURS"), F.lit("val"))
              .otherwise(F.lit("train")))
    return g.withColumn("split", split).drop("_last")


def spine_target(ptf: DataFrame, grid: DataFrame) -> DataFrame:
    """The target (from its hourly ``grid``) on every hour from each zone's first to last day-ahead price.

    Hours without a target are NULL, also those after the last published one; target hours outside are left out."""
    span = ptf.groupBy("zone").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    hours = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("date")
    return span.select("zone", hours).join(grid, ["zone", "date"], "left")


SPLIT_FEEDS = ("day_ahead_price", "order_summary_up")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """train, val or test label per zone and hour with a day-ahead price span; test hours are still to be forecast."""
    items = winning_items(_responses(spark, folder), SPLIT_FEEDS)
    rows = spine_target(single_measure_of(items, "ptf"), target_grid(target_of(items)))
    return split_rows(rows).select("zone", "date", "split")


def feature_rows(responses: DataFrame, forecasts: DataFrame, messages: DataFrame, holidays: DataFrame,
                 ramadan: DataFrame) -> DataFrame:
    """The feature table: the price spine on a gapless grid per zone with
    generation forecasts, daily outage MW, the target, calendar columns,
    residual load, lags and trailing means; the first 168 hours of each zone
    are warm-up and dropped. All windows share one partitioning and ordering,
    so Spark sorts each zone once."""
    items = winning_items(responses, FEATURE_FEEDS)
    grid = regular_grid(spine_of(items), BY, TS, ["ptf", "smf"])
    gen = generation_rows(forecasts)
    daily = daily_outage_rows(messages)
    target = target_grid(target_of(items))
    df = (grid.join(gen, ["zone", "date"], "left")
              .withColumn("failure_day", F.to_date(TS))
              .join(daily, ["zone", "failure_day"], "left").drop("failure_day")
              .join(target, ["zone", "date"], "left"))
    df = calendar_columns(df, holidays, ramadan)
    w = Window.partitionBy(*BY).orderBy(TS)
    spread = F.col("smf") - F.col("ptf")
    df = df.withColumns({
        "demand_renewable_diff": F.col("demand") - F.col("wind") - F.col("solar") - F.col("hydro"),
        "demand_diff24": F.col("demand") - F.lag("demand", 24).over(w),
        "system_direction_lag1": F.lag("system_direction", 1).over(w),
        "smf_lag168": F.lag("smf", 168).over(w),
        "smf_lag24": F.lag("smf", 24).over(w),
        "smf_ptf_diff_lag24": F.lag(spread, 24).over(w),
        **{f"system_direction_ma{n}": trailing_mean("system_direction", n, BY, TS) for n in MEAN_WINDOWS},
        "_row": F.row_number().over(w)})
    return df.where(F.col("_row") > WARM_UP_HOURS).drop("_row", "smf")


FEATURE_COLUMNS = ("demand", "wind", "hydro", "solar", "ptf", "failure_mw", "system_direction", "is_holiday",
                   "fast_day", "is_eve", "demand_renewable_diff", "demand_diff24", "hour", "is_peak_off_peak1",
                   "is_peak_off_peak2", "is_peak_peak", "week_part_saturday", "week_part_sunday",
                   "week_part_weekday", "system_direction_lag1", "smf_lag168", "smf_lag24", "smf_ptf_diff_lag24",
                   "system_direction_ma3", "system_direction_ma6", "system_direction_ma12")


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly feature table per zone after a 168-hour warm-up."""
    t = lambda n: read_table(spark, folder, n)
    rows = feature_rows(t("market_responses"), t("vendor_forecasts"), t("outage_messages"), t("holidays"),
                        t("ramadan_days"))
    return rows.select("zone", "date", *FEATURE_COLUMNS)


WEATHER_COLUMNS = ("temperature", "wind_speed", "cloud_cover")


def zone_weather_rows(weather: DataFrame) -> DataFrame:
    """Mean weather over each zone's locations, by market time, which is three hours ahead of the weather's UTC."""
    market_time = F.col("date") + F.expr(f"INTERVAL {MARKET_OFFSET_HOURS} HOURS")
    return weather.groupBy("zone", market_time.alias("date")).agg(*[F.avg(c).alias(c) for c in WEATHER_COLUMNS])


def zone_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-mean temperature, wind speed and cloud cover of every hour of the feature table.

    The whole feature table is stored with these columns added, by month."""
    t = lambda n: read_table(spark, folder, n)
    rows = feature_rows(t("market_responses"), t("vendor_forecasts"), t("outage_messages"), t("holidays"), t("ramadan_days"))
    rows = rows.join(zone_weather_rows(weather_rows(t("weather_arrays"), t("wx_codes"))), ["zone", "date"], "left")
    rows = rows.select("zone", "date", *FEATURE_COLUMNS, *WEATHER_COLUMNS, F.date_format("date", "yyyy-MM").alias("month"))
    store = TableStore(spark, f"{run_folder(spark, 'zone_weather_features')}/tables")
    with store.change() as change:
        change.append("feature_table", rows, ["month"])
    return store.read("feature_table").select("zone", "date", *WEATHER_COLUMNS)


TARGET_SERIES_SQL = f"""
with y as (select zone, date, net as system_direction from ({YAL_TABLE_SQL})),
l as (select zone, max(case when system_direction is not null and system_direction <> 0 then date end) as last from y group by zone)
select y.zone, y.date, y.system_direction from y join l using (zone) where l.last is null or y.date <= l.last
"""
TARGET_GRID_SQL = f"""
with t as ({TARGET_SERIES_SQL}),
b as (select zone, min(date) lo, max(date) hi from t group by zone),
g as (select zone, unnest(generate_series(lo, hi, interval 1 hour)) as date from b),
k as (select zone, date, max(system_direction) as system_direction from t group by 1, 2)
select g.zone, g.date, k.system_direction from g left join k using (zone, date)
"""
TARGET_TRAILING_MEANS_SQL = f"""
select zone, date, lag(system_direction, 1) over w as system_direction_lag1,
  case when count(system_direction) over (w rows between 3 preceding and 1 preceding) = 3
       then avg(system_direction) over (w rows between 3 preceding and 1 preceding) end as system_direction_ma3,
  case when count(system_direction) over (w rows between 6 preceding and 1 preceding) = 6
       then avg(system_direction) over (w rows between 6 preceding and 1 preceding) end as system_direction_ma6,
  case when count(system_direction) over (w rows between 12 preceding and 1 preceding) = 12
       then avg(system_direction) over (w rows between 12 preceding and 1 preceding) end as system_direction_ma12
from ({TARGET_GRID_SQL}) window w as (partition by zone order by date)
"""
CALENDAR_FEATURES_SQL = f"""
with s as (select zone, date from ({PRICE_SPINE_SQL})),
h as (select distinct day from holidays)
select s.zone, s.date, cast(hour(s.date) as double) as hour,
  case when hour(s.date) <= 9 then 1.0 else 0.0 end as is_peak_off_peak1,
  case when hour(s.date) between 10 and 17 then 1.0 else 0.0 end as is_peak_off_peak2,
  case when hour(s.date) >= 18 then 1.0 else 0.0 end as is_peak_peak,
  case when dayofweek(s.date) = 6 then 1.0 else 0.0 end as week_part_saturday,
  case when dayofweek(s.date) = 0 then 1.0 else 0.0 end as week_part_sunday,
  case when dayofweek(s.date) between 1 and 5 then 1.0 else 0.0 end as week_part_weekday,
  case when h.day is not null then 1.0 else 0.0 end as is_holiday, r.fast_day, r.is_eve
from s left join h on h.day = cast(s.date as date) left join ramadan_days r on r.day = cast(s.date as date)
"""
FEATURE_TARGET_MISSING_SQL = f"""
with s as ({PRICE_SPINE_SQL}), t as ({TARGET_SERIES_SQL}),
b as (select zone, min(date) first_date, max(date) last_date from s group by zone),
k as (select b.zone, count(distinct t.date) as known from b join t on t.zone = b.zone
      and t.date between b.first_date and b.last_date and t.system_direction is not null group by b.zone)
select b.zone, b.first_date, b.last_date,
       cast((epoch(b.last_date) - epoch(b.first_date)) / 3600 + 1 - coalesce(k.known, 0) as bigint) as missing
from b left join k using (zone)
"""
_SPLICE_DAY = ("(select max(cast(substr(request_start, 1, 10) as date)) + 1 from market_responses where feed = 'order_summary_up')")


def _net_sql(where: str) -> str:
    return (f"select w.zone, {ITEM_DATE} as date, {item_num('net')} as v from (select * from (select *, row_number() over ("
            f"partition by zone, request_start order by fetched_at desc, response_id desc) as rn from market_responses where feed = 'order_summary_up' "
            f"and status = 200 and json_valid(body) and json_type(body, '$.items') = 'ARRAY' and {where}) where rn = 1) w, json_each(w.body, '$.items') i")


TARGET_HISTORY_SPLICE_SQL = f"""
with f as ({_net_sql(f"cast(fetched_at as date) = {_SPLICE_DAY} and cast(substr(request_start, 1, 10) as date) between {_SPLICE_DAY} - 1 and {_SPLICE_DAY}")}),
l as (select zone, max(date) filter (where v <> 0) as last from f group by zone)
select zone, date, v as system_direction, 'stored' as part from ({_net_sql(f"cast(fetched_at as date) < {_SPLICE_DAY}")})
where cast(date as date) < {_SPLICE_DAY} - 1
union all select zone, date, v, 'fresh' from f join l using (zone) where last is null or date <= last
"""
HOLDOUT_SPLIT_SQL = f"""
with b as (select zone, min(date) lo, max(date) hi from ({PTF_TABLE_SQL}) group by zone),
h as (select zone, unnest(generate_series(lo, hi, interval 1 hour)) as date from b),
g as (select h.zone, h.date, t.system_direction from h left join ({TARGET_GRID_SQL}) t using (zone, date)),
l as (select zone, max(case when system_direction is not null then date end) as last from g group by zone)
select g.zone, g.date, case when l.last is null or g.date > l.last then 'test'
                            when g.date > l.last - interval 72 hour then 'val' else 'train' end as split
from g join l using (zone)
"""


def _feature_table_sql() -> str:
    means = ",\n  ".join(
        f"case when count(system_direction) over (w rows between {n} preceding and 1 preceding) = {n} "
        f"then avg(system_direction) over (w rows between {n} preceding and 1 preceding) end as system_direction_ma{n}"
        for n in MEAN_WINDOWS)
    return f"""
with g as ({REGULAR_HOURLY_GRID_SQL}),
gen as ({GENERATION_FORECAST_JOIN_SQL}),
d as ({DAILY_OUTAGE_SQL}),
t as ({TARGET_GRID_SQL}),
h as (select distinct day from holidays),
j as (select g.zone, g.date, gen.demand, gen.wind, gen.hydro, gen.solar, g.ptf, g.smf, d.failure_mw, t.system_direction,
             case when h.day is not null then 1.0 else 0.0 end as is_holiday, r.fast_day, r.is_eve
      from g left join gen using (zone, date)
      left join d on d.zone = g.zone and d.failure_day = cast(g.date as date)
      left join t using (zone, date)
      left join h on h.day = cast(g.date as date)
      left join ramadan_days r on r.day = cast(g.date as date)),
f as (select zone, date, demand, wind, hydro, solar, ptf, failure_mw, system_direction, is_holiday, fast_day, is_eve,
  demand - wind - solar - hydro as demand_renewable_diff,
  demand - lag(demand, 24) over w as demand_diff24,
  cast(hour(date) as double) as hour,
  case when hour(date) <= 9 then 1.0 else 0.0 end as is_peak_off_peak1,
  case when hour(date) between 10 and 17 then 1.0 else 0.0 end as is_peak_off_peak2,
  case when hour(date) >= 18 then 1.0 else 0.0 end as is_peak_peak,
  case when dayofweek(date) = 6 then 1.0 else 0.0 end as week_part_saturday,
  case when dayofweek(date) = 0 then 1.0 else 0.0 end as week_part_sunday,
  case when dayofweek(date) between 1 and 5 then 1.0 else 0.0 end as week_part_weekday,
  lag(system_direction, 1) over w as system_direction_lag1,
  lag(smf, 168) over w as smf_lag168, lag(smf, 24) over w as smf_lag24,
  lag(smf - ptf, 24) over w as smf_ptf_diff_lag24,
  {means},
  row_number() over w as rn
  from j window w as (partition by zone order by date))
select * exclude (rn) from f where rn > {WARM_UP_HOURS}
"""


FEATURE_TABLE_SQL = _feature_table_sql()
ZONE_WEATHER_FEATURES_SQL = f"""
with b as (select zone, min(date) + interval {WARM_UP_HOURS} hour as lo, max(date) as hi from ({PTF_TABLE_SQL}) group by zone),
h as (select zone, unnest(generate_series(lo, hi, interval 1 hour)) as date from b),
w as (select zone, date + interval {MARKET_OFFSET_HOURS} hour as date, avg(temperature) as temperature, avg(wind_speed) as wind_speed, avg(cloud_cover) as cloud_cover
      from ({WEATHER_LOAD_SQL}) group by 1, 2)
select h.zone, h.date, w.temperature, w.wind_speed, w.cloud_cover from h left join w using (zone, date)
"""
