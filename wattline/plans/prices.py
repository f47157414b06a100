"""Price series: the hourly spine of day-ahead and balancing prices, its gapless
grid and lags, daily statistics, spikes, percentiles, the generation balance
and the supply-demand curve clearing price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.time import month_label
from wattline.operators.grid import regular_grid
from wattline.operators.windows import lag_rows
from wattline.plans.market_sql import feed_items_sql
from wattline.plans.market_tables import (PTF_TABLE_SQL, REALTIME_CONSUMPTION_TABLE_SQL,
                                          REALTIME_GENERATION_TABLE_SQL, SMF_TABLE_SQL, fuel_of, single_measure_of)
from wattline.sources.market import feed_items, winning_items
from wattline.sources.tables import read_table

CURVE_COLUMNS = {"price": "price", "demand": "demand", "supply": "supply"}


SPINE_FEEDS = ("day_ahead_price", "system_marginal_price")


def spine_of(items: DataFrame) -> DataFrame:
    """Every day-ahead hour with the balancing price of the same hour or NULL,
    from winning items that include both price feeds."""
    ptf = single_measure_of(items, "ptf").withColumnRenamed("price", "ptf")
    smf = single_measure_of(items, "smf").withColumnRenamed("system_marginal_price", "smf")
    return (ptf.join(smf, ["zone", "date"], "left")
               .select("zone", "date", "ptf", "smf", (F.col("smf") - F.col("ptf")).alias("smf_ptf_diff")))


def spine_rows(responses: DataFrame) -> DataFrame:
    """The price spine from the responses, both price feeds parsed in one pass."""
    return spine_of(winning_items(responses, SPINE_FEEDS))


def price_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly day-ahead and balancing prices per zone with their spread."""
    return spine_rows(read_table(spark, folder, "market_responses"))


def grid_rows(spine: DataFrame) -> DataFrame:
    """The spine on a gapless hourly grid per zone; a repeated hour fails the job."""
    return regular_grid(spine, ["zone"], "date", ["ptf", "smf"])


def regular_hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's hourly prices on a gapless grid from its first to last hour."""
    return grid_rows(spine_rows(read_table(spark, folder, "market_responses")))


def lag_rows_of_grid(grid: DataFrame) -> DataFrame:
    spread = F.col("smf") - F.col("ptf")
    g = grid.withColumn("spread", spread)
    return g.select("zone", "date",
                    lag_rows("smf", 24, ["zone"], "date").alias("smf_lag24"),
                    lag_rows("smf", 168, ["zone"], "date").alias("smf_lag168"),
                    lag_rows("spread", 24, ["zone"], "date").alias("smf_ptf_diff_lag24"))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Balancing-price and spread lags of 24 and 168 hours on the hourly grid."""
    return lag_rows_of_grid(grid_rows(spine_rows(read_table(spark, folder, "market_responses"))))


def daily_price_rows(spine: DataFrame) -> DataFrame:
    return (spine.groupBy("zone", F.to_date("date").alias("day"))
                 .agg(F.min("ptf").alias("ptf_min"), F.max("ptf").alias("ptf_max"), F.avg("ptf").alias("ptf_mean"),
                      F.avg("smf").alias("smf_mean"), F.count(F.lit(1)).alias("hours")))


def zone_daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily min, max and mean day-ahead price and mean balancing price per zone."""
    return daily_price_rows(spine_rows(read_table(spark, folder, "market_responses")))


def spike_rows(spine: DataFrame, threshold: float = 1.2) -> DataFrame:
    return (spine.where((F.col("ptf") > 0) & (F.col("smf") > F.lit(threshold) * F.col("ptf")))
                 .select("zone", "date", "ptf", "smf", (F.col("smf") / F.col("ptf")).alias("ratio")))


def price_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose balancing price exceeds the day-ahead price by more than 20%."""
    return spike_rows(spine_rows(read_table(spark, folder, "market_responses")))


PERCENTILE_LEVELS = (0.05, 0.5, 0.95)


def price_percentile_rows(spine: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the day-ahead price per zone and month
    (Greenwald-Khanna sketch merged map-side; rank error about 1/accuracy)."""
    p = F.percentile_approx("ptf", list(PERCENTILE_LEVELS), accuracy)
    g = (spine.where(F.col("ptf").isNotNull())
              .groupBy("zone", month_label("date").alias("month")).agg(p.alias("p")))
    return g.select("zone", "month", *[F.col("p")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])


def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th day-ahead price percentiles per zone and month."""
    return price_percentile_rows(spine_rows(read_table(spark, folder, "market_responses")))


def balance_rows(responses: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Daily generation against consumption over hours having both values."""
    items = winning_items(responses, ["realtime_generation", "realtime_consumption"])
    gen = fuel_of(items, "realtime_generation").select("zone", "date", "total")
    cons = single_measure_of(items, "realtime_consumption")
    both = gen.join(cons, ["zone", "date"]).where(F.col("total").isNotNull() & F.col("consumption").isNotNull())
    daily = both.groupBy("zone", F.to_date("date").alias("day")).agg(
        F.sum("total").alias("generation"), F.sum("consumption").alias("consumption"))
    gap = F.col("generation") - F.col("consumption")
    return daily.select("zone", "day", "generation", "consumption", gap.alias("gap"),
                        (F.abs(gap) > F.lit(tolerance) * F.col("consumption")).alias("flagged"))


def market_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Days where realtime generation and consumption differ by more than 5%."""
    return balance_rows(read_table(spark, folder, "market_responses"))


def curve_rows(responses: DataFrame) -> DataFrame:
    """Supply-demand curve points of the winning response of every hour."""
    return feed_items(responses, "supply_demand", CURVE_COLUMNS)


def clearing_rows(curves: DataFrame) -> DataFrame:
    """Per (zone, hour): the lowest price whose point has supply >= demand."""
    pts = (curves.where(F.col("price").isNotNull() & F.col("demand").isNotNull() & F.col("supply").isNotNull())
                 .select("zone", "date", "price", "demand", "supply").distinct())
    return pts.groupBy("zone", "date").agg(
        F.min(F.when(F.col("supply") >= F.col("demand"), F.col("price"))).alias("clearing_price"),
        F.count(F.lit(1)).alias("points"))


def supply_demand_clearing(spark: SparkSession, folder: str) -> DataFrame:
    """Clearing price per zone and hour where the supply curve first meets demand."""
    return clearing_rows(curve_rows(read_table(spark, folder, "market_responses")))


PRICE_SPINE_SQL = f"""
select p.zone, p.date, p.price as ptf, s.system_marginal_price as smf, s.system_marginal_price - p.price as smf_ptf_diff
from ({PTF_TABLE_SQL}) p left join ({SMF_TABLE_SQL}) s using (zone, date)
"""
REGULAR_HOURLY_GRID_SQL = f"""
with s as ({PRICE_SPINE_SQL}),
b as (select zone, min(date) lo, max(date) hi from s group by zone),
g as (select zone, unnest(generate_series(lo, hi, interval 1 hour)) as date from b)
select g.zone, g.date, s.ptf, s.smf from g left join s using (zone, date)
"""
LAG_FEATURES_SQL = f"""
select zone, date,
  lag(smf, 24) over w as smf_lag24, lag(smf, 168) over w as smf_lag168,
  lag(smf - ptf, 24) over w as smf_ptf_diff_lag24
from ({REGULAR_HOURLY_GRID_SQL}) window w as (partition by zone order by date)
"""
ZONE_DAILY_PRICE_STATS_SQL = f"""
select zone, cast(date as date) as day, min(ptf) ptf_min, max(ptf) ptf_max, avg(ptf) ptf_mean, avg(smf) smf_mean,
       count(*) as hours
from ({PRICE_SPINE_SQL}) group by 1, 2
"""
PRICE_SPIKE_HOURS_SQL = f"""
select zone, date, ptf, smf, smf / ptf as ratio from ({PRICE_SPINE_SQL}) where ptf > 0 and smf > 1.2 * ptf
"""
MARKET_BALANCE_CHECK_SQL = f"""
with b as (select g.zone, g.date, g.total, c.consumption
           from ({REALTIME_GENERATION_TABLE_SQL}) g join ({REALTIME_CONSUMPTION_TABLE_SQL}) c using (zone, date)
           where g.total is not null and c.consumption is not null),
d as (select zone, cast(date as date) as day, sum(total) generation, sum(consumption) consumption from b group by 1, 2)
select zone, day, generation, consumption, generation - consumption as gap,
       abs(generation - consumption) > 0.05 * consumption as flagged from d
"""
SUPPLY_DEMAND_CLEARING_SQL = f"""
with p as (select distinct zone, date, price, demand, supply from ({feed_items_sql('supply_demand', CURVE_COLUMNS)})
           where price is not null and demand is not null and supply is not null)
select zone, date, min(case when supply >= demand then price end) as clearing_price, count(*) as points
from p group by zone, date
"""
