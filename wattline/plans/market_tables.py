"""Typed hourly market tables, one per feed, from the winning landed responses.

Each table has one row per item of the winning response of its feed per
(zone, request_start); repeated items inside one response stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.plans.market_sql import feed_items_sql
from wattline.sources.market import FUELS, feed_rows, winning_items
from wattline.sources.tables import read_table

# Output column -> payload field, per table.
YAL_COLUMNS = {"yal0": "upRegulationZeroCoded", "yal1": "upRegulationOneCoded", "yal2": "upRegulationTwoCoded",
               "yal_delivered": "upRegulationDelivered", "net": "net"}
FUEL_COLUMNS = {"total": "total", **{f: f for f in FUELS}}
SINGLE_MEASURE_TABLES = {
    "sfc_reserve": ("sfc_reserve", {"amount": "amount"}),
    "sfc_price": ("sfc_price", {"price": "price"}),
    "realtime_consumption": ("realtime_consumption", {"consumption": "consumption"}),
    "smf": ("system_marginal_price", {"system_marginal_price": "systemMarginalPrice"}),
    "ptf": ("day_ahead_price", {"price": "price"}),
}
FUEL_TABLES = {"production_plan": "production_plan", "available_capacity": "available_capacity",
               "realtime_generation": "realtime_generation"}


# Output column -> payload field of each sales feed.
SALES_COLUMNS = {
    "price_independent_offer": {"price_independent_sales": "priceIndependentOfferQuantity"},
    "block_selling": {"matched_block_sales": "matchedBlockQuantity", "unmatched_block_sales": "unmatchedBlockQuantity"},
    "sales_order_volume": {"total_sales_offer": "salesOrderVolume"},
    "clearing_quantity": {"total_sales_matched_offer": "matchedOffers"},
    "matched_flexible_offer": {"matched_flexible_sales": "matchedFlexibleSellingOfferQuantity"},
}
SALES_FEEDS = tuple(SALES_COLUMNS)
SALES_OFFER_COLUMNS = ["total_sales_offer", "total_sales_matched_offer", "price_independent_sales", "unmatched_block_sales",
                       "matched_block_sales", "unmatched_hourly_sales", "matched_hourly_sales", "matched_flexible_sales"]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_responses")


# -- from shared winning items (see sources.market.winning_items) -------------

def yal_of(items: DataFrame, ids: Sequence[str] = ("zone",)) -> DataFrame:
    """Up-regulation summary; ``yal_total`` is NULL if any coded volume is."""
    df = feed_rows(items, "order_summary_up", YAL_COLUMNS, ids)
    return df.withColumn("yal_total", F.col("yal0") + F.col("yal1") + F.col("yal2"))


def fuel_of(items: DataFrame, feed: str, ids: Sequence[str] = ("zone",)) -> DataFrame:
    return feed_rows(items, feed, FUEL_COLUMNS, ids)


def single_measure_of(items: DataFrame, table: str, ids: Sequence[str] = ("zone",)) -> DataFrame:
    feed, columns = SINGLE_MEASURE_TABLES[table]
    return feed_rows(items, feed, columns, ids)


def sales_offer_of(items: DataFrame, ids: Sequence[str] = ("zone",)) -> DataFrame:
    """Five sales feeds joined on ``ids`` and date; see ``join_sales_feeds``."""
    return join_sales_feeds({feed: feed_rows(items, feed, columns, ids) for feed, columns in SALES_COLUMNS.items()}, ids)


def join_sales_feeds(parts: dict[str, DataFrame], ids: Sequence[str] = ("zone",)) -> DataFrame:
    """Hourly sales from the rows of the five sales feeds; an hour missing from any feed is
    absent. Matched hourly = matched offers - price independent - matched block -
    matched flexible; unmatched hourly = offered - matched offers - unmatched block."""
    joined = reduce(lambda a, b: a.join(b, [*ids, "date"], "inner"), [parts[feed] for feed in SALES_FEEDS])
    c = F.col
    return joined.select(
        *ids, "date", "total_sales_offer", "total_sales_matched_offer", "price_independent_sales",
        "unmatched_block_sales", "matched_block_sales",
        (c("total_sales_offer") - c("total_sales_matched_offer") - c("unmatched_block_sales")).alias("unmatched_hourly_sales"),
        (c("total_sales_matched_offer") - c("price_independent_sales") - c("matched_block_sales")
         - c("matched_flexible_sales")).alias("matched_hourly_sales"),
        "matched_flexible_sales")


# -- straight from the responses ----------------------------------------------

def yal_rows(responses: DataFrame, as_of=None) -> DataFrame:
    return yal_of(winning_items(responses, ["order_summary_up"], as_of))


def fuel_rows(responses: DataFrame, feed: str, as_of=None) -> DataFrame:
    return fuel_of(winning_items(responses, [feed], as_of), feed)


def single_measure_rows(responses: DataFrame, table: str, as_of=None) -> DataFrame:
    return single_measure_of(winning_items(responses, [SINGLE_MEASURE_TABLES[table][0]], as_of), table)


def ptf_rows(responses: DataFrame, as_of=None) -> DataFrame:
    return single_measure_rows(responses, "ptf", as_of)


def smf_rows(responses: DataFrame, as_of=None) -> DataFrame:
    return single_measure_rows(responses, "smf", as_of)


def sales_offer_rows(responses: DataFrame, as_of=None) -> DataFrame:
    return sales_offer_of(winning_items(responses, SALES_FEEDS, as_of))


def yal_table(spark: SparkSession, folder: str) -> DataFrame:
    """Up-regulation order summary per zone and hour."""
    return yal_rows(_responses(spark, folder))


def sales_offer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead sales volumes per zone and hour with derived hourly sales."""
    return sales_offer_rows(_responses(spark, folder))


def available_capacity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Available capacity per zone and hour, total and by fuel."""
    return fuel_rows(_responses(spark, folder), "available_capacity")


def production_plan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Final daily production plan per zone and hour, total and by fuel."""
    return fuel_rows(_responses(spark, folder), "production_plan")


def realtime_generation_table(spark: SparkSession, folder: str) -> DataFrame:
    """Realtime generation per zone and hour, total and by fuel."""
    return fuel_rows(_responses(spark, folder), "realtime_generation")


def sfc_reserve_table(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary frequency control reserve amount per zone and hour."""
    return single_measure_rows(_responses(spark, folder), "sfc_reserve")


def sfc_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary frequency control capacity price per zone and hour."""
    return single_measure_rows(_responses(spark, folder), "sfc_price")


def realtime_consumption_table(spark: SparkSession, folder: str) -> DataFrame:
    """Realtime consumption per zone and hour."""
    return single_measure_rows(_responses(spark, folder), "realtime_consumption")


def smf_table(spark: SparkSession, folder: str) -> DataFrame:
    """System marginal (balancing) price per zone and hour."""
    return smf_rows(_responses(spark, folder))


def ptf_table(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead clearing price per zone and hour."""
    return ptf_rows(_responses(spark, folder))


# Reference SQL for each table.
YAL_TABLE_SQL = (f"select *, yal0 + yal1 + yal2 as yal_total from ("
                 f"{feed_items_sql('order_summary_up', YAL_COLUMNS)})")
AVAILABLE_CAPACITY_TABLE_SQL = feed_items_sql("available_capacity", FUEL_COLUMNS)
PRODUCTION_PLAN_TABLE_SQL = feed_items_sql("production_plan", FUEL_COLUMNS)
REALTIME_GENERATION_TABLE_SQL = feed_items_sql("realtime_generation", FUEL_COLUMNS)
SFC_RESERVE_TABLE_SQL = feed_items_sql(*SINGLE_MEASURE_TABLES["sfc_reserve"])
SFC_PRICE_TABLE_SQL = feed_items_sql(*SINGLE_MEASURE_TABLES["sfc_price"])
REALTIME_CONSUMPTION_TABLE_SQL = feed_items_sql(*SINGLE_MEASURE_TABLES["realtime_consumption"])
SMF_TABLE_SQL = feed_items_sql(*SINGLE_MEASURE_TABLES["smf"])
PTF_TABLE_SQL = feed_items_sql(*SINGLE_MEASURE_TABLES["ptf"])
SALES_OFFER_TABLE_SQL = f"""
with pio as ({feed_items_sql('price_independent_offer', SALES_COLUMNS['price_independent_offer'])}),
     blk as ({feed_items_sql('block_selling', SALES_COLUMNS['block_selling'])}),
     sov as ({feed_items_sql('sales_order_volume', SALES_COLUMNS['sales_order_volume'])}),
     clr as ({feed_items_sql('clearing_quantity', SALES_COLUMNS['clearing_quantity'])}),
     flx as ({feed_items_sql('matched_flexible_offer', SALES_COLUMNS['matched_flexible_offer'])})
select zone, date, total_sales_offer, total_sales_matched_offer, price_independent_sales,
       unmatched_block_sales, matched_block_sales,
       total_sales_offer - total_sales_matched_offer - unmatched_block_sales as unmatched_hourly_sales,
       total_sales_matched_offer - price_independent_sales - matched_block_sales - matched_flexible_sales as matched_hourly_sales,
       matched_flexible_sales
from pio join blk using (zone, date) join sov using (zone, date) join clr using (zone, date) join flx using (zone, date)
"""
