"""Landed market-data responses: one row per response, JSON text ``{"items": [...]}``.

A response is *usable* when its status is 200 and its body parses as JSON with
an ``items`` array. For each (feed, zone, request_start) the usable response
fetched last wins (ties to the larger response_id); its items are the rows of
that feed's hourly table. Bodies are parsed by Spark's JSON reader against a
declared schema whose fields are all text, so numbers sent as strings, absent
fields and changed field order all parse; measures are cast afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from wattline.functions.numeric import to_double
from wattline.functions.time import wall_clock
from wattline.operators.windows import latest_per_group


@dataclass(frozen=True)
class Feed:
    """A market feed: its name and the measure fields of its items."""

    name: str
    measures: tuple[str, ...]


# The thirteen fuel fields of generation, plan and capacity items, in payload order.
FUELS = ("naturalGas", "wind", "lignite", "blackCoal", "importCoal", "fuelOil", "geothermal",
         "dammedHydro", "naphta", "biomass", "river", "sun", "other")

# Feed names and the measure fields their items carry.
FEEDS: dict[str, Feed] = {f.name: f for f in (
    Feed("order_summary_up", ("upRegulationZeroCoded", "upRegulationOneCoded", "upRegulationTwoCoded",
                              "upRegulationDelivered", "net")),
    Feed("price_independent_offer", ("priceIndependentOfferQuantity",)),
    Feed("block_selling", ("matchedBlockQuantity", "unmatchedBlockQuantity")),
    Feed("sales_order_volume", ("salesOrderVolume",)),
    Feed("clearing_quantity", ("matchedBids", "matchedOffers")),
    Feed("matched_flexible_offer", ("matchedFlexibleBuyingOfferQuantity", "matchedFlexibleSellingOfferQuantity")),
    Feed("production_plan", ("total",) + FUELS),
    Feed("available_capacity", ("total",) + FUELS),
    Feed("sfc_reserve", ("amount",)),
    Feed("sfc_price", ("price",)),
    Feed("realtime_generation", ("total",) + FUELS),
    Feed("realtime_consumption", ("consumption",)),
    Feed("system_marginal_price", ("systemMarginalPrice",)),
    Feed("day_ahead_price", ("price",)),
    Feed("supply_demand", ("price", "demand", "supply")),
)}

HOURLY_FEEDS = tuple(name for name in FEEDS if name != "supply_demand")

RESPONSE_KEY = ("feed", "zone", "request_start")


def items_schema(fields: Sequence[str]) -> StructType:
    """``{"items": [{field: text, ...}]}`` for the given item fields."""
    item = StructType([StructField(f, StringType()) for f in fields])
    return StructType([StructField("items", ArrayType(item))])


ITEM_MAP_SCHEMA = StructType([StructField("items", ArrayType(MapType(StringType(), StringType())))])

# Only JSON as the standard has it; other texts are malformed.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strict_documents(body: Column, schema: DataType) -> Column:
    """The JSON values in ``body`` as an array, NULL if any of it is no valid JSON.

    Brackets around the body make the parser read it to its end. A usable body is one value."""
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(schema), STRICT)


def parsed_items(body: Column, schema: StructType) -> Column:
    """The items of a response body, NULL if it is malformed or has no items array.

    The parsed body is tested as an array element, so that it is parsed only once."""
    single = F.filter(F.array(strict_documents(body, schema)), lambda parsed: F.size(parsed) == 1)
    return F.get(single, F.lit(0))[0]["items"]


def with_items(responses: DataFrame, schema: StructType) -> DataFrame:
    """Add ``items``: the parsed items of a usable response, NULL otherwise."""
    return responses.withColumn("items", F.when(F.col("status") == 200, parsed_items(F.col("body"), schema)))


def usable(responses: DataFrame, fields: Sequence[str] | None = None,
           feeds: Sequence[str] | None = None, as_of=None) -> DataFrame:
    """Status-200 responses with their parsed ``items`` (NULL unless usable); with
    ``fields`` the items are structs of those fields, otherwise maps of every field.

    Unusable rows are not filtered here: a filter on ``items`` would be pushed
    below the projection and parse every body twice. Exploding ``items`` skips
    them, and ``latest_usable`` ranks them last."""
    df = responses
    if feeds is not None:
        df = df.where(F.col("feed").isin(list(feeds)))
    if as_of is not None:
        df = df.where(F.col("fetched_at") <= F.lit(as_of))
    df = df.where(F.col("status") == 200)
    schema = items_schema(fields) if fields is not None else ITEM_MAP_SCHEMA
    return with_items(df, schema).drop("body")


def latest_usable(responses: DataFrame, fields: Sequence[str] | None = None,
                  feeds: Sequence[str] | None = None, as_of=None) -> DataFrame:
    """Per (feed, zone, request_start) the usable response fetched last, ties to
    the larger response_id. The shuffle is on the response key, which is never hot.
    Usable responses rank first; a key whose first row is unusable has none."""
    ranked = latest_per_group(usable(responses, fields, feeds, as_of), RESPONSE_KEY,
                              [F.col("items").isNotNull().desc(), F.col("fetched_at").desc(),
                               F.col("response_id").desc()])
    return ranked.where(F.col("items").isNotNull())


def explode_items(df: DataFrame, keep: Sequence[str] = ("response_id", "feed", "zone", "request_start", "fetched_at")) -> DataFrame:
    """One row per item of each response; struct items become columns."""
    return df.select(*keep, F.inline("items"))


def winning_items(responses: DataFrame, feeds: Sequence[str], as_of=None) -> DataFrame:
    """Items of the winning responses of several feeds from one scan, one JSON
    parse and one shuffle: ``feed``, ``zone`` and every item field of those
    feeds as text. Per-feed tables select from it, and Spark reuses the shared
    exchange, so a job reading several feeds passes over the bodies once."""
    fields = ("date",) + tuple(dict.fromkeys(m for f in feeds for m in FEEDS[f].measures))
    return explode_items(latest_usable(responses, fields, list(feeds), as_of), keep=("feed", "zone"))


def feed_rows(items: DataFrame, feed: str, columns: dict[str, str], ids: Sequence[str] = ("zone",)) -> DataFrame:
    """The hourly rows of ``feed`` from winning items: the ``ids`` columns, wall-clock
    ``date`` and each ``columns`` output name from its payload field as a double."""
    return items.where(F.col("feed") == feed).select(
        *ids, wall_clock("date").alias("date"), *[to_double(src).alias(out) for out, src in columns.items()])


def feed_items(responses: DataFrame, feed: str, columns: dict[str, str], as_of=None) -> DataFrame:
    """The hourly rows of one feed straight from the responses."""
    return feed_rows(winning_items(responses, [feed], as_of), feed, columns)


def rejection_reason(status: Column, body: Column) -> Column:
    """Why a response cannot be loaded, NULL when it is usable: the first of
    ``status`` (not 200), ``no_body``, ``malformed`` (not JSON) and ``no_items``
    (items absent, NULL or not an array)."""
    malformed = F.coalesce(F.size(strict_documents(body, StringType())) != 1, F.lit(True))
    return (F.when(status != 200, F.lit("status"))
             .when(body.isNull(), F.lit("no_body"))
             .when(malformed, F.lit("malformed"))
             .when(parsed_items(body, ITEM_MAP_SCHEMA).isNull(), F.lit("no_items")))
