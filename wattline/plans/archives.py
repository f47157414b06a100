"""Archived ensemble demand bands: member index, the per-reference-day load,
lead-day split and the backfill over every reference day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import sinks
from wattline.operators.store import TableStore
from wattline.plans.market_tables import single_measure_rows
from wattline.session import run_folder
from wattline.sources.archives import ISSUE_HOUR, band_records, parsed_members
from wattline.sources.tables import read_table

LEAD_DAYS = 5
BAND_COLUMNS = ("low", "avg", "high")


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_archives")


def member_index_rows(archives: DataFrame) -> DataFrame:
    p = parsed_members(archives)
    return p.select("zone", "product", "member", "content_id", "issue", "is_post",
                    F.size("doc.data").cast("long").alias("records"))


def archive_member_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON member of every landed archive with its issue time and record count."""
    return member_index_rows(_archives(spark, folder))


def _slot_hour() -> F.Column:
    pairs = []
    for product, hour in ISSUE_HOUR.items():
        pairs += [F.lit(product), F.lit(hour)]
    return F.try_element_at(F.create_map(*pairs), F.col("product"))


def reference_rows(archives: DataFrame, ref_day: dt.date | None = None) -> DataFrame:
    """Band hours per reference day R: the vintage issued on R-1 at the product's
    slot hour (revisions never count), hours on R to R+4, both products aligned
    on (zone, date), with lead day 1 to 5."""
    names = r"^(?!.*post).*_\d{12}"
    if ref_day is not None:
        issue_day = ref_day - dt.timedelta(days=1)
        archives = archives.where(F.col("month") == f"{issue_day:%Y-%m}")
        names = rf"^(?!.*post).*_{issue_day:%Y%m%d}\d{{4}}"
    rec = band_records(parsed_members(archives, names))
    rec = rec.where(~F.col("is_post") & (F.hour("issue") == _slot_hour()) & (F.minute("issue") == 0))
    rec = rec.withColumn("ref_day", F.date_add(F.to_date("issue"), 1))
    if ref_day is not None:
        rec = rec.where(F.col("ref_day") == F.lit(ref_day))
    rec = rec.where(F.to_date("date").between(F.col("ref_day"), F.date_add("ref_day", LEAD_DAYS - 1)))
    aggs = []
    for product in ISSUE_HOUR:
        for src, name in zip(("bottom", "average", "top"), BAND_COLUMNS):
            aggs.append(F.max(F.when(F.col("product") == product, F.col(src))).alias(f"forecast_{product}_{name}"))
    wide = rec.groupBy("ref_day", "zone", "date").agg(*aggs)
    return wide.withColumn("lead_day", (F.datediff(F.to_date("date"), F.col("ref_day")) + 1).cast("int"))


def last_reference_day(archives: DataFrame) -> dt.date:
    """The day after the latest issue in the archives, read from their directories."""
    last = parsed_members(archives, texts=False).where(~F.col("is_post")).agg(F.max("issue")).first()[0]
    return last.date() + dt.timedelta(days=1)


# Lead-day tables are partitioned by lead day and month of the valid hour: a
# reference day touches five days, so a month folder is rewritten, not history.
LEAD_PARTITIONS = ("lead_day", "month")


def store_by_lead_day(rows: DataFrame, store: str, staging: str) -> DataFrame:
    """Five lead-day tables (``lead_day`` partitions), hours replaced by key."""
    batch = rows.withColumn("month", F.date_format("date", "yyyy-MM"))
    batch = sinks.stage(batch, f"{staging}/batch")
    with TableStore(rows.sparkSession, store).change() as change:
        change.replace("historical_demand", batch, ["zone", "date", "lead_day"], LEAD_PARTITIONS)
    return batch.drop("month")


BAND_OUTPUT = tuple(f"forecast_{p}_{c}" for p in ISSUE_HOUR for c in BAND_COLUMNS)


def demand_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the archives and store the bands of the last reference day by lead day."""
    a = _archives(spark, folder)
    rows = reference_rows(a, last_reference_day(a))
    run = run_folder(spark, "demand_archive_load")
    stored = store_by_lead_day(rows.drop("ref_day"), f"{run}/tables", f"{run}/staging")
    return stored.select("zone", "date", *BAND_OUTPUT)


def lead_day_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived band hour of the last reference day with its lead day 1 to 5."""
    a = _archives(spark, folder)
    rows = reference_rows(a, last_reference_day(a))
    run = run_folder(spark, "lead_day_split")
    stored = store_by_lead_day(rows.drop("ref_day"), f"{run}/tables", f"{run}/staging")
    return stored.select("zone", "date", "lead_day", "forecast_ens_avg", "forecast_ensext_avg")


PRODUCT_BANDS = {p: [f"forecast_{p}_{c}" for c in BAND_COLUMNS] for p in ISSUE_HOUR}


def ensemble_skill_rows(bands: DataFrame, consumption: DataFrame) -> DataFrame:
    """Coverage, width and error of each product's band per zone and lead day.

    An hour counts for a product with all of its three values and a consumption, once per reference day."""
    products = F.array(*[F.struct(F.lit(p).alias("product"), *[F.col(c).alias(n) for c, n in zip(cols, BAND_COLUMNS)])
                         for p, cols in PRODUCT_BANDS.items()])
    actual = consumption.groupBy("zone", "date").agg(F.max("consumption").alias("actual"))
    rows = bands.select("zone", "date", "lead_day", F.inline(products)).join(actual, ["zone", "date"]).dropna(subset=[*BAND_COLUMNS, "actual"])
    error = F.col("avg") - F.col("actual")
    return rows.groupBy("zone", "product", "lead_day").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(F.col("actual").between(F.col("low"), F.col("high")).cast("double")).alias("share_inside"),
        F.avg(F.col("high") - F.col("low")).alias("mean_width"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))


def ensemble_demand_skill(spark: SparkSession, folder: str) -> DataFrame:
    """The two archived ensemble demand products against realised consumption."""
    responses = read_table(spark, folder, "market_responses")
    return ensemble_skill_rows(reference_rows(_archives(spark, folder)), single_measure_rows(responses, "realtime_consumption"))


def demand_archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Bands of every reference day the archives allow, written by lead day."""
    rows = reference_rows(_archives(spark, folder))
    run = run_folder(spark, "demand_archive_backfill")
    batch = sinks.stage(rows, f"{run}/staging/rows")
    part = batch.withColumn("month", F.date_format("date", "yyyy-MM"))
    with TableStore(spark, f"{run}/tables").change() as change:
        change.replace("historical_demand", part, ["ref_day", "zone", "date"], LEAD_PARTITIONS)
    return batch.select("ref_day", "zone", "date", "lead_day", *BAND_OUTPUT)
