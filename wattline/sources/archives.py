"""Monthly ZIP archives of ensemble demand vintages.

Each archive holds members named ``<content_id>_<yyyyMMddHH>00.json`` (issue
time in the name; ``..._post.json`` marks a later revision), each JSON
``{"content_id", "update_id", "data": [records]}``. Archives are unpacked on
the executors, one archive per task slot; the JSON is parsed by Spark.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType)

from wattline.functions.numeric import to_double
from wattline.functions.time import wall_clock
from wattline.session import ship_package

MEMBER_SCHEMA = StructType([
    StructField("archive_id", LongType()), StructField("zone", StringType()), StructField("product", StringType()),
    StructField("month", StringType()), StructField("member", StringType()), StructField("text", StringType())])

FROM_FIELD = "From yyyy-mm-dd hh:mm"
TO_FIELD = "To yyyy-mm-dd hh:mm"
RECORD_FIELDS = (FROM_FIELD, TO_FIELD, "Bottom", "Average", "Top")
DOC_SCHEMA = StructType([
    StructField("content_id", IntegerType()), StructField("update_id", StringType()),
    StructField("data", ArrayType(StructType([StructField(f, StringType()) for f in RECORD_FIELDS])))])

# Issue hour of each product's vintage: ens at 12:00, ensext at 00:00.
ISSUE_HOUR = {"ens": 12, "ensext": 0}
MEMBER_PATTERN = r"^(\d+)_(\d{12})"


MEMBERS_PER_CHUNK = 64


def _unzip(names: str, texts: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Members of each archive whose name matches, with their text or without.

    The directory at an archive's end gives the names; only members that match are unpacked.
    They are emitted in chunks, so few texts are held at a time, however large an archive is."""
    wanted = re.compile(names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                with zipfile.ZipFile(io.BytesIO(row.content)) as z:
                    for info in z.infolist():
                        if info.is_dir() or not wanted.search(info.filename):
                            continue
                        out.append((row.archive_id, row.zone, row.product, row.month, info.filename,
                                    z.read(info).decode("utf-8") if texts else None))
                        if len(out) >= MEMBERS_PER_CHUNK:
                            yield pd.DataFrame(out, columns=MEMBER_SCHEMA.names)
                            out = []
            if out:
                yield pd.DataFrame(out, columns=MEMBER_SCHEMA.names)
    return run


def distinct_archives(archives: DataFrame) -> DataFrame:
    """A repeated archive (same zone, product, month and content) once: the one with the smallest id.

    Only digests and ids cross the network; contents stay where they are read."""
    kept = archives.groupBy("zone", "product", "month", F.sha2("content", 256)).agg(F.min("archive_id").alias("archive_id"))
    return archives.join(kept.select("archive_id"), "archive_id", "left_semi")


def members(archives: DataFrame, names: str = "", texts: bool = True) -> DataFrame:
    """One row per member of each distinct archive whose name matches ``names``: its name and JSON text."""
    ship_package(archives.sparkSession)
    a = distinct_archives(archives).select("archive_id", "zone", "product", "month", "content")
    # Arrow batches of a few archives each keep task memory to a few archives.
    return a.mapInPandas(_unzip(names, texts), MEMBER_SCHEMA)


def parsed_members(archives: DataFrame, names: str = "", texts: bool = True) -> DataFrame:
    """Members whose name matches ``names``, with the content id and issue time of their name, the revision
    flag and the parsed JSON document."""
    m = members(archives, names, texts)
    issue = F.to_timestamp_ntz(F.regexp_extract("member", MEMBER_PATTERN, 2), F.lit("yyyyMMddHHmm"))
    return m.select("archive_id", "zone", "product", "month", "member",
                    F.regexp_extract("member", MEMBER_PATTERN, 1).try_cast("int").alias("content_id"),
                    issue.alias("issue"), F.col("member").contains("post").alias("is_post"),
                    F.from_json("text", DOC_SCHEMA).alias("doc"))


def band_records(parsed: DataFrame) -> DataFrame:
    """Hourly band records of each member: ``date`` (From, wall clock) and Bottom,
    Average, Top as doubles."""
    r = parsed.select("zone", "product", "member", "issue", "is_post", F.explode("doc.data").alias("r"))
    return r.select("zone", "product", "member", "issue", "is_post",
                    wall_clock(F.col("r")[FROM_FIELD]).alias("date"),
                    to_double(F.col("r")["Bottom"]).alias("bottom"), to_double(F.col("r")["Average"]).alias("average"),
                    to_double(F.col("r")["Top"]).alias("top"))
