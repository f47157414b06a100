"""Exact duplicates, found by a stream with keyed state on disk.

The SHA-256 of each normalised text is written once, with the document's id and file. These
rows stream through a stateful aggregation keyed by the digest. The state never expires and holds, for each digest, the smallest doc_id, the number of
copies and the file of the document that stays. It lives in RocksDB and in the query's
checkpoint, so it may outgrow memory, and a lost executor resumes from the last batch.
A digest that was hit more than once is then checked on the full texts of its copies: they
are all equal if the least is also the greatest. Both are found before the shuffle, so a text
with any number of copies moves once per partition. Different texts of one digest, should
there ever be any, are grouped by text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.staging import Staging
from wattline.sources.tables import read_table

STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # reserves megabytes for every partition
}
#: Repeated digests up to which they are sent to every task (about 100 MB); more are joined by shuffle.
SMALL = 1_000_000


def normalised(text: Column) -> Column:
    """The text (null: empty) with every run of white space as one space.

    Single spaces, by far the most frequent runs, are not matched, as they stay."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def digest(body: Column) -> Column:
    return F.sha2(body, 256)


def digest_groups(stream: DataFrame, staging: Staging) -> DataFrame:
    """(text_sha256, keep_id, kept_file, group_size) after all of ``stream`` (doc_id, text_sha256, file) has passed."""
    spark = staging.spark
    state = stream.groupBy("text_sha256").agg(F.min(F.struct("doc_id", "file")).alias("kept"), F.count("*").alias("group_size")).select(
        "text_sha256", F.col("kept.doc_id").alias("keep_id"), F.col("kept.file").alias("kept_file"), "group_size")

    def store(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{staging.root}/state/batch={batch}")

    before = {k: spark.conf.get(k, None) for k in STATE}
    try:
        for k, v in STATE.items():
            spark.conf.set(k, v)
        query = (state.writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True)
                 .option("checkpointLocation", f"{staging.root}/checkpoint").start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    schema = "text_sha256 string, keep_id long, kept_file string, group_size long, batch int"
    updates = spark.read.schema(schema).parquet(f"{staging.root}/state")
    return updates.groupBy("text_sha256").agg(F.max_by(F.struct("keep_id", "kept_file", "group_size"), "batch").alias("last")).select(
        "text_sha256", "last.*")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, kept_file) for every row of ``docs``.

    ``docs`` is read from files and has doc_id and text; other columns are not read. Of equal
    texts the smallest doc_id is kept, and kept_file is the file that holds it. Null texts count
    as empty, and rows that repeat a doc_id count as copies of it."""
    staging = Staging(docs.sparkSession, "exact-dedup")
    body = normalised(F.col("text"))
    keyed = staging.keep(docs.select("doc_id", digest(body).alias("text_sha256"), F.col("_metadata.file_path").alias("file")), "digests")
    stream = docs.sparkSession.readStream.schema(keyed.schema).parquet(f"{staging.root}/digests")
    hit = staging.keep(digest_groups(stream, staging).where("group_size > 1"), "hits")
    few = hit.count() <= SMALL
    hit = F.broadcast(hit) if few else hit

    ids = keyed.join(hit, "text_sha256", "left_semi").select("doc_id").distinct()
    ids = F.broadcast(ids) if few and ids.count() <= SMALL else ids
    bodies = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("doc_id", digest(body).alias("text_sha256"), body.alias("body"))
    differ = staging.keep(bodies.groupBy("text_sha256").agg(F.min("body").alias("x"), F.max("body").alias("y"))
                          .where("x <> y").select("text_sha256"), "collisions")

    rows = keyed.join(hit, "text_sha256", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "text_sha256", F.coalesce("kept_file", "file").alias("kept_file"))
    if not differ.isEmpty():
        texts = docs.select("doc_id", digest(body).alias("text_sha256"), body.alias("body"), F.col("_metadata.file_path").alias("file"))
        texts = texts.join(differ, "text_sha256", "left_semi")
        own = texts.groupBy("text_sha256", "body").agg(F.min(F.struct("doc_id", "file")).alias("kept"), F.count("*").alias("group_size"))
        rows = rows.join(differ, "text_sha256", "left_anti").unionByName(texts.join(own, ["text_sha256", "body"]).select(
            "doc_id", F.col("kept.doc_id").alias("keep_id"), "group_size", "text_sha256", F.col("kept.file").alias("kept_file")))
    return rows.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256", "kept_file")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the landed documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
