"""Mixing documents of several sources to target shares, by weighted fair queueing.

Each source sends its documents in a shuffled order, again and again up to ``repeats``
times. A document's virtual finish time is the number of words its source has sent up
to its end, divided by the source's target. Taking documents in the order of finish times
serves every source at its own rate, and the mix is what comes before the total budget. As
targets add up to that budget, it ends for all sources at virtual time 1, so each one can be
cut there by itself.

The order is the same on every run: it comes from a hash of doc_id. The running sum
over a source is cut into many short ranges, so a source with a third of all words is no
hot group. Null and blank texts have size 0 and are never taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.staging import Staging
from wattline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
REPEATS = 3
#: Documents in one range of the shuffled order or of finish times, on average.
RANGE = 2_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, target) for (source, source_size), one row a source.

    Sources in code point order, null last, have the weights in turn. Targets add up to all
    words; one stops at ``repeats`` times its source's size, and the rest is shared by weight.
    A target is then the lesser of that limit and one level times the weight. Taking the
    first sources by limit over weight as limited gives a level; too few or too many give
    a lower one than the right number, so the highest is right."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(
        Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights) + 1)
    sizes = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    level = sizes.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    return level.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def running_sum(df: DataFrame, keys: list[str], part: str, order: list[str], value: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` up to each row, in the order of keys, part and ``order``."""
    parts = df.groupBy(*keys, part).agg(F.sum(value).alias("own"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keys)), F.col(part).alias("kp"),
                         F.coalesce(F.sum("own").over(before), F.lit(0)).alias("earlier"))
    same = F.col(part) == F.col("kp")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"k{i}"))
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("within", F.sum(value).over(inside)).join(parts, same).withColumn(
        "total", F.col("earlier") + F.col("within")).drop("within", "earlier", "kp", *(f"k{i}" for i in range(len(keys))))


def queue(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, total) for (doc_id, source, size).

    total is the number of words that the source has sent when it has sent this document once."""
    staging = Staging(sizes.sparkSession, "mixing")
    sizes = sizes.select("doc_id", "source", "size", (F.xxhash64("doc_id", F.lit("mix")) / 2.0**64 + 0.5).alias("draw"))
    sizes = staging.keep(sizes, "sizes")
    ranges = sizes.count() // RANGE + 1
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    targets = staging.keep(targets.withColumnRenamed("source", "of"), "targets")
    queued = running_sum(sizes.withColumn("part", F.floor(F.col("draw") * ranges)), ["source"], "part", ["draw", "doc_id", "size"], "size")
    return queued.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "total")


def words_sent(k: int) -> Column:
    """Words of a document's sending number ``k`` that are out when the total budget is.

    All sources are served at the rate of their targets, so the budget ends at virtual time 1,
    with each source's target sent. The document then being sent is cut there."""
    return F.greatest(F.lit(0), F.least("size", F.col("size") + F.floor("target") - F.col("total") - k * F.col("source_size")))


def mix_sizes(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for (doc_id, source, size)."""
    return queue(sizes, weights, repeats).withColumn("taken", sum(map(words_sent, range(1, repeats)), words_sent(0))).drop("total")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each landed document a mix by source weights 5, 2, 1 takes."""
    docs = read_table(spark, folder, "documents")
    return mix_sizes(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))).drop("source")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """The mix itself: ``docs`` in the order of virtual finish times up to the total budget.

    A document that is sent again returns another row. The last one of a source may be cut to
    its first words, joined by single spaces. doc_id is unique; blank documents drop out."""
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    sent = queue(sizes, weights, repeats).where("size > 0").select("doc_id", "size", F.inline(F.array(*(
        F.struct(words_sent(k).alias("words"), ((F.col("total") + k * F.col("source_size")) / F.col("target")).alias("finish"))
        for k in range(repeats))))).where("words > 0")
    words = F.filter(F.split("row.text", r"[\x20\x09-\x0D]+"), lambda x: x != "")
    cut = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(words, F.lit(1), F.col("words").cast("int")), " "))
    rows = docs.select(F.col("doc_id").alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(sent.withColumnRenamed("doc_id", "key"), "key").orderBy("finish", "key").select(*(
        F.coalesce(cut, "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
