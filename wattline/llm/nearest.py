"""Exact top-k search by inner product, with a KD-tree in every shard.

Vectors are dealt into shards of a bounded size. A shard is kept in the order of its tree:
each node is a range, split at the median of its widest dimension, and has a tight bounding
box. Queries come in blocks. A search opens nodes best first, by the highest inner product
that any vector in the box can have, and leaves out queries whose k-th best score so far
is above that. Each block first searches one shard; its k-th scores then bound the search of
all others. A shard moves once, to the task that searches it, and each block once per shard, in
the smallest whole-number type that holds it; only a task's best k rows per query go on."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.staging import Staging, map_arrow
from wattline.sources.tables import read_table

SHARD, BLOCK, LEAF = 8192, 2048, 512
#: Shards grow up to eight times before there are more than this.
SHARDS = 64


def tree_order(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Row numbers in tree order: the halves of each range lie on both sides of the median."""
    order, todo = np.arange(len(vectors)), [(0, len(vectors))]
    while todo:
        a, b = todo.pop()
        if b - a > leaf:
            own = vectors[order[a:b]]
            wide = np.argmax(own.max(axis=0) - own.min(axis=0)) if own.shape[1] else 0
            half = (b - a) // 2
            if own.shape[1]:
                order[a:b] = order[a:b][np.argpartition(own[:, wide], half)]
            todo += [(a, a + half), (a + half, b)]
    return order


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int,
           leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, id, score) of the best k of each query among vectors in tree order, a row itself left out.

    Scores below ``kth`` are not returned. Hits are gathered over many leaves before the best are
    picked, which raises kth. Sums are exact: the type of the numbers grows with their possible size."""
    width = max(vectors.shape[1], queries.shape[1])
    vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
    most = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(width, 1)
    kind = np.float32 if most < 2.0**24 else np.float64 if most < 2.0**53 else np.longdouble
    vectors, queries, kth = vectors.astype(kind), queries.astype(kind), kth.astype(kind)
    over, under = np.maximum(queries, 0), np.minimum(queries, 0)
    hits, room = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, kind))], 0

    def pick() -> None:
        who, found, scores = (np.concatenate(x) for x in zip(*hits, strict=True))
        order = np.lexsort((found, -scores, who))
        place = np.arange(len(who)) - np.searchsorted(who[order], who[order])
        last = order[place == k - 1]
        kth[who[last]] = np.maximum(kth[who[last]], scores[last])
        hits[:] = [tuple(x[order[place < k]] for x in (who, found, scores))]

    heap = [(0.0, 0, len(vectors), np.arange(len(queries)), np.full(len(queries), np.inf))]
    while heap:
        _, a, b, who, bound = heapq.heappop(heap)
        who = who[bound >= kth[who]]
        if not len(who):
            continue
        if b - a > leaf:
            half = a + (b - a) // 2
            for x, y in ((a, half), (half, b)):
                own = vectors[x:y]
                most = over[who] @ own.max(axis=0) + under[who] @ own.min(axis=0)
                heapq.heappush(heap, (-float(most.max()), x, y, who, most))
            continue
        scores = queries[who] @ vectors[a:b].T
        i, j = np.nonzero(scores >= kth[who][:, None])
        other = query_ids[who[i]] != ids[a + j]
        i, j = i[other], j[other]
        hits.append((who[i], ids[a + j], scores[i, j]))
        room += len(i)
        if room > k * len(queries):
            pick()
            room = 0
    pick()
    return hits[0]


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _smallest(data: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    low, high = data.min(initial=0), data.max(initial=0)
    return data.astype(next((t for t in ("i1", "i2", "i4") if np.iinfo(t).min <= low and high <= np.iinfo(t).max), "f8"))


def _blocks(vectors: DataFrame, blocks: int, tree: bool) -> DataFrame:
    """(block, ids, width, type, data): the vectors in about ``blocks`` rows, dealt by a hash of vec_id."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        block, ids = table.column("block").to_numpy(), table.column("vec_id").to_numpy()
        data = _matrix(table.column("vector").chunk(0))
        for b in np.unique(block):
            rows = np.flatnonzero(block == b)
            rows = rows[tree_order(data[rows])] if tree else rows
            own = _smallest(data[rows])
            yield {"block": [b], "ids": [ids[rows].tobytes()], "width": [data.shape[1]], "type": [own.dtype.str], "data": [own.tobytes()]}

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
    return map_arrow(dealt, step, "block int, ids binary, width int, type string, data binary")


def top_scores(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to the smaller vec_id.

    Both tables have vec_id and vector, an array of whole numbers; a query doesn't find its
    own vec_id. Fewer than k rows return if there are no more. vec_id is unique."""
    staging = Staging(vectors.sparkSession, "nearest")
    count = vectors.count()
    all_shards = count // min(max(SHARD, count // SHARDS), 8 * SHARD) + 1
    shards = staging.keep(_blocks(vectors, all_shards, True).withColumnsRenamed({"block": "shard"}), "shards")
    blocks = staging.keep(_blocks(queries, queries.count() // BLOCK + 1, False), "queries")

    def matrix(row: dict) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row["ids"], np.int64)
        return ids, np.frombuffer(row["data"], row["type"]).reshape(len(ids), row["width"]).astype(float)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard = None
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))):
            if row["block"] is None:
                shard, (ids, data) = row["shard"], matrix(row)
            elif row["shard"] == shard:
                query_ids, queries = matrix(row)
                kth = np.full(len(query_ids), -np.inf)
                if row["known"]:
                    known = {x["query_id"]: x["kth"] for x in row["known"]}
                    kth = np.array([known.get(x, -np.inf) for x in query_ids.tolist()])
                who, found, scores = search(ids, data, query_ids, queries, kth, k)
                yield {"block": np.full(len(who), row["block"], np.int32), "query_id": query_ids[who], "vec_id": found,
                       "score": scores.astype(np.int64)}

    def searched(asked: DataFrame) -> DataFrame:
        """Each shard and, after it, the blocks that are to search it, in one task."""
        met = shards.withColumn("block", F.lit(None).cast("int")).unionByName(asked, allowMissingColumns=True)
        return map_arrow(met.repartition(all_shards, "shard").sortWithinPartitions("shard", F.asc_nulls_first("block")), step,
                         "block int, query_id long, vec_id long, score long")

    home = F.col("block") % all_shards
    first = staging.keep(searched(blocks.withColumns({"shard": home, "known": F.lit(None).cast("array<struct<query_id:long,kth:double>>")})), "first")
    known = (first.groupBy("block", "query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("kth")).where(F.col("n") >= k)
             .groupBy("block").agg(F.collect_list(F.struct("query_id", "kth")).alias("known")))
    others = blocks.join(known, "block", "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(all_shards - 1)))).where(F.col("shard") != home)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (first.union(searched(others)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """The k best matches of every ``every``-th landed embedding among all others.

    Components count as floor(scale * x). Vectors that are null or hold a null, NaN or
    infinite component take no part."""
    vectors = read_table(spark, folder, "embeddings").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    return top_scores(vectors.where(F.col("vec_id") % every == 0), vectors, k)
