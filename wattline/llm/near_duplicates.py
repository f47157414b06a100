"""Near-duplicate documents: an exact Jaccard join of word shingles.

Two documents are linked when their sets of distinct word shingles have a Jaccard
similarity of at least ``percent`` hundredths. The join is exact:

1. Documents with equal sets become one node, so copies cost nothing later.
2. Each node is posted under its rarest shingles. Two linked sets must share one of
   the first ``n - ceil(percent * n / 100) + 1`` in any common order; shingles that many
   documents share come last in it, so they are hardly ever posted.
3. Nodes under a shingle are compared with the smallest set there, and the links joined
   into components. Most shingles then hold one component and are done. Where several
   are left, other nodes are compared with all of other components, one in each round,
   while that still links many. A large group of near copies so becomes one component
   at the cost of a few pairs for each node.
4. The rest is cut into tiles of similar set size. Bitmap signatures bound the overlap of
   every pair between two tiles from above; only pairs of different components pass.

Whether a pair is a link is decided in two steps. First each set is rounded to cells, about
one byte a shingle: what has no cell in common with the other set is missing there, which
rules out nearly all pairs that are no links. Only for the others do whole sorted arrays
move, to be intersected.

Null, empty and blank texts have no shingles and are linked with nothing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.components import components
from wattline.llm.staging import Staging, map_arrow, text_slices
from wattline.llm.words import mix, shingles_of, words_of
from wattline.sources.tables import read_table

BITS = 1024
#: Shingles whose document counts every task gets, to post rare ones first (2 MB).
FREQUENT = 1 << 17
#: Rows of a shingle that one task sorts; a more frequent one is split.
SHARE = 1 << 16
#: Documents up to which their ids are sent to every task (16 MB); more are joined by shuffle.
SMALL = 2_000_000
TILE = 256
#: Tasks that tiles of one least component are dealt to.
SPREAD = 4
#: Rounds of stars go on while at least one of so many compared pairs is a link.
WORTH = 8
ORDERS = 8


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text, where each set begins, set sizes and a key of each whole set."""
    doc, value = shingles_of(words_of(texts), size)
    n = np.bincount(doc, minlength=len(texts))
    begin = np.concatenate([[0], np.cumsum(n)])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(0xA5A5)), dtype=np.uint64)])
    return value, begin, n, mix(total[begin[1:]] - total[begin[:-1]] + n.astype(np.uint64)).view(np.int64)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (doc_id, n, node, bits), and rows (shingle, docs) that count repeated shingles."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, room = [], 0

        def repeated() -> dict:
            shingle, docs = np.unique(np.concatenate(held), return_counts=True)
            shingle, docs = shingle[docs > 1], docs[docs > 1]
            none = pa.nulls(len(docs))
            return {"doc_id": none, "n": none, "node": none, "bits": none, "shingle": shingle.view(np.int64), "docs": docs}

        for batch in text_slices(batches, "text"):
            value, begin, n, node = _sets(batch.column("text"), size)
            bits = np.zeros((len(n), BITS), bool)
            bits[np.repeat(np.arange(len(n)), n), value >> np.uint64(64 - BITS.bit_length() + 1)] = True
            none = pa.nulls(len(n))
            yield {"doc_id": batch.column("doc_id"), "n": n, "node": pa.array(node, mask=n == 0),
                   "bits": pa.array([x.tobytes() for x in np.packbits(bits, axis=1)]), "shingle": none, "docs": none}
            held.append(value)
            room += len(value)
            if room > 2_000_000:
                yield repeated()
                held, room = [], 0
        if room:
            yield repeated()

    return map_arrow(docs.select("doc_id", "text"), step,
                     "doc_id long, n long, node long, bits binary, shingle long, docs long")


def post_rarest(docs: DataFrame, size: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(shingle, part, parts, n, node): every set under the shingles that a similar set must share."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        common, counts = shared.value
        seen: set[int] = set()
        for batch in text_slices(batches, "text"):
            value, begin, n, node = _sets(batch.column("text"), size)
            new = np.zeros(len(n), bool)
            for i, x in enumerate(node.tolist()):
                if n[i] and x not in seen:
                    seen.add(x)
                    new[i] = True
            often = np.zeros(len(value), np.int64)
            if len(common):
                place = np.minimum(np.searchsorted(common, value), len(common) - 1)
                often = np.where(common[place] == value, counts[place], 0)
            keep = n - (n * percent + 99) // 100 + 1
            doc = np.repeat(np.arange(len(n)), n)
            rare = np.concatenate([[0], np.cumsum(often == 0)])
            chosen = (often == 0) & (rare[:-1] - rare[begin[:-1]][doc] < keep[doc]) & new[doc]
            for i in np.flatnonzero(new & (rare[begin[1:]] - rare[begin[:-1]] < keep)).tolist():
                own = slice(begin[i], begin[i + 1])
                chosen[begin[i] + np.argsort(often[own], kind="stable")[:keep[i]]] = True
            doc, often = doc[chosen], often[chosen]
            parts = often // SHARE + 1
            yield {"shingle": value[chosen].view(np.int64), "part": node[doc] % parts, "parts": parts, "n": n[doc],
                   "node": node[doc]}

    return map_arrow(docs.select("text"), step, "shingle long, part long, parts long, n long, node long")


def pack_cells(value: np.ndarray, begin: np.ndarray) -> pa.Array:
    """Sets of sorted hashes, rounded down to one of 32 to 64 cells a hash, as the bytes of their gaps.

    A byte of 255 adds to the gap that goes on; any other ends it."""
    n = np.diff(begin)
    cell = (value >> np.repeat(64 - cell_bits(n), n).astype(np.uint64)).astype(np.int64)
    gap = np.diff(cell, prepend=0)
    first = begin[:-1][n > 0]
    gap[first] = cell[first]
    end = np.concatenate([[0], np.cumsum(gap // 255 + 1)])
    data = np.full(end[-1], 255, np.uint8)
    data[end[1:] - 1] = gap % 255
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(end[begin].astype(np.int32)), pa.py_buffer(data)])


def cell_bits(n: np.ndarray) -> np.ndarray:
    """Bits of the cells that a set of ``n`` hashes is rounded to."""
    return np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64) + 5


def missing_cells(x: bytes, n: int, y: bytes, m: int) -> tuple[int, int]:
    """How many of the n hashes packed in ``x`` the other set surely lacks, and the reverse."""
    bits = cell_bits(np.array([n, m]))
    sides = []
    for data, own in zip((x, y), bits.tolist(), strict=True):
        gap = np.frombuffer(data, np.uint8)
        sides.append(np.cumsum(gap, dtype=np.int64)[gap < 255] >> (own - int(bits.min())))
    found = []
    for one, other in (sides, sides[::-1]):
        there = np.zeros(1 << int(bits.min()), bool)
        there[other] = True
        found.append(len(one) - int(np.count_nonzero(there[one])))
    return found[0], found[1]


def packed_sets(docs: DataFrame, size: int) -> DataFrame:
    """(node, set): the size and the packed cells of each document's set."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_slices(batches, "text"):
            value, begin, n, node = _sets(batch.column("text"), size)
            yield {"node": node, "set": pa.StructArray.from_arrays([pa.array(n), pack_cells(value, begin)], ["n", "cells"])}

    return map_arrow(docs.select("text"), step, "node long, set struct<n:long,cells:binary>")


def sorted_sets(docs: DataFrame, size: int) -> DataFrame:
    """(node, set): the sorted shingle array of each document."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_slices(batches, "text"):
            value, begin, _, node = _sets(batch.column("text"), size)
            yield {"node": node, "set": pa.ListArray.from_arrays(begin.astype(np.int32), value.view(np.int64))}

    return map_arrow(docs.select("text"), step, "node long, set array<long>")


def least_missing(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Elements that sets with signatures ``p`` have at least and those with ``q`` lack: bits of one alone."""
    return np.bitwise_count(p & ~q).sum(axis=-1, dtype=np.int64)


def may_link(n: np.ndarray, m: np.ndarray, p: np.ndarray, q: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes n and m can be similar enough: their overlap is bounded by their signatures."""
    most = np.minimum(n - least_missing(p, q), m - least_missing(q, p))
    return most * (100 + percent) >= percent * (n + m)


def bounded(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their bitmap signatures leave possible. ``nodes`` has node, n and bits."""
    one, two = (nodes.select(F.col("node").alias(k), F.struct("n", "bits").alias(v)) for k, v in (("a", "x"), ("b", "y")))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            (n, p), (m, q) = ((side.field("n").to_numpy(), np.frombuffer(b"".join(side.field("bits").to_pylist()), np.uint64).reshape(
                len(batch), -1)) for side in (batch.column("x"), batch.column("y")))
            keep = pa.array(may_link(n, m, p, q, percent))
            yield {"a": batch.column("a").filter(keep), "b": batch.column("b").filter(keep)}

    return map_arrow(pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y"), step, "a long, b long")


def linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int, staging: Staging, name: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: by their packed cells, then by their sorted arrays.

    Both are made only for sets in a pair, from the one document that ``nodes`` names."""

    def check(pairs: DataFrame, sets_of: Callable[[DataFrame, int], DataFrame], step: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
              name: str) -> DataFrame:
        ids = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select(F.col("least_id").alias("doc_id"))
        ids = F.broadcast(ids) if ids.count() <= SMALL else ids
        sets = staging.keep(sets_of(docs.join(ids, "doc_id", "left_semi"), size), f"{name}-sets")
        one, two = (sets.select(F.col("node").alias(k), F.col("set").alias(v)) for k, v in (("a", "x"), ("b", "y")))
        passed = staging.keep(map_arrow(pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y"), step, "a long, b long"), name)
        staging.drop(f"{name}-sets")
        return passed

    def rough(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            x, y = (batch.column(side) for side in ("x", "y"))
            n, m = (side.field("n").to_numpy() for side in (x, y))
            less = np.array([missing_cells(p.as_py(), int(i), q.as_py(), int(j)) for p, i, q, j in zip(
                x.field("cells"), n, y.field("cells"), m, strict=True)], np.int64).reshape(-1, 2)
            keep = pa.array(np.minimum(n - less[:, 0], m - less[:, 1]) * (100 + percent) >= percent * (n + m))
            yield {"a": batch.column("a").filter(keep), "b": batch.column("b").filter(keep)}

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            columns = batch.column("x"), batch.column("y")
            for i in range(len(batch)):
                x, y = (c[i].values.to_numpy().view(np.uint64) for c in columns)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield {"a": batch.column("a").filter(pa.array(keep)), "b": batch.column("b").filter(pa.array(keep))}

    return check(check(pairs, packed_sets, rough, f"{name}-close"), sorted_sets, exact, name)


def open_shingles(named: DataFrame) -> DataFrame:
    """Rows of ``named`` under shingles that hold several components; of shingles with equal nodes, one."""
    members = named.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("nodes"),
                                           F.bit_xor(F.xxhash64("node")).alias("members")).where("x <> y")
    return named.join(members.groupBy("x", "y", "nodes", "members").agg(F.min("shingle").alias("shingle")).select("shingle"),
                      "shingle", "left_semi")


def star_pairs(named: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b) of one node under each shingle with all of other components there.

    Nodes come first in one of ``ORDERS`` orders, which change with ``turn`` and which many
    shingles share: each set of a similar group meets several others, but not all."""
    order = F.xxhash64("node", F.lit(turn), F.pmod("shingle", F.lit(ORDERS)))
    first = F.min(F.struct(order, "node", "n", "component")).alias("head")
    return (named.join(named.groupBy("shingle").agg(first), "shingle")
            .where(f"component <> head.component and 100 * least(n, head.n) >= {percent} * greatest(n, head.n)")
            .select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct())


def tile_pairs(posted: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes under one shingle that are in different components and may be similar.

    ``posted`` has shingle, n, node, component and bits. Nodes are laid out by set size and
    cut into tiles; tiles whose sizes differ too much never meet. Similar nodes meet under many
    shingles: tiles with the same least component go to a few tasks, which name each pair once."""
    order = F.row_number().over(Window.partitionBy("shingle").orderBy("n", "node"))
    tiles = (posted.withColumn("tile", F.floor((order - 1) / TILE))
             .groupBy("shingle", "tile").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min("component").alias("least"),
                                             F.collect_list(F.struct("node", "n", "component", "bits")).alias("rows")))
    x, y = tiles.alias("x"), tiles.alias("y")
    met = x.join(y, F.expr(f"x.shingle = y.shingle and x.tile <= y.tile and 100 * x.high >= {percent} * y.low"))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, room = [], 0
        for batch in batches:
            for i in range(len(batch)):
                sides = []
                for side in ("x", "y" if batch.column("y")[i].is_valid else "x"):
                    rows = batch.column(side)[i].values
                    bits = np.frombuffer(b"".join(rows.field("bits").to_pylist()), np.uint64).reshape(len(rows), -1)
                    sides.append((*(rows.field(k).to_numpy() for k in ("node", "n", "component")), bits))
                (a, n, c, p), (b, m, d, q) = sides
                may = (c[:, None] != d[None]) & may_link(n[:, None], m[None], p[:, None], q[None], percent)
                left, right = np.nonzero(may)
                held.append(np.stack([np.minimum(a[left], b[right]), np.maximum(a[left], b[right])], axis=1))
                room += len(left)
                if room > 250_000:
                    found = np.unique(np.concatenate(held), axis=0)
                    held, room = [found], 0
                    if len(found) > 500_000:
                        yield {"a": found[:, 0], "b": found[:, 1]}
                        held = []
        if held:
            found = np.unique(np.concatenate(held), axis=0)
            yield {"a": found[:, 0], "b": found[:, 1]}

    alike = met.select(F.col("x.rows").alias("x"), F.when(F.col("x.tile") != F.col("y.tile"), F.col("y.rows")).alias("y"),
                       "x.least", "x.tile", F.col("y.tile").alias("other"), F.pmod("x.shingle", F.lit(SPREAD)).alias("spread"))
    return map_arrow(alike.repartition("least", "tile", "other", "spread").select("x", "y"), step, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    component_id is the smallest doc_id that links reach. Rows may repeat; each returns a
    row. Other columns of ``docs`` play no part."""
    spark = docs.sparkSession
    staging = Staging(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    seen = staging.keep(describe_sets(docs, size), "sets")
    rows = seen.where("n is not null").select("doc_id", "n", "node", "bits")
    often = (seen.where("shingle is not null").groupBy("shingle").agg(F.sum("docs").alias("docs"))
             .orderBy(F.desc("docs"), "shingle").limit(FREQUENT).toPandas())
    value = often["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    posted = post_rarest(docs, size, percent, (value[order], often["docs"].to_numpy(np.int64)[order]))

    group = Window.partitionBy("shingle", "part").orderBy("n", "node")
    near = (posted.withColumns({"head": F.first(F.struct("node", "n")).over(group), "next": F.lead("node").over(group)})
            .where("parts > 1 or head.node <> node or next <> node"))
    near = staging.keep(near.select("shingle", "part", "parts", "n", "node", "head"), "near")
    over = Window.partitionBy("shingle").orderBy("n", "node")
    heads = (near.where("parts > 1 and node = head.node").dropDuplicates(["shingle", "node"])
             .withColumn("head", F.first(F.struct("node", "n")).over(over)))
    pairs = (near.select("node", "n", "head").union(heads.select("node", "n", "head"))
             .where(f"head.node <> node and 100 * head.n >= {percent} * n")
             .select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct())

    first = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    first = staging.keep(first, "first")
    links, turn = None, 0
    named = near.select("shingle", "n", "node").distinct()
    while True:
        pairs = staging.keep(bounded(pairs, first, percent), f"pairs-{turn}")
        new = linked(pairs, docs, first, size, percent, staging, f"links-{turn}")
        worth = new.count() * WORTH >= pairs.count() > 0
        staging.drop(f"pairs-{turn}")
        links = new if links is None else links.union(new)
        # Rounds that go on make do with early components; the tiles need exact ones.
        found = components(links, staging, f"stars-{turn}", most=2 if worth else None)
        named = (named.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
                 .select("shingle", "n", "node", "component"))
        named = staging.keep(open_shingles(staging.keep(named, f"named-{turn}")), f"open-{turn}")
        staging.drop(f"named-{turn}")
        turn += 1
        if not worth:
            break
        # Linked nodes may still have two early components; their links are known and no progress.
        pairs = star_pairs(named, turn, percent).join(links, ["a", "b"], "left_anti")
    rest = staging.keep(tile_pairs(named.join(first.select("node", "bits"), "node"), percent), "rest")
    more = linked(rest, docs, first, size, percent, staging, "more-links")
    found = components(links.union(more), staging, "all")

    least = (first.select("node", "least_id").join(found, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    ids = least.groupBy("component").agg(F.min("least_id").alias("component_id"))
    least = least.join(ids, "component").select("node", "component_id")
    return rows.select("doc_id", "n", "node").join(least, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the landed documents: four-word shingles, similarity 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4, percent=85)


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id."""
    kept = near_duplicates(docs, size, percent).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
