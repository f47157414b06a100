"""Compact codes of vectors: each part of a vector becomes the index of its nearest codebook entry.

Components are scaled to integers, so all distances and means are exact. The codebooks are
refined in rounds. A round measures every part against its own group of entries only; other
groups are measured where a bound cannot rule them out. The bound is the least distance to
the group when it was last measured, less the way that the group's entries have moved since.
As all earlier codebooks are kept and every bound carries the round it was made in, that way
is the true net displacement, which is shorter than the sum of the steps of each round.

Each round reads and writes one table of vectors, codes and bounds, and no vector crosses the
network. Only sums for each codebook entry, a table of fixed size, reach the driver."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.staging import Staging, map_arrow
from wattline.sources.tables import read_table

#: Entries of a codebook that share a bound.
GROUP = 16
#: Largest scaled component, either sign: squared distances of parts stay exact as doubles.
LARGEST = 1 << 22

STATE = ("vec_id long, label string, parts array<int>, codes binary, error long, bounds binary, stamps array<byte>, "
         "entry int, members long, sums array<long>")


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def scaled(vector: Column, scale: int, size: int) -> Column:
    """The components times ``scale``, rounded down, with zeros up to ``size``."""
    def whole(x: Column) -> Column:
        y = F.floor(x.cast("double") * scale)
        return F.when(F.abs(y) < LARGEST, y.cast("int")).otherwise(
            F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST}")).cast("int"))
    return F.concat(F.transform(vector, whole), F.array_repeat(F.lit(0), F.greatest(F.lit(0), size - F.size(vector))))


def first_codebooks(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """(part, entry, component): the parts of the vectors with the smallest ids."""
    ids = rows.select("vec_id").distinct().orderBy("vec_id").limit(entries)
    least = rows.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("parts").alias("parts")).orderBy("vec_id").collect()
    return np.array([np.split(np.array(r["parts"], np.float64), parts) for r in least]).reshape(len(least), parts, -1 if least else 0).swapaxes(0, 1)


def displacements(history: list[np.ndarray], groups: int) -> np.ndarray:
    """(round, part, group): the farthest way any entry of a group has come since that round."""
    moved = np.stack([np.sqrt(((history[-1] - old) ** 2).sum(axis=2)) for old in history])
    moved = np.pad(moved, ((0, 0), (0, 0), (0, groups * GROUP - moved.shape[2])))
    return moved.reshape(len(history), moved.shape[1], groups, GROUP).max(axis=3)


def nearest(x: np.ndarray, codebook: np.ndarray, moved: np.ndarray, own: np.ndarray | None, bounds: np.ndarray,
            stamps: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Index and squared distance of the nearest entry for the rows of ``x``, and how many distances were measured.

    ``own`` holds the earlier indexes (None at first), ``bounds`` and ``stamps`` one column for
    each group of entries; both are brought up to date in place. Ties go to the lower index."""
    best, code, measured = np.full(len(x), np.inf), np.zeros(len(x), np.int64), 0
    now = len(moved) - 1

    def measure(rows: np.ndarray, group: int) -> None:
        nonlocal measured
        entries = codebook[group * GROUP:(group + 1) * GROUP]
        d = ((x[rows, None] - entries) ** 2).sum(axis=2)
        measured += d.size
        i = d.argmin(axis=1)
        least, i = d[np.arange(len(rows)), i], i + group * GROUP
        # Kept in half precision, and a little less than measured, so that it stays a lower bound.
        bounds[rows, group] = np.minimum(np.sqrt(least) * 0.998, 60000)
        stamps[rows, group] = now
        better = (least < best[rows]) | ((least == best[rows]) & (i < code[rows]))
        best[rows[better]], code[rows[better]] = least[better], i[better]

    groups = range(-(-len(codebook) // GROUP))
    if own is not None:
        for group in groups:
            measure(np.flatnonzero(own // GROUP == group), group)
    for group in groups:
        near = bounds[:, group] - moved[stamps[:, group], group] <= np.sqrt(best) + 1e-6
        measure(np.flatnonzero(near if own is None else near & (own // GROUP != group)), group)
    return code, best, measured


def assign(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The table of the next round: every vector with its new codes, and sums of the parts of each codebook entry."""
    parts, entries, width = history[-1].shape
    groups = -(-entries // GROUP)
    shared = rows.sparkSession.sparkContext.broadcast((history[-1], displacements(history, groups)))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        codebooks, moved = shared.value
        sums, members = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x = batch.column("parts").flatten().to_numpy().reshape(n, parts, width).astype(np.float64)
            first = batch.column("codes").null_count == n
            shape = n, parts, groups
            if first:
                own, bounds, stamps = None, np.zeros(shape, np.float16), np.zeros(shape, np.int8)
            else:
                own = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(n, parts).astype(np.int64)
                bounds = np.frombuffer(b"".join(batch.column("bounds").to_pylist()), np.float16).reshape(shape).copy()
                stamps = batch.column("stamps").flatten().to_numpy().reshape(shape).copy()
            codes, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
            for p in range(parts):
                code, d, _ = nearest(x[:, p], codebooks[p], moved[:, p], None if first else own[:, p], bounds[:, p], stamps[:, p])
                codes[:, p] = code
                error += d.astype(np.int64)
                np.add.at(sums, p * entries + code, x[:, p].astype(np.int64))
                members += np.bincount(p * entries + code, minlength=parts * entries)
            none = pa.nulls(n)
            stamps = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (parts * groups), stamps.ravel())
            yield {"vec_id": batch.column("vec_id"), "label": batch.column("label"), "parts": batch.column("parts"),
                   "codes": [c.tobytes() for c in codes], "error": error, "bounds": [b.tobytes() for b in bounds],
                   "stamps": stamps, "entry": none, "members": none, "sums": none}
        used = np.flatnonzero(members)
        none = pa.nulls(len(used))
        yield {k: none for k in ("vec_id", "label", "parts", "codes", "error", "bounds", "stamps")} | {
            "entry": used, "members": members[used], "sums": sums[used].tolist()}

    return map_arrow(rows, step, STATE)


def next_codebooks(table: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moves to the mean of its parts, rounded down; one without parts stays."""
    parts, entries, width = codebooks.shape
    total = table.where("entry is not null").groupBy("entry").agg(
        F.sum("members").alias("members"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).collect()
    moved = codebooks.copy().reshape(parts * entries, width)
    for r in total:
        moved[r["entry"]] = [r[f"s{i}"] // r["members"] for i in range(width)]
    return moved.reshape(codebooks.shape)


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, embedding, label) and the codebooks (part, entry, component).

    The codes have vec_id, label as text, code (two hex digits for each part) and error, the squared
    distance between the scaled vector and its entries. Vectors that are null or hold a component
    that is null or not finite are left out. Shorter vectors and lengths that ``parts`` doesn't
    divide are filled up with zeros. Rows that repeat a vec_id all get a code; the codebooks start
    from the least vector of each id. Other columns play no part. ``entries`` is 256 at most."""
    staging = Staging(vectors.sparkSession, "vector-codes")
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").where(finite(F.col("embedding")))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    size = -(-longest // parts) * parts
    rows = rows.select("vec_id", "label", scaled(F.col("embedding"), scale, size).alias("parts"))
    start = first_codebooks(rows, parts, entries)
    if not start.size:
        none = rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((parts, 0, size // parts), np.int64)
    table = rows.withColumns({"codes": F.lit(None).cast("binary"), "bounds": F.lit(None).cast("binary"),
                              "stamps": F.lit(None).cast("array<byte>")})
    history = [start]
    for k in range(rounds + 1):
        both = staging.keep(assign(table.select("vec_id", "label", "parts", "codes", "bounds", "stamps"), history), f"round-{k}")
        table = both.where("parts is not null")
        if k:
            staging.drop(f"round-{k - 1}")
        if k < rounds:
            history.append(next_codebooks(both, history[-1]))
    codes = table.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error")
    return codes, history[-1].astype(np.int64)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the landed embeddings, with their error, that of their label and a digest of the codebooks."""
    codes, codebooks = vector_codes(read_table(spark, folder, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["other"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
