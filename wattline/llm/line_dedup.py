"""Removing lines that repeat earlier ones, by winnowing over line hashes.

A window of ``least`` words slides over the lines of a document, blank ones left out. In
each place the line with the smallest hash among those it touches becomes a fingerprint.
Any run of lines with that many words holds a whole window, so two copies of a run always
share a fingerprint, and a line with that many words is always one itself.

Fingerprints that stand in one place of the corpus only are done with. From the others the
match is extended both ways: to each run of lines around that has ``least`` words and no line
to spare. A run is compared with its own first place, by doc_id and line, so a short line
that also stands elsewhere, in other surroundings, hides nothing. A line goes when it is in
such a run that stands earlier. Longer repeats are made of these runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.staging import Staging, map_arrow, text_slices
from wattline.sources.tables import read_table

LEAST = 8


def least_runs(sizes: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(first, last) of the shortest runs with ``least`` words that begin or that end at each line."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    last = np.searchsorted(before, before[:-1] + least) - 1
    first = np.searchsorted(before, before[1:] - least, side="right") - 1
    lines = np.arange(len(sizes))
    return sorted({*zip(lines[last < len(lines)].tolist(), last[last < len(lines)].tolist(), strict=True),
                   *zip(first[first >= 0].tolist(), lines[first >= 0].tolist(), strict=True)})


def winnow(sizes: list[int], hashes: list[int], least: int) -> dict[int, list[tuple[int, int]]]:
    """Fingerprints of lines with these numbers of words and hashes: places, each with the runs it is the least line of."""
    found: dict[int, list[tuple[int, int]]] = {}
    for first, last in least_runs(np.array(sizes, np.int64), least):
        found.setdefault(min(range(first, last + 1), key=hashes.__getitem__), []).append((first, last))
    return found


def fingerprints(docs: DataFrame, least: int) -> DataFrame:
    """(hash, doc_id, runs): fingerprint lines, and the hash and line numbers of each run around them."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_slices(batches, "text"):
            out: dict[str, list] = {k: [] for k in ("hash", "doc_id", "runs")}
            for doc_id, text in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text")), strict=True):
                lines = [(i, len(words), xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63)
                         for i, x in enumerate((text or "").split("\n")) if (words := x.split())]
                place, sizes, hashes = map(list, zip(*lines)) if lines else ([], [], [])
                whole = np.array(hashes, np.int64)
                for i, runs in winnow(sizes, hashes, least).items():
                    out["hash"].append(hashes[i])
                    out["doc_id"].append(doc_id)
                    out["runs"].append([{"run": xxhash.xxh3_64_intdigest(whole[a:b + 1].tobytes()) - 2**63, "lines": place[a:b + 1]}
                                        for a, b in runs])
            yield out

    return map_arrow(docs.select("doc_id", "text"), step, "hash long, doc_id long, runs array<struct<run:long,lines:array<int>>>")


def repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc_id, lines): the numbers, from 0, of the lines to delete. doc_id is unique.

    A run that overlaps its own first place loses only the lines after that."""
    staging = Staging(docs.sparkSession, "line-dedup")
    found = staging.keep(fingerprints(docs, least), "fingerprints")
    again = found.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    runs = staging.keep(found.join(again, "hash", "left_semi").select("doc_id", F.inline("runs")), "runs")
    staging.drop("fingerprints")
    places = runs.groupBy("run").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "lines")).alias("at"))
    later = runs.join(places.where("times > 1").select("run", "at"), "run").select("doc_id", F.explode(F.expr(
        "filter(lines, x -> doc_id <> at.doc_id or x > element_at(at.lines, -1))")).alias("line"))
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def _without_lines(docs: DataFrame, least: int) -> DataFrame:
    """(row, text, removed): each row of ``docs`` as a struct, what is left of its text, and how many lines went."""
    drop = repeated_lines(docs, least).withColumnRenamed("doc_id", "key")
    rows = docs.select(F.col("doc_id").alias("key"), F.struct(*docs.columns).alias("row")).join(drop, "key", "left")
    # The text is split once, as the only element of an array; the lines that stay are found by hash.
    left = F.transform(F.array(F.split("row.text", "\n")), lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "lines"), lambda i: F.get(x, i)), "\n"))
    return rows.select("row", F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(left[0]).alias("text"),
                       F.coalesce(F.array_size("lines"), F.lit(0)).alias("removed"))


def _columns(docs: DataFrame, without: str = "") -> list[Column]:
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != without]


def remove_repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` without later repeats of runs of lines, and ``lines_removed``, a count.

    Every row returns. Blank lines stay, also between repeated ones. Null and blank texts stay as they are; a text whose lines are all
    repeats becomes empty. The count takes the place of a column of its name."""
    return _without_lines(docs, least).select(*_columns(docs, "lines_removed"), F.col("removed").alias("lines_removed"))


def drop_repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs``, with its own columns, without later repeats; documents that these leave blank go."""
    return _without_lines(docs, least).where("removed = 0 or trim(text) <> ''").select(_columns(docs))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents without the lines that an earlier document or place has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
