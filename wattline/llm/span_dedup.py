"""Removing passages that repeat earlier ones, by sliding spans of sentences.

A sentence ends with ".", "!", "?" or a line. One of more than ``LONGEST`` words counts as
several: it is cut before the word with the least hash of every ``WINDOW`` in a row, so copies
are cut at the same words wherever they begin. From every sentence the shortest run of two or
more that has ``least`` words is hashed, and so is the shortest run that ends with it. Together
these spans cover every passage of whole sentences that has that many words; where a copy
begins or ends inside a long sentence, a few words at that edge can stay. Spans with one hash are sorted by their
places in the corpus, doc_id and word, and sentences under any span that isn't the first are removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.llm.staging import Staging, map_arrow, text_slices
from wattline.llm.words import Words, mix, words_of
from wattline.sources.tables import read_table

LEAST, LONGEST, WINDOW = 20, 16, 8
STOPS = np.isin(np.arange(256), list(b".!?"))


def sentences(words: Words, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """First word of each sentence, and the word after its last."""
    n = len(words.doc)
    if not n:
        return words.start, words.end
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    last = STOPS[words.data[words.end - 1]]
    last[:-1] |= (words.doc[1:] != words.doc[:-1]) | (lines[words.start[1:]] > lines[words.end[:-1]])
    last[-1] = True
    begin = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1])
    size = np.diff(np.append(begin, n))
    cut = np.zeros(n, bool)
    cut[begin] = True
    if size.max() > longest:
        room = np.repeat(begin + size, size) - np.arange(n)
        window = np.flatnonzero((np.repeat(size, size) > longest) & (room >= WINDOW))
        cut[window + np.lib.stride_tricks.sliding_window_view(words.hash, WINDOW)[window].argmin(axis=1)] = True
    begin = np.flatnonzero(cut)
    return begin, np.append(begin[1:], n)


def spans_of(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and hash of every span."""
    begin, end = sentences(words)
    n = len(begin)
    if n < 2:
        return begin[:0], end[:0], words.hash[:0]
    each = np.arange(n)
    last = np.maximum(np.searchsorted(end, begin + least), each + 1)
    first = np.minimum(np.searchsorted(begin, end - least, side="right") - 1, each - 1)
    i, j = np.concatenate([each, first]), np.concatenate([last, each])
    fits = (i >= 0) & (j < n)
    i, j = i[fits], j[fits]
    same = words.doc[begin[i]] == words.doc[begin[j]]
    i, j = np.divmod(np.unique(i[same] * n + j[same]), n)
    a, b = begin[i], end[j]
    power = np.full(len(words.doc), 0x9E3779B97F4A7C1B, np.uint64)
    inverse = np.full(len(power), pow(0x9E3779B97F4A7C1B, -1, 1 << 64), np.uint64)
    power[0] = inverse[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * np.cumprod(power), dtype=np.uint64)])
    return a, b, mix((total[b] - total[a]) * np.cumprod(inverse)[a] + (b - a).astype(np.uint64))


def hashed_spans(docs: DataFrame, least: int) -> DataFrame:
    """(hash, doc_id, first, last): every span, by its words' places in the document."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_slices(batches, "text"):
            words = words_of(batch.column("text"))
            a, b, value = spans_of(words, least)
            doc = words.doc[a]
            begin = np.searchsorted(words.doc, doc)
            yield {"hash": value.view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(doc)),
                   "first": (a - begin).astype(np.int32), "last": (b - begin).astype(np.int32)}

    return map_arrow(docs.select("doc_id", "text"), step, "hash long, doc_id long, first int, last int")


def repeated_spans(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc_id, spans): word ranges to remove, each with the document that has it first."""
    earlier = Window.partitionBy("hash").orderBy("doc_id", "first")
    spans = hashed_spans(docs, least).withColumn("place", F.first(F.struct("doc_id", "first")).over(earlier))
    return (spans.where("doc_id <> place.doc_id or first <> place.first")
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", F.col("place.doc_id").alias("source"))).alias("spans")))


def cut_words(docs: DataFrame) -> DataFrame:
    """(row, text, removed, sources) for (row, text, spans): the text without those words."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_slices(batches, "text"):
            texts, removed = [], []
            for i, spans in enumerate(batch.column("spans")):
                one = batch.column("text").slice(i, 1)
                text = one[0].as_py()
                if spans.is_valid:
                    words = words_of(one)
                    gone = np.zeros(len(words.doc) + 1, np.int64)
                    np.add.at(gone, spans.values.field("first").to_numpy(), 1)
                    np.add.at(gone, spans.values.field("last").to_numpy(), -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~gone, [False]]).astype(np.int8)))
                    start, raw = np.append(words.start, len(words.data)), text.encode()
                    text = b"".join(raw[start[a]:start[b]] for a, b in edges.reshape(-1, 2)).decode()
                    removed.append(int(gone.sum()))
                else:
                    removed.append(0)
                texts.append(text)
            yield {"row": batch.column("row"), "text": texts, "words_removed": removed, "first_in": batch.column("first_in")}

    schema = StructType([docs.schema["row"], *StructType.fromDDL("text string, words_removed int, first_in array<long>")])
    return map_arrow(docs, step, schema)


def remove_repeated_spans(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` without later repeats of passages.

    Adds words_removed, a count, and first_in, the doc_ids that have the removed passages
    first; they take the place of columns of their names. Every row returns; null and blank texts stay as they are, and a text that is all
    repeats becomes empty. doc_id is unique."""
    Staging(docs.sparkSession, "span-dedup")
    gone = repeated_spans(docs, least).withColumnRenamed("doc_id", "key")
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.col("doc_id").alias("key"), F.struct(*others).alias("row"), "text").join(gone, "key", "left")
    cut = cut_words(rows.select("row", "text", "spans", F.array_sort(F.array_distinct("spans.source")).alias("first_in")))
    return cut.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("words_removed", "first_in")),
                      "words_removed", "first_in")


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents without the passages of 20 words or more that an earlier place has."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
