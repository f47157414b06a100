"""Packing documents into training sequences of a fixed number of tokens.

A document is its token ids followed by an end id. One that is longer than a sequence is
cut, from its end, into full pieces, so only its first piece can be shorter. Packing is
hierarchical: tasks place their own pieces best-fit and are done with every bin that is
nearly full, or has less room than the smallest open bin needs; the others become the items
of the next round, dealt anew, until one small round packs the rest or a round joins fewer
bins than it has tasks. What moves between rounds shrinks each time, and a task's share of
pieces stays the same however few of them fit together.

Null and empty texts are one piece that holds only the end id."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.staging import Staging, map_arrow, text_slices
from wattline.sources.tables import read_table

LENGTH = 1024
#: Pieces that one task packs, and the free tokens up to which a bin counts as full.
SHARE, SLACK = 50_000, 8
#: Splits a text like the vocabulary's own tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: White space, as the pattern means it, in runs too long for the pattern's look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encoding_of(ranks: bytes, pattern: str = PATTERN):
    """The byte-level encoding of a rank file: a base64 token and its id on each line."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})


def encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function that gives the token ids of a text.

    A long run of white space is encoded by itself, as the pattern would split it: all of
    it at the end of a text, else all but its last character, which goes with what follows."""
    encoding = encoding_of(vocabulary)
    whole = lru_cache(lambda: encoding_of(vocabulary, "(?s).+"))

    def ids(text: str) -> np.ndarray:
        found, first = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() - (run.end() < len(text))
            found += [encoding.encode_to_numpy(text[first:run.start()], allowed_special="all"), whole().encode_to_numpy(text[run.start():last])]
            first = last
        found.append(encoding.encode_to_numpy(text[first:], allowed_special="all"))
        return np.concatenate(found) if len(found) > 1 else found[0]

    return ids


def pieces(docs: DataFrame, vocabulary: bytes, end: int, length: int = LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of every document, cut to ``length``."""
    last = np.array([end], "<u4").tobytes()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = encoder(vocabulary)
        for batch in text_slices(batches, "text"):
            out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
            for doc_id, text in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text")), strict=True):
                ids = encode(text or "").astype("<u4").tobytes() + last
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for name, x in zip(out, (doc_id, k, a, b - a, ids[4 * a:4 * b]), strict=True):
                        out[name].append(x)
            yield out

    return map_arrow(docs.select("doc_id", "text"), step, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place items, largest first, each where it leaves the least room.

    Returns each item's bin, its offset there, and the bins' fills. Bins wait in one list
    per free size; an integer with a bit per free size finds the tightest list that fits."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, fill = 0, []
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = waiting[room].pop()
            if not waiting[room]:
                free &= ~(1 << room)
        else:
            room, b = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += size
        if room > size:
            waiting[room - size].append(b)
            free |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def _round(items: DataFrame, tasks: int, capacity: int, slack: int) -> DataFrame:
    """Pack (item, size), dealt to ``tasks``: (item, size, bin, offset, fill, open)."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        item, size = (table.column(k).to_numpy() for k in ("item", "size"))
        order = np.lexsort((item, size))
        item, size = item[order], size[order]
        bins, offset, fill = best_fit(size, capacity)
        names = (np.int64(TaskContext.get().partitionId()) << np.int64(24)) + bins
        yield {"item": item, "size": size, "bin": names, "offset": offset, "fill": fill[bins], "open": fill[bins] < capacity - slack}

    return map_arrow(items.select("item", "size").repartition(tasks, "item"), step,
                     "item long, size long, bin long, offset long, fill long, open boolean")


def pack(items: DataFrame, staging: Staging, capacity: int = LENGTH, share: int = SHARE, slack: int = SLACK) -> DataFrame:
    """(item, sequence_id, offset) for (item, size): unique longs, and sizes from 1 to ``capacity``."""
    rounds, left = [], items.count()
    while left:
        tasks = -(-left // share)
        name = f"round-{len(rounds)}"
        now = staging.keep(_round(items, tasks, capacity, slack if tasks > 1 else capacity), name)
        rounds.append(now.withColumn("bin", F.col("bin") * 64 + len(rounds)))
        bins = rounds[-1].where("offset = 0")
        made, least = bins.agg(F.count("*"), F.min(F.when(F.col("open"), F.col("fill")))).first()
        if least is None or left - made < tasks:
            break
        items = bins.where(F.col("open") & (F.col("fill") <= capacity - least)).select(F.col("bin").alias("item"), F.col("fill").alias("size"))
        left = items.count()
    up = None
    for now in reversed(rounds):
        here = now.select("item", F.col("bin").alias("sequence_id"), "offset")
        if up is not None:
            more = up.select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("up"), F.col("offset").alias("more"))
            here = here.join(more, "sequence_id", "left").select(
                "item", F.coalesce("up", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("more", F.lit(0))).alias("offset"))
        up = here
    return up


def pack_documents(docs: DataFrame, vocabulary: bytes, end: int, length: int = LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset) for every piece of ``docs``.

    ``vocabulary`` holds the lines of a rank file. ids are the piece's tokens, as little-endian
    unsigned 32-bit numbers, and ids_crc32 is their checksum: a sequence is the ids of its pieces in
    the order of offset. Rows may repeat. Full pieces are sequences of their own; the others are packed."""
    staging = Staging(docs.sparkSession, "packing")
    cut = pieces(docs, vocabulary, end, length).withColumn("ids_crc32", F.crc32("ids"))
    cut = staging.keep(cut.withColumn("item", F.monotonically_increasing_id()), "pieces")
    short = cut.where(F.col("length") < length)
    placed = pack(short.select("item", F.col("length").alias("size")), staging, length)
    alone = cut.where(F.col("length") == length).withColumns({"sequence_id": -1 - F.col("item"), "offset": F.lit(0).cast("long")})
    columns = ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset"]
    return (alone if placed is None else short.join(placed, "item").unionByName(alone)).select(columns)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the landed documents stand in sequences of 1024 tokens, by the byte-level vocabulary of 50,257 ids."""
    return pack_documents(read_table(spark, folder, "documents"), byte_vocabulary(tokenizer_dir), end=2).drop("ids")


def byte_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the byte-level vocabulary, from a folder that defaults to TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
