"""Scoring texts with a language model that mixes bit predictors.

Every word, and the end of the text, is predicted bit by bit from the words before it
(``word_contexts``). Words seen once and those beyond the most frequent share one leaf of
that prediction with all unknown ones, and frequencies tell them apart: a discount taken from
each is what an unknown word gets. In each document the word that followed the last time is
tried first, with odds that adapt to how often this has been right.

A score is over the training vocabulary, where all other words are one unknown token, as under
the plain word frequencies it is compared with. bits_per_byte is that of the whole text,
unknown words spelled out. For each bit of their letters, hashed contexts (the last one to
five bytes, and the word so far) give a prediction from the counts of ones and zeros in the
vocabulary. Their log odds are mixed by a logistic unit whose weights are chosen by how well
the word so far is known, and are learned from every word, each without its own count. Every
distinct word counts once, so the spelling is that of a new word.

Counts and weights come from all training texts. A text is lower-cased (A-Z), its white space is the
same everywhere, and it ends with an end token. Null and blank texts are an end token."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.bit_mixing import (BLOCK_CELLS, COARSE, FINE, LEVELS, block_of, codes, codes_without_own, count_cells, fit, reader,
                                     turns_within)
from wattline.llm.labelled import fold
from wattline.llm.staging import Staging, map_arrow, text_slices
from wattline.llm.word_contexts import REST, SLICE, Scorer, Tree, count_turns, running, tree_of
from wattline.llm.word_contexts import learn as learn_turns
from wattline.llm.words import mix, text_bytes, words_of
from wattline.sources.tables import read_table

SLOTS, BLOCK = 1 << 22, 1 << 15
ORDERS = (1, 2, 3, 5)
#: Weights before learning, by context: the word so far and long contexts count most.
FIRST = np.tile([0.1, 0.1, 0.2, 0.3, 0.4], (LEVELS, 1))
#: Log odds of coarse codes in nine steps of 1.5, which the weights of the shorter contexts are learned on.
STEP, STEPS = 1.5, 9
ROUNDED = (np.rint(np.clip(COARSE.odds / STEP, -4, 4)) + 4).astype(np.int64)
#: Words whose counts every task gets, and that can have a leaf of their own; others are joined.
COMMON = 1 << 18
#: Where the codes of each gate begin in ``Spelling.parts``, by the code of the word so far.
GATE = FINE.level * len(FINE.odds)


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, times): every word of ``docs`` (text, learn) with its number in texts to learn from."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, room = [], 0

        def flush() -> dict:
            value, times, spelled = (np.concatenate(x) for x in zip(*held, strict=True))
            _, first, which = np.unique(value, return_index=True, return_inverse=True)
            return {"word": pa.array(spelled[first], pa.binary()).cast(pa.string()), "times": np.bincount(which, times).astype(np.int64)}

        for batch in text_slices(batches, "text", 1 << 20):
            words = words_of(batch.column("text"))
            learn = batch.column("learn").to_numpy(zero_copy_only=False)[words.doc]
            value, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
            raw, spelled = words.data.tobytes(), np.empty(len(value), object)
            spelled[:] = [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
            held.append((value, np.bincount(which, learn, len(value)), spelled))
            room += len(value)
            if room > 600_000:
                yield flush()
                held, room = [], 0
        if held:
            yield flush()

    return map_arrow(docs.select("text", "learn"), step, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))


def contexts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of each word and an ending space, their word, and a hash of every context before each."""
    data, offsets = text_bytes(words)
    n = len(words)
    size = np.diff(offsets) + 1
    word = np.repeat(np.arange(n), size)
    letters = np.full(len(word), 32, np.uint8)
    begin = np.cumsum(size) - size
    place = np.arange(len(word)) - begin[word]
    letters[place < size[word] - 1] = data
    found, value = [], np.zeros(len(word), np.uint64)
    for k in range(1, max(ORDERS) + 1):
        before = np.where(place >= k, np.roll(letters, k), 0).astype(np.uint64)
        value = value * np.uint64(257) + before + np.uint64(1)
        if k in ORDERS:
            found.append(mix(value + np.uint64(k << 56)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8))), dtype=np.uint64)])
    found.append(mix(total[:-1] - total[begin][word] + np.uint64(99)))
    return letters, word, np.stack(found)


def halves(letters: np.ndarray, context: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the first and the last four bits: the bits, and the block of every context."""
    yield letters >> 4, block_of(context + np.uint64(0x9E3779B97F4A7C15), SLOTS)
    yield letters & 15, block_of(context + (letters >> 4 | 16).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), SLOTS)


def bits_of(letters: np.ndarray, context: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits: the bit, and what is ``known`` of every context (one value for each slot, or one for each bit there)."""
    for half, block in halves(letters, context):
        read, way = reader(known, block, SLOTS), half.astype(np.int64) | 16
        for k in range(3, -1, -1):
            yield way >> k & 1, read(way >> k)


def count_bits(words: DataFrame, parts: int) -> np.ndarray:
    """(SLOTS, 2): zeros and ones after each hashed context, over all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table = np.full(2 * SLOTS, 0, np.float32)
        for batch in text_slices(batches, "word", SLICE):
            letters, _, context = contexts(batch.column("word"))
            for half, block in halves(letters, context):
                np.add.at(table, (block * BLOCK_CELLS + (half | 16)).reshape(-1), np.float32(1))
        for k in range(0, len(table), BLOCK):
            if table[k:k + BLOCK].any():
                yield {"place": [k], "counts": [table[k:k + BLOCK].tobytes()]}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, counts in zip(batch.column("place").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[place] = sums.get(place, 0) + np.frombuffer(counts, np.float32)
        for place, counts in sums.items():
            yield {"place": [place], "counts": [turns_within(counts).tobytes()]}

    schema = "place int, counts binary"
    counted = map_arrow(words.repartition(parts, "word"), count, schema)
    table = np.zeros(2 * SLOTS, np.float32)
    for row in map_arrow(counted.repartition(min(parts, 2 * SLOTS // BLOCK), "place"), add, schema).toLocalIterator():
        table[row["place"]:row["place"] + BLOCK] = np.frombuffer(row["counts"], np.float32)
    return table.reshape(SLOTS, 2)


def learn_weights(words: DataFrame, table: np.ndarray) -> np.ndarray:
    """Mixing weights (gate, context), fitted to every bit of all counted words."""
    shared = words.sparkSession.sparkContext.broadcast(codes_without_own(table))
    shape = (*len(ORDERS) * [STEPS], len(COARSE.odds), 2)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        known = shared.value
        for batch in text_slices(batches, "word", SLICE):
            letters, _, context = contexts(batch.column("word"))
            for bit, (*others, last) in bits_of(letters, context, known):
                cell = np.zeros(len(bit), np.int64)
                for code in others:
                    cell = cell * STEPS + ROUNDED.take(code)
                yield 2 * (cell * shape[-2] + last) + bit

    cell, times = count_cells(words, cells, int(np.prod(shape)))
    *others, last, bit = np.unravel_index(cell, shape)
    return fit(np.stack([*((x - STEPS // 2) * STEP for x in others), COARSE.odds[last]], axis=1), COARSE.level[last], bit, times, FIRST)


class Spelling(NamedTuple):
    """The fine code of each slot, and what it adds to the mixed log odds, by context, gate and code."""

    codes: np.ndarray
    parts: np.ndarray

    def log(self, words: pa.Array) -> np.ndarray:
        """Log (base e) of each word's probability as spelled."""
        letters, word, context = contexts(words)
        inverse = np.ones(len(letters))
        for bit, code in bits_of(letters, context, self.codes):
            gate = GATE.take(code[-1])
            mixed = sum(part.take(gate + own) for part, own in zip(self.parts, code, strict=True))
            inverse *= 1 + np.exp(np.clip(np.where(bit, -mixed, mixed), -30, 30))
        return -np.bincount(word, np.log(inverse), len(words))


def spelling_of(words: DataFrame, parts: int) -> Spelling:
    """What all ``words`` (word) teach about spelling."""
    table = count_bits(words, parts)
    return Spelling(codes(table), np.stack([np.outer(w, FINE.odds).reshape(-1) for w in learn_weights(words, table).T]).astype(np.float32))


def expected_again(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word is the one that last followed the word before it, and the log10 odds paid for that guess."""
    n = len(words)
    hit, cost = np.zeros(n, bool), np.zeros(n)
    if n < 2:
        return hit, cost
    key = np.zeros(n, np.uint64)
    key[1:] = mix(words[:-1] + doc[1:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    key[first] = mix(np.flatnonzero(first).astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    guessed = np.zeros(n, bool)
    guessed[order[1:][same]] = True
    hit[order[1:][same]] = words[order[1:][same]] == words[order[:-1][same]]
    begin = np.flatnonzero(first)[np.cumsum(first) - 1]
    tries, right = (np.concatenate([[0], np.cumsum(x)]) for x in (guessed, hit))
    chance = (right[:-1] - right[begin] + 0.02) / (tries[:-1] - tries[begin] + 1)
    return hit, np.where(guessed, np.log10(np.where(hit, chance, 1 - chance)), 0)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for every row.

    The model learns from rows for which ``learn`` is true. base_score is the log10 probability
    under word frequencies with half a count added to each. Rows may repeat."""
    staging = Staging(docs.sparkSession, "language-model")
    docs = docs.select("doc_id", "text", learn.alias("learn"))
    vocabulary = staging.keep(count_tokens(docs), "vocabulary")
    ends = docs.where("learn").count()
    seen = vocabulary.where("times > 0").agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") == 1), F.count_if(F.col("times") == 2)).first()
    distinct, tokens, discount = seen[0] + (ends > 0), seen[1] + ends, (seen[2] + 1) / (seen[2] + 2 * seen[3] + 2)
    parts = vocabulary.count() // 500_000 + 1

    shared = docs.sparkSession.sparkContext.broadcast(tuple(spelling_of(vocabulary.where("times > 0").select("word"), parts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = Spelling(*shared.value)
        for batch in text_slices(batches, "word", SLICE):
            spelled = np.exp(np.maximum(own.log(batch.column("word")), -600))
            yield {"word": words_of(batch.column("word")).hash.view(np.int64), "times": batch.column("times"), "spelled": spelled}

    scored = staging.keep(map_arrow(vocabulary.repartition(4 * parts), score, "word long, times long, spelled double"), "scored")
    covered = scored.where("times > 0").agg(F.coalesce(F.sum("spelled"), F.lit(0.0))).first()[0]
    levels = sorted(((r[0], r[1]) for r in scored.where("times > 0").groupBy(F.least("times", F.lit(1000)).alias("times")).count().collect()), reverse=True)
    least, room = 1001, COMMON
    for times, count in levels:
        if count > room:
            break
        least, room = times, room - count
    common = scored.where(F.col("times") >= least).select("word", "times").toPandas()
    value = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    value, times = value[order], common["times"].to_numpy()[order]
    own = times > 1
    rest = int(seen[1] - times[own].sum())
    unknown = float(np.log10(discount * (seen[0] - own.sum()) / rest)) if rest else 0.0
    tree = tree_of(value[own], times[own], rest, ends)
    tasks, texts = max(docs.sparkSession.sparkContext.defaultParallelism, tokens // 20_000_000), docs.where("learn")
    scorer = learn_turns(texts, tree, count_turns(texts, tree, tasks), tasks).scorer()
    tree = tree.knowing(value, np.where(own, np.cumsum(own) + 1, REST))
    table = docs.sparkSession.sparkContext.broadcast((
        times.astype(np.float32), np.where(own, 0, np.log10((1 - discount) / max(rest, 1))), tuple(tree), *scorer[1:]))
    whole = tokens + 0.5 * (distinct + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        times, within, leaves, *learned = table.value
        model = Scorer(Tree(*leaves), *learned)
        base = np.log10((times.astype(float) + 0.5) / whole)
        for batch in text_slices(batches, "text", SLICE):
            n, text = len(batch), words_of(batch.column("text"))
            hit, guess = expected_again(text.hash, text.doc)
            place = model.tree.places(text.hash)
            doc, leaf, before = running(text, model.tree.leaves(place))
            paid = np.ones(len(doc), bool)
            paid[np.arange(len(text.doc)) + text.doc] = ~hit
            found = place >= 0
            at = place[found]
            rare = np.flatnonzero(~found)
            key = np.stack([text.doc[rare].astype(np.uint64), text.hash[rare]])
            order = np.lexsort(key[::-1])
            rare, key = rare[order], key[:, order]
            new = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)])) if len(rare) else rare
            spelled = np.add.reduceat(~hit[rare], new, dtype=np.int64) if len(new) else new
            count = lambda x, w=None: np.bincount(x, w, n)
            sums = {"tokens": count(text.doc) + 1, "known": count(text.doc[found], times[at] > 0), "base": count(text.doc[found], base[at]),
                    "score": count(text.doc, guess) + count(doc[paid], model.log10(leaf[paid], before[:, paid])) + count(text.doc[found], within[at] * ~hit[found]),
                    "bytes": count(text.doc, text.end - text.start + 1)}
            lists = np.searchsorted(text.doc[rare[new]], np.arange(n + 1)).astype(np.int32)
            words = pa.StructArray.from_arrays([pa.array(text.hash[rare[new]].view(np.int64)), pa.array(np.diff(np.append(new, len(rare)))), pa.array(spelled)],
                                               ["word", "all", "again"])
            yield {"doc_id": batch.column("doc_id"), **{k: v.astype(float) for k, v in sums.items()}, "rare": pa.ListArray.from_arrays(lists, words)}

    names = ("tokens", "known", "base", "score", "bytes")
    rows = map_arrow(docs, read, f"doc_id long, {', '.join(f'{k} double' for k in names)}, rare array<struct<word:long,all:long,again:long>>")
    rows = staging.keep(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    rest = (rows.select("row", F.inline("rare")).join(scored.select("word", "times", "spelled"), "word").groupBy("row").agg(
        F.sum(F.when(F.col("times") > 0, F.col("all")).otherwise(0)).alias("more_known"),
        F.sum(F.col("all") * F.log10((F.col("times") + 0.5) / whole)).alias("more_base"), F.sum(F.col("again") * F.when(F.col("times") > 0, F.log10((F.col("times") - discount) / max(rest, 1))).otherwise(unknown)).alias("more_score"),
        F.sum(F.when(F.col("times") == 0, F.col("again") * F.log10(F.col("spelled") / max(1 - covered, 0.01))).otherwise(0)).alias("more_text")))
    end_base = float(np.log10((ends + 0.5) / whole))
    total = {k: F.col(k) + F.coalesce(f"more_{k}", F.lit(0.0)) for k in ("known", "base", "score")}
    return rows.join(rest, "row", "left").select(
        "doc_id", F.col("tokens").cast("long").alias("n_tokens"), (total["known"] + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (total["base"] + end_base).alias("base_score"), total["score"].alias("score"),
        (-(total["score"] + F.coalesce("more_text", F.lit(0.0))) * float(np.log2(10)) / F.greatest("bytes", F.lit(1.0))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every landed document, learned from four folds of five."""
    scored = score_texts(read_table(spark, folder, "documents"), fold(5) != 1)
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), *scored.columns[1:])
