"""Predicting each word of a running text, bit by bit, from the words before it.

Every frequent word is a leaf of a binary tree, near the root if it is common; the end of a
text is a leaf too, and all other words share one. A word's probability is the product of
the turns on the way to its leaf. Each turn is predicted by the plain frequencies under the
node and by the turns that the corpus took there after the same word, the same two words,
and the same word one place further back. Their log odds are mixed by a logistic unit whose
weights are chosen by how often the contexts were seen, and learned from every turn of every
text that was counted, each without its own count."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattline.llm.bit_mixing import (BLOCK_CELLS, BLOCK_DEPTH, COARSE, FINE, LEVELS, block_of, codes, codes_without_own, count_cells, fit, reader,
                                     turns_within)
from wattline.llm.staging import map_arrow, text_slices
from wattline.llm.words import Words, mix, words_of

SLOTS, BLOCK = 1 << 24, 1 << 17
#: Counts of a task are kept in 16 bits, and carried over at half of what these hold.
HALF = 1 << 15
REST, END = 0, 1
SIGN = np.array([1, -1], np.float32)
#: Plain log odds are kept in steps of an eighth, up to 15; weights are learned on steps of 2.5.
EIGHTH, PLAIN = 8, 13
#: Bytes of text that are read at once; their counts then stay near the processor.
SLICE = 1 << 17


class Tree(NamedTuple):
    """The leaves: sorted word hashes, where those with each first bits begin, their leaves; by leaf: code sizes, codes
    (left-aligned to ``top`` bits), and plain log odds by depth."""

    word: np.ndarray
    begin: np.ndarray
    leaf: np.ndarray
    size: np.ndarray
    code: np.ndarray
    plain: np.ndarray
    top: int

    def knowing(self, word: np.ndarray, leaf: np.ndarray) -> Tree:
        """The tree for other words (sorted hashes), several of which may share a leaf."""
        bits = max(len(word).bit_length() + 1, 1)
        begin = np.searchsorted(word, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        return self._replace(word=word, begin=begin, leaf=leaf)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where each word is in ``word``; -1 if it isn't."""
        if not len(self.word):
            return np.full(len(words), -1)
        last = len(self.word) - 1
        place = np.minimum(self.begin[(words >> np.uint64(65 - len(self.begin).bit_length())).astype(np.int64)], last)
        behind = np.flatnonzero((self.word[place] < words) & (place < last))
        while len(behind):
            place[behind] += 1
            behind = behind[(self.word[place[behind]] < words[behind]) & (place[behind] < last)]
        return np.where(self.word[place] == words, place, -1)

    def leaves(self, places: np.ndarray) -> np.ndarray:
        return np.where(places < 0, REST, self.leaf[places]) if len(self.leaf) else np.full(len(places), REST)


def tree_of(word: np.ndarray, times: np.ndarray, rest: float, ends: float) -> Tree:
    """A leaf for every word (sorted hashes), with codes about as long as the log of its frequency."""
    weight = np.maximum(np.concatenate([[rest, ends], times]).astype(float), 1)
    size = np.maximum(np.ceil(-np.log2(weight / weight.sum()) - 1e-9), 1).astype(np.int64)
    # codes that long leave room in the tree: as many as fit get one bit less, those first that were rounded up most
    room = 0.5 ** size
    short = np.argsort(-weight / room, kind="stable")
    short = short[size[short] > 1]
    size[short[np.cumsum(room[short]) <= 1 - room.sum()]] -= 1
    order = np.argsort(size, kind="stable")
    size = size[order]
    top = int(size.max())
    step = np.int64(1) << (top - size)
    code = np.cumsum(step) - step
    total = np.concatenate([[0], np.cumsum(weight[order])])
    plain = np.zeros((len(weight), top), np.int8)
    for k in range(top):
        low = code >> (top - k) << (top - k)
        a, b, c = (total[np.searchsorted(code, low + x)] for x in (0, 1 << (top - k - 1), 1 << (top - k)))
        plain[order, k] = np.rint(EIGHTH * np.clip(np.log((c - b + 1e-3) / (b - a + 1e-3)), -15, 15))
    sizes, codes = np.empty_like(size), np.empty_like(code)
    sizes[order], codes[order] = size, code
    return Tree(word, word, word, sizes, codes, plain, top).knowing(word, np.arange(len(word)) + 2)


def running(text: Words, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, leaf, contexts) of all words, with these leaves, and an end after each text; word i of text d is at i + d."""
    n = len(text.offsets) - 1
    place = np.arange(len(text.doc)) + text.doc
    size = np.bincount(text.doc, minlength=n) + 1
    doc = np.repeat(np.arange(n), size)
    word, leaf = np.zeros(len(doc), np.uint64), np.full(len(doc), END)
    word[place], leaf[place] = text.hash, leaves
    # an end is 0, so a text's first words see that nothing is before them
    one = np.concatenate([np.zeros(1, np.uint64), word[:-1]])
    two = np.concatenate([np.zeros(1, np.uint64), one[:-1]])
    two[one == 0] = 0
    return doc, leaf, np.stack([mix(one + np.uint64(1)), mix(one * np.uint64(0x9E3779B97F4A7C15) + two + np.uint64(2)), mix(two + np.uint64(3))])


def blocks(tree: Tree, leaf: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every fourth depth: the depth, the codes of the words that go on there, and the block of each context.

    A block has the slots of all nodes of four depths in a row. Words with long codes must come first, so
    those that go on are always the first ones of the depth before."""
    size, code = tree.size[leaf], tree.code[leaf]
    for k in range(0, int(size[0]) if len(size) else 0, BLOCK_DEPTH):
        code = code[:np.searchsorted(-size, -k)]
        node = (code >> (tree.top - k) | 1 << k).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        yield k, code, block_of(contexts[:, :len(code)] + node, SLOTS)


def by_size(tree: Tree, leaf: np.ndarray) -> np.ndarray:
    """An order in which words with long codes come first."""
    return np.argsort(-tree.size[leaf].astype(np.int8), kind="stable")


def turns(tree: Tree, leaf: np.ndarray, contexts: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth: the words that go on there, their turn, plain log odds, and what is ``known`` of the contexts.

    ``known`` has one value for each slot, or one for each turn there."""
    order = by_size(tree, leaf)
    leaf, contexts = leaf[order], np.take(contexts, order, axis=1)
    size, plain = tree.size[leaf], np.ascontiguousarray(tree.plain[leaf].T)
    going = len(size) - np.cumsum(np.bincount(size, minlength=1))
    for first, code, block in blocks(tree, leaf, contexts):
        read, inner = reader(known, block, SLOTS), np.ones(len(code), np.int64)
        for k in range(first, min(first + BLOCK_DEPTH, int(size[0]))):
            n = int(going[k])
            turn = code[:n] >> (tree.top - k - 1) & 1
            inner = 2 * inner[:n] + turn
            yield order[:n], turn, plain[k, :n], read(inner)


def count_turns(docs: DataFrame, tree: Tree, parts: int) -> np.ndarray:
    """(SLOTS, 2): how often the texts turned each way after each hashed context.

    Every task sends a whole table, so the texts are read in at most ``parts`` tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tree))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own, table = Tree(*shared.value), np.full(2 * SLOTS, 0, np.uint16)
        full = [np.zeros(0, np.int64)]  # cells that reached HALF, once for each time; they begin again at 0
        for batch in text_slices(batches, "text", SLICE):
            words = words_of(batch.column("text"))
            _, leaf, contexts = running(words, own.leaves(own.places(words.hash)))
            order = by_size(own, leaf)
            leaf = leaf[order]
            for k, code, block in blocks(own, leaf, np.take(contexts, order, axis=1)):
                some = np.minimum(own.size[leaf[:len(code)]] - k, BLOCK_DEPTH)
                way = code >> (own.top - k - some) & (1 << some) - 1
                cells = (block * BLOCK_CELLS + (way | 1 << some)).reshape(-1)
                for i in range(0, len(cells), HALF):
                    np.add.at(table, cells[i:i + HALF], np.uint16(1))
                    high = cells[i:i + HALF][table.take(cells[i:i + HALF]) >= HALF]
                    if len(high):
                        full.append(np.unique(high))
                        table[full[-1]] -= np.uint16(HALF)
        over = np.sort(np.concatenate(full))
        for k in range(0, 2 * SLOTS, BLOCK):
            times = table[k:k + BLOCK].astype(np.float32)
            np.add.at(times, over[slice(*np.searchsorted(over, [k, k + BLOCK]))] - k, np.float32(HALF))
            seen = times > 0
            if seen.any():
                times = times[seen]
                yield {"place": [k], "seen": [np.packbits(seen).tobytes()], "times": [np.minimum(times, 255).astype(np.uint8).tobytes()],
                       "more": [(times[times >= 255] - 255).tobytes()]}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, seen, few, more in zip(*(batch.column(k).to_pylist() for k in ("place", "seen", "times", "more")), strict=True):
                times = np.frombuffer(few, np.uint8).astype(np.float32)
                times[times == 255] += np.frombuffer(more, np.float32)
                sums.setdefault(place, np.zeros(BLOCK, np.float32))[np.unpackbits(np.frombuffer(seen, np.uint8)).view(bool)] += times
        for place, total in sums.items():
            pair = turns_within(total)
            pair = np.minimum(np.ceil(pair * np.minimum(1, 65535 / np.maximum(pair.max(axis=1, keepdims=True), 1))), 65535)
            yield {"place": [place], "times": [pair.astype(np.uint16).tobytes()]}

    counted = map_arrow(docs.select("text").coalesce(parts), count, "place int, seen binary, times binary, more binary")
    table = np.zeros(2 * SLOTS, np.uint16)
    for row in map_arrow(counted.repartition(16, "place"), add, "place int, times binary").toLocalIterator():
        table[row["place"]:row["place"] + BLOCK] = np.frombuffer(row["times"], np.uint16)
    return table.reshape(SLOTS, 2)


class Scorer(NamedTuple):
    """The tree, the fine code of each slot, and what codes add to the mixed log odds: the first two contexts by both their
    codes, which also choose the gate; the third by gate and code; the plain ones as a factor by gate."""

    tree: Tree
    codes: np.ndarray
    gate: np.ndarray
    pair: np.ndarray
    third: np.ndarray
    plain: np.ndarray

    def log10(self, leaf: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Log10 of the probability of every word's leaf."""
        inverse, order = np.ones(len(leaf)), np.arange(len(leaf))
        for who, turn, plain, (one, two, three) in turns(self.tree, leaf, contexts, self.codes):
            order = who if len(who) == len(leaf) else order
            both = one.astype(np.int64) << 8 | two
            gate = self.gate.take(both)
            mixed = self.pair.take(both) + self.third.take(gate << 8 | three) + self.plain.take(gate) * plain
            inverse[:len(who)] *= 1 + np.exp(np.minimum(mixed * SIGN.take(turn), 30))
        total = np.empty(len(leaf))
        total[order] = -np.log10(inverse)
        return total


class Predictor(NamedTuple):
    """The tree, the counted turns, and mixing weights (plain odds, contexts) by how well the first two contexts are known."""

    tree: Tree
    table: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Scorer:
        weights = self.weights.astype(np.float32)
        odds, level = (np.pad(x, (0, 256 - len(x))) for x in (FINE.odds.astype(np.float32), FINE.level))
        gate = (level[:, None] * LEVELS + level).reshape(-1)
        pair = weights[gate, 1] * np.repeat(odds, 256) + weights[gate, 2] * np.tile(odds, 256)
        return Scorer(self.tree, codes(self.table), gate, pair, np.outer(weights[:, 3], odds).reshape(-1), weights[:, 0] / np.float32(EIGHTH))

    def log10(self, leaf: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Log10 of the probability of every word's leaf."""
        return self.scorer().log10(leaf, contexts)


def learn(docs: DataFrame, tree: Tree, table: np.ndarray, parts: int) -> Predictor:
    """Fit the mixing weights to every turn of the counted texts, which are read in at most ``parts`` tasks."""
    shared = docs.sparkSession.sparkContext.broadcast((tuple(tree), codes_without_own(table)))
    shape = (PLAIN, *3 * [len(COARSE.odds)], 2)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        own, known = Tree(*shared.value[0]), shared.value[1]
        for batch in text_slices(batches, "text", SLICE):
            words = words_of(batch.column("text"))
            _, leaf, contexts = running(words, own.leaves(own.places(words.hash)))
            for _, turn, plain, found in turns(own, leaf, contexts, known):
                cell = (plain.astype(np.int64) + 130) // 20
                for code in found:
                    cell = cell * shape[1] + code
                yield 2 * cell + turn

    cell, times = count_cells(docs.select("text").coalesce(parts), cells, int(np.prod(shape)))
    plain, one, two, three, turn = np.unravel_index(cell, shape)
    first = np.tile([0.4, 0.3, 0.3, 0.1], (LEVELS * LEVELS, 1))
    first[:LEVELS] = [1, 0, 0, 0]
    odds = np.stack([(plain - PLAIN // 2) * 20 / EIGHTH, *(COARSE.odds[x] for x in (one, two, three))], axis=1)
    return Predictor(tree, table, fit(odds, COARSE.level[one] * LEVELS + COARSE.level[two], turn, times, first))
