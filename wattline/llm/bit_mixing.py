"""Mixing counted bits: codes for pairs of counts, and weights learned from all of them.

How often a zero and a one followed a context is rounded to one of a few codes, each with
a level (how often it was seen) and log odds. Log odds of several contexts are mixed by a
logistic unit whose weights are chosen by levels. What a unit sees of a corpus is then
a table of how often each combination of codes came before a zero and before a one. Such tables
add up over any number of tasks, and weights are fitted to the sum."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.staging import map_arrow

PRIOR = 0.1
#: The most counts of each level.
MOST = np.array([0, 1, 3, 15, 255, 65535])
LEVELS = len(MOST)
#: Pull of the first weights, in bits seen.
PULL = 10.0
CHUNK = 1 << 18
#: Bits in a row whose slots are in one block: the slot of a node is its number in a tree that begins with 1. Each slot has two cells.
BLOCK_DEPTH = 4
BLOCK_CELLS = 2 << BLOCK_DEPTH


class Scale:
    """Codes with so many steps of log odds at each level."""

    def __init__(self, *steps: int):
        self.steps = np.array(steps)
        self.start = np.cumsum(steps) - steps
        self.limit = np.log((np.maximum(MOST, 1) + PRIOR) / PRIOR)
        self.odds = np.concatenate([np.linspace(-x, x, n) if n > 1 else np.zeros(1) for x, n in zip(self.limit, steps, strict=True)])
        self.level = np.repeat(np.arange(LEVELS), steps)

    def codes(self, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        level = np.searchsorted(MOST[:-1], zeros + ones, side="left")
        odds = np.log((ones + np.float32(PRIOR)) / (zeros + np.float32(PRIOR)))
        part = np.clip(odds / (2 * self.limit[level]) + 0.5, 0, 1)
        return (self.start[level] + np.rint(part * (self.steps[level] - 1))).astype(np.uint8)


FINE, COARSE = Scale(1, 2, 17, 40, 80, 110), Scale(1, 2, 5, 7, 7, 7)


def block_of(context: np.ndarray, slots: int) -> np.ndarray:
    """The block of every hashed context in a table of so many slots (a power of two)."""
    bits = (2 * slots // BLOCK_CELLS).bit_length() - 1
    return ((context * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)


def turns_within(ends: np.ndarray) -> np.ndarray:
    """(slots, 2): how often a zero and a one came at each node, from how often a way through a block ended at each of its nodes."""
    ends = ends.reshape(-1, BLOCK_CELLS).copy()
    for node in range(BLOCK_CELLS // 2 - 1, 1, -1):
        ends[:, node] += ends[:, 2 * node] + ends[:, 2 * node + 1]
    return ends.reshape(-1, 2)


def reader(known: np.ndarray, block: np.ndarray, slots: int) -> Callable[[np.ndarray], np.ndarray]:
    """Reads bytes of ``known`` (one or two for each slot) in these blocks (context, row), given the node that each row goes to next.

    Whole blocks are fetched first, as this takes as long as fetching a byte of each."""
    each = len(known) // slots
    width = each * BLOCK_CELLS // 2
    held = known.view(f"V{width}").take(block).view(np.uint8).reshape(-1)
    begin = np.arange(0, len(held), width).reshape(block.shape)
    return lambda node: held.take(begin[:, :len(node)] + (node if each == 2 else node >> 1))


def codes(table: np.ndarray) -> np.ndarray:
    """The fine code of every pair (zeros, ones) in ``table``."""
    return np.concatenate([FINE.codes(*table[k:k + CHUNK].astype(np.float32).T) for k in range(0, len(table), CHUNK)])


def codes_without_own(table: np.ndarray) -> np.ndarray:
    """Coarse codes of every pair as a zero that it counts sees it, and as a one does: each leaves itself out. Flat."""
    out = np.empty((len(table), 2), np.uint8)
    for k in range(0, len(table), CHUNK):
        zeros, ones = table[k:k + CHUNK].astype(np.float32).T
        out[k:k + CHUNK, 0] = COARSE.codes(np.maximum(zeros - 1, 0), ones)
        out[k:k + CHUNK, 1] = COARSE.codes(zeros, np.maximum(ones - 1, 0))
    return out.reshape(-1)


def count_cells(rows: DataFrame, cells_of: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells below ``size`` that ``cells_of`` names for all rows, and how often each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        times = np.zeros(size, np.int64)
        for cells in cells_of(batches):
            np.add.at(times, cells, 1)
        seen = np.flatnonzero(times)
        yield {"cell": seen, "times": times[seen]}

    found = map_arrow(rows, count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas().sort_values("cell")
    return found["cell"].to_numpy(np.int64), found["times"].to_numpy(np.float64)


def fit(odds: np.ndarray, gate: np.ndarray, bit: np.ndarray, times: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weights (gate, input) under which the bits are likeliest, from the ``first`` ones on, by Newton's method."""
    weights = first.astype(float)
    for g in np.unique(gate):
        own = gate == g
        x, y, n = odds[own], bit[own], times[own]
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ weights[g], -30, 30)))
            slope = x.T @ (n * (y - chance)) - PULL * (weights[g] - first[g])
            bend = (x * (n * chance * (1 - chance))[:, None]).T @ x + PULL * np.eye(x.shape[1])
            move = np.linalg.solve(bend, slope)
            weights[g] += move * min(1, 0.3 / max(np.abs(move).max(), 1e-9))
            if np.abs(move).max() < 1e-5:
                break
    return weights
