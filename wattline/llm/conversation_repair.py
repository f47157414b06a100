"""Repair of damaged conversations by the cheapest edits.

A conversation is sound if its roles are, after an optional system turn, user and assistant by
turns, ending with the assistant. Turns may be kept, given another role, deleted or inserted, at a
cost each. Blank turns and repeats must go; a truncated one costs more to keep.

What can be done to a turn depends on its role and its fault alone, so a conversation is a string
of few symbols. Common pairs of neighbours are replaced by rules again and again (Re-Pair), over all
conversations of a task at once. For each symbol a matrix holds the least cost to get from one
state of the role pattern to another. The matrix of a rule is the min-plus product of those of its
two halves, made once and used by every conversation that has the rule. Costs of a rule come with
the state between its halves; following these down the rules spells out the edits (the audit).

Texts play no part in this. They are read in a second step, which applies the edits to the turns as
they stream by in order. A conversation of any length so needs one byte a turn in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.staging import Staging, map_arrow, ship_package, text_slices

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: States of the role pattern: nothing yet, after the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "s": {START: SYSTEM}}
TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: A turn's symbol: its role initial's place here, plus 4 if truncated; MUST_GO for blank turns and repeats.
ROLES, MUST_GO = "uas?", 8
NEVER = 1 << 40
#: Pairs make no rule unless they stand at least this often, and at one in ``RARE`` of all turns.
LEAST, RARE = 8, 2000
#: Turns for which a task makes one set of rules.
ROOM = 1 << 18
#: Faults of a turn; the first that fits counts.
BLANK, REPEAT, CUT = 1, 2, 3
#: Order of a conversation's turns; Spark puts a null number first.
ORDER = ("turn", "role", "digest")


class Grammar:
    """Rules over the symbols of some conversations, each with its costs (state by state), the order of
    its audits and, for two halves, the state between them."""

    def __init__(self):
        self.cost: list[np.ndarray] = []
        self.rank: list[np.ndarray] = []
        self.middle: list[np.ndarray | None] = []
        self.halves: list[tuple[int, int] | None] = []
        self.audits: list[list[list[str]]] = []
        self.joined: dict[tuple[int, int], int] = {}
        for symbol in range(MUST_GO + 1):
            self._add_turn(symbol)

    def _add_turn(self, symbol: int) -> None:
        """Edits that end with this turn, after up to two inserted ones (more would go round in a circle)."""
        role, more = ROLES[symbol % 4], TRUNCATED if 4 <= symbol < MUST_GO else 0
        best = [[(NEVER, "")] * 4 for _ in range(4)]
        for start in range(4):
            state = start
            for inserted in range(3):
                edits = [(DELETE, "D", state)]
                if symbol != MUST_GO:
                    edits.append((REROLE + more, "R", TURN[state]))
                    if state in AFTER.get(role, {}):
                        edits.append((KEEP + more, "K", AFTER[role][state]))
                for cost, letter, end in edits:
                    best[start][end] = min(best[start][end], (INSERT * inserted + cost, "I" * inserted + letter))
                state = TURN[state]
        order = sorted({audit for row in best for _, audit in row})
        self.cost.append(np.array([[c for c, _ in row] for row in best]))
        self.rank.append(np.array([[order.index(a) for _, a in row] for row in best]))
        self.middle.append(None)
        self.halves.append(None)
        self.audits.append([[a for _, a in row] for row in best])

    def join(self, left: int, right: int) -> int:
        """The rule for ``left`` followed by ``right``.

        Audits of the same turns end with a turn's own edit, so none is the beginning of another one,
        and two joined audits compare by their left halves first."""
        if (left, right) in self.joined:
            return self.joined[left, right]
        cost = self.cost[left][:, :, None] + self.cost[right][None]
        pair = self.rank[left][:, :, None] * 16 + self.rank[right][None]
        middle = (cost * 256 + pair).argmin(axis=1)
        at = np.arange(4)[:, None], middle, np.arange(4)
        self.cost.append(np.minimum(cost[at], NEVER))
        self.rank.append(np.unique(pair[at], return_inverse=True)[1].reshape(4, 4))
        self.middle.append(middle)
        self.halves.append((left, right))
        self.audits.append([])
        self.joined[left, right] = len(self.cost) - 1
        return len(self.cost) - 1

    def audit(self, symbol: int, start: int, end: int) -> str:
        """The edits of a rule between two states."""
        said, todo = [], [(symbol, start, end)]
        while todo:
            symbol, start, end = todo.pop()
            if self.halves[symbol] is None:
                said.append(self.audits[symbol][start][end])
                continue
            left, right = self.halves[symbol]
            middle = int(self.middle[symbol][start, end])
            todo += [(right, middle, end), (left, start, middle)]
        return "".join(said)

    def compress(self, symbols: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the most frequent pair by a rule until all are rare. ``own`` numbers the conversations."""
        least = max(LEAST, len(symbols) // RARE)
        while len(symbols) > 1:
            size = len(self.cost)
            pair = np.where(own[1:] == own[:-1], symbols[:-1] * size + symbols[1:], size * size)
            counts = np.bincount(pair, minlength=size * size + 1)[:-1]
            most = int(counts.argmax())
            if counts[most] < least:
                break
            at = np.flatnonzero(pair == most)
            if most // size == most % size:  # of overlapping pairs take every other one
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = self.join(most // size, most % size)
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, own = symbols[left], own[left]
        return symbols, own

    def cheapest(self, symbols: list[int]) -> tuple[int, str]:
        """Least cost and audit of a whole conversation."""
        whole = symbols[0]
        for symbol in symbols[1:]:
            whole = self.join(whole, symbol)
        ends = []
        for end, more in ((START, 0), (SYSTEM, 2), (USER, 1), (ASSISTANT, 0)):
            if self.cost[whole][START, end] < NEVER:
                ends.append((int(self.cost[whole][START, end]) + INSERT * more, end, more))
        least = min(ends)[0]
        return least, min(self.audit(whole, START, end) + "I" * more for cost, end, more in ends if cost == least)


def with_digests(turns: DataFrame) -> DataFrame:
    """Turns with nulls in role and text as one space, and a digest that stands for both."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return rows.withColumn("digest", F.unhex(F.md5(F.concat_ws("\0", "role", "text").cast("binary"))))


def marked(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, fault) of each turn, each conversation in order within one partition.

    Turns go by number (null first), then role, then digest. A repeat has an earlier turn with its
    role and text."""
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", " " * 5)), F.lit(1))
    role = F.left("role", F.lit(1))
    place = F.when(role == "", 3)
    for i, initial in enumerate(ROLES[:3]):
        place = place.when(role == initial, i)
    rows = with_digests(turns).select("conv_id", "turn", "role", "digest", last.alias("last"), place.otherwise(3).cast("byte").alias("place"))
    copies = Window.partitionBy("conv_id", "digest").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(copies))
    fault = F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, REPEAT).when(~F.col("last").isin(".", "!", "?"), CUT)
    return (rows.withColumn("fault", fault.otherwise(0).cast("byte")).sortWithinPartitions("conv_id", *ORDER, "copy")
            .select("conv_id", "turn", "place", "fault"))


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole conversations with about ``ROOM`` turns or more, and where each one begins."""
    held: list[pa.RecordBatch] = []
    turns, most = 0, ROOM

    def begins(table: pa.Table) -> np.ndarray:
        ids = table.column("conv_id")
        there, value = ids.is_valid().to_numpy(), ids.fill_null(0).to_numpy()
        return np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (there[1:] != there[:-1])]))

    for batch in batches:
        held.append(batch)
        turns += len(batch)
        if turns < most:
            continue
        table = pa.Table.from_batches(held)
        first = begins(table)
        if len(first) > 1:
            yield table.slice(0, first[-1]), first[:-1]
            table = table.slice(first[-1])
        held, turns = table.to_batches(), len(table)
        most = max(ROOM, 2 * turns)
    if turns:
        table = pa.Table.from_batches(held)
        yield table, begins(table)


def cheapest_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    gaps counts numbers missing between the first and last turn; blank, duplicate and truncated count
    faulty turns; illegal counts neighbours whose roles may not follow each other. cost is the least
    cost of a repair and audit its edits in order: Keep, Rerole, Delete, Insert, by their initials. Of
    repairs with equal cost the audit that sorts first is taken. Nulls in role or text count as one
    space; rows without a conv_id form one conversation. Other columns play no part."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table, first in whole_conversations(batches):
            place, fault = (table.column(k).to_numpy().astype(np.int64) for k in ("place", "fault"))
            own = np.repeat(np.arange(len(first)), np.diff(first, append=len(table)))
            number, there = table.column("turn").fill_null(0).to_numpy(), table.column("turn").is_valid().to_numpy()
            same = own[1:] == own[:-1]
            new = there & np.concatenate([[True], ~same | (number[1:] != number[:-1]) | ~there[:-1]])
            low = np.minimum.reduceat(np.where(there, number, np.iinfo(np.int64).max), first)
            high = np.maximum.reduceat(np.where(there, number, np.iinfo(np.int64).min), first)
            distinct = np.add.reduceat(new.astype(np.int64), first)
            follows = place[:-1] * 4 + place[1:]
            legal = np.isin(follows, [ROLES.index(x) * 4 + ROLES.index(y) for x, y in ("su", "ua", "au")])
            illegal = np.bincount(own[1:][same & ~legal], minlength=len(first))

            grammar = Grammar()
            symbols = np.where((fault == BLANK) | (fault == REPEAT), MUST_GO, place + 4 * (fault == CUT))
            short, whose = grammar.compress(symbols, own)
            ends = np.searchsorted(whose, np.arange(len(first) + 1))
            known: dict[tuple[int, ...], tuple[int, str]] = {}
            found = []
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                key = tuple(short[a:b].tolist())
                if key not in known:
                    known[key] = grammar.cheapest(list(key))
                found.append(known[key])
            yield {"conv_id": table.column("conv_id").take(pa.array(first)).combine_chunks(),
                   "gaps": np.where(distinct > 0, high - low + 1 - distinct, 0),
                   **{name: np.add.reduceat((fault == kind).astype(np.int64), first)
                      for name, kind in (("blank", BLANK), ("duplicate", REPEAT), ("truncated", CUT))},
                   "illegal": illegal, "cost": [c for c, _ in found], "audit": [a for _, a in found]}

    ship_package(turns.sparkSession)
    return map_arrow(marked(turns), step, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                     "cost long, audit string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, edit): the conversations after the ``repairs`` that were found for them.

    Inserted turns have no number and an empty text. Each conversation is in order within one
    partition. Its audit comes before its turns, which then stream by one at a time."""
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                            F.lit(None).cast("binary").alias("digest"), F.lit(False).alias("is_turn"))
    rows = audits.unionByName(with_digests(turns).withColumn("is_turn", F.lit(True)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)
    names = {USER: "user", ASSISTANT: "assistant"}

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fields = ("conv_id", "turn", "role", "text", "edit")
        own, audit, k, state, out = None, "", 0, START, []

        def insert() -> None:
            nonlocal k, state
            while audit[k:k + 1] == "I":
                k, state = k + 1, TURN[state]
                out.append((own, None, names[state], "", "I"))

        for batch in text_slices(batches, "text"):
            for conv, turn, role, text, is_turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "is_turn")),
                                                       strict=True):
                insert()
                if not is_turn:
                    own, audit, k, state = conv, text, 0, START
                    continue
                edit, k = audit[k], k + 1
                if edit == "K":
                    state = AFTER[role[0]][state]
                elif edit == "R":
                    state = TURN[state]
                    role = names[state]
                if edit != "D":
                    out.append((conv, turn, role, text, edit))
            if out:
                yield dict(zip(fields, map(list, zip(*out, strict=True)), strict=True))
                out.clear()
        insert()
        if out:
            yield dict(zip(fields, map(list, zip(*out, strict=True)), strict=True))

    return map_arrow(rows.select("conv_id", "turn", "role", "text", "is_turn"), step,
                     "conv_id long, turn long, role string, text string, edit string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, to compare repaired corpora.

    ``turns`` must hold each conversation in order within one partition, as ``repaired_turns`` does."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own, digest = None, None
        for batch in batches:
            ids, found = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv != own:
                    if digest is not None:
                        ids.append(own)
                        found.append(digest.hexdigest())
                    own, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield {"conv_id": ids, "sha256": found}
        if digest is not None:
            yield {"conv_id": [own], "sha256": [digest.hexdigest()]}

    return map_arrow(turns.select("conv_id", "role", "text"), step, "conv_id long, sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation and the repaired turns; see the two functions above."""
    repairs = Staging(turns.sparkSession, "conversation-repair").keep(cheapest_repairs(turns), "repairs")
    return repairs, repaired_turns(turns, repairs)
