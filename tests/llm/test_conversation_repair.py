"""Repairs against all edit sequences tried one by one, on short made-up conversations."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def brute_force(turns):
    """Least (cost, audit, lines) over all edits, with up to three inserted turns between any two others."""
    best = None
    seen, options = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\r\x0b\x0c")
        must = not shown or (role, text) in seen
        seen.add((role, text))
        more = 3 if not shown.endswith((".", "!", "?")) else 0
        options.append([(4, "D", None)] + ([] if must else [(more, "K", (role, text)), (3 + more, "R", ("user", text)), (3 + more, "R", ("assistant", text))]))
    gaps = [()] + [tuple((3, "I", (r, "")) for r in x) for n in (1, 2) for x in itertools.product(("user", "assistant"), repeat=n)]
    for edits in itertools.product(*options):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            if sum(map(len, inserted)) > 3:
                continue
            row = [*inserted[0], *(x for e, more in zip(edits, inserted[1:], strict=True) for x in (e, *more))]
            lines = [x[2] for x in row if x[2]]
            if SOUND.fullmatch("".join(r[0] for r, _ in lines)):
                found = sum(x[0] for x in row), "".join(x[1] for x in row), [f"{r}:{t}" for r, t in lines]
                best = min(best, found) if best else found
    return best


def test_cheapest_repairs_equal_all_edits(spark):
    rng = np.random.default_rng(1)
    texts = ["Fine.", "Well!", "cut off", " \n", "", "Once more?", "x"]
    roles = ["user", "assistant", "system", "tool"]
    chats = {i: [(roles[rng.choice(4, p=[.4, .4, .1, .1])], texts[rng.integers(len(texts))]) for _ in range(rng.integers(1, 4))] for i in range(80)}
    chats[80] = [("assistant", "Only.")]
    rows = [(i, k, r, t, "ignored") for i, turns in chats.items() for k, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    repairs, repaired = cr.repair(table)
    lines = {}
    for r in repaired.collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    got = {r["conv_id"]: (r["cost"], r["audit"], lines.get(r["conv_id"], [])) for r in repairs.collect()}
    assert got == {i: brute_force(turns) for i, turns in chats.items()}


def test_rules_change_no_result():
    """One long string of symbols, with and without rules for its pairs."""
    rng = np.random.default_rng(2)
    symbols = np.concatenate([np.tile([0, 1], 300), rng.integers(0, 9, 400), np.full(101, 8), np.zeros(33, np.int64)])
    plain, packed = cr.Grammar(), cr.Grammar()
    short, _ = packed.compress(symbols, np.zeros(len(symbols), np.int64))
    assert len(short) < len(symbols) / 3
    cost, audit = packed.cheapest(short.tolist())
    assert (cost, audit) == plain.cheapest(symbols.tolist()) and len(audit.replace("I", "")) == len(symbols)


def test_conversations_stay_whole(monkeypatch):
    """They span several batches, and one is longer than a table should be."""
    monkeypatch.setattr(cr, "ROOM", 4)
    ids = [None] * 2 + [0] * 3 + [1] * 20 + [2] * 3
    batches = pa.table({"conv_id": pa.array(ids, pa.int64())}).to_batches(max_chunksize=3)
    found = [x for table, first in cr.whole_conversations(iter(batches))
             for x in np.split(np.array(table.column("conv_id").to_pylist(), object), first[1:])]
    assert [x.tolist() for x in found] == [[None] * 2, [0] * 3, [1] * 20, [2] * 3]


def test_faults_are_counted(spark):
    """Nulls, and numbers that repeat or are missing."""
    rows = [(1, None, "user", "Hi."), (1, 3, None, "Hm."), (1, 7, "user", None), (1, 7, "user", "Hi."), (None, None, "system", "Be kind."),
            *[(2, k, "user" if k % 2 else "assistant", f"Line {k}.") for k in range(1, 31)]]
    repairs, repaired = cr.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert got == {1: (3, 1, 1, 0, 3, 11, "KRDD"), None: (0, 0, 0, 0, 0, 4, "D"), 2: (0, 0, 0, 0, 0, 0, "K" * 30)}
    digests = {r["conv_id"]: r["sha256"] for r in cr.conversation_digests(repaired).collect()}
    assert set(digests) == {1, 2}


@pytest.mark.parametrize("rows", [[], [(1, 1, "user", "")]])
def test_nothing_left(spark, rows):
    repairs, repaired = cr.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert repaired.count() == 0 and [r["audit"] for r in repairs.collect()] == ["D"] * len(rows)
