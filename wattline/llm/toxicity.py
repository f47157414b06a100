"""Toxicity of texts: a weighted finite-state grammar over clauses.

Lexical transducers turn words into symbols: an insult, a threat, a target, a negation or
reported speech. The last three each have two states, before and after their symbol, and run
side by side over a clause as one composed machine. It adds the weight of each insult, and of
each threat that has a target, to the kind of clause it stands in: plain, aimed at someone,
negated or reported. A text is scored on these sums, so a quoted or denied insult counts for
less than one thrown at a reader, and killing a process for nothing.

Insults are learned from labelled texts alone: words and word beginnings that are far more
frequent in toxic ones, each with its log odds as weight. Labels also set how much every kind
of clause counts. Null and empty texts match nothing."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.labelled import fold, labelled_texts
from wattline.llm.staging import map_arrow, text_slices
from wattline.session import ship_package
from wattline.sources.tables import read_table

#: Words of each symbol but insults.
THREATS = """kill murder hurt destroy strangle töten umbringen vernichten tuer détruire étrangler matar matarte destruir"""
TARGETS = "you your you're yourself he she they them du dich dir ihr euch tu toi vous il elle ils usted tú ti te él ella ellos"
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais ne nunca jamás"
REPORTS = "said says wrote writes quoted called sagte schrieb nannte dit écrit dijo escribió llamó"

#: Texts of each label that the lexicon and the clause weights are learned from.
SAMPLE = 2_500
CLAUSES = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W\d_][\w'’]*")
#: The composed machine: a symbol sets its transducer's bit of the state, whose highest bit tells the kind of clause.
SYMBOLS = {x: bit for bit, words in ((1, TARGETS), (2, NEGATIONS), (4, REPORTS)) for x in words.split()}
THREAT = 2.0


class Grammar(NamedTuple):
    """Weights of words and, with a final *, of word beginnings; then of the clause sums."""

    lexicon: dict[str, float]
    weights: tuple[float, ...]


def matcher(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    """Finds the words of ``lexicon`` and threats, each as (word, whether it is a threat, weight)."""
    found = ahocorasick.Automaton()
    for word, entry in {**{x: (x, True, THREAT) for x in THREATS.split()}, **{x: (x, False, w) for x, w in lexicon.items()}}.items():
        entries = found.get(word.rstrip("*"), ())
        found.add_word(word.rstrip("*"), (*entries, entry))
    found.make_automaton()
    return found


def clause_sums(text: str, lexicon: ahocorasick.Automaton) -> list[float]:
    """The weight of insults and aimed threats in plain, aimed, negated and reported clauses."""
    sums = [0.0] * 4
    low, hits = text.lower(), {}
    for end, entries in lexicon.iter(low):
        for word, threat, weight in entries:
            start = end - len(word.rstrip("*")) + 1
            if (not start or not low[start - 1].isalnum()) and (word[-1] == "*" or end + 1 == len(low) or not low[end + 1].isalnum()):
                hits[start, threat] = max(weight, hits.get((start, threat), 0.0))
    places, k = sorted(hits), 0
    for clause in CLAUSES.finditer(low) if hits else ():
        if k == len(places):
            break
        if places[k][0] >= clause.end():
            continue
        state = 0
        for word in WORD.finditer(low, clause.start(), clause.end()):
            state |= SYMBOLS.get(word[0], 0)
        while k < len(places) and places[k][0] < clause.end():
            if state & 1 or not places[k][1]:
                sums[state.bit_length()] += hits[places[k]]
            k += 1
    return sums


def without_copies(texts: list[str], labels: list[int]) -> tuple[list[str], list[int]]:
    """One text of most groups of near copies: those whose three least hashes of long words are new."""
    kept = {}
    for text, label in zip(texts, labels, strict=True):
        hashes = sorted({zlib.crc32(x.encode()) for x in WORD.findall(text.lower()) if len(x) > 6})[:3]
        kept.setdefault(tuple(hashes) or (-len(kept),), (text, label))
    return [x for x, _ in kept.values()], [y for _, y in kept.values()]


def learn_lexicon(texts: list[str], labels: list[int], least: float = 20.0, share: float = 0.008) -> dict[str, float]:
    """Words and beginnings that tell toxic texts.

    They are in at least ``share`` of these and have a likelihood ratio of ``least``."""
    lexicon: dict[str, float] = {}
    counts = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        words = {x for x in WORD.findall(text.lower()) if len(x) > 3}
        counts[label].update(words | {x[:n] + "*" for x in words for n in range(4, min(len(x), 9))})
    toxic, clean = sum(labels), len(labels) - sum(labels)
    if not toxic or not clean:
        return lexicon
    found = []
    for word, a in counts[1].items():
        b = counts[0][word]
        if a > max(3, toxic * share) and a * clean > 8 * b * toxic:
            both = a + b
            ratio = 2 * (a * np.log(a * (toxic + clean) / both / toxic) + (b * np.log(b * (toxic + clean) / both / clean) if b else 0))
            if ratio >= least:
                found.append((len(word) - (word[-1] == "*"), word, a, b))
    for _, word, a, b in sorted(found):
        shorter = any((k := word[:n] + "*") in lexicon and counts[1][k] == a for n in range(4, len(word)))
        sharper = word[-1] == "*" and any(x.startswith(word[:-1]) and x != word and c > 0.8 * a and 2 * d < b for _, x, c, d in found)
        if not shorter and not sharper:
            lexicon[word] = float(np.log((a + 0.5) / (toxic + 1) * (clean + 1) / (b + 0.5)))
    return lexicon


def fit(texts: list[str], labels: list[int]) -> Grammar:
    """Learn the lexicon on one half of the texts and clause weights on the other, both ways; then the whole lexicon."""
    texts, labels = without_copies(texts, labels)
    rows, y = [], []
    for half in (0, 1):
        lexicon = matcher(learn_lexicon(texts[half::2], labels[half::2]))
        rows += [clause_sums(x, lexicon) for x in texts[1 - half::2]]
        y += labels[1 - half::2]
    start = np.array([-3.0, 1.0, 1.2, 0.5, 0.4])
    weights = start.copy()
    if rows:
        x = np.column_stack([np.ones(len(rows)), np.log1p(np.array(rows))])
        for _ in range(50):  # Newton steps toward the most likely weights, held near the starting ones
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (p - y) + (weights - start)
            weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(5), slope)
            weights[1:] = np.maximum(weights[1:], 0)
    return Grammar(learn_lexicon(texts, labels), tuple(weights))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score, plain, aimed, negated, reported) for every row: the score and the clause sums."""
    ship_package(docs.sparkSession)
    lexicon, weights = grammar

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        machine = matcher(lexicon)
        for batch in text_slices(batches, "text"):
            sums = np.array([clause_sums(x or "", machine) for x in batch.column("text").to_pylist()]).reshape(-1, 4)
            score = 1 / (1 + np.exp(-np.clip(weights[0] + np.log1p(sums) @ np.array(weights[1:]), -30, 30)))
            yield {"doc_id": batch.column("doc_id"), "score": score,
                   **{k: sums[:, i] for i, k in enumerate(("plain", "aimed", "negated", "reported"))}}

    return map_arrow(docs.select("doc_id", "text"), step,
                     "doc_id long, score double, plain double, aimed double, negated double, reported double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every landed document, learned from the labels of three folds of four."""
    docs = read_table(spark, folder, "documents")
    grammar = fit(*labelled_texts(docs, read_table(spark, folder, "labels").where(fold(4) != 2), "toxic", SAMPLE))
    return score_toxicity(docs, grammar).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "plain", "aimed", "negated", "reported")
