"""Secrets in texts, found by what they are assigned to.

Three plain patterns come first: words such as ``password`` with a value, access keys and long
runs of hex digits. Then the text is read as source code or configuration: every assignment,
mapping entry or keyword argument gives a pair of a name and a literal, or of a name and
another name. A literal is scored by the words of the name it is given to. Names that are
passed on hand their score back to the name they stand for, so a literal kept in a harmless
constant counts once that constant is used as a password."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.staging import map_arrow, ship_package, text_slices
from wattline.sources.tables import read_table

#: The plain patterns in order, with the group whose length counts and the least length.
PATTERNS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*PATTERNS, "literal"]

NAME = r"[^\W\d][\w.-]{0,120}+"
#: A name, maybe quoted or with a type, then a quoted literal, another name, or a bare value that ends its line.
PAIR = re.compile(
    rf"(?<![\w.-])(?P<name>{NAME})[\"'\]]{{0,2}}[ \t]{{0,9}}(?::[ \t]?[^\W\d][\w.\[\]]{{0,40}}[ \t]?(?==))?(?:=>|:=|=(?!=)|:(?!:))[ \t]{{0,9}}"
    rf"(?:(?P<quote>[\"'`])(?P<text>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)|(?P<other>{NAME})(?=[ \t]*(?:[;,)}}\]#\n]|$))|(?P<bare>[^\s\"'`;,]{{8,}}+)(?=[ \t\r]*(?:\n|$)))")
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: What a word in a name says about its value: secrets have a sum of 2 or more.
WEIGHTS = {
    "password": 2, "passwd": 2, "pwd": 2, "passphrase": 2, "passcode": 2, "secret": 2, "token": 2, "apikey": 2, "credential": 2,
    "credentials": 2, "bearer": 2, "pass": 1, "auth": 1, "authorization": 2, "key": 1, "api": 1, "access": 1, "private": 1,
    "signing": 1, "encryption": 1, "master": 1, "client": 0.5, "session": 0.5, "salt": 1,
    "public": -2, "name": -2, "id": -1, "file": -2, "path": -2, "url": -2, "uri": -2, "field": -2, "label": -2, "hint": -2, "type": -2,
    "count": -2, "max": -2, "min": -2, "length": -2, "limit": -2, "expiry": -2, "expires": -2, "ttl": -2, "format": -2, "policy": -2,
}
LEAST = 2.0
PLACEHOLDER = re.compile(r"[<{$%]|(?i:example|change.?me|your[-_ ]|placeholder|redacted|dummy)|^(.)\1*$")


def name_score(name: str) -> float:
    """How strongly the words of a name say that its value is secret."""
    return sum(WEIGHTS.get(w.lower(), 0) for w in WORD.findall(name))


def plausible(value: str, quoted: bool) -> bool:
    """Whether a value can be a secret: long enough, no stand-in, and mixed unless it was quoted."""
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return len(value) >= 8 and not PLACEHOLDER.search(value) and (mixed or quoted and len(value) >= 12)


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of literals whose name, or a name they are passed on to, is sensitive."""
    literals: list[tuple[int, int, str, float]] = []
    sources: dict[str, set[str]] = {}  # names whose value each name takes over
    for m in PAIR.finditer(text):
        name = m["name"]
        if m["other"]:
            sources.setdefault(name, set()).add(m["other"])
        group = "text" if m["quote"] else "bare" if m["bare"] else "other"
        if plausible(m[group], group == "text"):
            literals.append((*m.span(group), name, name_score(name)))
    handed: dict[str, float] = {}
    for score, target in sorted(((name_score(x), x) for x in sources), reverse=True):  # the highest score comes first
        reached = [target] if score >= LEAST else []
        while reached:
            for source in sources.get(reached.pop(), ()):
                if source not in handed:
                    handed[source] = score
                    reached.append(source)
    found = ((start, end, name, max(own, handed.get(name, own))) for start, end, name, own in literals)
    return [x for x in found if x[3] >= LEAST]


def findings(text: str) -> list[dict]:
    """All secrets of a text by start and kind: kind, start, end (in code points, end exclusive), name and score.

    A literal inside a span that a plain pattern found is no finding of its own."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [{"kind": kind, "start": m.start(), "end": m.end(), "name": m[1] if kind == "assign" else None, "score": None}
                  for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort(key=lambda x: (x["start"], KINDS.index(x["kind"])))
    more, reach, k = [], 0, 0
    for start, end, name, score in assigned_literals(text):
        while k < len(found) and found[k]["start"] <= start:
            reach, k = max(reach, found[k]["end"]), k + 1
        if end > reach:
            more.append({"kind": "literal", "start": start, "end": end, "name": name, "score": score})
    return sorted(found + more, key=lambda x: (x["start"], KINDS.index(x["kind"]))) if more else found


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, findings) for every row of ``docs`` (doc_id, text); see ``findings``.

    Null and empty texts have none. Whole texts are read, and rows may repeat. Other columns play no part."""
    ship_package(docs.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in text_slices(batches, "text"):
            yield {"doc_id": batch.column("doc_id"), "findings": [findings(x or "") for x in batch.column("text").to_pylist()]}

    return map_arrow(docs.select("doc_id", "text"), step,
                     "doc_id long, findings array<struct<kind string, start long, end long, name string, score double>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every landed document: a count for each plain pattern, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("findings", lambda x: x["kind"] != "literal")
    return found.select("doc_id", *[count(kind) for kind in PATTERNS], F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("findings")).alias("spans"))
