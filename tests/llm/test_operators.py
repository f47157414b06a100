"""Corpus operators against brute force on small invented texts, with odd rows among them."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattline.llm import (exact_dedup, language_model, line_dedup, mixing, near_duplicates, nearest, packing, quality, span_dedup,
                          toxicity, word_contexts)
from wattline.llm.bit_mixing import BLOCK_CELLS, fit, turns_within
from wattline.llm.labelled import fold
from wattline.llm.words import words_of

SPACES = r"[\x20\x09-\x0d]+"
BASE = " ".join(f"word{i}" for i in range(60))
#: Made up for these tests: copies, near copies, blank, null, tiny and long texts.
TEXTS = [BASE, BASE.replace("word30", "other"), BASE.replace(" ", "  "), "", None, " \n ", "one", "one two", "one two", BASE.upper(),
         " ".join(f"far{i}" for i in range(80)), "a\tb " * 3000, "é ü ñ. <|endoftext|> x", BASE.replace("word5", "x").replace("word50", "y")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 1, x, "en", f"s{i % 3}" if i % 5 else None, 7) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words int")


def words(text):
    return [x for x in re.split(SPACES, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]


def test_packed_sets_are_small_and_rule_out_only_pairs_that_are_no_links():
    rng = np.random.default_rng(4)
    both = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    for n, m in ((0, 0), (40, 300), (600, 600), (300, 2000)):
        x, y = (np.sort(np.concatenate([both[:2500 if n else 1], rng.integers(0, 2**64, k, dtype=np.uint64)])) for k in (n, m))
        packed = near_duplicates.pack_cells(np.concatenate([x, y]), np.array([0, len(x), len(x) + len(y)]))
        assert packed.nbytes < 1.2 * (len(x) + len(y)) + 60
        less = near_duplicates.missing_cells(packed[0].as_py(), len(x), packed[1].as_py(), len(y))
        assert 0.9 * n <= less[0] <= n and 0.9 * m <= less[1] <= m


def test_near_duplicates_equal_all_pairs(docs):
    sets = {i + 1: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := words(x)) else set() for i, x in enumerate(TEXTS)}
    own = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    own[a] = own[b] = min(own[a], own[b])
    got = near_duplicates.near_duplicates(docs, 4, 85).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), own[i]) for i in sets}
    assert len(own) > len(set(own.values())) > 5


def test_tiles_find_links_that_stars_miss(spark, monkeypatch):
    """A chain in which only neighbours are similar, in tiles of two."""
    monkeypatch.setattr(near_duplicates, "TILE", 2)
    chain = [(i, " ".join(f"w{k}" for k in range(i * 4, i * 4 + 80))) for i in range(12)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), 1, 85)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_variants_of_one_text_link_through_each_other(spark):
    """Variants that differ from the base in a few words each: some pairs link, others only through a third."""
    rng = np.random.default_rng(7)
    texts = []
    for i in range(60):
        own = BASE.split()
        for k in rng.choice(60, rng.integers(1, 6), replace=False):
            own[k] = f"new{i}x{k}"
        texts.append(set(own))
    own = list(range(60))
    for _ in own:
        for a in range(60):
            for b in range(60):
                if 100 * len(texts[a] & texts[b]) >= 88 * len(texts[a] | texts[b]):
                    own[a] = own[b] = min(own[a], own[b])
    table = spark.createDataFrame([(i, " ".join(sorted(x))) for i, x in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table, 1, 88).collect()}
    assert [got[i] for i in range(60)] == own and 1 < len(set(own)) < 60


def test_exact_duplicates(docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = collections.defaultdict(list)
    for i, x in enumerate(TEXTS):
        groups[re.sub(SPACES, " ", x or "")].append(i + 1)
    want = {(i, v[0], len(v), i == v[0], hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for i in v}
    assert {tuple(r)[:5] for r in exact_dedup.exact_duplicate_documents(docs.sparkSession, str(tmp_path)).collect()} == want
    # Different texts under one digest stay apart.
    monkeypatch.setattr(exact_dedup, "digest", lambda body: F.left(F.sha2(body, 256), F.lit(1)))
    found = exact_dedup.exact_duplicate_documents(docs.sparkSession, str(tmp_path)).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(x[:4] for x in want)


def test_mix_reaches_targets(docs):
    sizes = docs.select("doc_id", "source", mixing.count_words(docs.text).alias("size"))
    rows = mixing.mix_sizes(sizes).toPandas()
    assert dict(zip(rows["doc_id"], rows["size"], strict=True)) == {i + 1: len(words(x)) for i, x in enumerate(TEXTS)}
    assert (rows["taken"] <= 3 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert ((by["taken"] - by["target"]).abs() <= 1).all() and abs(by["target"].sum() - by["size"].sum()) < 1e-6
    free = by[by["target"] < 3 * by["size"] - 1e-6]
    weights = dict(zip(sorted(x for x in by.index if isinstance(x, str)), (5, 2, 1), strict=True))
    assert len({round(t / weights.get(s, 5), 6) for s, t in free["target"].items()}) <= 1
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == rows["taken"].sum()


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i + 1: [*tokenizer.encode(x or "", add_special_tokens=False).ids, 2] for i, x in enumerate(TEXTS)}
    parts = collections.defaultdict(list)
    for r in packing.pieces(docs, packing.byte_vocabulary(), 2, 64).orderBy("doc_id", "piece").collect():
        assert r["start"] == len(parts[r["doc_id"]]) and (r["length"] == 64 or r["piece"] == 0)
        parts[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert parts == want
    placed = packing.pack_documents(docs, packing.byte_vocabulary(), 2, 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends <= 64).all() and (placed["offset"] == ends - placed["length"]).all()
    assert placed["length"].sum() == sum(map(len, want.values()))


def test_long_white_space_is_encoded_in_parts():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(packing.byte_vocabulary())
    space = " " * 10_001
    for text in (f"a{space}b", space, f"x\n{space}\ny", "\t" * 20_000 + "é", f"{space}<|endoftext|> z{space}\x1c{space}"):
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(encode(" " * 1_200_000 + "a")) > 1


def test_packing_in_rounds(spark):
    sizes = np.random.default_rng(3).integers(1, 65, 3000)
    items = spark.createDataFrame([(i, int(n)) for i, n in enumerate(sizes)], "item long, size long")
    placed = packing.pack(items, packing.Staging(spark, "test"), 64, share=200, slack=2).join(items, "item").toPandas()
    assert len(placed) == 3000 and placed.groupby("sequence_id")["size"].sum().max() <= 64
    assert placed["sequence_id"].nunique() <= 1.03 * sizes.sum() / 64


def test_packing_tasks_keep_their_share(spark, monkeypatch):
    """Most pieces are longer than half a sequence, so few fit together."""
    rng = np.random.default_rng(8)
    sizes = np.concatenate([rng.integers(33, 61, 2900), rng.integers(1, 9, 100)])
    items = spark.createDataFrame([(i, int(n)) for i, n in enumerate(sizes)], "item long, size long")
    shares, one = [], packing._round
    monkeypatch.setattr(packing, "_round", lambda items, tasks, *more: shares.append(items.count() / tasks) or one(items, tasks, *more))
    placed = packing.pack(items, packing.Staging(spark, "test"), 64, share=200, slack=2).join(items, "item").toPandas()
    assert max(shares) <= 200
    assert len(placed) == 3000 and placed.groupby("sequence_id")["size"].sum().max() <= 64
    assert placed["sequence_id"].nunique() <= 2900 + 15


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 6).astype(float).tolist()) for i in range(700)] + [(700, [0.0] * 6), (701, [1.0]), (702, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    data = np.array([x + [0.0] * (6 - len(x)) for _, x in rows])
    got = nearest.top_scores(table.where("vec_id % 20 = 0"), table, 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 703, 20):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_search_over_many_shards_broadcasts_no_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 40)
    monkeypatch.setattr(nearest, "BLOCK", 8)
    data = np.random.default_rng(6).integers(-9, 9, (600, 6)).astype(float)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, vector array<double>")
    got = nearest.top_scores(table.where("vec_id % 20 = 0"), table, 5)
    assert "BroadcastHashJoin [shard" not in got._jdf.queryExecution().executedPlan().toString()
    want = {(q, k + 1, int(i)) for q in range(0, 600, 20)
            for k, i in enumerate([i for i in np.lexsort((np.arange(600), -(data @ data[q]))) if i != q][:5])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got.collect()} == want


def test_base_score_counts(docs):
    tokens = {i + 1: [*words(x), None] for i, x in enumerate(TEXTS)}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for r in language_model.score_texts(docs, docs.doc_id % 3 != 0).collect():
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0 and r["bits_per_byte"] >= 0


def test_words_in_their_usual_order_score_higher(spark):
    """Made-up texts in which each word has few successors; the last two hold the same words once, one of them shuffled."""
    rng = np.random.default_rng(4)
    walk = lambda k: " ".join(f"w{(k + i) % 200}" for i in range(40))
    fluent = walk(30).split()
    texts = [walk(int(k)) for k in rng.integers(0, 200, 300)] + [" ".join(fluent), " ".join(rng.permutation(fluent))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score_texts(table, table.doc_id < 300).where("doc_id >= 300").collect()}
    assert got[300]["base_score"] == pytest.approx(got[301]["base_score"])
    assert got[300]["score"] > got[301]["score"] + 40 and got[300]["score"] > got[300]["base_score"] / 2


def test_word_probabilities_add_up_to_one():
    rng = np.random.default_rng(6)
    word = np.sort(rng.integers(0, 2**64, 50, dtype=np.uint64))
    tree = word_contexts.tree_of(word, rng.integers(1, 500, 50), 9, 30)
    table = rng.integers(0, 3, (word_contexts.SLOTS, 2)).astype(np.uint16)
    model = word_contexts.Predictor(tree, table, np.full((word_contexts.LEVELS**2, 4), 0.4, np.float32))
    before = np.repeat(rng.integers(0, 2**64, (3, 1), dtype=np.uint64), 52, axis=1)
    assert 0.5 < (10 ** model.log10(np.arange(52), before)).sum() <= 1 + 1e-6


def test_mixing_weights_are_learned_from_every_text(spark):
    """Made-up texts; each turn of each word is in the table that the weights are fitted to, in however many tasks."""
    texts = [f"one two three w{i % 7} four" for i in range(900)]
    table = spark.createDataFrame([(x,) for x in texts], "text string").repartition(3)
    value, times = np.unique(words_of(pa.array(texts)).hash, return_counts=True)
    tree, seen = word_contexts.tree_of(value, times, 0, len(texts)), []
    keep = lambda odds, gate, bit, times, first: seen.append(times.sum()) or fit(odds, gate, bit, times, first)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_contexts, "fit", keep)
        model = word_contexts.learn(table, tree, word_contexts.count_turns(table, tree, 3), 3)
    assert seen == [(tree.size[2:] * times).sum() + tree.size[word_contexts.END] * len(texts)]
    text = words_of(pa.array(texts[:1]))
    _, leaf, before = word_contexts.running(text, tree.leaves(tree.places(text.hash)))
    assert model.log10(leaf, before).sum() > np.log10(1 / 7) - 0.3


def test_turns_are_counted_by_where_their_ways_end():
    """One count for each way through a block gives the zeros and ones at every node on it."""
    rng = np.random.default_rng(7)
    ends, turns = np.zeros(3 * BLOCK_CELLS), np.zeros(3 * BLOCK_CELLS)
    for block, node in zip(rng.integers(0, 3, 500).tolist(), rng.integers(2, BLOCK_CELLS, 500).tolist(), strict=True):
        ends[block * BLOCK_CELLS + node] += 1
        while node > 1:
            turns[block * BLOCK_CELLS + node] += 1
            node //= 2
    assert (turns_within(ends) == turns.reshape(-1, 2)).all()


def test_frequent_turns_are_counted_in_full(spark):
    """A made-up text of one word; its first turn comes more often than 16 bits can hold."""
    table = spark.createDataFrame([("one " * 150_000,)], "text string")
    tree = word_contexts.tree_of(words_of(pa.array(["one"])).hash, np.array([150_000]), 0, 1)
    counted = word_contexts.count_turns(table, tree, 1)
    assert counted.max() == 65535 and 0 < (counted > 0).sum() <= 9 * tree.size[2] + 3 * tree.size[word_contexts.END]


def test_fitted_weights_are_the_likeliest():
    rng = np.random.default_rng(8)
    odds = rng.normal(0, 2, (4000, 2))
    bit = rng.random(4000) < 1 / (1 + np.exp(-odds @ [0.7, 0.2]))
    assert fit(odds, np.zeros(4000, int), bit, np.full(4000, 50.0), np.array([[0.1, 0.1]]))[0] == pytest.approx([0.7, 0.2], abs=0.1)


def test_winnowing_finds_every_long_run():
    rng = np.random.default_rng(2)
    for _ in range(200):
        sizes, hashes = rng.integers(1, 9, 12).tolist(), rng.integers(0, 99, 12).tolist()
        found = line_dedup.winnow(sizes, hashes, 8)
        for a in range(12):
            for b in range(a + 1, 13):
                if sum(sizes[a:b]) >= 8:
                    assert any(a <= x < b for x in found)


def test_repeated_lines_and_passages_go(spark):
    """The shared passage is made up; short shared lines stay."""
    passage = "This passage has more than eight words and stands here. " * 3
    texts = [f"First own line here.\n{passage}\nShort.", f"Second text.\nShort.\n{passage}", None, "", "Short."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table).collect()}
    assert lines == {0: texts[0], 1: "Second text.\nShort.", 2: None, 3: "", 4: "Short."}
    spans = {r["doc_id"]: r for r in span_dedup.remove_repeated_spans(table).collect()}
    assert "passage" not in spans[1]["text"] and spans[1]["text"].startswith("Second text.\nShort.") and spans[1]["first_in"] == [0]
    assert [spans[i]["text"] for i in (2, 3, 4)] == texts[2:] and spans[0]["text"].startswith("First own line here.\nThis passage")


def test_repeated_lines_equal_all_runs(spark):
    """Every run of lines against every earlier one, in made-up texts of few different, mostly short lines."""
    rng = np.random.default_rng(11)
    pool = ["ok", "all rights reserved", "read  more here", "a b c d e", "one line that has more than eight words in it", " ", "x y"]
    texts = ["\n".join(rng.choice(pool, rng.integers(1, 9), p=[.2, .2, .2, .15, .05, .1, .1])) for _ in range(60)] + ["x y\n" * 9, None]
    runs, want = {}, []
    for doc, text in enumerate(texts):
        lines = [(i, x.split()) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x) for _, x in lines[a:b]) >= 8:
                    first, last = runs.setdefault(str([x for _, x in lines[a:b]]), (doc, lines[b - 1][0]))
                    gone |= {i for i, _ in lines[a:b] if first < doc or i > last}
        want.append(text and "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
    table = spark.createDataFrame([(i, x, 5) for i, x in enumerate(texts)], "doc_id long, text string, lines_removed int")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table).collect()}
    assert [got[i] for i in range(len(texts))] == want and want[60] != texts[60]
    kept = line_dedup.drop_repeated_lines(table)
    assert kept.columns == table.columns and {r["lines_removed"] for r in kept.collect()} == {5}


def test_passages_without_stops_go_wherever_they_begin(spark):
    """Made-up words without a stop; the copies begin at other places and one has a word more."""
    passage = [f"p{i}" for i in range(120)]
    texts = [["a"] * 3 + passage, [f"b{i}" for i in range(10)] + passage, passage[5:60] + ["new"] + passage[60:]]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    table = table.selectExpr("*", "'own' as words_removed", "'own' as first_in")
    gone = {r["doc_id"]: r["words_removed"] for r in span_dedup.remove_repeated_spans(table).collect()}
    assert gone[0] == 0 and 100 <= gone[1] <= 120 and 75 <= gone[2] <= 115


def test_spans_move_once_to_find_their_first_places(spark):
    """Made-up texts; the plan deals spans by their hash in one shuffle, and the rest by document."""
    table = spark.createDataFrame([(i, "Some words that are the same in all of these texts. " * 3) for i in range(3)], "doc_id long, text string")
    found = span_dedup.repeated_spans(table)
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(hash") == 1
    assert {(r["doc_id"], x["source"]) for r in found.collect() for x in r["spans"]} == {(i, 0) for i in range(3)}


@pytest.mark.parametrize(("score", "label", "least"), [(toxicity.toxicity_scores, "toxic", 0.9), (quality.quality_scores, "quality", 0.95)])
def test_classifiers_on_held_out_labels(spark, score, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    held = score(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert len(held) > 50 and (held["predicted"] == held[label]).mean() >= least
    assert held["score"].between(0, 1).all()


def test_clause_kinds_weigh_in():
    lexicon = toxicity.matcher({"fool*": 2.0})
    assert toxicity.clause_sums("You fools. He said fool! Not a fool; foolish", lexicon) == [2.0, 2.0, 2.0, 2.0]
    assert toxicity.clause_sums("tomfool", lexicon) == [0.0] * 4
    assert toxicity.clause_sums("Quel l'fool", lexicon) == [2.0, 0.0, 0.0, 0.0]


def test_threats_need_a_target():
    """Made-up sentences; a threat counts in the clause that names someone."""
    lexicon = toxicity.matcher({})
    assert toxicity.clause_sums("Kill the process. He is here", lexicon) == [0.0] * 4
    assert toxicity.clause_sums("I will kill you; I never hurt you", lexicon) == [0.0, toxicity.THREAT, toxicity.THREAT, 0.0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert packing.pack_documents(none, packing.byte_vocabulary(), 2).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert span_dedup.remove_repeated_spans(none).count() == 0
    assert quality.keep_good(none, labels).count() == 0
    assert language_model.score_texts(none, fold(5) != 1).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert nearest.top_scores(vectors, vectors, 3).count() == 0
