"""Ranked search against scoring every document."""

import math
import random
import re

from wellspring.llm import lexical_search
from wellspring.llm.lexical_search import search, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def score_all(docs, text, k):
    cut = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in cut if t]
    n_docs, n_terms = len(held), sum(len(t) for _, t in held)
    total = []
    for doc_id, own in held:
        damping = 75 + 25 * len(own) * n_docs // n_terms
        score = 0
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in t for _, t in held) + 1)))
            score += weight * (1_000_000_000 * own.count(term) // (1000 * own.count(term) + 12 * damping))
        if score:
            total.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(total)[:k], 1)]


def test_terms_are_those_of_the_pattern():
    text = "".join(map(chr, range(0x250))) + " Ünïcode-Wörter ÀB c d_e 🙂x A1b2"
    assert term_counts(text).total() == len(terms(text))
    assert {t.encode() for t in terms(text)} == set(term_counts(text)) and not term_counts(" .\n")


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "STRETCH", 5)
    assert term_counts("some longer words, cut in stretches") == {w.encode(): 1 for w in "some longer words cut in stretches".split()}


def test_search_finds_what_scoring_everything_finds(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    monkeypatch.setattr(lexical_search, "ROWS", 7)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, weights=range(1, 61), k=rng.randrange(40)))) for i in range(300)]
    docs += [(900, docs[3][1]), (901, docs[3][1]), (902, None), (903, "  ")]
    queries = [(i, " ".join(rng.choices(words, k=6))) for i in range(7)] + [(7, None), (8, "W1 w1, w2")]
    found = {}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    for row in search(table, spark.createDataFrame(queries, "item_id long, text string"), 9).collect():
        found.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    assert {i: sorted(rows) for i, rows in found.items()} == {i: want for i, text in queries if (want := score_all(docs, text, 9))}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([("a", "hello wörld", 1), ("a", "hello wörld", 2), (None, "id", 3), ("b", None, 4)], "item_id string, text string, rank long")
    rows = [tuple(r) for r in search(odd_docs, queries).collect()]
    assert sorted(r[:3] for r in rows if r[0] == "a") == [("a", 1, 4), ("a", 1, 4), ("a", 2, 8), ("a", 2, 8)]
    assert [r[:3] for r in rows if r[0] is None] == [(None, 1, None)]
    assert search(no_docs, queries).count() == 0 and search(odd_docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
