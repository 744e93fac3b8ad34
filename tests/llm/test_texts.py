"""Language, boilerplate, licence, fingerprint, scoring and address operations on small made-up tables."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellspring.llm import context_trees, language
from wellspring.llm.context_trees import score_texts, tokens, tree_log_probabilities
from wellspring.llm.fingerprints import compare_with_edits, with_next
from wellspring.llm.language import identify_languages, keep_identified, learn_languages
from wellspring.llm.licences import find_licences
from wellspring.llm.site_lines import drop_boilerplate, without_boilerplate
from wellspring.llm.url_rules import Rule, judge_urls

WORDS = {
    "en": "the and with that this where would should through house night water",
    "de": "der und mit dass dieser woher würde sollte durch haus nacht wasser",
    "fr": "le et avec que cette où serait devrait à travers maison nuit eau",
    "es": "el y con que esta donde sería debería través casa noche agua",
    "eo": "kaj kun tiu ĉi kie estus devus tra domo nokto akvo ĝi",
}


def sentences(n: int, seed: int):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(words.split(), k=12))) for lang, words in WORDS.items() for _ in range(n)]


def test_languages_held_out(spark, odd_docs, no_docs):
    learned = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(sentences(40, 1))], "doc_id long, text string, lang string")
    model = learn_languages(learned)
    assert sorted(model.families["Romance"]) == ["es", "fr"] and model.families["eo"] == ["eo"]
    held_out = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(sentences(20, 2))], "doc_id long, text string, truth string")
    found = identify_languages(held_out, model).collect()
    assert np.mean([r["truth"] == r["lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = identify_languages(odd_docs, model)
    assert odd.count() == odd_docs.count()
    assert {r["doc_id"] for r in odd.where("lang_pred = 'und'").collect()} == {1, 2, 3, None}
    assert learn_languages(no_docs) is None and learn_languages(odd_docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r["lang_pred"] for r in identify_languages(held_out, None).collect()} == {"und"}
    assert keep_identified(odd_docs).columns == odd_docs.columns and keep_identified(no_docs).count() == 0


def test_without_labels_only_texts_without_a_letter_go(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "the house by the water", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in keep_identified(docs).collect()] == [1]
    # This model can't decide between any two languages.
    even = lambda a, b: [language.Separator(a, b, np.zeros(language.FEATURES, np.float32), 0.0)]
    model = language.LanguageModel({"x": ["a", "b"], "y": ["c", "d"]}, {"": even("x", "y"), "x": even("a", "b"), "y": even("c", "d")})
    monkeypatch.setattr(language, "learn_languages", lambda *_: model)
    assert keep_identified(docs).count() == 0


def test_site_lines(spark, odd_docs, no_docs):
    menu = "Home | About | Contact"
    pages = [(i, f"page {i}\n  {menu}\n\nmore {i}", "a") for i in range(20)]
    pages += [(100 + i, "the same page on every address", "a") for i in range(20)]
    pages += [(200 + i, f"{menu}\nother {i}" if i == 0 else f"other {i}", "b") for i in range(30)]
    pages += [(300, menu, "a"), (301, menu, None), (302, None, "a"), (303, "", "a")]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string").withColumn("n_lines", F.lit("clash"))
    found = {r["doc_id"]: r for r in drop_boilerplate(docs, ratio=0.5, min_pages=10).collect()}
    assert len(found) == len(pages)
    assert found[3]["text"] == "page 3\n\nmore 3" and found[3]["n_lines"] == 4 and found[3]["n_dropped"] == 1
    assert found[105]["n_dropped"] == 0 and found[200]["text"] == f"{menu}\nother 0"
    assert found[300]["text"] == "" and found[301]["text"] == menu and found[302]["text"] is None and found[303]["text"] == ""
    assert 300 not in {r["doc_id"] for r in without_boilerplate(docs, 0.5, 10).collect()}
    kept = without_boilerplate(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() and drop_boilerplate(no_docs).count() == 0


def test_edited_copies_keep_their_lines(spark):
    rng = random.Random(6)
    prose = lambda n: [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(n)]
    menu, original = "Home | About | Contact", prose(5)
    copies = []
    for i in range(60):
        words = [line.split() for line in original]
        words[i % 5][i // 5] = f"edit{i}"
        copies.append("\n".join(map(" ".join, words)))
    texts = copies + ["\n".join([menu, *prose(3)]) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in drop_boilerplate(docs).collect()}
    assert all(found[i]["text"] == t for i, t in enumerate(copies))
    assert all(found[i]["n_dropped"] == 1 and menu not in found[i]["text"] for i in range(60, 100))


def test_notices_on_few_pages_of_a_site_are_cut(spark):
    notice = "Reader comments are closed"
    docs = spark.createDataFrame([(i, f"first {i}\nlast {i}" + f"\n{notice}" * (i % 50 == 0), "a") for i in range(600)], "doc_id long, text string, source string")
    assert {r["doc_id"] for r in drop_boilerplate(docs).where("n_dropped = 1").collect()} == {*range(0, 600, 50)}


def test_the_share_of_a_sites_pages_decides(spark):
    notice = "Reader comments are closed"
    sites = [(site, i) for site, pages in (("small", 600), ("large", 4500)) for i in range(pages)]
    # Made-up columns named like those that the operation works with.
    docs = spark.createDataFrame([(i, f"first {site} {i}\nlast {site} {i}" + f"\n{notice}" * (i % 60 == 0 and i < 600), site, 1, 2, 3) for site, i in sites], "doc_id long, text string, source string, marks long, kept long, doc long")
    found = drop_boilerplate(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {(r["source"], r["doc_id"], r["marks"], r["kept"], r["doc"]) for r in found.where("n_dropped = 1").collect()} == {("small", i, 1, 2, 3) for i in range(0, 600, 60)}


def test_licences(spark, odd_docs, no_docs):
    licences = {1: ("MIT", "Released under the MIT License."), 2: ("GPL", "This work is licensed under the GNU General Public License, version 2."), 3: ("Apache", "Licensed under the Apache License, Version 2.0.")}
    others = [f"{text} number {i}" for i, (_, text) in enumerate(sentences(30, 3))] + ["The license of the driver was released under pressure."]
    rows = [(i, f"Some text.\n\n{text}\nEnd") for i, (_, text) in licences.items()] + [(10 + i, t) for i, t in enumerate(others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_licences(docs).collect()
    assert {(r["doc_id"], r["family"], r["paragraph"]) for r in found} == {(i, family, 2) for i, (family, _) in licences.items()}
    assert all(0.5 < r["probability"] <= 1 and r["similarity"] >= 0.8 for r in found)
    assert find_licences(odd_docs.select("*", F.lit(1).alias("words"))).count() == find_licences(no_docs).count() == 0


def test_wrapped_and_rarer_licences(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    texts = {
        1: ("MIT", 2, f"Some text.\n\n{mit}"),
        2: ("BSD", 1, f"Some text.\n{bsd}\nEnd"),
        3: ("MIT", 0, "Distributed under the MIT License"),
        4: ("ISC", 1, "Some text.\nReleased under the ISC License.\nEnd"),
        5: ("Unlicense", 0, "This is free and unencumbered software released into the public domain."),
        6: ("BSD", 0, "\n".join(bsd.split())),
        7: ("unknown", 1, "Some text.\nReleased under the terms of the Example Database License.\nEnd"),
    }
    others = [(10 + i, f"{text}\nnumber {i}") for i, (_, text) in enumerate(sentences(30, 3))]
    docs = spark.createDataFrame([(i, t) for i, (_, _, t) in texts.items()] + others, "doc_id long, text string")
    found = [(r["doc_id"], r["family"], r["paragraph"]) for r in find_licences(docs).collect()]
    assert sorted(found) == [(i, family, line) for i, (family, line, _) in texts.items()]


def test_next_document_and_edits(spark, odd_docs, no_docs):
    texts = {i: " ".join(t for _, t in sentences(1 + i % 3, i)) for i in [*range(0, 60, 2), *range(1000, 1020), 99_999]}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    assert {r["doc_id"]: r["next"]["doc_id"] for r in with_next(docs, ["doc_id"]).collect()} == following
    found = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    for i, text in texts.items():
        k = len(text) // 3
        assert found[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - k] + texts[following[i]][:k]).encode()).hexdigest()
    assert all(0 <= r[c] <= 1 for r in found.values() for c in ("near_edited", "near_next"))
    odd = compare_with_edits(odd_docs).collect()
    prints: dict[str, set] = {}
    for r in odd_docs.join(spark.createDataFrame([(r["doc_id"], r["fingerprint"]) for r in odd], "doc_id long, fingerprint string"), "doc_id").collect():
        prints.setdefault(r["text"] or "", set()).add(r["fingerprint"])
    assert len(odd) == odd_docs.count() and all(len(p) == 1 for p in prints.values())
    assert compare_with_edits(no_docs).count() == 0


def test_long_texts_with_few_words_have_fingerprints(spark):
    texts = [" ".join(f"{name}{i % 300}" for i in range(60_000)) for name in ("left", "right")] + ["x" * 100_000, "y" * 100_000]
    found = compare_with_edits(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert all(set(r["fingerprint"].split(",")[1:]) != {"-"} and r["near_next"] == 0 for r in found)


def test_tree_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    context = int.from_bytes(b"abcde", "big") << 8
    others = (ord("a") << 40) | rng.integers(97, 100, 400) << 8 | rng.integers(97, 105, 400)
    sequences = np.unique(np.concatenate([context + np.arange(256), others]))
    counts = rng.integers(0, 50, len(sequences)).astype(float)
    p = 10 ** tree_log_probabilities(sequences, counts)
    assert p[sequences >> 8 == context >> 8].sum() == pytest.approx(1)


@pytest.mark.parametrize("room", [400_000, 5])
def test_scores(spark, monkeypatch, room):
    monkeypatch.setattr(context_trees, "FREQUENT_WORDS", room)
    monkeypatch.setattr(context_trees, "FREQUENT_SEQUENCES", room)
    rows = [(i, t) for i, (_, t) in enumerate(sentences(40, 4))] + [(900, None), (901, ""), (902, "qqqq zzzz"), (None, "the The")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_known", F.lit("clash"))
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 7 != 2).collect()}
    counts = Counter(w for i, t in rows if i is not None and i % 7 != 2 for w in tokens(t or ""))
    total = counts.total()
    for i, text in rows:
        said = tokens(text or "")
        assert found[i]["n_tokens"] == len(said) and found[i]["train_tokens"] == total
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in said)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in said))
        assert found[i]["score"] < 0 and found[i]["bits_per_byte"] > 0
    held_out = [found[i] for i, _ in rows if i is not None and i < 200 and i % 7 == 2]
    # Bytes of context tell the languages apart, which single words can't.
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert found[902]["bits_per_byte"] > 1.5 * max(r["bits_per_byte"] for r in held_out)


def test_scores_do_not_depend_on_what_is_in_memory(spark, monkeypatch, odd_docs, no_docs):
    whole = score_texts(odd_docs, F.lit(True)).toPandas().sort_values(["n_tokens", "score", "doc_id"])
    monkeypatch.setattr(context_trees, "FREQUENT_WORDS", 3)
    monkeypatch.setattr(context_trees, "FREQUENT_SEQUENCES", 9)
    parted = score_texts(odd_docs, F.lit(True)).toPandas().sort_values(["n_tokens", "score", "doc_id"])
    assert np.allclose(whole["score"], parted["score"], rtol=1e-5) and len(whole) == odd_docs.count()
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_addresses(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
    canonical = '<head><LINK href="{}" rel="canonical"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = {
        1: ("http://a.Example.COM/en/x?q=1", None, "a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("http://www.example.com/en/x", "", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("http://example.com", "", "example.com", "", None, "allow"),
        4: ("no address", "", "", "", None, "allow"),
        5: (None, "x", "", "", None, "allow"),
        6: ("https://m.site.org/1", canonical.format("https://site.net/es/1"), "m.site.org", "/1", None, "block"),
        7: ("https://site.org/2", refresh.format("https://m.site.org/1"), "site.org", "/2", None, "block"),
        8: ("https://site.org/3", canonical.format("https://site.net/es/3"), "site.org", "/3", None, "allow"),
        9: ("https://ok.com/3", refresh.format("https://site.org/3"), "ok.com", "/3", "com/", "allow"),
        10: ("https://notexample.com/en/", "", "notexample.com", "/en/", "com/", "allow"),
        11: ("https://b.org#at://c.net/es/", "", "b.org", "", None, "allow"),
        12: ("http://site.org/2/", "", "site.org", "/2/", None, "block"),
    }
    table = spark.createDataFrame([(i, url, html, "clash") for i, (url, html, *_) in pages.items()] * 2, "page_id long, url string, html string, rule string")
    found = judge_urls(table, rules).select("page_id", "host", "path", "rule", "verdict").collect()
    assert len(found) == 2 * len(pages)
    assert {tuple(r) for r in found} == {(i, *want) for i, (_, _, *want) in pages.items()}
    assert judge_urls(table.limit(0), rules).count() == 0
    logged = spark.createDataFrame([("https://b.org", "https://site.net/es/9")], "a string, b string")
    alone = spark.createDataFrame([(1, "https://b.org", None)], "page_id long, url string, html string")
    assert judge_urls(alone, rules, logged).first()["verdict"] == "block"


def test_links_between_addresses(spark):
    """An address inside another one decides nothing; relative links and variants of an address are followed."""
    rules = [Rule("block", "net", "/es/"), Rule("allow", "org", "/")]
    canonical = '<html><link rel="canonical" href="{}">'.format
    pages = {
        "https://archive.io/web/http://site.net/es/1": ("", "allow"),
        "https://share.io/?u=http://site.net/es/x": ("", "allow"),
        "https://a.io/1": (canonical("//site.net/es/q"), "block"),
        "https://b.io/deep/er/page": (canonical("../../main"), "block"),
        "https://b.io/main": (canonical("http://site.net/es/2"), "block"),
        "https://e.io/p": ("", "block"),
        "http://site.net/es/3": (canonical("http://e.io/p/"), "block"),
        "https://f.io/x": (canonical("#top"), "allow"),
        "https://g.io/x?a=1": (canonical("?a=2"), "allow"),
        "no address": (canonical("http://site.net/es/4"), "allow"),
    }
    table = spark.createDataFrame([(i, url, html) for i, (url, (html, _)) in enumerate(pages.items())], "page_id long, url string, html string")
    assert {r["url"]: r["verdict"] for r in judge_urls(table, rules).collect()} == {url: verdict for url, (_, verdict) in pages.items()}
