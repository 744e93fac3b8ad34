"""Fingerprints against a plain recomputation, the bounds of the lexicon, and ranges of ids."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from wellspring.llm.fingerprints import _id_ranges, compare_with_edits, learn_lexicon, with_next


def signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def plain_terms(text: str) -> set[int]:
    return {signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in text.lower().split()}


def plain_parts(text: str, usual: set[int]) -> tuple[int, list, list]:
    terms = plain_terms(text)
    chosen = terms & usual
    chosen |= set(sorted(terms - chosen)[: max(0, 8 - len(chosen))])

    def hashes(level: int) -> list:
        out = []
        for cell in range(32):
            own = sorted(t for t in chosen if (t >> 32 & 0xFFFFFFFF) % 2**level == cell)
            h = 42
            for t in own:
                h = xxhash.xxh64_intdigest(struct.pack("<q", t), h)
            out.append(f"{signed(h) % (1 << 24):06x}" if own else None)
        return out

    level = math.ceil(math.log2(max(len(chosen), 32)))
    return level, hashes(level), hashes(level + 1)


def plain_likeness(a: tuple, b: tuple) -> float:
    cells = {0: (a[1] + a[2], b[1] + b[2]), 1: (a[1], b[2]), -1: (a[2], b[1])}.get(a[0] - b[0])
    if cells is None:
        return 0.0
    held = [(x, y) for x, y in zip(*cells) if x or y]
    return sum(x == y for x, y in held) / len(held) if held else 1.0


def test_fingerprints_match_a_plain_recomputation(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    # Made-up texts of 0 to 300 words; low-numbered words are the frequent ones.
    texts = {i: " ".join(words[int(400 * rng.random() ** 3)] for _ in range(rng.choice([0, 3, 9, 60, 300]))) for i in range(80)}
    texts[500] = texts[3] + " Only-here"
    counts = Counter(t for text in texts.values() for t in plain_terms(text))
    usual = {t for t, n in counts.items() if n >= 2 and n <= len(texts) / math.exp(1.5)}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    rows = compare_with_edits(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, after = texts[r["doc_id"]], texts[following[r["doc_id"]]]
        cut = len(text) // 3
        own, edited, other = (plain_parts(t, usual) for t in (text, text[: len(text) - cut] + after[:cut], after))
        for column, parts in (("fingerprint", own), ("edited_fingerprint", edited)):
            assert r[column] == ",".join([str(parts[0]), *(h or "-" for h in parts[1] + parts[2])])
        assert r["near_edited"] == pytest.approx(plain_likeness(own, edited))
        assert r["near_next"] == pytest.approx(plain_likeness(own, other))


def test_terms_of_one_document_are_never_usual(spark):
    # Made-up corpus of 800,000 terms, each in one document only.
    singles = spark.range(4000).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(200)), lambda i: F.concat_ws("-", "id", i)), " ").alias("text"))
    assert not learn_lexicon(singles).table.strip(b"\0")


def test_one_far_id_leaves_the_ranges_even(spark):
    ids = [*range(4000), 10**15]
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    sizes = [r["count"] for r in docs.groupBy(_id_ranges(docs)).count().collect()]
    assert max(sizes) < 200
    following = {r["doc_id"]: r["next"]["doc_id"] for r in with_next(docs, ["doc_id"]).collect()}
    assert following == dict(zip(ids, [ids[-1], *ids[:-1]]))
