"""Components, near duplicates and benchmark passages against brute force."""

import random
from collections import Counter

import pytest
import xxhash

from wellspring.llm.components import components
from wellspring.llm.decontamination import drop_contaminated, find_passages
from wellspring.llm.near_duplicates import close_pairs, keep_one_each, near_duplicates


def smallest_reachable(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(300)],
    [(0, i) for i in range(1, 200)] + [(500, 501), (7, 7), (None, 3)],
    [(random.Random(i).randrange(400), random.Random(-i - 1).randrange(400)) for i in range(300)],
    [],
])
def test_components(spark, edges):
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert got == smallest_reachable({n for e in real for n in e}, real)


@pytest.mark.parametrize("crowded", [0, 3, 50])
def test_close_pairs_link_what_brute_force_links(spark, crowded):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) - 2**63 for _ in range(60)}
    for x in list(prints):
        for _ in range(4):
            prints.add(((x + 2**63) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)) - 2**63)
    prints |= {0, 1, 3, 7, -1, -2, 1 << 40}
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & 2**64 - 1).bit_count() <= 2]
    found = close_pairs(spark.createDataFrame([(x,) for x in prints], "fp long"), crowded).collect()
    assert all(((a ^ b) & 2**64 - 1).bit_count() <= 2 for a, b in found)
    assert smallest_reachable(prints, found) == smallest_reachable(prints, near)


def plain_fingerprint(text: str) -> str:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    got = sorted(((r["doc_id"], r["fingerprint"], r["component_id"]) for r in near_duplicates(odd_docs).collect()), key=str)
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    prints = [(i, plain_fingerprint(t)) for i, t in texts]
    near = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count() <= 2
    want = [(i, p, min((j for j, q in prints if j is not None and near(p, q)), default=None)) for i, p in prints]
    assert got == sorted(want, key=str)
    assert near_duplicates(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = keep_one_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([1, 4, 5, 6, 7, None, None], key=str)
    assert keep_one_each(no_docs).count() == 0


def test_passages_are_found_and_clean_documents_left_alone(spark, odd_docs, no_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [" ".join(word() for _ in range(n)) for n in (12, 40, 40, 55)]
    other = lambda n: " ".join(word() for _ in range(n))
    changed = items[1].split()
    changed[20] = "changed"
    docs = [(1, f"{other(50)} {items[0].upper()}! {other(9)}"), (2, other(80)), (3, items[1]), (4, f"{other(5)}\n{' '.join(changed)}"), (5, f"{items[2]} {other(3)} {items[3]}"), (6, " ".join(items[3].split()[:20])), (None, items[0])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    found = find_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (3, 1), (4, 1), (5, 2), (5, 3), (None, 0)}
    assert {r["first_word"] for r in found if r["doc_id"] == 1} == {50}
    assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [2, 6]
    assert find_passages(odd_docs, benchmark).count() == find_passages(no_docs, benchmark).count() == 0
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_passages_against_comparing_every_stretch_with_every_item(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    prose = lambda n: rng.choices(words, k=n)
    items = [prose(rng.randrange(12, 60)) for _ in range(40)]
    texts = []
    for i in range(200):
        # Made-up passages with up to three words changed, so that some fall below the limit.
        passage = list(items[i % 40])
        for _ in range(i % 4):
            passage[rng.randrange(len(passage))] = "changed"
        texts.append(prose(rng.randrange(30)) + passage + prose(rng.randrange(30)))
    runs = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    want = set()
    for d, text in enumerate(texts):
        for n, item in enumerate(items):
            own, size = runs(item), len(item)
            alike = (2 * (own & runs(text[i : i + size])).total() / (2 * own.total()) for i in range(len(text) - size + 1))
            if max(alike, default=0) >= 0.8:
                want.add((d, n))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_passages(docs, benchmark).collect()}
    assert found <= want and len(found) >= 0.9 * len(want) and len(want) > 80
