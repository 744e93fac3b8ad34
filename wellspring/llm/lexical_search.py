"""Ranked lexical search: the best documents for each item of a query table.

Each document's term impacts are folded into a sketch of hashed slots that
keep the greatest impact. One matrix product of sketches and query weights
gives, for a batch of documents and all items at once, a bound that no score
exceeds. Documents are then scored exactly in descending order of their
bounds until the bounds fall under the scores already found, so the result is
the same as if every document had been scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappush, heappushpop
from itertools import islice, repeat
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.tables import released, saved, text_groups

#: Slots of a sketch, and documents sketched at once.
SLOTS, ROWS = 4096, 256
#: Items searched for in one pass over the documents.
ITEMS = 1000
#: Longest stretch of a text that is cut into terms at once, in bytes.
STRETCH = 1 << 20
#: Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms, and how many of the documents hold each term searched for."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def damping(self, length: int) -> int:
        """Longer documents need a term more often for the same impact."""
        return 75 + 25 * length * self.documents // self.terms


def term_counts(text: str) -> Counter[bytes]:
    data, counts, start = text.encode().translate(_FOLD), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + STRETCH)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def impact(times: np.ndarray, damping: int) -> np.ndarray:
    """Share of a term's weight that a document earns by holding it so many times."""
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


def _survey(docs: DataFrame, terms: frozenset[bytes]) -> Corpus:
    """Counts over all documents for the terms of one block of items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, holding = 0, 0, Counter()
        for batch in batches:
            for _, texts in text_groups(batch):
                for found in map(term_counts, texts):
                    documents += bool(found)
                    total += found.total()
                    holding.update(terms.intersection(found))
        # Totals go under names that no term can have.
        names, counts = zip((b" documents", documents), (b" terms", total), *holding.items())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(counts, pa.int64())], ["term", "n"])

    counted = docs.select("text").mapInArrow(released(count), "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {bytes(r["term"]): r["n"] for r in counted.collect()}
    return Corpus(found.pop(b" documents", 0), found.pop(b" terms", 0), found)


def _best_of_each_task(docs: DataFrame, items: list[Counter[bytes]], corpus: Corpus, k: int) -> DataFrame:
    """(item, doc_id, score): the k best documents of each partition, for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [{term: n * corpus.weight(term) for term, n in item.items()} for item in items]
        # Slots go by Python's own hash, which is the same for documents and items within one task.
        slots = np.zeros((SLOTS, len(items)))
        for at, item in enumerate(weights):
            for term, weight in item.items():
                slots[hash(term) % SLOTS, at] += weight
        best: list[list[tuple]] = [[] for _ in items]
        least = np.ones(len(items))
        for ids, counts in sketched_batches(batches):
            sketches, impacts = np.zeros((len(counts), SLOTS)), []
            for sketch, found in zip(sketches, counts):
                earned = impact(np.fromiter(found.values(), np.int64, len(found)), corpus.damping(found.total()))
                np.maximum.at(sketch, np.fromiter(map(hash, found), np.int64, len(found)) % SLOTS, earned.astype(float))
                impacts.append(dict(zip(found, earned.tolist())))
            bounds = sketches @ slots
            for item in np.flatnonzero((bounds >= least).any(axis=0)):
                for row in np.argsort(-bounds[:, item]):
                    if bounds[row, item] < least[item]:
                        break
                    score = sum(map(mul, weights[item].values(), map(impacts[row].get, weights[item], repeat(0))))
                    if score > 0:
                        # The greater id goes first among equal scores, and a missing one before all.
                        entry = (score, -math.inf if ids[row] is None else -ids[row])
                        if len(best[item]) < k:
                            heappush(best[item], entry)
                        else:
                            heappushpop(best[item], entry)
                        if len(best[item]) == k:
                            least[item] = best[item][0][0]
        rows = [(at, None if doc == -math.inf else -doc, score) for at, kept in enumerate(best) for score, doc in kept]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    def sketched_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[Counter[bytes]]]]:
        for batch in batches:
            for first, texts in text_groups(batch):
                for start in range(0, len(texts), ROWS):
                    counts = [term_counts(text) for text in texts[start : start + ROWS]]
                    yield batch.column("doc_id").slice(first + start, len(counts)).to_pylist(), counts

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(released(search), "item long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` best documents for each row of `queries` (item_id, text): item_id, rank, doc_id, score.

    Rare terms weigh more, and repeats in a document count less the longer it
    is. Only scores above 0 are listed; equal scores go by ascending doc_id,
    rows without an id last. Null and blank texts have no terms, so such items
    have no rows and such documents are never found. Repeated documents are
    ranked one by one, and a repeated item is answered each time. Other columns
    are ignored.

    Items are read ITEMS at a time, with one pass over the documents to count
    their terms and one to search; only these items and their terms' counts
    are on the driver.
    """
    spark = docs.sparkSession
    item_type = queries.schema["item_id"].dataType.simpleString()
    rows, found = queries.select("item_id", "text").toLocalIterator(), []
    while block := list(islice(rows, ITEMS)):
        items = [term_counts(row["text"] or "") for row in block]
        corpus = _survey(docs, frozenset().union(*items))
        best = _best_of_each_task(docs, items, corpus, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(at, row["item_id"]) for at, row in enumerate(block)], f"item long, item_id {item_type}")
        found.append(saved(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "search-results"))
    if not found:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)
