"""Token counts of whole documents, as a byte-level BPE vocabulary gives them."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.byte_pairs import PairMerger
from wellspring.llm.tables import text_groups

#: How byte-level vocabularies cut a text before merging; merges never cross a cut.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space within or at the end of longer white space, where cutting before each space would part a piece.
WIDE_SPACE = r"\s (?=\s|\Z)"
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


class TokenCounter:
    """Counts the tokens of texts, remembering the count of each word it has met.

    A piece may start with a space but never hold one further on, except in
    wide white space. So a text without that is cut before each space, and
    only its new words need the pattern and the merges. A remembered word
    stands for itself after a space; one that opens a text is marked by a space.
    """

    def __init__(self, spec: str):
        settings = json.loads(spec)
        cut = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex"):
            raise ValueError("a byte-level vocabulary without normalizer and prefix space is needed")
        self.merger, self.known = PairMerger(spec), {}
        self.pieces, self.wide = regex.compile(SPLIT).findall, regex.compile(WIDE_SPACE).search
        special = [regex.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def _words(self, text: str) -> list[str]:
        if self.wide(text):
            return [" " + piece for piece in self.pieces(text)]
        words = text.split(" ")
        words[0] = " " + words[0]
        return words

    def _learn(self, words: list[str]) -> None:
        cut = [self.pieces(w[1:] if w[:1] == " " else " " + w) for w in words]
        new = list(set().union(*cut))
        sizes = dict(zip(new, self.merger.merge([p.encode() for p in new])[1].tolist()))
        self.known.update((w, sum(map(sizes.__getitem__, pieces))) for w, pieces in zip(words, cut))

    def counts(self, texts: list[str]) -> list[int]:
        special, cut = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            special.append(len(parts) - 1)
            cut.append(self._words(text) if len(parts) == 1 else [w for part in parts for w in self._words(part)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set().union(*cut).difference(self.known)):
            self._learn(new)
        known = self.known.__getitem__
        return [n + sum(map(known, words)) for n, words in zip(special, cut)]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens).

    `vocabulary` is the path of a `tokenizers` file, read on the driver. A
    null text counts as empty: no bytes, no tokens. Each row gives one row,
    repeated rows and null ids included; other columns are ignored.
    """
    spec = Path(vocabulary).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec)
        for batch in batches:
            n_tokens = [n for _, texts in text_groups(batch) for n in counter.counts(texts)]
            n_tokens = pa.array(np.array(n_tokens, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", n_bytes, "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
