"""Packing documents into training sequences: concatenate all tokens and cut.

The first pass turns each document into token ids, ended by an end-of-text
id, and notes where it starts within its partition. A prefix sum over the
partitions' totals gives each partition its place in one long line of
tokens; the second pass cuts that line into windows of equal length. Only
the last sequence is short, and only one number per partition reaches the
driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate, chain, compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.byte_pairs import PairMerger
from wellspring.llm.tables import released, saved, text_groups

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Words of printable ASCII and precomposed Latin letters need no Unicode normalization.
PLAIN = r"[\x20-\x7EÀ-ɏ]*"

#: Marks that close a word; a run of them is one piece.
MARKS = ".,;:!?"


class WordIds:
    """Token ids of texts for vocabularies that lower-case and drop white space.

    No token crosses white space there, so a text's ids are its words' ids in
    turn, and each distinct word is encoded once. Words beyond `PLAIN` go
    through the `tokenizers` library.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        settings = json.loads(spec)
        steps = [x["type"] for x in (settings["normalizer"] or {}).get("normalizers", [])]
        cut = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if "Lowercase" not in steps or cut.get("behavior") != "Removed" or not cut.get("invert"):
            raise ValueError("a vocabulary that lower-cases and drops white space is needed")
        self.library, self.merger, self.known = Tokenizer.from_str(spec), PairMerger(spec), {}
        self.special = [t["content"].lower().encode() for t in settings["added_tokens"]]
        self.pieces, self.plain = regex.compile(cut["pattern"]["Regex"]).findall, regex.compile(PLAIN).fullmatch

    def _learn(self, words: set[bytes], special: set[bytes]) -> None:
        """Note the ids of words; most are letters with at most closing marks, so each stem is encoded once."""
        known, plain = self.known, self.plain
        whole = {word for word in words if word.isalpha() and word.islower()} - special
        rest, other = list(words - whole - special), list(words & special)
        text = b" ".join(rest).decode()
        if not plain(text):
            outside = {word for word in rest if not word.isascii() and not plain(word.decode())}
            other += outside
            rest = [word for word in rest if word not in outside]
            text = b" ".join(rest).decode()
        # One pass over all words at once takes less time than a few calls for each.
        text = text.lower()
        lower, stems = text.encode().split(b" "), [word.rstrip(MARKS) for word in text.split(" ")]
        simple = [stem.isalpha() for stem in stems]
        stems = " ".join(stems).encode().split(b" ")
        ends = [word[len(stem) :] for word, stem in zip(lower, stems)]
        cut = {word: [piece.encode() for piece in self.pieces(low.decode())] for word, low in compress(zip(rest, lower), map(not_, simple))}
        whole.update(compress(stems, simple), compress(ends, simple), chain.from_iterable(cut.values()))
        new = list(whole.difference(known))
        symbols, sizes = self.merger.merge(new)
        data, places = symbols.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        known.update(zip(new, [data[a:b] for a, b in zip([0, *places], places)]))
        known.update([(word, known[stem] + known[end]) for word, stem, end in compress(zip(rest, stems, ends), simple)])
        known.update([(word, b"".join([known[x] for x in pieces])) for word, pieces in cut.items()])
        coded = self.library.encode_batch([word.decode() for word in other], add_special_tokens=False)
        known.update((word, np.array(c.ids, dtype="<u4").tobytes()) for word, c in zip(other, coded))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        cut, special = [], set()
        for text in texts:
            raw = text.encode()
            low = raw.lower()
            if any(s in low for s in self.special):
                # Special strings are matched before lower-casing, so such texts keep their case.
                cut.append(raw.split())
                special.update(word for word in cut[-1] if any(s in word.lower() for s in self.special))
            else:
                cut.append(low.split())
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := set().union(*cut).difference(self.known):
            self._learn(new, special)
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents' tokens into sequences of `length`; one row per piece of a document.

    Columns: doc_id; start (the document's ids before the piece); ids (binary,
    little-endian unsigned 32-bit); doc_tokens (with the end id);
    sequence_id and offset (where the piece lies). `vocabulary` is the path of
    a `tokenizers` file, read on the driver. A null or empty text gives its end
    id alone. Every row is packed, repeated rows and null ids included; an
    empty table gives no pieces; other columns are ignored.
    """
    # Prepared once; every task gets a copy of its own.
    words, end = WordIds(Path(vocabulary).read_text(encoding="utf-8")), np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_groups(batch, size=500_000):
                ids = [x + end for x in words.encode(texts)]
                before = [at, *accumulate((len(x) // 4 for x in ids), initial=at)][1:]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([part] * len(ids), pa.int32()), pa.array(before[:-1], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "before", "ids"],
                )
                at = before[-1]

    coded = saved(docs.select("doc_id", "text").mapInArrow(released(encode), f"doc_id {id_type}, part int, before long, ids binary"), "token-ids")
    sizes = coded.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("n")).orderBy("part").collect()
    offsets = dict(zip([r["part"] for r in sizes], accumulate((r["n"] for r in sizes), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, part, before, ids in zip(*(c.to_pylist() for c in batch.columns)):
                start, place, n = 0, offsets[part] + before, len(ids) // 4
                while start < n:
                    size = min(n - start, length - place % length)
                    rows.append((doc_id, start, ids[4 * start : 4 * (start + size)], n, place // length, place % length))
                    start, place = start + size, place + size
            kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

    return coded.mapInArrow(released(cut), f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
