"""Scoring texts with context-tree weighting over bytes.

A text is a sequence of lower-case words and an end mark. It is coded byte by
byte, each byte as eight binary choices, given up to DEPTH bytes before it.
For every choice the estimates of Krichevsky and Trofimov at all depths of
context are mixed with the weights of the context tree, so that each context
is used as deep as the learned text supports.

What a text adds to its score at one byte depends on that byte and its
context alone, so it is computed once per distinct sequence of bytes in the
corpus. The frequent sequences and words are looked up in memory while a text
is read; what is not among them is joined with the tables of all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.llm.tables import saved, text_groups

#: Bytes of context.
DEPTH = 5
#: Words and byte sequences that each task holds in memory while it reads texts.
FREQUENT_WORDS, FREQUENT_SEQUENCES = 400_000, 4_000_000
#: Distinct entries that a task gathers before it hands them on.
GATHERED = 4_000_000


def tokens(text: str) -> list[bytes]:
    """Words in lower case (A-Z), then the end of the text as an empty word."""
    return [*text.encode().lower().split(), b""]


def byte_sequences(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence for each byte of each text, number of bytes of each text); a space ends each token.

    A sequence is the nearest byte of context, the next nearest and so on,
    then the byte itself, packed into a number from the highest byte down.
    Before a text come spaces.
    """
    bodies = [b" " * DEPTH + b" ".join(said) + b" " for said in texts]
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8).astype(np.int64)
    packed = data.copy()
    for back in range(1, DEPTH + 1):
        packed[back:] |= data[:-back] << 8 * (DEPTH + 1 - back)
    sizes = np.fromiter(map(len, bodies), dtype=np.int64, count=len(bodies))
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(data), dtype=bool)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return packed[inside], sizes - DEPTH


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): every distinct token, with its count in documents where column learn is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            learn = batch.column("learn").to_pylist()
            for first, texts in text_groups(batch):
                for i, text in enumerate(texts, first):
                    found.update(tokens(text) if learn[i] else dict.fromkeys(tokens(text), 0))
                if len(found) > GATHERED // 4:
                    yield rows()
                    found = Counter()
        yield rows()

    return docs.select("text", "learn").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_sequences(docs: DataFrame) -> DataFrame:
    """(sequence, n): every distinct byte sequence, with its count in documents where column learn is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            learn = np.array(batch.column("learn").to_pylist(), dtype=np.int64)
            for first, texts in text_groups(batch):
                sequences, sizes = byte_sequences([tokens(text) for text in texts])
                # The lowest bit tells learned from other text, so one sort counts both.
                marked, n = np.unique(sequences << 1 | np.repeat(learn[first : first + len(texts)], sizes), return_counts=True)
                found.append((marked >> 1, n * (marked & 1)))
                held += len(n)
                if held > GATHERED:
                    yield _summed(found)
                    found, held = [], 0
        if found:
            yield _summed(found)

    return docs.select("text", "learn").mapInArrow(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n"))


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sequences, at = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True)
    n = np.bincount(at, weights=np.concatenate([n for _, n in found])).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(sequences), pa.array(n)], ["sequence", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift; exact to about 1e-10 for x of 0.5 and more."""
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3) + np.log(x + 4) + np.log(x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def tree_log_probabilities(sequences: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence's last byte after the others, from the counts of all of them.

    The sequences share their nearest byte of context, which is the root. A
    context that was never learned adds nothing: its parent's estimate holds.
    """
    byte, total = sequences & 0xFF, np.zeros(len(sequences))
    for bit in range(8):
        chosen = byte >> (7 - bit) & 1
        prefix = 1 << bit | byte >> (8 - bit)
        levels = []
        for depth in range(1, DEPTH + 1):
            _, first, node = np.unique(sequences >> 8 * (DEPTH + 1 - depth) << 8 | prefix, return_index=True, return_inverse=True)
            ones = np.bincount(node, weights=counts * chosen, minlength=len(first))
            levels.append((node, first, np.bincount(node, weights=counts, minlength=len(first)) - ones, ones))
        log_tree, weights = None, []
        for depth in reversed(range(DEPTH)):
            node, first, zeros, ones = levels[depth]
            own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
            if log_tree is None:
                log_tree, share = own, np.ones(len(own))
            else:
                parents = node[levels[depth + 1][1]]
                below = np.bincount(parents, weights=log_tree, minlength=len(own))
                share = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
                log_tree = np.logaddexp(own, below) - np.log(2)
            weights.append(share)
        mixed = None
        for depth, share in zip(reversed(range(DEPTH)), weights):
            node, _, zeros, ones = levels[depth]
            estimate = ((np.where(chosen, ones[node], zeros[node]) + 0.5) / (zeros + ones + 1)[node])
            if mixed is None:
                mixed = estimate
            else:
                mixed = np.where(unseen, estimate, share[node] * estimate + (1 - share[node]) * mixed)
            unseen = (zeros + ones)[node] == 0
        total += np.log10(mixed)
    return total


def weigh_sequences(sequences: DataFrame) -> DataFrame:
    """`sequences` (sequence, n) with log_p: log10 of the probability of the last byte after the others.

    Sequences with the same nearest byte of context make up one tree. Its size
    follows the number of distinct sequences of DEPTH + 1 bytes, not that of texts.
    """

    def weigh(tree: pd.DataFrame) -> pd.DataFrame:
        return tree.assign(log_p=tree_log_probabilities(tree["sequence"].to_numpy(), tree["n"].to_numpy(dtype=np.float64)))

    root = F.shiftright("sequence", 8 * DEPTH).alias("root")
    return sequences.groupBy(root).applyInPandas(weigh, "sequence long, n long, log_p double")


def most_frequent(table: DataFrame, room: int) -> pa.Table:
    """The rows with the highest n: as many whole steps of n as fit into `room` rows."""
    least = None
    for row in table.groupBy("n").count().orderBy(F.desc("n")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["n"]
    return table.where(F.lit(False) if least is None else F.col("n") >= least).toArrow()


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model of those where `learn` is true.

    Columns: doc_id; n_tokens (words and the end); n_known (tokens seen in
    learned texts); train_tokens; base_score (log10 probability with word
    counts, each raised by one); score (log10 probability by context-tree
    weighting); bits_per_byte (code length per byte, each token's end
    included). A null text counts as empty: its end alone. Where `learn` is
    null the text is not learned. Each row gives one row; other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = saved(count_words(docs), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    words = words.withColumn("log_p", F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1))))
    sequences = saved(weigh_sequences(count_sequences(docs)), "byte-sequences")
    usual = most_frequent(words, FREQUENT_WORDS)
    listed, word_n, word_p = usual["word"].to_pylist(), usual["n"].to_numpy(), usual["log_p"].to_numpy()
    usual = most_frequent(sequences, FREQUENT_SEQUENCES).sort_by("sequence")
    # A last entry that no sequence equals keeps every lookup within the table.
    keys, key_p = np.append(usual["sequence"].to_numpy(), np.iinfo(np.int64).max), np.append(usual["log_p"].to_numpy(), 0.0).astype(np.float32)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = {"row": pa.int64(), "n_tokens": pa.int64(), "n_bytes": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64(), "words": pa.list_(pa.binary()), "sequences": pa.list_(pa.int64())}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, row = {w: i for i, w in enumerate(listed)}, TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in text_groups(batch):
                said = [tokens(text) for text in texts]
                found, sizes = byte_sequences(said)
                at = np.searchsorted(keys, found)
                known, log_p = keys[at] == found, key_p[at]
                rows, start = [], 0
                for spoken, size in zip(said, sizes.tolist()):
                    own = slice(start, start + size)
                    places = np.fromiter(map(index.get, spoken, repeat(-1)), dtype=np.int64, count=len(spoken))
                    inside = places[places >= 0]
                    rest = [spoken[i] for i in np.flatnonzero(places < 0)]
                    base, score = word_p[inside].sum(), log_p[own].sum(where=known[own], dtype=np.float64)
                    rows.append((row, len(spoken), size, int((word_n[inside] > 0).sum()), float(base), float(score), rest, found[own][~known[own]]))
                    row, start = row + 1, start + size
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), fields.values())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), *columns], ["doc_id", *fields])

    schema = f"doc_id {id_type}, row long, n_tokens long, n_bytes long, n_known long, base_score double, score double, words array<binary>, sequences array<long>"
    partly = saved(docs.mapInArrow(read, schema), "partly-scored")
    more_words = partly.select("row", F.explode("words").alias("word")).join(words, "word").groupBy("row")
    more_words = more_words.agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum("log_p").alias("more_base"))
    more_sequences = partly.select("row", F.explode("sequences").alias("sequence")).join(sequences, "sequence").groupBy("row").agg(F.sum("log_p").alias("more_score"))
    sums = partly.drop("words", "sequences").join(more_words, "row", "left").join(more_sequences, "row", "left")
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return sums.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
