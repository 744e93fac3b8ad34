"""Byte-pair merging of many words at once, on ragged numpy arrays.

All words lie end to end in one array of symbols. In each round every word
applies its own lowest-ranked pair, at all places where that pair occurs;
words without a mergeable pair are finished. Because each merge of a
vocabulary makes a symbol of its own, a new symbol can only take part in
later merges, so the result equals merging one pair at a time.
"""

from __future__ import annotations

import json

import numpy as np

NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters, spare = {b: chr(b) for b in shown}, 0x100
    for b in range(256):
        if b not in letters:
            letters[b] = chr(spare)
            spare += 1
    return [letters[b] for b in range(256)]


class PairMerger:
    """The merges of one vocabulary file of the `tokenizers` library."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        if model["type"] != "BPE" or len(np.unique(made)) != len(made):
            raise ValueError("a byte-level BPE vocabulary is needed in which each merge makes a symbol of its own")
        letters = byte_letters()
        self.base = max(vocab.values()) + 1
        self.first = np.array([vocab[x] for x in letters], dtype=np.int32)
        self.last = np.array([vocab[x + suffix] for x in letters], dtype=np.int32)
        # The narrowest type that holds a pair is the quickest to search.
        self.wide = np.uint32 if self.base <= 2**16 else np.uint64
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], dtype=self.wide)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        # Ranks of all pairs of bytes, within a word and at its end.
        self.inner, self.closing = (self._rank(np.repeat(self.first, 256), np.tile(x, 256)) for x in (self.first, self.last))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(self.wide) * self.wide(self.base) + right.astype(self.wide)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], np.int32(NO_PAIR))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(symbols of all words end to end, number of symbols of each word)."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, owner = self.first[data], np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ends = np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[data[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        # rank[i] is that of the pair (i, i + 1); the last symbol of a word has none.
        rank = np.full(len(symbols), NO_PAIR, dtype=np.int32)
        pairs = data[:-1].astype(np.int32) * 256 + data[1:]
        rank[:-1] = self.inner[pairs]
        before = ends[ends > 0] - 1
        rank[before] = self.closing[pairs[before]]
        rank[ends] = NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            if (finished := lowest == NO_PAIR).any():
                done.append((owner[finished], symbols[finished]))
                rest = ~finished
                symbols, owner, rank, lowest = symbols[rest], owner[rest], rank[rest], lowest[rest]
                continue
            at = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" the pairs overlap: every second one applies.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            rank[at] = rank[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            stale = np.concatenate([at, np.maximum(at - 1, 0)])
            stale = stale[stale < len(symbols) - 1]
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self._rank(symbols[stale], symbols[stale + 1])
            rank[np.flatnonzero(np.r_[owner[1:] != owner[:-1], True])] = NO_PAIR
        owners = np.concatenate([np.empty(0, dtype=np.int64), *(o for o, _ in done)])
        order = np.argsort(owners, kind="stable")
        merged = np.concatenate([np.empty(0, dtype=np.int64), *(s for _, s in done)])[order]
        return merged, np.bincount(owners, minlength=len(words))
