"""Token counts and packing against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wellspring.llm.byte_pairs import PairMerger
from wellspring.llm.packing import WordIds, pack
from wellspring.llm.token_counts import TokenCounter, count_tokens


def made_up_texts() -> list[str]:
    """Random mixtures of white space, special strings and letters of many scripts."""
    rng = random.Random(7)
    bits = [" ", "  ", "\n", "\t ", "the", "The", "ing", "'s", "DON'T", "12", "3.5", "é", "É", "ñandú", "ß", "Σ", "ΟΔΟΣ", "日本", "é", " ", "\x85", "😀", "aaaa", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "İ", "!!", "—"]
    return ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(3000)]


def test_token_counts_equal_the_library(vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    texts = made_up_texts()
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(open(path, encoding="utf-8").read()).counts(texts) == want


def test_word_ids_equal_the_library(vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    texts = made_up_texts()
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    got = WordIds(open(path, encoding="utf-8").read()).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == want


def test_words_of_many_texts_are_learned_together(vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    rng = random.Random(8)
    # Made-up words of letters that need no normalization, some with capitals, digits or closing marks.
    texts = [" ".join("".join(rng.choices("abceéñßÉȺİ", k=rng.randrange(1, 9))) + rng.choice(["", "", ".", "?!", "'s", "3,"]) for _ in range(40)) for _ in range(50)]
    words = WordIds(open(path, encoding="utf-8").read())
    checked, plain = [], words.plain
    words.plain = lambda text: checked.append(text) or plain(text)
    got = words.encode(texts)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == want
    assert len(checked) == 1


def test_vocabularies_of_another_kind_are_refused(vocabularies):
    byte_level, word_level = (open(os.path.join(vocabularies, n), encoding="utf-8").read() for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    with pytest.raises(ValueError):
        TokenCounter(word_level)
    with pytest.raises(ValueError):
        WordIds(byte_level)


def test_merging_no_words(vocabularies):
    merged, sizes = PairMerger(open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8").read()).merge([])
    assert len(merged) == len(sizes) == 0


def test_counts_of_odd_documents(odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = count_tokens(odd_docs, path).collect()
    texts = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    want = [(i, len(t.encode()), n, n > 1024) for i, t in texts for n in [len(library.encode(t, add_special_tokens=False).ids)]]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(no_docs, path).count() == 0


def test_packing_loses_and_pads_nothing(odd_docs, no_docs, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack(odd_docs.repartition(3), path, length=64).collect()
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    filled = []
    for k in sorted(by_sequence):
        at = 0
        for offset, size in sorted(by_sequence[k]):
            assert offset == at and size > 0
            at += size
        filled.append(at)
    assert set(filled[:-1]) == {64} and 0 < filled[-1] <= 64
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id <> 5").collect()}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), dtype="<u4").tolist()
        assert ids == [*library.encode(text, add_special_tokens=False).ids, 1] and own[0]["doc_tokens"] == len(ids)
    assert pack(no_docs, path).count() == 0
