"""Odd documents that every corpus operation has to take."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, score double, ids string, component string, n long"


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, blank and long texts, ties, repeated rows and columns named as the operations name theirs."""
    long_text = "one two three four five six seven " * 20_000
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "Hello wörld, it's 12 o'clock."), (5, long_text), (5, long_text), (None, "no id here"), (None, None), (6, "x" * 100_000), (7, "a\n\nb   c   d\x85e"), (8, "Hello wörld, it's 12 o'clock.")]
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), 1, None, "x", None, 2) for (i, t), lang, source in zip(rows, ["en", None] * 6, ["s", "s", None] * 4)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
