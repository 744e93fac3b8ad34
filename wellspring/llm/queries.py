"""The corpus operations over the tables of one folder, each as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import (
    context_trees,
    decontamination,
    fingerprints,
    language,
    lexical_search,
    licences,
    near_duplicates,
    packing,
    quality_rules,
    site_lines,
    url_rules,
)
from wellspring.llm import token_counts as counts
from wellspring.llm.tables import read_corpus


#: Which parts of the web to keep.
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one fold, by the CRC-32 of its id; without an id it belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens."""
    return counts.count_tokens(read_corpus(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document."""
    return decontamination.find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return near_duplicates.near_duplicates(read_corpus(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; one document in four is held out of learning."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang", in_fold(4, 2).alias("held_out"))
    model = language.learn_languages(docs.where("not held_out"))
    found = language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that many pages of its site share."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_boilerplate(docs)


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements in each document."""
    return licences.find_licences(read_corpus(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    found = url_rules.judge_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, beside that of an edited text and the next document's."""
    return fingerprints.compare_with_edits(read_corpus(spark, data_dir, "documents"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is to a model that learned six documents in seven."""
    held_out = in_fold(7, 2)
    scored = context_trees.score_texts(read_corpus(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    pieces = packing.pack(read_corpus(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    judged = quality_rules.judge_quality(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.exists("failed", lambda name: name.isin([rule.name for rule in quality_rules.BASE_RULES]))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, base.alias("base_failed"), "kept", "failed")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return lexical_search.search(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
