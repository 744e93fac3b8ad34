"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and is written as Parquet
before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.llm.decontamination import drop_contaminated
from wellspring.llm.language import keep_identified
from wellspring.llm.near_duplicates import keep_one_each
from wellspring.llm.packing import pack
from wellspring.llm.queries import vocabulary
from wellspring.llm.site_lines import without_boilerplate
from wellspring.llm.tables import read_corpus, saved


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that many pages of a site share."""
    return without_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the tokens of all documents into training sequences."""
    return pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("boilerplate", cut_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmarks", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the pieces of the packed sequences."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
