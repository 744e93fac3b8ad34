"""The whole corpus pipeline over odd tables and over empty ones."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.conftest import scratch


def test_pipeline_packs_whole_documents(spark, data_root, vocabularies):
    folder = f"{data_root}/odd"
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset").collect()
    ids = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in pieces:
        length = len(r["ids"]) // 4
        sequences[r["sequence_id"]].append((r["offset"], length))
        documents[r["doc_id"], r["doc_tokens"]].append((r["start"], length))
    assert pieces and {i for i, _ in documents} <= ids
    for runs, total in [*((s, None) for s in sequences.values()), *((d, n) for (_, n), d in documents.items())]:
        end = 0
        for start, length in sorted(runs):
            assert start == end
            end += length
        assert end <= 2048 if total is None else end == total


def test_pipeline_takes_empty_tables(spark, data_root, vocabularies):
    folder = scratch()
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
