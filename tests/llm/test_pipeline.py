"""The whole corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from eventide.llm.tables import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA


def test_pipeline_drops_planted_faults_and_keeps_clean_documents(spark, scratch):
    # Invented texts: random words, so that no two documents resemble each other by chance.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 8))) for _ in range(3000)]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean = {i: make(rng.randint(90, 130)) for i in range(1, 151)}
    question = make(20)
    near = clean[2].split()
    near[50] = "changed"
    faults = {
        1001: clean[1],                                      # an exact copy
        1002: " ".join(near),                                # a near copy
        1003: f"{make(60)} {question} {make(40)}",           # holds a benchmark question
        1004: make(10),                                      # too short
        1005: " ".join([make(5)] * 20),                      # repeats itself
        1006: "",
        1007: None,
    }
    rows = [(i, t, "en", "web", len(t or "")) for i, t in (clean | faults).items()]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], BENCHMARK_SCHEMA).write.parquet(f"{scratch}/benchmark.parquet")

    kept = corpus_pipeline.run(spark, scratch).collect()
    ids = [r.doc_id for r in kept]
    assert len(ids) == len(set(ids))
    assert not set(ids) & set(faults)
    assert len(set(ids) & set(clean)) >= 0.95 * len(clean)
    assert all(r.text == clean[r.doc_id] for r in kept)
