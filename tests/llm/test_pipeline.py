"""The corpus pipeline over small tables.  All texts and addresses are made up for the test."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from restlake.llm import bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, texts):
    passage = " ".join(f"test{i}" for i in range(12))
    tables = {"documents": ([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], DOCUMENTS),
              "benchmark": ([(1, passage)], "item_id long, text string"), "labels": ([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    ranks = bpe.load_ranks(bpe.default_ranks())
    decoded = bpe.decode(corpus_pipeline.run(spark, str(folder)), ranks, ["doc_id", "ids"]).select("row.doc_id", "data")
    return {r.doc_id: bytes(r.data).decode() for r in decoded.collect()}


def test_each_stage_takes_effect_and_clean_texts_stay(spark, tmp_path):
    clean = {i: f"Clean text {chr(97 + i)} about rivers and hills, number {chr(97 + i)}." for i in range(8)}
    passage = " ".join(f"test{i}" for i in range(12))
    texts = {**clean, 20: clean[3], 21: None, 22: f"Before. {passage}! After all.", 23: "Please write to jane.doe@mail.example.org today."}
    assert run(spark, tmp_path, texts) == {**clean, 21: "", 22: "Before. ! After all.", 23: "Please write to [email] today."}


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, {}) == {}
