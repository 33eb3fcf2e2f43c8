"""All stages of the corpus pipeline over small tables. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi", "lo", "mu") for b in ("", "n", "st", "ra", "li", "que", "to", "ver", "mi")]


def text(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_every_stage_takes_effect(spark, tmp_path):
    leaked = text(900, 30)
    rows = [(k, text(k)) for k in range(40)] + [
        (100, text(0)), (101, text(1)), (102, text(102) + " " + leaked + " " + text(103)), (103, text(104) + " Mail ann.lee@corp.example.com now"),
        (104, "a " * 300), (105, None), (106, "")]
    docs = spark.createDataFrame([(i, t, len(t or ""), 7, "x") for i, t in rows], "doc_id long, text string, n_chars long, n_entities int, _hash string")
    tables = {"documents": docs, "labels": spark.createDataFrame([(k, 1) for k in range(12)] + [(104, 0)], "doc_id long, quality int"),
              "benchmark": spark.createDataFrame([("b1", leaked)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, str(tmp_path))
        assert done.columns == docs.columns, name
    replaced = {r.doc_id: r for r in corpus_pipeline.replace_private(spark, docs, "").collect()}
    assert "ann.lee" not in replaced[103].text and replaced[103].n_chars == len(replaced[103].text)
    assert (replaced[103].n_entities, replaced[103]["_hash"], replaced[105].text) == (7, "x", None)
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(40)) | {103}
    assert all(r.n_tokens == len(r.ids) > 0 for r in got.values())
