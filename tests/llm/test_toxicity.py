"""Toxicity: made-up documents with a few insulting sentences, odd texts, and held-out accuracy."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitlane.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


def test_labels_of_documents_teach_which_sentence_offends(spark):
    rng = random.Random(1)
    plain, rude = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"], ["grobnik", "snarflet"]  # invented insults
    rows, labels = [], []
    for i in range(300):
        sentences = [" ".join(rng.choices(plain, k=6)) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            sentences.insert(0, f"{rng.choice(plain)} {rng.choice(rude)} {rng.choice(plain)}")
        rows.append((i, ". ".join(sentences), "clash"))
        labels.append((i, int(i % 3 == 0)))
    labels += [(0, None), (None, 1), (1, 0), (9999, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [(1, "worda wordb. Then a SNARFLET came! wordc", "x"), (1, "worda wordb. wordc", None), (2, None, "x"), (3, "", "x"),
           (None, "...", "x"), (4, "wordd worde. " * 20000 + "grobnik", "x")]
    got = sorted(toxicity.score(spark.createDataFrame(new, SCHEMA), model).collect(), key=lambda r: -r["toxicity"]["score"])
    assert {r["doc_id"] for r in got[:2]} == {1, 4} and all(r["toxicity"]["score"] > 0.5 for r in got[:2])
    assert all(0 <= r["toxicity"]["score"] < 0.3 for r in got[2:])
    found = next(r for r in got[:2] if r["doc_id"] == 1)["toxicity"]["offending"]
    assert [(s["start"], s["sentence"]) for s in found] == [(12, "Then a SNARFLET came")]


def test_held_out_documents(spark, sf001):
    table = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{table}/labels.parquet")
    got = toxicity.document_toxicity(spark, table).join(labels, "doc_id").filter("held_out")
    toxic = F.col("toxic") == 1
    hit, false = got.agg(F.avg(F.when(toxic, F.col("predicted"))), F.avg(F.when(~toxic, F.col("predicted")))).first()
    assert hit > 0.6 and false < 0.03


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(none, model).count() == 0
    assert 0 < model.score("any text")[0] < 0.1
