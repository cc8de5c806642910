"""Language identification: codes, held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.llm import language


@pytest.mark.parametrize("languages", [2, 4, 5, 12, 60])
def test_codewords_are_apart(languages):
    code = language.codewords(languages)
    distance = (code.shape[1] - code @ code.T) / 2 + 1e9 * np.eye(languages)
    assert distance.min() >= max(1, 2 ** (languages - 2) if languages <= 5 else 5)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, sf001).join(docs, "doc_id").filter("held_out")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_rows(spark):
    rows = [(i, t, lang, "clash") for i, (t, lang) in enumerate(
        [("the race is on and the lap was long", "en"), ("le tour est fini et la course aussi", "fr")] * 10
        + [(None, "en"), ("", "fr"), ("12 34 !!", "en"), ("the lap", None), ("the race " * 30000, "en")])]
    docs = spark.createDataFrame([*rows, (None, "le tour", "fr", "clash")], "doc_id long, text string, lang string, score string")
    out = {r["doc_id"]: r["language"] for r in language.identify(docs, language.train(docs)).collect()}
    assert [out[i]["lang_pred"] for i in (20, 21, 22)] == ["und"] * 3
    assert [out[i]["lang_pred"] for i in (0, 1, 23, 24, None)] == ["en", "fr", "en", "en", "fr"]
    assert all(0 <= r["score"] <= 1 for r in out.values())


def test_a_filter_on_the_language_predicts_once(spark):
    docs = spark.createDataFrame([(1, "the race is on", "en"), (2, "le tour est fini", "fr")], "doc_id long, text string, lang string")
    found = language.identify(docs, language.train(docs)).filter("language.score >= 0.5").select("doc_id", "language.lang_pred")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(tuple, found.collect())) == [(1, "en"), (2, "fr")]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(none)
    assert language.identify(none, model).count() == 0
    assert model.predict("any text") == ("und", 0.0, True)
    one = spark.createDataFrame([(1, "only one", "en")], none.schema)
    assert language.train(one).predict("any text")[:2] == ("en", 1.0)
