"""Fingerprints against the generalised Jaccard similarity they estimate."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitlane.llm import fingerprints


def jaccard(a: str, b: str) -> float:
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return (a & b).total() / (a | b).total() if a or b else 1.0


def made_up_docs(n: int) -> list[tuple]:
    """Invented texts of very different length, copies and odd ones."""
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    docs = [(i, " ".join(rng.choices(words, range(500, 0, -1), k=rng.choice([3, 40, 200, 800])))) for i in range(n)]
    return docs + [(n, docs[n - 1][1]), (n + 1, None), (n + 2, ""), (n + 3, "\n"), (n + 4, "日本語 é 𝔘𝔫𝔦")]


def test_likeness_estimates_jaccard_of_edited_texts(spark):
    docs = made_up_docs(300)
    rows = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, next_id string").repartition(6)
    got = {r["doc_id"]: r for r in fingerprints.edit_likeness(rows).collect()}
    assert len(got) == len(docs)
    texts = {i: t or "" for i, t in docs}
    off = []
    for i, text in texts.items():
        following = texts.get(i - 1, texts[max(texts)])
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        off += [r["near_edited"] - jaccard(text, edited), r["near_next"] - jaccard(text, following)]
        assert (r["fingerprint"] == got[i - 1]["fingerprint"]) == (r["near_next"] == 1.0) if i else True
    assert abs(sum(off)) / len(off) < 0.01
    assert (sum(x * x for x in off) / len(off)) ** 0.5 < 0.5 / fingerprints.SAMPLES**0.5
    assert got[299]["fingerprint"] == got[300]["fingerprint"] and got[301]["fingerprint"] == got[302]["fingerprint"]


@pytest.mark.parametrize(("a", "b"), [({"x": 1, "y": 5}, {"x": 4, "y": 2}), ({"x": 0.5}, {"x": 2.0}), ({"x": 3, "z": 1}, {"y": 3, "z": 2})])
def test_weighted_terms_collide_at_their_similarity(spark, a, b):
    """Many differently named copies of one pair of weighted sets; each gives SAMPLES trials."""
    rows = [(i, f"{term}{i}", float(a.get(term, 0)), float(b.get(term, 0))) for i in range(400) for term in {**a, **b}]
    terms = spark.createDataFrame(rows, "id long, term string, a double, b double")
    alike = fingerprints.fingerprints(terms, ["id"], "term", ["a", "b"]).agg(F.avg(fingerprints.likeness("a", "b"))).first()[0]
    want = sum(min(a.get(t, 0), b.get(t, 0)) for t in {**a, **b}) / sum(max(a.get(t, 0), b.get(t, 0)) for t in {**a, **b})
    assert abs(alike - want) < 0.02


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "b"), (1, None)], "doc_id long, text string")
    assert [(r["doc_id"], r["n_chars"], r["near_next"]) for r in fingerprints.edit_likeness(docs).collect()] == [(1, 1, 1.0)]
    assert fingerprints.edit_likeness(docs.limit(0)).count() == 0
