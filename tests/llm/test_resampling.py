"""Importance resampling against a plain computation of every score."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pitlane.llm import resampling


def features(text) -> tuple[int, Counter]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def brute(docs, target, percent) -> dict:
    found = {i: features(text) for i, text in docs}
    s, t = Counter(), Counter()
    for _, buckets in found.values():
        s.update(buckets)
    for text in target:
        t.update(features(text)[1])
    whole_s, whole_t = s.total(), t.total()
    rows = {}
    for i, (n, buckets) in found.items():
        weight = sum(c * math.floor(1000 * math.log((t[b] + 1) * (whole_s + 10_000) / ((s[b] + 1) * (whole_t + 10_000)))) for b, c in buckets.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [buckets.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[:percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def made_up_docs(n: int) -> tuple[list, list]:
    """Invented texts, some near the target, and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "x" * 300, "A-b", "c{d"]
    docs = [(i * 7 - 50, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(n)]
    docs += [(-1001, None), (-1002, ""), (-1003, "one"), (-1004, "one two"), (-1005, " ".join(rng.choices(words, k=40_000)))]
    return docs, [" ".join(rng.choices(words[:40], k=50)) for _ in range(30)] + [None]


@pytest.mark.parametrize("percent", [5, 60, 100, 0])
def test_equals_plain_scores(spark, percent):
    docs, target = made_up_docs(900)
    rows = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string").repartition(7)
    got = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == brute(docs, target, percent) and len(got) == len(docs)


def test_repeated_and_missing_ids_are_defined(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text)] + [(1, text)] * 10 + [(2, text)] * 10, "doc_id long, text string")
    got = resampling.resample(docs, docs, 70).collect()
    assert len(got) == 21 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 15))
    assert [r["score"] for r in got if r["doc_id"] is None] == [None]
    assert resampling.resample(docs.limit(0), docs.limit(0)).count() == 0
