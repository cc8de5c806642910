"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from pitlane.llm import collocations


def brute(rows, longest, least, best) -> set:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + size])) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    held = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    rows = []
    for (lang, phrase), a in held.items():
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        longer = (b for (other, whole), b in held.items() if other == lang and len(whole) > len(phrase)
                  and any(whole[i:i + len(phrase)] == phrase for i in range(len(whole))))
        if not any(100 * b >= 50 * a for b in longer):
            rows.append((lang, -score, -a, " ".join(phrase), left, right))
    out, place = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(rows, key=lambda r: (*r[:3], r[3].encode())):
        place[lang] += 1
        if place[lang] <= best:
            out.add((lang, place[lang], phrase, -a, left, right, totals[lang], -score))
    return out


def made_up_texts() -> list[tuple]:
    """Invented texts with set phrases, repeated words, several languages and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Été", "été", "XY", "xy"]
    rows = [(None, None), ("en", ""), (None, ".,;"), ("en", "a a a a a a a a a a a a a a"), ("x", "  b\x85c ")]
    for i in range(150):
        text = []
        for _ in range(rng.randint(0, 60)):
            text.append(rng.choice([rng.choice(words), "new york", "New York city", "a b c d", rng.choices(words, range(44, 0, -1))[0]]))
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(t + rng.choice([" ", " ", "  ", "\t", ". ", "\r\n"]) for t in text)))
    return rows * 2


@pytest.mark.parametrize(("longest", "numbered"), [(3, collocations.NUMBERED), (4, 30), (3, 0)])
def test_equals_plain_counts(spark, longest, numbered):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").repartition(5)
    got = collocations.collocations(docs, longest=longest, least=6, best=60, most_numbered=numbered).collect()
    assert {tuple(r) for r in got} == brute(rows, longest, 6, 60) and len(got) > 60


def test_crowded_tiles_and_sparse_pairs_are_counted_alike():
    rng = np.random.default_rng(1)
    first, second = (np.concatenate([rng.integers(0, 900, 300_000), rng.integers(0, 2**20, 5_000)]) for _ in range(2))
    keys, counts = collocations.tally(first, second)
    want = np.unique(first << 32 | second, return_counts=True)
    order = np.argsort(keys)
    assert (keys[order] == want[0]).all() and (counts[order] == want[1]).all()


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
