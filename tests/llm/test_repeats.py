"""Removal of repeated text against a search for every string of a hundred bytes."""

from __future__ import annotations

import hashlib
import random

from pitlane.llm import repeats


def brute(texts: dict) -> dict:
    seen, out = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.setdefault(data[p:p + 100], (i, p))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(rng: random.Random) -> list:
    """Invented texts that share passages of lengths around the limit, and odd ones."""
    word = lambda: "".join(rng.choices("abcdéß", k=rng.randint(1, 9)))
    passages = ["".join(rng.choices("xyz ", k=n)) for n in (98, 99, 100, 101, 102, 131, 132, 200, 700)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 300, "ab" * 300, "ab" * 200, " ".join(word() for _ in range(20_000))]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 4))]
        texts.append("".join(p + rng.choice(passages) for p in parts))
        if rng.random() < 0.4:
            copy = list(rng.choice(texts[9:]))
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "#"
            texts.append("".join(copy))
    rng.shuffle(texts)
    return texts


def test_equals_search_for_every_string(spark, monkeypatch):
    for seed, block, common in ((1, 20_000, 20_000), (2, 7, 20_000), (3, 20_000, 4)):
        monkeypatch.setattr(repeats, "BLOCK_ANCHORS", block)
        monkeypatch.setattr(repeats, "COMMON_ANCHORS", common)
        texts = dict(enumerate(made_up_texts(random.Random(seed))))
        docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, tie string")
        got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeats.without_repeats(docs).collect()}
        assert got == brute(texts)


def test_rows_without_or_with_repeated_ids(spark):
    a, b = "".join(random.Random(1).choices("abcdef", k=150)), "".join(random.Random(2).choices("abcdef", k=150))
    docs = spark.createDataFrame([(None, a), (1, a), (2, b), (2, b), (2, b + "x"), (3, "x" + b)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in repeats.without_repeats(docs).collect())
    assert got[:2] == [(0, 150, 0), (1, 150, 150)] and got[-1] == (3, 151, 150) and len(got) == 6
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_common_lines_in_many_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_ANCHORS", 4)
    monkeypatch.setattr(repeats, "BROADCAST_RUNS", 0)
    rng = random.Random(5)
    line, other = "".join(rng.choices("xyz ", k=120)), lambda: "".join(rng.choices("abcdefgh ", k=80))
    texts = {i: other() + line + other() for i in range(12)}
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in repeats.without_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert got == brute(texts)


def test_runs_that_overlap_or_touch_are_one(spark):
    rows = [(1, 0, 0, 300), (1, 0, 50, 150), (1, 0, 300, 400), (1, 0, 401, 501), (1, 0, 401, 501), (1, 7, 20, 120), (2, 0, 100, 200)]
    runs = spark.createDataFrame(rows, "doc long, tie long, begin long, end long")
    assert sorted(map(tuple, repeats.joined(runs).collect())) == [(1, 0, 0, 400), (1, 0, 401, 501), (1, 7, 20, 120), (2, 0, 100, 200)]


def test_no_task_compares_all_strings_of_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_ANCHORS", 20)
    largest, compare = [], type(spark.range(0)).sortWithinPartitions

    def watched(rows, *columns):
        largest.append(rows.groupBy("gram").count().agg({"count": "max"}).first()[0])
        return compare(rows, *columns)

    monkeypatch.setattr(type(spark.range(0)), "sortWithinPartitions", watched)
    rng, line = random.Random(4), "a line of sixty bytes that stands in each of these documents"
    other = lambda: "".join(rng.choices("abcdefgh ", k=150))
    texts = {i: other() + line + other() for i in range(200)} | {i: other() + line * 3 + other() for i in range(200, 260)}
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in repeats.without_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert got == brute(texts) and largest and max(largest) <= 20
