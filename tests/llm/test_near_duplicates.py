"""Near-duplicates against a comparison of all pairs; components against a union of sets."""

from __future__ import annotations

import random

from pitlane.llm import components, near_duplicates


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(pairs, ids) -> dict:
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Invented families of edited copies around shared passages, and odd texts."""
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one two", "ONE\vtwo", "one two three", "É é", "é é", "w x y", "w x y"]
    passage = rng.choices(words, k=60)
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 120)) + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts.append(" ".join(rng.choices(words, k=30_000)))
    return texts + [texts[-1] + " more"]


def check(spark, texts) -> None:
    rows = [(i * 3 % 1009, t, "clash") for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t, _ in rows}
    pairs = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[a] and sets[b]]
    want = brute_components(pairs, sets)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(got) == len(rows)


def test_groups_equal_those_of_all_pairs(spark):
    check(spark, made_up_texts(random.Random(1)))


def test_groups_cut_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    check(spark, made_up_texts(random.Random(2)))


def test_rows_without_or_with_repeated_ids(spark):
    a, b = "a b c d e f g h", "p q r s t u v w"
    rows = [(None, a), (None, a), (4, a), (2, a), (2, b), (9, b), (7, None), (7, "x")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 0, True), (2, 2, True), (2, 2, True), (4, 2, False), (7, 7, True), (7, 7, True), (9, 2, False)]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(900, i) for i in range(700, 760)] + [(5, 5), (None, 3), (3, 4), (4, 3)]
    edges += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)]
    real = [e for e in edges if None not in e and e[0] != e[1]]
    want = brute_components(real, {i for e in real for i in e})
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["id"]: r["component"] for r in got} == want and len(got) == len(want)
