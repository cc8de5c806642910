"""Decontamination: planted, changed and unrelated texts, against plain substring search."""

from __future__ import annotations

from pitlane.llm import decontamination

ITEM = "On lap 12 Maria led the long race by 30 seconds, and then Maria stopped near the old gate with 12 spare tyres left."


def found(spark, texts, items=((1, ITEM), (2, "too short"), (3, None), (None, ITEM), (1, ITEM))) -> dict:
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, window string")
    bench = spark.createDataFrame(list(items), "item_id long, text string")
    return {r["doc_id"]: r for r in decontamination.leaks(docs, bench).collect()}


def test_copies_and_changed_questions_are_found(spark):
    changed = ITEM.replace("Maria", "Petra").replace("12", "47").replace("30 seconds", "8 minutes")
    torn = ITEM.replace("12 spare", "99 spare").replace("then Maria", "then Bruno").replace("12 Maria", "4 Petra")
    clean = "On the other day nobody led anything at all, and the gate was shut while the crowd waited for 12 cars."
    got = found(spark, ["some words before " + ITEM + " and after", changed, torn, clean, None, "", "Word " * 40, "filler " * 30000 + ITEM])
    assert set(got) == {0, 1, 7}
    assert got[0]["exact"] and got[7]["exact"] and not got[1]["exact"]
    assert got[0]["share"] == 1
    assert {(s["item"], s["doc"]) for s in got[1]["slots"]} >= {("maria", "petra"), ("12", "47"), ("30", "8"), ("seconds", "minutes")}


def test_every_planted_passage_of_the_tables_is_found(spark, sf001):
    read = lambda t: spark.read.parquet(f"{sf001}/{t}.parquet").collect()
    items = {r["item_id"]: r["text"] for r in read("benchmark")}
    want = {(d["doc_id"], i) for d in read("documents") for i, text in items.items() if text in d["text"]}
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.document_leaks(spark, sf001).collect()}
    assert want and got == want


def test_copies_in_another_case_are_found(spark):
    item = "Yesterday Maria Lopez met Peter Braun in Vienna and Bruno Kraus in Graz before Anna Weber left Linz for Rome."
    got = found(spark, ["so " + item.lower(), item.upper() + " YES", item], [(1, item)])
    assert {i: (r["share"], r["exact"]) for i, r in got.items()} == {0: (1, True), 1: (1, True), 2: (1, True)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [(1, "What is the capital of France?"), (2, "日本で一番高い山は何ですか"), (3, "12 34 56 78 90 11 22 33 44 55"), (4, "?!")]
    texts = ["Q: what is the capital of France? Paris.", "What is the capital of Spain?", "問題:日本で一番高い山は何ですか。富士山", "日本の山",
             "then 12 34 56 78 90 11 22 33 44 55 came", "10 20 30 40 50 60 70 80 90 99", "!"]
    assert {i: r["item_id"] for i, r in found(spark, texts, items).items()} == {0: 1, 2: 2, 4: 3}


def test_long_runs_of_long_items_are_found(spark):
    item = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    texts = [" ".join(["so", *item[a:b], "end"]) for a, b in ((100, 113), (100, 112), (280, 300))]
    assert set(found(spark, texts, [(1, " ".join(item))])) == {0, 2}


def test_empty_tables(spark):
    assert found(spark, ["some text"], ()) == {} == found(spark, [])
