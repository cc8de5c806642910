"""The corpus pipeline: every stage on the test tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns and dict(out.dtypes) == dict(docs.dtypes)
        docs = corpus_pipeline.checkpoint(out, name)
        kept = {r["doc_id"] for r in docs.collect()}
        assert kept <= left and len(kept) > 0.85 * len(left), name
        left = kept
    assert {r["doc_id"] for r in corpus_pipeline.pack_sequences(spark, docs, sf001).collect()} == left


def test_odd_rows(spark, sf001):
    rows = [(None, None, None, None, None), (1, "", "en", "x", 0), (2, "the race is on", "en", None, 14), (2, "the race is on", "en", None, 14),
            (3, "the race is on", None, "x", None), (None, "le tour est fini", "fr", "x", 1), (4, "12 34", "en", "x", 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for empty in (docs.limit(0), docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, empty, sf001).columns == docs.columns
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf001).collect()
    assert sorted((r["doc_id"] or 0, r["lang"]) for r in kept) == [(0, "fr"), (2, "en"), (2, "en"), (3, "en")]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, sf001).filter("doc_id = 3").count() == 0


def test_whole_run_packs_what_the_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.checkpoint(stage(spark, docs, sf0001), name)
    packed = corpus_pipeline.run(spark, sf0001).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()}
    assert all(r["offset"] + r["length"] <= 2048 for r in packed)


def test_very_short_benchmark_items_drop_nothing(spark, tmp_path):
    spark.createDataFrame([(1, "Yes"), (2, "what is the capital of France")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes it is", "en", "x", 9), (2, "What is the capital of France? Paris", "en", "x", 36)], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [1]
