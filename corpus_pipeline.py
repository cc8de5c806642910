"""From raw documents to packed training sequences, one stage after the other.

Every stage reads all documents that its predecessor kept, and its result is
written before the next one starts, so a run can be inspected after each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint
from pitlane.llm import decontamination, language, near_duplicates, packing, surrogates
from pitlane.llm.sizes import broadcast_if_small

LEAST_LANGUAGE_SCORE = 0.5
#: Shorter benchmark items, such as "Yes", stand in texts that never saw the benchmark.
LEAST_LEAKED_WORDS = 4


def without(docs: DataFrame, ids: DataFrame, purpose: str) -> DataFrame:
    """The documents whose doc_id is not among ``ids``; rows without an id stay."""
    return docs.join(broadcast_if_small(ids.select("doc_id").distinct(), purpose), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: without letters, or torn between languages.

    A missing ``lang`` is filled in. Without any labelled document nothing can
    be recognised and only texts without letters go.
    """
    model = language.train(docs)
    found = language.identify(docs, model)
    known = F.col("language.score") >= LEAST_LANGUAGE_SCORE if model.languages else F.col("text").rlike(r"\p{L}")
    filled = F.coalesce("lang", F.nullif("language.lang_pred", F.lit(language.UNDETERMINED)))
    return found.filter(known).withColumn("lang", filled).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest doc_id.

    Rows that repeat a doc_id are one document and stay or go together.
    """
    return without(docs, near_duplicates.near_duplicates(docs).filter("NOT kept"), "repeated-documents")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table, unless the item is too short to tell."""
    found = decontamination.leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(docs, found.filter(F.col("item_size") >= LEAST_LEAKED_WORDS), "leaks")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets; no document goes."""
    return surrogates.pseudonymise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
