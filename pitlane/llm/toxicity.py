"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A sentence is toxic with a probability that its words give. A document is toxic
if any of its sentences is (noisy-or). Fitting that to document labels teaches
the sentence scores, which then show where the offence lies. Only what a
sentence adds to the chance of any text counts, so long harmless texts do not
score higher than short ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint
from pitlane.llm.sizes import broadcast_if_small

SAMPLE_PER_LABEL = 8000
LEAST_DOCUMENTS = 2
TOXIC_FROM = 0.3
OFFENDING_FROM = 0.5
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
_HASH_RANGE = 1 << 30

SCORE_SCHEMA = "score double, offending array<struct<start: int, sentence: string, score: double>>"

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words, and of any sentence as such."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> tuple[float, list[tuple[int, str, float]]]:
        """The probability that any sentence of the whole text is toxic, and the sentences that likely are.

        A text without words scores like one harmless sentence.
        """
        weight, none = self.weights, 0.0
        base = _surprise(self.bias)
        total, offending = base, []
        for found in _SENTENCE.finditer(text or ""):
            z = sum([weight.get(w, none) for w in _WORD.findall(found[0].lower())]) + self.bias
            if z > self.bias:
                total += _surprise(z) - base
                if (p := 1 / (1 + math.exp(-z))) >= OFFENDING_FROM:
                    offending.append((found.start(), found[0].strip(), p))
        return -math.expm1(-total), offending


def _surprise(z: float) -> float:
    """Minus the logarithm of the chance that a sentence with log-odds ``z`` is harmless."""
    return z if z > 30 else math.log1p(math.exp(z))


def fit(words: np.ndarray, sentences: np.ndarray, documents: np.ndarray, toxic: np.ndarray, weigh: np.ndarray, vocabulary: int,
        steps: int = 150, rate: float = 0.3, support: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias by adaptive gradient steps on the noisy-or likelihood.

    ``words`` has word numbers and ``sentences`` the sentence of each,
    ``documents`` the document of each sentence. ``weigh`` says how many
    documents each sampled one stands for. A word keeps a weight only if
    more than ``support`` documents pull at it.
    """
    share, penalty = weigh / weigh.sum(), support / max(1, len(toxic))
    weights, bias = np.zeros(vocabulary), -5.0
    squares, bias_square = np.full(vocabulary, 1e-10), 1e-10
    for _ in range(steps):
        z = np.clip(bias + np.bincount(sentences, weights[words], len(documents)), -30, 30)
        counts = z >= bias
        base, base_slope = np.log1p(np.exp(bias)), 1 / (1 + np.exp(-bias))
        clean = np.exp(-base - np.bincount(documents, counts * (np.log1p(np.exp(z)) - base), len(toxic)))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-12), 1.0) * share
        slope = counts * pull[documents] / (1 + np.exp(-z))
        gradient = np.bincount(words, slope[sentences], vocabulary)
        bias_gradient = slope.sum() + base_slope * (pull.sum() - (counts * pull[documents]).sum())
        squares, bias_square = squares * 0.9 + gradient**2 * 0.1, bias_square * 0.9 + bias_gradient**2 * 0.1
        step = rate / (np.sqrt(squares) + 1e-5)
        weights = weights - step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        bias -= rate * bias_gradient / (math.sqrt(bias_square) + 1e-5)
        rate *= 0.98
    return weights, bias


def sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """About ``per_label`` documents of either label, drawn by a hash of their ids: text, toxic, stands_for."""
    labels = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    rates = [(r["toxic"], min(1.0, per_label / r["count"])) for r in labels.groupBy("toxic").count().collect()]
    rate = F.coalesce(*[F.when(F.col("toxic") == toxic, share) for toxic, share in rates], F.lit(1.0))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_HASH_RANGE)) < rate * _HASH_RANGE
    few = broadcast_if_small(labels.filter(drawn).withColumn("stands_for", 1 / rate), "label-sample")
    return docs.select("doc_id", F.col("text").cast("string")).join(few, "doc_id").select("text", "toxic", "stands_for")


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on a sample of the documents that ``labels`` (doc_id, toxic) covers.

    Words of fewer than ``LEAST_DOCUMENTS`` sampled documents are ignored.
    Without labels every text scores low.
    """
    drawn = checkpoint(sample(docs, labels, per_label).filter("text IS NOT NULL"), "toxicity-sample")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(sorted(set(_WORD.findall(text.lower()))), pa.string())], ["word"])

    counted = drawn.select("text").mapInArrow(distinct, "word string").groupBy("word").count()
    known = [r["word"] for r in counted.filter(F.col("count") >= LEAST_DOCUMENTS).select("word").orderBy("word").toLocalIterator()]
    number = {w: i for i, w in enumerate(known)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                found = [[number[w] for w in _WORD.findall(s.lower()) if w in number] for s in _SENTENCE.findall(text or " ")]
                out.append((np.array([i for s in found for i in s], np.int32).tobytes(), np.array([len(s) for s in found], np.int32).tobytes()))
            words, lengths = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(lengths, pa.binary()), batch.column(1), batch.column(2)],
                                             ["words", "lengths", "toxic", "stands_for"])

    rows = drawn.mapInArrow(encode, "words binary, lengths binary, toxic boolean, stands_for double").toArrow()
    if not len(rows):
        return ToxicityModel({}, -5.0)
    lengths = [np.frombuffer(b, np.int32) for b in rows["lengths"].to_pylist()]
    words = np.frombuffer(b"".join(rows["words"].to_pylist()), np.int32)
    documents = np.repeat(np.arange(len(lengths)), [len(x) for x in lengths])
    sentences = np.repeat(np.arange(len(documents)), np.concatenate(lengths))
    weights, bias = fit(words, sentences, documents, rows["toxic"].to_numpy(), rows["stands_for"].to_numpy(), len(known))
    return ToxicityModel({w: float(x) for w, x in zip(known, weights) if x}, float(bias))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``toxicity``: the score and the offending sentences with their places."""

    @F.pandas_udf(SCORE_SCHEMA)
    def toxicity(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "offending"])

    return docs.withColumn("toxicity", toxicity(F.col("text").cast("string")))


def held_out(folds: int = HELD_OUT_FOLDS, fold: int = HELD_OUT_FOLD):
    """Whether a document is kept from learning; one without an id always is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").filter(~held_out())
    found = F.col("toxicity.score")
    return score(docs, train(docs, labels)).select("doc_id", held_out().alias("held_out"), found.alias("score"),
                                                   (found >= TOXIC_FROM).cast("int").alias("predicted"))
