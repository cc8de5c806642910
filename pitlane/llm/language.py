"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. One linear classifier per bit
predicts it from the document's hashed letter trigrams, and the language whose
codeword loses least against the bits' margins wins. A few wrong bits are thus
corrected, and a runner-up that loses hardly more marks the document ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1500
FEATURES = 4096
MAX_EXHAUSTIVE = 5
AMBIGUOUS_MARGIN = 0.2
HELD_OUT_FOLDS = 5
_HASH_RANGE = 1 << 30

PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"

#: Letters stay; every other ASCII byte counts as a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _buckets(codes: np.ndarray) -> np.ndarray:
    """The hash bucket of each run of three bytes."""
    codes = codes.astype(np.uint32)
    grams = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B)) + codes[2:] * np.uint32(0xC2B2AE35)
    return (grams >> np.uint32(20)).astype(np.int64)


#: Three spaces say nothing about a language.
_SPACES = _buckets(np.full(3, 32, np.uint8))


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of the hashed byte trigrams of the whole lower-cased text."""
    letters = f"  {text.lower()}  ".encode("utf-8", "replace").translate(_LETTERS)
    counts = np.bincount(_buckets(np.frombuffer(letters, np.uint8)), minlength=FEATURES)
    counts[_SPACES] = 0
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to ``MAX_EXHAUSTIVE`` languages get every way to split them in two.
    More get a random code, the best separated of fifty drawn with a fixed seed.
    """
    if languages <= MAX_EXHAUSTIVE:
        splits = range(1, 1 << max(0, languages - 1))
        return np.array([[1 if language and s >> (language - 1) & 1 else -1 for s in splits] for language in range(languages)],
                        np.float32).reshape(languages, -1)
    bits, rng = int(10 * np.ceil(np.log2(languages))), np.random.default_rng(7)
    best, apart = None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], np.float32), (languages, bits))
        same = code @ code.T - 2 * bits * np.eye(languages)
        closest = (bits - same.max()) / 2
        if closest > apart and (np.abs(code.sum(0)) < languages).all():
            best, apart = code, closest
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords and the weights of the bits' classifiers."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether a second language comes close."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        margins = np.append(trigram_profile(text), np.float32(1)) @ self.weights
        losses = np.logaddexp(0, -self.code * margins).sum(1)
        shares = np.exp(losses.min() - losses)
        shares /= shares.sum()
        best = int(shares.argmax())
        near = np.delete(shares, best) > shares[best] - AMBIGUOUS_MARGIN
        return self.languages[best], float(shares[best]), bool(near.any())


def fit(x: np.ndarray, languages: list[str], steps: int = 250, penalty: float = 1e-5) -> LanguageModel:
    """Logistic regression of every codeword bit, all bits at once, by accelerated gradient descent.

    ``x`` has a profile and a closing 1 in each row. Languages weigh alike,
    however many documents each has.
    """
    names, which, n = np.unique(np.array(languages, str), return_inverse=True, return_counts=True)
    code = codewords(len(names))
    wanted, share = code[which], (1 / (n[which] * len(names)))[:, None].astype(np.float32)
    weights = ahead = np.zeros((x.shape[1], code.shape[1]), np.float32)
    for step in range(steps if code.shape[1] else 0):
        pull = -wanted * share / (1 + np.exp(np.clip(wanted * (x @ ahead), -30, 30)))
        moved = ahead - 2 * (x.T @ pull + penalty * ahead)  # rows have a squared length of 2, the curvature is at most 1/2
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return LanguageModel([str(name) for name in names], code, weights)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language (columns doc_id, text, lang).

    The sample is drawn by a hash of the document, so a rerun draws the same
    one. Rows without a language or without text are not learned from.
    """
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_HASH_RANGE))
    rows = labelled.select(F.col("text").cast("string"), "lang", drawn.alias("at")).filter(F.col("lang").isNotNull())
    found = rows.groupBy("lang").count().collect()
    if not found:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    below = F.create_map(*[F.lit(v) for r in found
                           for v in (r["lang"], int(_HASH_RANGE * min(1, per_language / r["count"])))])

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trigram_profile(t).astype(np.float16).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["lang", "profile"])

    sample = rows.filter((F.col("at") < below[F.col("lang")]) & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    table = sample.mapInArrow(profiles, "lang string, profile binary").toArrow()
    if not len(table):
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    languages, x = table["lang"].to_pylist(), np.ones((len(table), FEATURES + 1), np.float32)
    for row, profile in zip(x, table["profile"]):  # one by one, so that the sample is in memory once
        row[:-1] = np.frombuffer(profile.as_buffer(), np.float16)
    del table
    return fit(x, languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``language``: a struct of lang_pred, score and ambiguous.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    @F.pandas_udf(PREDICTION_SCHEMA)
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    # Else a filter on the language would be moved below it with a second prediction of its own, in Python workers of its own.
    once = language.asNondeterministic()
    return docs.withColumn("language", once(F.col("text").cast("string")))


def held_out(doc_id: str = "doc_id", folds: int = HELD_OUT_FOLDS, fold: int = 0):
    """Whether a document is kept from learning; one without an id always is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "language.*")
