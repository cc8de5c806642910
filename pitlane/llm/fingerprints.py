"""Document fingerprints by consistent weighted sampling.

Each of a fingerprint's samples picks one term of a text and a step below the
term's weight, by gamma-distributed variates that depend on the term and the
sample alone. Two texts pick the same with a probability that equals their
generalised Jaccard similarity (the sum of the smaller weights over that of the
greater ones), so the share of equal samples estimates it. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint, session_conf
from pitlane.llm.ordering import numbered

SAMPLES = 32
#: Samples for which a term draws one common rate; their steps are drawn apart.
SHARING = 4
#: Bits of a hash that make one uniform variate.
BITS = 21


def uniform(bits: Column, place: int) -> Column:
    """The given group of ``BITS`` bits as a number between 0 and 1, both excluded."""
    part = F.shiftrightunsigned(bits, place * BITS).bitwiseAND(F.lit(2**BITS - 1))
    return (part.cast("double") + 0.5) * F.lit(2.0**-BITS)


def fingerprints(terms: DataFrame, keys: list[str], term: str, weights: list[str]) -> DataFrame:
    """The keys and, for every column of weights, the fingerprint of the terms so weighted, under the column's name.

    A term stands once per key. For each sample a term bids a number that
    depends on nothing but the term and a step below its weight; the least bid
    of a text wins, so equal least bids are equal samples. Terms without a
    positive weight take no part; without any, a fingerprint equals that of
    every other empty text.
    """
    gamma = lambda bits: -F.log(uniform(bits, 0) * uniform(bits, 1))
    bits = lambda kind, i: F.xxhash64(F.lit(kind), "term", F.lit(i))
    logs = [F.log(F.col(w).cast("double")).alias(w) for w in weights]
    bids = terms.select(*keys, F.col(term).alias("term"), *logs)
    bids = bids.select("*", *(F.log(gamma(bits(0, i))).alias(f"rate {i}") for i in range(SAMPLES // SHARING)))

    def bid(i: int, log_weight: str) -> Column:
        step, shift = gamma(bits(1, i)), uniform(bits(1, i), 2)
        return F.col(f"rate {i // SHARING}") - step * (F.floor(F.col(log_weight) / step + shift) - shift + 1)

    least = bids.groupBy(*keys).agg(*(F.min(bid(i, w)).alias(f"{w} {i}") for w in weights for i in range(SAMPLES)))
    return least.select(*keys, *(F.array(*(F.hash(f"{w} {i}") for i in range(SAMPLES))).alias(w) for w in weights))


def likeness(a: str, b: str) -> Column:
    """The share of equal samples of two fingerprints: an estimate of the texts' generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def word_weights(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key and hashed word, how often each column of text holds it; words are split at white space and lower-cased.

    Texts that are dealt out by one of the keys are counted where they are.
    """
    each = F.explode(F.array(*(F.struct(F.lit(i).alias("column"), F.lower(c).alias("text")) for i, c in enumerate(columns))))
    words = texts.select(*keys, each.alias("of")).select(*keys, "of.column", F.explode(F.split("of.text", r"\s+")).alias("word"))
    count = lambda i: F.count_if((F.col("column") == i) & (F.col("word") != "")).alias(columns[i])
    return words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(*map(count, range(len(columns))))


def spell(fingerprint: str) -> Column:
    """A fingerprint as text: eight hexadecimal digits a sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def following(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the next smaller doc_id (``next_id``); the greatest follows the smallest."""
    placed = checkpoint(numbered(docs, F.col("doc_id").desc()), "places")
    before = F.when(F.col("position") == 1, F.lit(placed.count())).otherwise(F.col("position") - 1)
    return placed.join(placed.select(F.col("doc_id").alias("next_id"), before.alias("position")), "position").drop("position")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How alike the fingerprints of each text, of an edited copy and of the next document are.

    The edited copy has the first characters of the next document, by falling
    doc_id, in place of its own last third. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A
    null text is empty. Rows without a doc_id are left out; rows that repeat one
    are one document with the greatest of their texts.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        docs = checkpoint(docs.groupBy("doc_id").agg(F.max("text").alias("text")), "distinct-documents")
    links = checkpoint(following(docs.select("doc_id", F.floor(F.length("text") / 3).cast("int").alias("third"))), "following")
    # Both uses of the texts share one shuffle by doc_id, and only the heads that are needed move on to the document before.
    wanted = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "third")
    heads = docs.join(wanted, "doc_id").select(F.col("before").alias("doc_id"), "third", F.substr("text", F.lit(1), F.col("third")).alias("head"))
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - F.col("third")), "head")
    pairs = docs.join(heads, "doc_id").select("doc_id", "text", edited.alias("edited"))
    prints = fingerprints(word_weights(pairs, ["doc_id"], ["text", "edited"]), ["doc_id"], "term", ["text", "edited"])
    facts = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    known = checkpoint_words(facts.join(prints, "doc_id"))
    next_prints = known.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next"))
    return known.join(links, "doc_id").join(next_prints, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", spell("text").alias("fingerprint"), spell("edited").alias("edited_fingerprint"),
        likeness("text", "edited").alias("near_edited"), likeness("text", "next").alias("near_next"))


def checkpoint_words(prints: DataFrame) -> DataFrame:
    """Store fingerprints made from whole texts.

    A task's words take far more memory than the texts that adaptive execution
    would join into one task, so every partition stays its own. Looking for
    common subexpressions makes the long list of bids slower, not faster.
    """
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.subexpressionElimination.enabled": "false"}
    with session_conf(prints.sparkSession, settings):
        return checkpoint(prints, "fingerprints")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and how it holds against an edited copy and another document."""
    return edit_likeness(spark.read.parquet(f"{tables_dir}/documents.parquet"))
