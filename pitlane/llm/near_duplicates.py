"""Near-duplicate documents: tensored MinHash tables for candidates, full shingle sets for the links.

Each document has two small collections of hashes, each hash a few minima of
its five-word shingles. A table's key is a pair of one hash from either
collection, so ``COLLECTION`` squared tables cost only twice ``COLLECTION``
hashes. Documents that meet in any table form groups, and within a group the
full shingle sets decide which are linked. Documents with equal sets are one
class and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint
from pitlane.llm.components import connected_components
from pitlane.llm.sizes import small_batches

WORDS = 5
SIMILAR_PERCENT = 75
COLLECTION = 16
MINIMA = 3
BLOCK_SHINGLES = 2_000_000
_CHUNK = 8192
_KNOWN_WORDS = 150_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**31, (2 * COLLECTION * MINIMA, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, (2 * COLLECTION * MINIMA, 1), np.uint32)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, class binary, firsts array<long>, seconds array<long>"


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * _GOLDEN
    return h ^ (h >> np.uint64(29))


class Shingler:
    """Turns texts into sorted arrays of 64-bit shingle hashes, remembering the hashes of words."""

    def __init__(self, words: int = WORDS):
        self.words, self.known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        """The distinct shingles of the whole text, A-Z lower-cased and split at ASCII white space.

        Fewer words than a shingle has are one shingle; no words give an empty array.
        """
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        known = self.known
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(hashes))
        out = np.full(len(hashes) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            out = _mix(out ^ hashes[i:i + len(out)])
        return np.unique(out)


def collections(shingles: np.ndarray) -> np.ndarray:
    """The two collections of hashes, one row each, of a non-empty shingle set."""
    x, minima = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(x), _CHUNK):
        minima = np.minimum(minima, (x[i:i + _CHUNK] * _FACTORS + _OFFSETS).min(1))
    out = np.arange(2 * COLLECTION, dtype=np.uint64)
    for column in minima.reshape(-1, MINIMA).T:
        out = _mix(out ^ column)
    return out.view(np.int64).reshape(2, COLLECTION)


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the size and digest of its shingle set, and its two collections of hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sizes, classes, firsts, seconds = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingler(text)
                sizes.append(len(found))
                classes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                first, second = collections(found) if len(found) else ([], [])
                firsts.append(first)
                seconds.append(second)
            hashes = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(firsts, hashes),
                 pa.array(seconds, hashes)], ["doc_id", "n_shingles", "class", "firsts", "seconds"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURE_SCHEMA)


def _shared(classes: DataFrame, column: str) -> DataFrame:
    """Rows of id and hash for the hashes of one collection that more than one class has."""
    rows = classes.select("id", F.explode(column).alias(column))
    return rows.join(rows.groupBy(column).count().filter("count > 1").select(column), column)


def meetings(classes: DataFrame) -> DataFrame:
    """Pairs of ``id`` and ``first``, the smallest id in one of its tables' buckets.

    A bucket's members are linked to one of them, never to one another. Hashes
    that no other class has can't be in a shared key and are left out first.
    """
    keys = _shared(classes, "firsts").join(_shared(classes, "seconds"), "id")
    keys = checkpoint(keys.select("id", F.xxhash64("firsts", "seconds").alias("key")), "keys")
    buckets = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return keys.join(buckets, "key").select("id", "first").distinct()


def linked(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """For each set the position of the first set of its linked component, compared exactly.

    The set with the commonest shingles comes first; those linked to it are
    connected, so only the others still have to be compared with all sets.
    """
    sizes = np.array([len(s) for s in sets])
    words, codes, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    parts = np.split(codes, starts[1:])
    has = np.zeros(len(words), np.int64)

    def similar(i: int) -> np.ndarray:
        has[parts[i]] = 1
        common = np.add.reduceat(has[codes], starts)
        has[parts[i]] = 0
        return 100 * common >= percent * (sizes + sizes[i] - common)

    centre = int((np.add.reduceat(shared[codes], starts) / sizes).argmax())
    label = np.arange(len(sets))
    around = similar(centre)
    label[around] = np.flatnonzero(around)[0]
    for i in np.flatnonzero(~around):
        joined = np.unique(label[similar(i)])
        label[np.isin(label, joined)] = joined[0]
    return label


def links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Verified links (``id``, ``with``) inside groups of candidate classes (id, component, n_shingles).

    A group with more than ``BLOCK_SHINGLES`` shingles is cut into blocks and
    every two blocks are compared in a task of their own, so a task's memory is
    bounded and no comparison is left out.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.struct(F.least(own, i).alias("a"), F.greatest(own, i).alias("b")))
    placed = groups.join(blocks, "component").select("id", F.col("component").alias("part"), F.explode(pairs).alias("at"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    texts = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rows = texts.join(placed, "id").select("part", "at.a", "at.b", "id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(stream, key=lambda row: row[:3]):
            ids, sets = zip(*((row[3], shingler(row[4])) for row in members))
            firsts = [ids[i] for i in linked(list(sets))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(firsts, pa.int64())], ["id", "with"])

    dealt = rows.repartition("part", "a", "b").sortWithinPartitions("part", "a", "b")
    return dealt.mapInArrow(compare, "id long, with long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id linked to it) and kept.

    Texts without a word are linked with nothing. Rows that repeat a doc_id
    count as one document with several texts. Rows without a doc_id can't be
    linked to: they have no component and are kept.
    """
    with small_batches(docs.sparkSession):
        return _grouped(docs)


def _grouped(docs: DataFrame) -> DataFrame:
    signed = checkpoint(signatures(docs), "signatures")
    found = signed.filter("doc_id IS NOT NULL AND class IS NOT NULL")
    classes = found.groupBy("class").agg(F.min("doc_id").alias("id"))
    known = found.select(F.col("doc_id").alias("id"), "class", "n_shingles", "firsts", "seconds").join(classes, ["id", "class"])
    groups = connected_components(meetings(known), "id", "first")
    groups = groups.join(known.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles")), "id")
    copies = found.join(classes, "class").filter("doc_id > id").select("id", F.col("doc_id").alias("with"))
    joined = connected_components(links(docs, groups).unionByName(copies), "id", "with")
    return signed.join(joined, signed["doc_id"] == joined["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
