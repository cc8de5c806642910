"""Drawing the documents that look most like a target text collection.

Runs of one to three words are hashed to buckets. What a bucket is more common
in the target than in the corpus is its gain, a document's weight is the sum
of the gains of its runs, and Gumbel noise on the weights makes taking the
highest scores a draw without replacement. The lowest score drawn is found by
a distributed quickselect, so only the drawn documents are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.context import checkpoint
from pitlane.llm.ordering import numbered

LONGEST_RUN = 3
BUCKETS = 10_000
SEED = 42
LEAST_WORDS = 20
DRAWN_PERCENT = 5
PIVOTS = 16
_KNOWN_WORDS = 500_000

_SEPARATED = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 0x20 for b in range(256))
#: What a CRC-32 register becomes, by its lowest byte, when it takes in a zero byte.
_ZERO_BYTE = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _take_space(crc: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with a space added."""
    register = ~crc
    return ~(_ZERO_BYTE[(register ^ np.uint32(0x20)) & np.uint32(255)] ^ (register >> np.uint32(8)))


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (tables[0][crc & np.uint32(255)] ^ tables[1][(crc >> np.uint32(8)) & np.uint32(255)]
            ^ tables[2][(crc >> np.uint32(16)) & np.uint32(255)] ^ tables[3][crc >> np.uint32(24)])


def _zero_byte_tables() -> list[np.ndarray]:
    """Tables that move a CRC-32 on by 1, 2, 4, … zero bytes; the operation is linear in each of its four bytes."""
    each = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    tables = [_ZERO_BYTE[each & np.uint32(255)] ^ (each >> np.uint32(8))]
    for _ in range(31):
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


_ON_BY = _zero_byte_tables()


def _followed(crc: np.ndarray, by: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row, from those of both and the length of the second."""
    for bit in range(int(length.max(initial=0)).bit_length()):
        far = np.flatnonzero(length >> bit & 1)
        crc[far] = _apply(_ON_BY[bit], crc[far])
    return crc ^ by


class Buckets:
    """Turns texts into the buckets of their runs of words, remembering the hashes of words."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every run of up to ``LONGEST_RUN`` words."""
        words = (text or "").encode("utf-8", "replace").lower().translate(_SEPARATED).split()
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        known = self.known
        for w in set(words).difference(known):
            known[w] = zlib.crc32(w) | len(w) << 32
        hashed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        single, length = hashed.astype(np.uint32), hashed >> 32
        runs = [single]
        for before in range(1, min(LONGEST_RUN, len(words))):
            runs.append(_followed(_take_space(runs[-1][:-1]), single[before:], length[before:]))
        return len(words), np.concatenate(runs) % np.uint32(BUCKETS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(buckets(text)[1], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share of the target over that of the corpus, each count plus one."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            rows = [(n, len(found), int(gain[found].sum())) for n, found in map(buckets, batch.column(1).to_pylist())]
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int = SEED) -> Column:
    """A thousand times a Gumbel variate that depends on the doc_id."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296)))


def kth_key(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The k-th (score, doc_id) by falling score, then rising doc_id.

    In each pass, random keys split the rows that are left; exact counts before
    and at each of them tell between which two the wanted one lies.
    """
    sooner = lambda key: (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("doc_id") < key[1]))
    same = lambda key: (F.col("score") == key[0]) & (F.col("doc_id") == key[1])
    turn, passed = 0, 0
    while 0 < k:
        drawn = keys.orderBy(F.xxhash64("doc_id", F.lit(turn))).limit(PIVOTS).select("score", "doc_id").collect()
        if not drawn:
            return None
        pivots = sorted({tuple(row) for row in drawn}, key=lambda key: (-key[0], key[1]))
        counted = keys.agg(*(F.count_if(of(key)) for key in pivots for of in (sooner, same))).first()
        passed = 0
        for i, key in enumerate(pivots):
            before, at = counted[2 * i:2 * i + 2]
            if k <= before:
                keys = keys.filter(sooner(key))
                break
            if k <= before + at:
                return key
            passed, last = before + at, key
        if passed:
            keys = keys.filter(~sooner(last) & ~same(last))
        k, turn = k - passed, turn + 1
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Every row's doc_id, n_features, weight, score and, for the drawn ones, rank.

    Drawn are ``percent`` of the documents with at least ``LEAST_WORDS`` words, by
    highest score, ties to the smaller doc_id. Null texts have no words. A row
    without a doc_id has no score and is never drawn; rows that repeat a doc_id
    are drawn one by one.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = checkpoint(weighed(docs, gain).withColumn("score", F.col("weight") + noise()), "scores")
    fit = scored.filter((F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull())
    wanted = percent * fit.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    last = kth_key(fit, wanted)
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = (F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col("doc_id") <= last[1]))
    drawn = F.coalesce((F.col("n_words") >= LEAST_WORDS) & high, F.lit(False))
    ranked = numbered(scored.filter(drawn).select(columns), F.col("score").desc(), F.col("doc_id"), name="rank")
    # Rows that repeat the last key can go beyond the wanted number.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank").cast("long")))
    return ranked.unionByName(scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draw of the documents that look most like the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
