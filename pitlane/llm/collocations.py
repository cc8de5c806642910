"""Mining phrases whose words stand together more often than their frequencies explain.

Frequent words are numbered by falling frequency, so the pairs of neighbouring
words fall into tiles of a square: crowded tiles are counted cell by cell in a
dense array, all others as sorted coordinates. Frequent pairs are then numbered
in the same way and paired with the word that follows, which gives phrases of
three words, and so on. The numbers that tasks hold are bounded; phrases with a
part beyond that bound are counted by Spark as text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitlane.context import checkpoint
from pitlane.llm.ordering import numbered

LONGEST = 3
LEAST_COUNT = 10
BEST = 2000
#: A candidate goes if a longer one holds it and has at least this share of its occurrences.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"
#: Most words, and most phrases of one length, that are numbered.
NUMBERED = 2**20
TILE_BITS = 10
#: Pairs in a tile from which on a dense array is used.
CROWDED = 2 ** (2 * TILE_BITS - 3)
#: Pairs or texts that a task gathers before it counts them and passes them on.
GATHERED = 4_000_000
GATHERED_TEXTS = 300_000
#: Bits of the filter for parts of phrases that have no number.
FILTER_BITS = 2**26

_PIECE_END = b"."
_SPLIT = bytes.maketrans(b".,;:!?\n\v\f\r", b"\n" * 10)
_NO_NUMBER, _END = -1, -2


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with a full stop where a piece of text ends."""
    return (text or "").encode("utf-8", "replace").lower().translate(_SPLIT).replace(b"\n", b" . ").split()


def tally(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of numbers, each packed into one, and how often they occur."""
    packed, counts = [], []
    if len(first):
        across = int(second.max() >> TILE_BITS) + 1
        tile = (first >> TILE_BITS) * across + (second >> TILE_BITS)
        for crowded in np.flatnonzero(np.bincount(tile) >= CROWDED):
            inside = tile == crowded
            top, left = crowded // across << TILE_BITS, crowded % across << TILE_BITS
            cells = np.bincount((first[inside] - top) << TILE_BITS | (second[inside] - left))
            filled = np.flatnonzero(cells)
            packed.append((top + (filled >> TILE_BITS)) << 32 | (left + (filled & (2**TILE_BITS - 1))))
            counts.append(cells[filled])
            first, second, tile = first[~inside], second[~inside], tile[~inside]
        sparse = np.unique(first << 32 | second, return_counts=True)
        packed.append(sparse[0])
        counts.append(sparse[1])
    return (np.concatenate(packed), np.concatenate(counts)) if packed else (np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class Numbers:
    """The numbers of frequent words or phrases, by sorted keys, and a filter for the frequent ones without a number."""

    keys: np.ndarray
    ranks: np.ndarray
    others: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), _NO_NUMBER)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_NUMBER)

    def maybe_other(self, lang: bytes, phrase: bytes) -> bool:
        """Whether a phrase may be frequent although it has no number."""
        bit = zlib.crc32(lang + b" " + phrase) % FILTER_BITS
        return bool(len(self.others)) and bool(int(self.others[bit >> 5]) >> (bit & 31) & 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, phrase and n for every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(lang, Counter()).update(tokens(text))
                if sum(map(len, found.values())) > GATHERED_TEXTS:
                    yield _text_counts(found)
                    found = {}
        yield _text_counts(found)

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _text_counts(found: dict[str, Counter]) -> pa.RecordBatch:
    rows = [(lang, phrase, n) for lang, counter in found.items() for phrase, n in counter.items() if phrase != _PIECE_END]
    langs, phrases, counts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                                      ["lang", "phrase", "n"])


class Reader:
    """Turns texts into the numbers of their words, remembering those of words seen before."""

    def __init__(self, words: Numbers):
        self.words, self.known = words, {}

    def __call__(self, lang: str, text: str | None) -> tuple[list[bytes], np.ndarray]:
        found = tokens(text)
        if sum(map(len, self.known.values())) > GATHERED_TEXTS:
            self.known = {}
        known = self.known.setdefault(lang, {_PIECE_END: _END})
        new = list(set(found).difference(known))
        prefix = lang.encode("utf-8", "replace") + b" "
        hashed = np.fromiter((xxhash.xxh64_intdigest(prefix + w, 42) for w in new), np.uint64, len(new)).view(np.int64)
        known.update(zip(new, self.words(hashed).tolist()))
        return found, np.fromiter(map(known.__getitem__, found), np.int64, len(found))


def longer_phrases(docs: DataFrame, levels: list[Broadcast]) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases one word longer than those numbered last, if both their parts are frequent.

    The first result holds pairs of numbers (of the shorter phrase and of the
    word after it, packed) with n, the second phrases as text with lang and n.
    """
    size = len(levels) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [level.value for level in levels]
        reader, pairs, gathered, texts = Reader(known[0]), [], 0, {}

        def counted(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pairs, gathered, texts
            if gathered > GATHERED or last:
                keys, counts = tally(*(np.concatenate([np.zeros(0, np.int64), *(p[i] for p in pairs)]) for i in (0, 1)))
                nothing = pa.nulls(len(keys), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(keys), nothing, nothing, pa.array(counts)], ["pair", "lang", "phrase", "n"])
                pairs, gathered = [], 0
            if sum(map(len, texts.values())) > GATHERED_TEXTS or last:
                rows = _text_counts(texts)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(rows), pa.int64()), *rows.columns], ["pair", "lang", "phrase", "n"])
                texts = {}

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, ids = reader(lang, text)
                if len(ids) < size:
                    continue
                phrases = ids
                for length, level in enumerate(known[1:], 2):
                    phrases, after = phrases[:-1], ids[length - 1:]
                    phrases = np.where((phrases >= 0) & (after >= 0), level(phrases << 32 | after), _NO_NUMBER)
                first, second, rest = phrases[:-1], phrases[1:], ids[size - 1:]
                both = (first >= 0) & (second >= 0) & (rest >= 0)
                pairs.append((first[both], rest[both]))
                gathered += int(both.sum())
                if any(len(level.others) for level in known):
                    whole = reduce(np.logical_and, (ids[i:len(ids) - size + 1 + i] != _END for i in range(size)))
                    prefix, found = lang.encode("utf-8", "replace"), texts.setdefault(lang, Counter())
                    for i in np.flatnonzero(whole & ~both).tolist():
                        parts = ((first[i], words[i:i + size - 1]), (second[i], words[i + 1:i + size]))
                        if all(number >= 0 or known[-1].maybe_other(prefix, b" ".join(part)) for number, part in parts):
                            found[b" ".join(words[i:i + size])] += 1
                yield from counted(False)
        yield from counted(True)

    found = checkpoint(docs.mapInArrow(count, "pair long, lang string, phrase string, n long"), "phrase-counts")
    return (found.filter("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n")),
            found.filter("pair IS NULL").groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def numbers(placed: DataFrame, most: int) -> Numbers:
    """The numbers of at most ``most`` phrases that have a ``key``, and a filter of fixed size for all others."""
    held = placed.filter((F.col("id") < most) & F.col("key").isNotNull()).select("key", "id").toArrow()
    keys, ranks = (held.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(keys)
    bit = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % FILTER_BITS
    rest = placed.filter((F.col("id") >= most) | F.col("key").isNull()).select(bit.alias("bit"))
    cells = rest.groupBy(F.shiftright("bit", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 AS int))")).alias("bits")).toArrow()
    others = np.zeros(FILTER_BITS >> 5 if len(cells) else 0, np.uint32)
    if len(cells):
        others[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    return Numbers(keys[order], ranks[order], others)


def frequent_phrases(docs: DataFrame, longest: int, least: int, most_numbered: int) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size and a (the count) of phrases with at least ``least`` occurrences; and n, all words, per lang."""
    spark = docs.sparkSession
    counts = checkpoint(word_counts(docs), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    every = lambda found: found.filter(F.col("n") >= least)
    keyed = every(counts).withColumn("key", F.xxhash64(F.concat_ws(" ", "lang", "phrase")))
    placed, words, levels = [], None, []
    for size in range(1, longest + 1):
        if size > 1:
            pairs, texts = longer_phrases(docs, levels)
            pairs = every(pairs).withColumns({"first": F.shiftright("pair", 32), "second": F.col("pair").bitwiseAND(F.lit(2**32 - 1))})
            starts = placed[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
            ends = words.select(F.col("id").alias("second"), F.col("phrase").alias("end"))
            keyed = pairs.join(starts, "first").join(ends, "second").select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "n", F.col("pair").alias("key"))
            keyed = keyed.unionByName(every(texts).withColumn("key", F.lit(None).cast("long")))
        order = (F.col("n").desc(), F.col("lang"), F.col("phrase"))
        placed.append(checkpoint(numbered(keyed, *order, name="id").withColumn("id", F.col("id").cast("long") - 1), "numbered-phrases"))
        words = words or placed[0]
        if size < longest:
            levels.append(spark.sparkContext.broadcast(numbers(placed[-1], most_numbered)))
    sized = [p.select("lang", "phrase", F.lit(i).alias("size"), F.col("n").alias("a")) for i, p in enumerate(placed, 1)]
    return reduce(DataFrame.unionByName, sized), totals


def scored(phrases: DataFrame) -> DataFrame:
    """For every phrase of several words the cut with the lowest score: l and r, the counts of its parts, and score."""
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = phrases.filter("size > 1").select("lang", "phrase", "size", "a", cut)
    part = lambda at: F.substring_index("phrase", " ", at)
    cuts = cuts.withColumns({"start": F.expr("substring_index(phrase, ' ', cut)"), "end": F.expr("substring_index(phrase, ' ', cut - size)")})
    for name, count in (("start", "l"), ("end", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count)), ["lang", name])
    exact = "CAST(CAST({0} AS decimal(15, 0)) * CAST({1} AS decimal(15, 0)) AS decimal(31, 0))"
    score = F.expr(f"({exact.format('a', 'a')} * 1000000BD) DIV {exact.format('l', 'r')}")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "least.l", "least.r", "least.score")


def uncovered(candidates: DataFrame, longest: int) -> DataFrame:
    """The candidates that no longer one with ``COVERED_PERCENT`` of their occurrences holds."""
    words = F.split("phrase", " ")
    inside = [F.concat_ws(" ", F.slice(words, at + 1, size)) for size in range(2, longest) for at in range(longest - size + 1)]
    if not inside:
        return candidates
    # A slice beyond the end of a shorter phrase is the phrase itself or too short to be a candidate of its own.
    parts = candidates.filter("size > 2").select("lang", F.col("phrase").alias("whole"), "a", F.explode(F.array(*inside)).alias("phrase"))
    most = parts.filter("phrase != whole").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.col("longer") * 100 >= F.col("a") * COVERED_PERCENT
    return candidates.join(most, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST, most_numbered: int = NUMBERED) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest
    score, ``n`` all words of the language. A missing language is "und", a null
    text is empty, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    phrases, totals = frequent_phrases(texts, longest, least, most_numbered)
    kept = uncovered(checkpoint(scored(phrases), "scored-phrases"), longest)
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
