"""Removing text that already stands earlier in the corpus, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier. Only the suffixes that start at anchors are sorted: an anchor is the
smallest of the hashed grams of some string of that length, so equal strings
share one. Anchors whose gram is unique are dropped at once; the others are
sorted with the bytes around them, and every string through an anchor is
compared with those through its equals. Where very many anchors share a gram,
they are told apart by ever more of the bytes around it, so that no task has
to hold all strings of a common gram.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.context import checkpoint
from pitlane.llm.sizes import broadcast_if_small

LENGTH = 100
GRAM = 32
#: Starts of grams in a string of LENGTH bytes; also the strings that hold a given gram.
STARTS = LENGTH - GRAM + 1
BLOCK_ANCHORS = 20_000
#: Most anchors whose strings one task compares.
COMMON_ANCHORS = 20_000
BROADCAST_RUNS = 1_000_000
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
_AROUND = STARTS - 1 + LENGTH
_SUFFIXES = "doc long, tie long, at long, gram long, size long, around binary, low int, high int"

_rng = np.random.default_rng(3)
_CODES = _rng.integers(0, 2**64, 256, np.uint64)
_GRAM_FACTORS = _rng.integers(0, 2**63, GRAM // 8, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_BASE, i, 2**64) for i in range(_AROUND)], np.uint64)
_INVERSE = np.array([pow(_BASE, -i, 2**64) for i in range(STARTS)], np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _extreme(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = of(values[:-step], values[step:]), have + step
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and gram hashes of a text's anchors; every string of LENGTH bytes holds at least one."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - GRAM + 1
    grams = _mix(sum(words[8 * i:8 * i + count] * factor for i, factor in enumerate(_GRAM_FACTORS)))
    least = _extreme(grams, STARTS, np.minimum)
    edge = np.zeros(STARTS - 1, np.uint64)
    at = np.flatnonzero(grams == _extreme(np.concatenate([edge, least, edge]), STARTS, np.maximum))
    return at, grams[at]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, tie, text in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist()):
            at, grams = anchors(text.encode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(doc, len(at)), pa.repeat(tie, len(at)), pa.array(at), pa.array(grams.view(np.int64))], ["doc", "tie", "at", "gram"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every anchor the bytes of all strings through it, padded beyond the text's ends."""
    for batch in batches:
        for doc, tie, text, places in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist(), batch.column(3)):
            data, wanted = text.encode("utf-8", "replace"), np.sort(places.values.to_numpy())
            every, grams = anchors(data)
            grams = grams.view(np.int64)[np.searchsorted(every, wanted)]
            padded = bytes(STARTS - 1) + data + bytes(LENGTH)
            for i in range(0, len(wanted), BLOCK_ANCHORS):
                part = wanted[i:i + BLOCK_ANCHORS]
                around = pa.array([padded[a:a + _AROUND] for a in part.tolist()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.repeat(x, len(part)) for x in (doc, tie)), pa.array(part), pa.array(grams[i:i + BLOCK_ANCHORS]),
                     pa.repeat(pa.scalar(len(data), pa.int64()), len(part)), around,
                     *(pa.repeat(pa.scalar(x, pa.int32()), len(part)) for x in (0, STARTS - 1))],
                    ["doc", "tie", "at", "gram", "size", "around", "low", "high"])


def _sums(around: pa.Array) -> np.ndarray:
    """Running hash sums of the bytes around anchors."""
    data = np.frombuffer(b"".join(around.to_pylist()), np.uint8).reshape(len(around), _AROUND)
    sums = np.zeros((len(data), _AROUND + 1), np.uint64)
    np.cumsum(_CODES[data] * _POWERS, axis=1, out=sums[:, 1:])
    return sums


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor twice, with the lower and the upper half of its strings.

    ``gram`` becomes a hash of the bytes that all strings of the half share,
    ``whole`` one of all their bytes; ``begin`` and ``end`` are what they cover.
    """
    for every in batches:
        for i in range(0, len(every), BLOCK_ANCHORS):
            batch = every.slice(i, BLOCK_ANCHORS)
            at, size, low, high = (batch.column(k).to_numpy().astype(np.int64) for k in (2, 4, 6, 7))
            sums, middle, rows = _sums(batch.column(5)), (low + high + 1) // 2, np.arange(len(batch))

            def hashed(start: np.ndarray, stop: np.ndarray, *more: np.ndarray) -> np.ndarray:
                h = _mix((sums[rows, stop] - sums[rows, start]) * _INVERSE[start])
                for x in more:
                    h = _mix(h ^ _mix((x + 1).astype(np.uint64) * np.uint64(_BASE)))
                return h.view(np.int64)

            for a, b in ((low, middle - 1), (middle, high)):
                first, last = np.maximum(a, STARTS - 1 - at), np.minimum(b, size - LENGTH - at + STARTS - 1)
                real = first <= last
                a, b, first, last = (np.where(real, x, 0) for x in (a, b, first, last))
                begin = at - (STARTS - 1) + first
                new = [*batch.columns[:3], pa.array(hashed(b, a + LENGTH, a, b)), *batch.columns[4:6], pa.array(a.astype(np.int32)),
                       pa.array(b.astype(np.int32)), pa.array(hashed(first, last + LENGTH, a, b, first, last)), pa.array(begin),
                       pa.array(begin + last - first + LENGTH)]
                names = ["doc", "tie", "at", "gram", "size", "around", "low", "high", "whole", "begin", "end"]
                yield pa.RecordBatch.from_arrays(new, names).filter(pa.array(real))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts that stand earlier, from anchors sorted by gram, document and place.

    Of the gram at hand, the first place of every string seen is kept from one
    block to the next.
    """
    open_gram, seen, places = None, np.zeros(0, np.uint64), np.zeros((3, 0), np.int64)
    for whole in batches:
        for i in range(0, len(whole), BLOCK_ANCHORS):
            batch = whole.slice(i, BLOCK_ANCHORS)
            doc, tie, at, gram, size, low, high = (batch.column(k).to_numpy() for k in (0, 1, 2, 3, 4, 6, 7))
            sums = _sums(batch.column(5))
            strings = _mix((sums[:, LENGTH:] - sums[:, :STARTS]) * _INVERSE ^ _mix(gram.view(np.uint64))[:, None])
            start = at[:, None] - (STARTS - 1) + np.arange(STARTS)
            real = (start >= 0) & (start + LENGTH <= size[:, None])
            real &= (np.arange(STARTS) >= low[:, None]) & (np.arange(STARTS) <= high[:, None])
            rows = np.nonzero(real)[0]
            if gram[0] != open_gram:
                seen, places = seen[:0], places[:, :0]
            keys = np.concatenate([seen, strings[real]])
            where = np.concatenate([places, [doc[rows], tie[rows], start[real]]], axis=1)
            order = np.lexsort((*where[::-1], keys))
            new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
            first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            later = np.zeros(len(keys), bool)
            later[order] = (where[:, order] != where[:, first]).any(0)

            marked = np.zeros((len(doc), STARTS + 2), np.int8)
            marked[:, 1:-1][real] = later[len(seen):]
            change = np.diff(marked, axis=1)
            row, begin = np.nonzero(change == 1)
            end = np.nonzero(change == -1)[1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row], tie[row], start[row, begin], start[row, 0] + end - 1 + LENGTH)],
                                             ["doc", "tie", "begin", "end"])
            same = np.concatenate([np.full(len(seen), gram[0] == gram[-1]), gram[rows] == gram[-1]])
            keep = order[new & same[order]]
            open_gram, seen, places = gram[-1], keys[keep], where[:, keep]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its runs (joined where they overlap or touch)."""
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, kept, end, spans, removed = (text or "").encode("utf-8", "replace"), [], 0, 0, 0
            for begin, stop in sorted((r["begin"], r["end"]) for r in runs or ()):
                if begin > end or not spans:
                    kept.append(data[end:begin])
                    spans, end = spans + 1, begin
                removed, end = removed + max(0, stop - end), max(end, stop)
            kept = b"".join([*kept, data[end:]])
            rows.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def tell_apart(common: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal the anchors of common grams into groups that a task can compare; also the runs found on the way.

    The strings of each anchor are halved until few anchors share the bytes
    that a half has in common. Halves that are equal as a whole need no
    comparison: all but the earliest are runs.
    """
    place, groups, runs = F.struct("doc", "tie", "at"), [], []
    rows = common
    for _ in range((STARTS - 1).bit_length()):
        rows = checkpoint(rows.mapInArrow(_halves, f"{_SUFFIXES}, whole long, begin long, end long"), "halves")
        equal = rows.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter(F.col("n") > COMMON_ANCHORS)
        rows = rows.join(F.broadcast(checkpoint(equal.drop("n"), "equal-halves")), "whole", "left")
        later = F.coalesce(F.col("first") != place, F.lit(False))
        runs.append(rows.filter(later).select("doc", "tie", "begin", "end"))
        rows = rows.filter(~later).select(common.columns)
        crowded = checkpoint(rows.groupBy("gram").count().filter(F.col("count") > COMMON_ANCHORS).select("gram"), "crowded")
        groups.append(rows.join(F.broadcast(crowded), "gram", "left_anti").select(common.columns))
        rows = rows.join(F.broadcast(crowded), "gram", "left_semi").select(common.columns)
        if crowded.isEmpty():
            break
    return reduce(DataFrame.unionByName, [*groups, rows]), reduce(DataFrame.unionByName, runs)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of bytes (doc, tie, begin, end) that also stand earlier; texts are ordered by doc and tie.

    Whole copies are found by their digest and take no part in the sort.
    """
    key = ["doc", "tie"]
    known = checkpoint(texts.select(*key, F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("size"))
                       .filter(F.col("size") >= LENGTH), "digests")
    first = known.groupBy("digest").agg(F.min(F.struct(*key)).alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = known.join(first, "digest").filter(F.struct(*key) != F.col("first"))
    copies = checkpoint(copies.select(*key, F.lit(0).cast("long").alias("begin"), F.col("size").alias("end")).distinct(), "copies")
    rest = texts.filter(F.octet_length("text") >= LENGTH).join(broadcast_if_small(copies.select(key), "copied"), key, "left_anti")

    found = rest.select(*key, "text").mapInArrow(_anchor_rows, "doc long, tie long, at long, gram long")
    shared = found.withColumn("n", F.count("*").over(Window.partitionBy("gram"))).filter("n > 1")
    common = F.col("n") > COMMON_ANCHORS
    shared = checkpoint(shared.groupBy(key).agg(F.collect_set(F.when(~common, F.col("at"))).alias("places"),
                                                F.collect_set(F.when(common, F.col("at"))).alias("common")), "shared-anchors")

    def around(places: str, few: bool = False) -> DataFrame:
        """The surroundings of one kind of anchors; only texts that have any are moved, and none for few anchors."""
        wanted = shared.filter(F.size(places) > 0).select(*key, places)
        if few:
            concerned = rest.join(F.broadcast(wanted), key)
        else:
            concerned = rest.join(broadcast_if_small(wanted.select(key), "concerned"), key, "left_semi").join(wanted, key)
        return concerned.select(*key, "text", places).mapInArrow(_surroundings, _SUFFIXES)

    suffixes, runs = around("places"), copies
    if in_common := shared.agg(F.sum(F.size("common"))).first()[0]:
        groups, found = tell_apart(around("common", few=in_common <= BROADCAST_RUNS))
        suffixes, runs = suffixes.unionByName(groups), runs.unionByName(found)
    dealt = suffixes.repartition("gram").sortWithinPartitions("gram", *key, "at")
    return dealt.mapInArrow(_repeated, "doc long, tie long, begin long, end long").unionByName(runs)


def joined(runs: DataFrame) -> DataFrame:
    """The runs (doc, tie, begin, end) of each text, with those that overlap or touch made one."""
    in_text = Window.partitionBy("doc", "tie").orderBy("begin", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.withColumn("apart", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("long"))
    numbered = apart.withColumn("run", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("doc", "tie", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("run")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text.

    A null text is empty. Earlier means a smaller doc_id; rows without an id
    come first, different texts of one id are ordered by a hash, and equal rows
    are one document. ``kept_text`` shows a character that was cut in two as a
    replacement mark.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("tie"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"))
    found = checkpoint(repeated_runs(texts.select("doc", "tie", "text")), "runs")
    runs = checkpoint(joined(found), "joined-runs")
    by_text = runs.groupBy("doc", "tie").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    if runs.count() <= BROADCAST_RUNS:
        by_text = F.broadcast(by_text)
    return texts.join(by_text, ["doc", "tie"], "left").select("doc_id", "text", "runs").mapInArrow(_cut, RESULT_SCHEMA)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when text that stands earlier is removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).drop("kept_text")
