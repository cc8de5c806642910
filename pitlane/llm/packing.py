"""Packing tokenised documents into fixed-length training sequences, best fit decreasing.

Documents are tokenised where they lie; only one small row per piece moves.
Pieces of equal length are interchangeable, so the packing is decided from the
number of pieces of each length: a table of at most ``capacity`` rows, whatever
the corpus size. Best fit decreasing runs over that table with a segment tree
of remaining capacities, and each piece then looks its place up by its rank
among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.context import checkpoint
from pitlane.llm.sizes import small_batches

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
RANK_BLOCK = 10_000
TOKENIZER_FILE = "byte_bpe_50k.json"

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RANK_BITS = 44
#: The split pattern runs out of stack on white space about ten times as long.
_LONG_SPACE = 100_000
_SPACE = re.compile(r"\s+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level BPE files write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_encoder(tokenizer_json: str):
    """A function from a text to its ids (uint32 array) for a byte-level BPE tokenizer file.

    The vocabulary is handed to ``tiktoken``, which gives the ids of
    ``tokenizers`` at several times its speed. It merges by id, so files whose
    merges are not listed in the order of their ids are refused. A special
    token's string in a text becomes that token. The rare texts with very long
    white space go to ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    parsed = json.loads(tokenizer_json)
    model, added = parsed["model"], parsed.get("added_tokens") or []
    if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("special tokens that depend on the text around them are not supported")
    letters = _byte_letters()
    ranks, vocabulary = {}, model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's merges are not in the order of their ids")
    for token, i in vocabulary.items():
        if i <= merged[-1]:
            ranks[bytes(letters[c] for c in token)] = i
    encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks,
                                 special_tokens={token["content"]: token["id"] for token in added})

    def encode(text: str) -> np.ndarray:
        if len(text) > _LONG_SPACE and any(m.end() - m.start() > _LONG_SPACE for m in _SPACE.finditer(text)):
            return np.array(Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                     separator: int = SEPARATOR_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids.

    A document is its ids and a closing ``separator``; a null text is empty.
    Documents over ``capacity`` are cut so that every piece but the first is
    full. Other columns are not read; repeated documents give repeated rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer.value)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(separator)).astype("<u4")
                start, end, piece = 0, (len(ids) - 1) % capacity + 1, 0
                while start < len(ids):
                    out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


class OpenSequences:
    """Open sequences by remaining capacity; a segment tree finds the tightest that still fits."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.size)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, remaining: int, first: int, count: int) -> None:
        if remaining and count:
            self.runs[remaining].append((first, count))
            node = remaining + self.size
            while node and not self.filled[node]:
                self.filled[node] = True
                node //= 2

    def take(self, remaining: int) -> tuple[int, int]:
        """Remove one run of equally full sequences."""
        run = self.runs[remaining].pop()
        if not self.runs[remaining]:
            node = remaining + self.size
            self.filled[node] = False
            while (node := node // 2) and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = False
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``, in logarithmic time."""
        node = length + self.size
        while not self.filled[node]:
            while node & 1:  # a right child: go up until a right neighbour exists
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs over their ranks.

    ``counts`` maps a length to its number of pieces. A run places the pieces
    of ``length`` from rank ``rank`` on: ``each`` per sequence, starting at
    sequence ``sequence`` and offset ``offset``. Equal pieces meet equally
    full sequences one after the other, so a run stands for as many single
    best-fit steps as it has pieces.
    """
    tree, out, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = tree.tightest(length)
            if remaining is None:
                remaining, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = tree.take(remaining)
            each = remaining // length
            full = min(count, left // each)
            if full:
                out.append((length, rank, first, each, capacity - remaining))
                tree.add(remaining - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            rest = count - full
            if left and rest:  # fewer pieces are left than the next sequence holds
                out.append((length, rank, first + full, each, capacity - remaining))
                tree.add(remaining - left * length, first + full, 1)
                left, full, rest = 0, full + 1, rest - 1
            tree.add(remaining, first + full, rest)
    return pd.DataFrame(out, columns=["length", "rank", "sequence", "each", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of doc_id, piece and length (1 to ``capacity``).

    The rows are read more than once and must be stored. Pieces of one length
    are ranked in blocks of about ``RANK_BLOCK``, so a length that most pieces
    share is spread over many tasks. Tied and repeated rows take neighbouring
    ranks. An empty input gives an empty result.
    """
    total = pieces.count()
    blocks = total // RANK_BLOCK + 1
    placed = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = placed.groupBy("length", "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    # At most one row per length, and lengths end at the capacity.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = best_fit_decreasing(counts, capacity)
    keys = (runs["length"].to_numpy() << _RANK_BITS) + runs["rank"].to_numpy()
    order = np.argsort(keys)
    keys, runs = keys[order], runs.iloc[order].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(keys, (length << _RANK_BITS) + rank, side="right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * length})

    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    return (
        placed.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "_block"])
        .withColumn("_at", place("length", F.col("_rank") + F.col("_before")))
        .select(*pieces.columns, "_at.sequence_id", "_at.offset")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack all documents; the tokenizer folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with small_batches(docs.sparkSession):
        pieces = checkpoint(tokenised_pieces(docs, os.path.join(folder, TOKENIZER_FILE), capacity), "pieces")
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their sequence and their place in it."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
