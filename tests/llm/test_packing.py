"""Packing: places against a one-by-one best fit, and ids against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitlane.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
with open(TOKENIZER, encoding="utf-8") as file:
    ENCODE = packing.load_encoder(file.read())
REFERENCE = Tokenizer.from_file(TOKENIZER)


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"], max_codepoint=0x2FFF)))
def test_ids_equal_those_of_tokenizers(text):
    assert ENCODE(text).tolist() == REFERENCE.encode(text, add_special_tokens=False).ids


def test_special_tokens_and_very_long_white_space():
    texts = ["a <|endoftext|> b", "<|endoftext|>", "end  <|endoftext|>", "x" + " " * 2_000_000 + "y", "\n " * 60_000, " " * 100_001 + "<|endoftext|>z"]
    for text in texts:
        assert ENCODE(text).tolist() == REFERENCE.encode(text, add_special_tokens=False).ids


def one_by_one(lengths: list[int], capacity: int) -> Counter:
    """How full best fit decreasing leaves its sequences, placing piece after piece."""
    left: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(left) if r >= n]
        if fits:
            left[min(fits, key=left.__getitem__)] -= n
        else:
            left.append(capacity - n)
    return Counter(left)


def test_runs_equal_best_fit_piece_by_piece():
    rng = random.Random(5)
    for _ in range(60):
        capacity = rng.choice([1, 7, 16, 50])
        lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 3)])) for _ in range(rng.randint(0, 90))]
        runs = packing.best_fit_decreasing(Counter(lengths), capacity)
        used: Counter = Counter()
        for length, n in Counter(lengths).items():
            own = runs[runs["length"] == length].sort_values("rank").to_dict("records")
            for rank in range(n):
                run = [r for r in own if r["rank"] <= rank][-1]
                used[run["sequence"] + (rank - run["rank"]) // run["each"]] += length
        assert Counter(capacity - u for u in used.values()) == one_by_one(lengths, capacity)


def test_documents_are_packed_whole_and_without_gaps(spark):
    words = "the race was long and the lap was fast ".split()
    rng = random.Random(3)
    texts = [None, "", "one", " ".join(rng.choices(words, k=5000)), "é" * 3000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(60)] + ["twice"] * 2
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "repeated id", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack_documents(docs).collect()
    by_sequence: dict = {}
    for r in got:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    pieces = {(r["doc_id"], r["piece"]): r for r in got if r["doc_id"] != 3}
    for doc_id, text, _ in rows:
        if doc_id == 3:
            continue
        ids = np.array([*REFERENCE.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        start = piece = 0
        while start < len(ids):
            r = pieces.pop((doc_id, piece))
            assert (r["start"], r["ids_crc32"]) == (start, zlib.crc32(ids[start:start + r["length"]].tobytes()))
            assert piece == 0 or r["length"] == packing.SEQUENCE_TOKENS
            start, piece = start + r["length"], piece + 1
    assert not pieces
    assert len(got) == len(rows) + sum(r["piece"] > 0 for r in got)


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_tokenised_in_small_batches(spark, monkeypatch):
    def batch_sizes(docs, *_):
        def sizes(batches):
            for i, batch in enumerate(batches):
                yield pa.RecordBatch.from_pydict({"doc_id": [0], "piece": [i], "length": [batch.num_rows]},
                                                 pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "length": pa.int64()}))
        return docs.mapInArrow(sizes, "doc_id long, piece int, length long")
    monkeypatch.setattr(packing, "tokenised_pieces", batch_sizes)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = packing.pack_documents(spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "'' AS text"))
    assert sorted(r["length"] for r in got.collect()) == [1000, 1000]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
