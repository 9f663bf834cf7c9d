"""Packed sequences: every id once, in place, without padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import packing


@pytest.mark.parametrize("held", [300, 1 << 20])
def test_sequences_hold_every_id_once_and_are_full(spark, monkeypatch, held):
    monkeypatch.setattr(packing, "HELD", held)
    random.seed(6)
    text = lambda n: " ".join(random.choice(["the", "Üñï", "7", "antidisestablishment", "\n\n", "漢字"]) for _ in range(n))
    texts = [None, "", "a<|endoftext|>b", "x" * 900, *(text(random.choice([1, 3, 30, 90, 300, 2000])) for _ in range(150))]
    docs = spark.createDataFrame([(f"d{i}", t, 1) for i, t in enumerate(texts)], "doc_id string, text string, length int").repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.sequences(docs).collect():
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in enumerate(texts):
        pieces = sorted(documents[f"d{i}"], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == library.encode(t or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert len({(r.window, r.step) for r in pieces}) == 1
        assert sum(r.length for r in pieces) == pieces[0].window and pieces[0].window.bit_count() == 1
    for step in {r.step for pieces in sequences.values() for r in pieces}:
        assert sum(r.length for pieces in sequences.values() for r in pieces if r.step == step) <= packing.STEP


def test_whole_documents_come_before_cuts():
    waiting = packing.Waiting(1024)
    for i, n in enumerate((1000, 600, 400, 24, 500)):
        waiting.add(packing.Piece(i, 0, np.zeros(n, "<u4"), n))
    packed, left = packing.pack(waiting)
    assert [[p.doc_id for p in pieces] for pieces in packed[1024]] == [[0, 3], [1, 2, 4]]
    assert sum(len(p.ids) for p in left) + 512 * len(packed[512]) + 256 * len(packed[256]) + 128 * len(packed[128]) == 476


def test_an_empty_table_gives_no_sequences(spark):
    assert packing.sequences(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    with pytest.raises(ValueError):
        packing.sequences(spark.createDataFrame([], "doc_id long, text string"), windows=(100,))
