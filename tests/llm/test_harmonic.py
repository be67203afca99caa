"""Harmonic packing keeps every token, without gaps, cuts too many or padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import harmonic
from cadenza.llm.tokens import load_vocabulary, vocabulary_path

WORDS = "river stone walks under bright morning people carry letters over hills while rain falls".split()
# Made-up rows with nulls, empty and long texts, copies and a missing id.
ROWS = [(i, " ".join(random.Random(i % 90).choices(WORDS, k=i % 130))) for i in range(300)] + [
    (1000, None), (1001, ""), (1002, " ".join(WORDS * 3000)), (None, "no id"), (1003, "日本 " * 500)]


@pytest.mark.parametrize("capacity", [64, 1024])
def test_sequences_are_full_and_documents_whole(spark, monkeypatch, capacity):
    monkeypatch.setattr(harmonic, "TOKENS_AT_ONCE", 5000)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3).withColumns({"id": F.lit("clash"), "length": F.lit(1)})
    rows = harmonic.pack_by_class(docs, vocabulary_path(), capacity, end_token=0).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encode = load_vocabulary(vocabulary_path()).encode
    assert set(documents) == {row_id for row_id, _ in ROWS}
    for row_id, text in ROWS:
        pieces = sorted(documents[row_id], key=lambda r: r["start"])
        ids = [*encode(text or "").tolist(), 0]
        assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == ids
        assert [p["start"] for p in pieces] == [0, *np.cumsum([p["length"] for p in pieces])[:-1]]
        assert {p["doc_tokens"] for p in pieces} == {len(ids)}
        assert len(pieces) <= len(ids) // capacity + capacity.bit_length() - 1
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        total = sum(n for _, n in places)
        assert total <= capacity and total & (total - 1) == 0
    full = sum(sum(n for _, n in places) == capacity for places in sequences.values())
    assert len(sequences) - full <= 3 * capacity.bit_length()


def test_a_class_fills_a_sequence_with_a_fixed_number():
    classes = harmonic.LengthClasses(8)
    assert [len(classes.add((2, i))) for i in range(9)] == [0, 0, 0, 4, 0, 0, 0, 4, 0]
    assert classes.add((8, "whole")) == [(8, "whole")]
    assert not classes.add((4, "half")) and not classes.add((1, "end"))
    assert [sum(p[0] for p in s) for s in classes.close()] == [4, 2, 1]


def test_no_rows_and_bad_capacity(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert harmonic.pack_by_class(none, vocabulary_path()).count() == 0
    with pytest.raises(ValueError):
        harmonic.pack_by_class(none, vocabulary_path(), capacity=1000)
