"""Importance resampling against plain loops, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.llm import importance

WORDS = "river stone walks under bright morning people carry letters over hills while rain falls Été naïve 日本 x9".split()


def text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


# Made-up rows with nulls, empty and long texts, copies, ties and a missing id.
ROWS = [(i, text(i % 150, 15 + i % 40)) for i in range(400)] + [
    (500, None), (501, ""), (502, " \n\t ,.!"), (503, text(7, 20_000)), (None, text(8, 50)), (504, "A" * 5000 + " Ärger_x-y" * 30)]
TARGET = [("the RIVER walks under the stone. " + text(i, 4),) for i in range(20)] + [(None,), ("",)]


def words_of(value: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(rows: list[tuple], target: list[tuple], percent: int, buckets: int, longest_run: int) -> dict[int, tuple]:
    def features(value: str | None) -> list[int]:
        words = words_of(value)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    source, wanted = Counter(b for _, t in rows for b in features(t)), Counter(b for (t,) in target for b in features(t))
    all_source, all_wanted = source.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(buckets)]
    found = {}
    for row_id, value in rows:
        own = features(value)
        weight = math.floor(sum(gain[b] for b in own) / len(own)) if own else 0
        score = None
        if row_id is not None:
            h = int(hashlib.sha256(f"2024:{row_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[row_id] = [len(words_of(value)), len(own), weight, score, None]
    able = sorted((-f[3], row_id) for row_id, f in found.items() if f[0] >= 20 and row_id is not None)
    for rank, (_, row_id) in enumerate(able[:len(able) * percent // 100], 1):
        found[row_id][4] = rank
    return {row_id: tuple(f) for row_id, f in found.items()}


@pytest.mark.parametrize(("percent", "longest_run"), [(10, 1), (37, 3), (100, 1), (0, 1)])
def test_resampling_equals_a_plain_loop(spark, monkeypatch, percent, longest_run):
    monkeypatch.setattr(importance, "SHRINKAGE", 2)  # so that the remaining keys are stored anew on the way
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(7).withColumns({"id": F.lit("clash"), "score": F.lit("clash")})
    target = spark.createDataFrame(TARGET, "text string")
    drawn = importance.resample(docs, target, percent, buckets=500, longest_run=longest_run)
    assert drawn.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in drawn.collect()} == expected(ROWS, TARGET, percent, 500, longest_run)


def test_empty_tables_give_defined_results(spark):
    docs, target = spark.createDataFrame(ROWS, "doc_id long, text string"), spark.createDataFrame(TARGET, "text string")
    assert importance.resample(docs.where("false"), target).count() == 0
    assert {r["doc_id"] for r in importance.resample(docs, target.where("false"), 100).where("rank is null").collect()} == {
        row_id for row_id, value in ROWS if len(words_of(value)) < 20 or row_id is None}


def test_repeated_ids_fill_the_places_and_no_more(spark):
    docs = spark.createDataFrame([(i % 3, text(1, 30)) for i in range(60)], "doc_id long, text string")
    drawn = importance.resample(docs, docs, 50).where("rank is not null")
    assert sorted(r["rank"] for r in drawn.collect()) == list(range(1, 31))


def test_key_in_place_with_uneven_partitions(spark):
    keys = spark.createDataFrame([(i * 7919 % 101 - 50, i) for i in range(3000)], "a long, b long").repartitionByRange(9, "a")
    ordered = sorted(tuple(r) for r in keys.collect())
    for place in (1, 2, 1234, 2999, 3000):
        assert importance.key_in_place(keys, place) == ordered[place - 1]
