"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.llm import spelling

# Made-up words: close relatives of a few stems, with runs of one letter and letters beyond ASCII.
STEMS = ["aabbaa", "letters", "Ärgernis", "committee", "xyxyxyx"]


def variants(stem: str, seed: int) -> str:
    drawn = random.Random(seed)
    for _ in range(drawn.randrange(3)):
        at, letter = drawn.randrange(len(stem)), drawn.choice("abxeé")
        stem = drawn.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])
    return stem


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts: list[str | None], min_length: int, min_count: int, times: int) -> set[tuple]:
    runs = (run for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    n = {word: count for word, count in n.items() if len(word) >= min_length and count >= min_count}
    near = {word: [other for other in n if one_apart(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= times * n[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n}


@pytest.mark.parametrize(("min_length", "min_count", "times"), [(6, 5, 5), (1, 1, 2), (5, 2, 3)])
def test_variants_equal_brute_force(spark, monkeypatch, min_length, min_count, times):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 50)
    words = [variants(STEMS[min(int(random.Random(i).expovariate(1)), 4)], i) for i in range(6000)]
    texts = [" ".join(words[i:i + 50]) + "|lettersĀletters_日 ×÷" for i in range(0, 6000, 50)] + [None, "", "1 2", "letters " * 5000]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(5)
    found = spelling.spelling_variants(docs, min_length, min_count, times)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    wanted = expected(texts, min_length, min_count, times)
    assert len(rows) == len(wanted) and set(rows) == wanted


def test_forms_are_followed_to_the_last(spark):
    steps = ["abcdef", "abcdeg", "abcdhg", "abcihg", "abjihg", "akjihg"]  # each differs from the next in one letter
    docs = spark.createDataFrame([((word + " ") * 2**i,) for i, word in enumerate(steps)], "text string")
    found = {r["word"]: (r["form"], r["root"]) for r in spelling.spelling_variants(docs, 6, 1, 2).collect()}
    assert found == {word: (form, steps[-1]) for word, form in zip(steps, [*steps[1:], None])}


def test_no_texts_and_bad_settings(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(docs.where(F.lit(True))).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, times=1)


def test_only_rotations_that_meet_are_gathered(spark):
    words = spark.createDataFrame([("colour", 9), ("color", 3), ("colours", 2), ("planet", 7)], "word string, n long")
    found = spelling.near_words(words)
    assert {(r.word, r.n_near, r.nearest.word) for r in found.collect()} == {
        ("colour", 2, "color"), ("color", 1, "colour"), ("colours", 1, "colour")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("n_members") < plan.index("Window")
