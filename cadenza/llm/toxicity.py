"""Toxicity severity by cumulative-link ordinal regression.

A text's features are which words and word stems it has. One weight per feature serves all
grades: the weights' sum moves a text along a scale that ordered thresholds cut into grades,
P(grade > k) = sigmoid(sum - threshold k). The expected severity is the sum of these
probabilities. Weights are never negative: features can only add to the severity, harmless
words cannot make up for toxic ones, and most weights are exactly zero, so long harmless texts
do not gather scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cadenza.session import saved

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as stems.
STEMS = (4, 5)
#: Feature sets whose gradient is computed together.
SETS_AT_ONCE = 1 << 12
#: Bits that tell most texts without a label from the others. However many labels there are, they are sent as a quarter
#: of a million short rows at most.
SLOTS = 1 << 24


def distinct_words(text: str | None) -> set[str]:
    """The distinct lower-case words of the whole text."""
    return set(WORD.findall((text or "").lower()))


def features(text: str | None) -> set[str]:
    """The distinct lower-case words of the whole text and, marked by a star, their stems."""
    words = distinct_words(text)
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def feature_ids(text: str | None) -> Iterator[int]:
    """64-bit hashes of the features."""
    return map(xxhash.xxh3_64_intdigest, features(text))


@dataclass
class SeverityModel:
    """``weights`` by feature hash, and ``thresholds`` in rising order, one less than grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def exceeds(self, text: str | None) -> np.ndarray:
        """P(grade > k) for k = 0, 1, ..."""
        if not len(self.thresholds):
            return np.zeros(1)
        total = sum(map(self.weights.get, filter(self.weights.__contains__, feature_ids(text))))
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -50, 50)))


def likely_labelled(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``id`` is not among the ``known``. Every known id marks one of ``SLOTS``
    bits, which all executors get; texts whose bit is not marked need not be moved to learn that they have no label."""
    slot = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(SLOTS))
    places = {"part": F.shiftright(slot, 6), "bit": (slot % 64).cast("int")}
    marks = known.select("id").withColumns(places).groupBy("part").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return texts.withColumns(places).join(F.broadcast(marks), "part").where(F.getbit("marks", F.col("bit")) == 1).select("id", "text")


def occurring_features(texts: DataFrame, known: DataFrame, toxic_share: float, least_texts: int, least_excess: float) -> DataFrame:
    """Features that tell the ``texts`` (``id``, ``text``) that are ``known`` (``id``, ``toxic``) apart, each with two
    marks. ``usual`` ones are in ``least_texts`` texts or more, and in more toxic ones than chance explains, by
    ``least_excess`` standard deviations. ``own`` ones are in ``least_texts`` toxic texts or more and in no other.

    To meet its label, a text moves once, as its distinct words, which have the same features."""

    @F.pandas_udf("string")
    def worded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: " ".join(distinct_words(text)))

    @F.pandas_udf("array<long>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.fromiter(feature_ids(text), np.uint64).view(np.int64))

    # Labels are not broadcast, as their number grows with the texts.
    labelled = texts.select("id", worded("text").alias("words")).join(known.hint("shuffle_hash"), "id")
    counts = labelled.select("toxic", F.explode(found("words")).alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), F.count_if("toxic").alias("marked"))
    expected = F.col("n") * toxic_share
    usual = (F.col("n") >= least_texts) & (F.col("marked") - expected >= least_excess * F.sqrt(expected))
    own = (F.col("marked") >= least_texts) & (F.col("marked") == F.col("n"))
    return counts.select("feature", usual.alias("usual"), own.alias("own")).where("usual or own")


def feature_sets(texts: DataFrame, known: DataFrame, usual: np.ndarray, own: np.ndarray) -> DataFrame:
    """The distinct sets of usual features (``places`` in the sorted array ``usual``) among the ``texts`` that are
    ``known``, by ``toxic`` and ``amount``, the number of ``own`` features, with the number ``n`` of texts that have
    them. Sets are found where texts are read, and only they meet the labels."""

    @F.pandas_udf("places array<int>, amount int")
    def coded(texts: pd.Series) -> pd.DataFrame:
        place = {feature: i for i, feature in enumerate(usual.view(np.uint64).tolist())}
        telling = set(own.view(np.uint64).tolist())
        chosen = telling.union(place)
        sets = [set(filter(chosen.__contains__, feature_ids(t))) for t in texts]
        return pd.DataFrame({"places": [np.array(sorted(map(place.get, filter(place.__contains__, s))), dtype=np.int32) for s in sets],
                             "amount": [len(telling & s) for s in sets]})

    found = texts.select("id", coded("text").alias("found")).join(known, "id")
    return found.groupBy("toxic", "found.places", "found.amount").agg(F.count("*").alias("n"))


def _blocks(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, ...]]:
    """Feature sets as arrays: the size of each set, the places of all features, and the grade and number of texts of each set."""
    while held := list(islice(rows, SETS_AT_ONCE)):
        places = np.fromiter(chain.from_iterable(r["places"] for r in held), np.int32)
        yield np.array([len(r["places"]) for r in held]), places, np.array([r["grade"] for r in held]), np.array([r["n"] for r in held])


def train(sets: DataFrame, names: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> SeverityModel:
    """Fit weights and thresholds by accelerated proximal gradient descent on the ordinal
    likelihood with a penalty on the sum of the weights. ``sets`` (``places`` in ``names``, ``grade`` from 0
    without gaps, ``n``) stay on the executors, which add up the gradient of each step."""
    totals = sets.groupBy("grade").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.size("places")).alias("features"), F.count("*").alias("sets")).orderBy("grade").collect()
    levels, texts = len(totals) - 1, np.array([r["n"] for r in totals])
    # Every grade weighs the same, however many texts it has.
    share = 1 / (texts * (levels + 1))
    weights, start = np.zeros(len(names)), np.linspace(0, 1, levels)
    cuts, ahead, momentum = start, weights, 1.0
    pace = 4.0 / (levels * max(1.0, (sum(r["features"] for r in totals) / texts.sum()) ** 0.5))

    def gradient(block: tuple[np.ndarray, ...], ahead: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        sizes, column, grades, n = block
        owner = np.repeat(np.arange(len(sizes)), sizes)
        total = np.bincount(owner, ahead[column], len(grades))
        above = grades[:, None] > np.arange(levels)
        error = (1 / (1 + np.exp(np.clip(cuts - total[:, None], -50, 50))) - above) * (share[grades] * n)[:, None]
        return np.concatenate([np.bincount(column, error.sum(axis=1)[owner], len(ahead)), error.sum(axis=0)])

    tasks = min(sets.sparkSession.sparkContext.defaultParallelism, 1 + sum(r["sets"] for r in totals) // SETS_AT_ONCE)
    blocks = sets.rdd.coalesce(tasks).mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(steps):
        slope = blocks.map(lambda block, ahead=ahead, cuts=cuts: gradient(block, ahead, cuts)).reduce(np.add)
        moved = np.maximum(ahead - pace * slope[:len(names)] - pace * penalty, 0)
        cuts = np.maximum.accumulate(cuts + pace * slope[len(names):])
        later = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, weights, momentum = moved + (momentum - 1) / later * (moved - weights), moved, later
    blocks.unpersist()
    used = np.flatnonzero(weights)
    return SeverityModel(dict(zip(names[used].view(np.uint64).tolist(), weights[used].tolist())), cuts)


def fit(docs: DataFrame, labels: DataFrame, least_texts: int = 3, least_excess: float = 4.0, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """Train on all labelled texts. Labels only say whether a text is toxic, so severity grades are 0 if not,
    else 1 or, for the half with more features that no other text has, 2. Rows without id, text or label are
    passed over, and so are ids whose labels contradict each other. Without texts of both kinds the model finds
    nothing toxic. The driver holds the features that tell texts apart, never texts."""
    known = labels.where(labels[id_col].isNotNull() & labels[label_col].isNotNull()).groupBy(labels[id_col].alias("id")).agg(
        F.min(label_col).cast("int").alias("low"), F.max(label_col).cast("int").alias("flag")).where("low = flag").select("id", (F.col("flag") > 0).alias("toxic"))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).where("id is not null and text is not null")
    texts = likely_labelled(texts, known)
    counts = {r["toxic"]: r["count"] for r in texts.select("id").join(known, "id").groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return SeverityModel({}, np.zeros(0))
    chosen = occurring_features(texts, known, counts[True] / sum(counts.values()), least_texts, least_excess).toPandas().sort_values("feature")
    usual, own = (chosen["feature"][chosen[mark]].to_numpy(np.int64) for mark in ("usual", "own"))
    sets = saved(feature_sets(texts, known, usual, own))
    middle = sets.where("toxic").agg(F.percentile("amount", 0.5, F.col("n"))).first()[0]
    grade = F.when(~F.col("toxic"), 0).when(F.col("amount") > middle, 2).otherwise(1)
    return train(sets.select("places", grade.alias("grade"), "n"), usual)


def severity(text: Column, model: SeverityModel) -> Column:
    """A struct (``severity``, ``toxic``) for each whole text: the expected grade, and whether a
    grade above 0 is likelier than not. A null or empty text has no features and is judged by the
    thresholds alone."""

    @F.pandas_udf("severity double, toxic boolean")
    def graded(texts: pd.Series) -> pd.DataFrame:
        chances = [model.exceeds(t) for t in texts]
        return pd.DataFrame({"severity": [float(c.sum()) for c in chances], "toxic": [bool(c[0] > 0.5) for c in chances]})

    return graded(text.cast("string"))


def keep_harmless_documents(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not toxic, unchanged. Each row is judged by its text alone."""
    return docs.where(~severity(docs[text_col], model)["toxic"])
