"""Importance resampling of documents towards a target collection.

Words, and runs of consecutive words, are counted in hashed buckets, once over all documents
and once over the target texts. An array holds for each bucket how much likelier it is in the
target; a document's weight is the mean over its features. Random noise of the Gumbel law is
added, so that taking the highest scores draws documents with odds that follow their weights.

The lowest score that is still drawn is found without sorting all rows: every partition
reports the median of its remaining keys, and the median of these, weighted by the remaining
rows, has at least a quarter of all rows on either side. One side is counted out and the other
searched on, until the key itself is hit. Only the rows drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.ordering import global_rank
from cadenza.session import saved

#: ASCII letters are lower-cased, other ASCII characters but digits end a word; all other
#: characters belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: The remaining keys are stored anew once so many times fewer are left.
SHRINKAGE = 8
LOWEST = -(2**63)


def feature_buckets(text: str | None, buckets: int, longest_run: int = 1) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest_run`` words, repeats included."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    runs = (map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest_run + 1))
    return len(words), np.fromiter(map(zlib.crc32, chain(words, *runs)), np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int, longest_run: int = 1) -> np.ndarray:
    """How many features of the whole texts (one column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets, longest_run)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counted[row["bucket"]] = row["n"]
    return counted


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1,000 times the logarithm of its share in the target over its share in
    the source, rounded down. Every bucket counts once more than it occurs."""
    s_total, t_total = (float(counts.sum() + len(counts)) for counts in (source, target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_total / ((s + 1) * t_total)))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], dtype=np.int64)


def weigh(text: Column, gains: np.ndarray, longest_run: int = 1) -> Column:
    """A struct (``n_words``, ``n_features``, ``weight``) for each whole text; the weight is the
    mean gain of its features, rounded down, and 0 without features."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            n_words, features = feature_buckets(text, len(gains), longest_run)
            found.append((n_words, len(features), int(gains[features].sum()) // max(len(features), 1)))
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"])

    return weighed(text.cast("string"))


def noise(row_id: Column, seed: int) -> Column:
    """1,000 times a draw from the Gumbel law, rounded down; the id and the seed decide it."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), row_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(2**32)))).cast("long")


def _halves(pivot: tuple[int, int]):
    """For a partition of keys (``a``, ``b``): the rows below, at and above the pivot, and the
    median keys of those below and above."""

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if parts:
            a, b = map(np.concatenate, zip(*parts))
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            below = int(np.count_nonzero((a < pivot[0]) | (a == pivot[0]) & (b < pivot[1])))
            equal = int(np.count_nonzero((a == pivot[0]) & (b == pivot[1])))
            above = len(a) - below - equal
            places = [min(below // 2, len(a) - 1), min(below + equal + above // 2, len(a) - 1)]
            row = [below, equal, above, *(int(column[place]) for place in places for column in (a, b))]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], names=[f"c{i}" for i in range(7)])

    return halve


def key_in_place(keys: DataFrame, place: int) -> tuple[int, int]:
    """The key that stands in ``place`` (from 1) when all keys, two non-null longs each, are sorted.

    Each round the driver gets one row per partition, and the rows in question shrink by a
    quarter at least, by half as a rule.
    """
    a, b = (F.col(name) for name in ("a", "b"))
    rows = keys.toDF("a", "b")
    pivot, stored, left = (LOWEST, LOWEST), None, None
    low = high = None
    while True:
        inside = F.lit(True)
        if low:
            inside &= (a > low[0]) | (a == low[0]) & (b > low[1])
        if high:
            inside &= (a < high[0]) | (a == high[0]) & (b < high[1])
        if stored and left * SHRINKAGE <= stored:
            rows, stored = saved(rows.where(inside)), left
        found = np.array(rows.where(inside).mapInArrow(_halves(pivot), ", ".join(f"c{i} long" for i in range(7))).collect(), dtype=np.int64)
        below, equal, above = found[:, :3].sum(axis=0).tolist()
        stored = stored or below + equal + above
        if below < place <= below + equal:
            return pivot
        if place <= below:
            high, left, weights, medians = pivot, below, found[:, 0], found[:, 3:5]
        else:
            low, left, weights, medians = pivot, above, found[:, 2], found[:, 5:7]
            place -= below + equal
        order = np.lexsort((medians[:, 1], medians[:, 0]))
        middle = order[np.searchsorted(np.cumsum(weights[order]) * 2, left)]
        pivot = tuple(medians[middle].tolist())


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
             longest_run: int = 1, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words so that their words
    resemble those of ``target`` (its column of the same name as ``text_col``).

    Returns one row per document: the id, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, the document's place among those drawn (from 1, highest score first, equal scores
    by smaller id), null for the others.

    A null or empty text has no words and weight 0. Ids are taken as whole numbers; a row without
    one gets no score and is never drawn. Where an id repeats, rows of equal score may take any
    order. An empty table, or an empty target, gives results like any other; other columns are
    not read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    wanted = target.select(target[text_col].cast("string"))
    gains = bucket_gains(bucket_counts(rows.select("text"), buckets, longest_run), bucket_counts(wanted, buckets, longest_run))
    weighed = rows.select("id", weigh(F.col("text"), gains, longest_run).alias("found")).select("id", "found.*")
    scored = saved(weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed)))
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long")).withColumnRenamed("id", id_col)
    last, last_id = key_in_place(scored.where(able).select(-F.col("score"), "id"), drawn)
    high = F.coalesce(able & ((F.col("score") > -last) | (F.col("score") == -last) & (F.col("id") <= last_id)), F.lit(False))
    winners = global_rank(scored.where(high), [F.desc("score"), F.asc("id")])
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))  # a repeated id may pass the last place
    return winners.unionByName(scored.where(~high), allowMissingColumns=True).withColumnRenamed("id", id_col)
