"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random sign flips and Hadamard transforms, three times over) turns
unit vectors, and each goes to the signed axis nearest to it. Several such hashes joined, as
many as give about a bucket per vector, name its bucket in a table, and there are several
tables. A query looks into the buckets that it is likeliest to share with its neighbours: those
whose axes together lie nearest to it. Whatever it finds there is scored exactly.

How many buckets it looks into follows from the number of vectors: their share falls as the
number grows, so that a query's candidates grow more slowly than the table.

Largest inner products are found as nearest directions. Vectors are banded by length, and
one more component lifts each onto the sphere of its band's longest; for queries that
component is 0. Every query searches all bands.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import saved

#: Vectors and queries that one task searches, one region of a table; more are split among several.
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 15, 2048
#: Bands of length for each doubling.
BANDS = 2
#: Share of a table's buckets that a query looks into, at ``n`` vectors: ``SHARE * n ** -FALL + k / n``. Fitted to
#: vectors in random directions, the hardest case, for a recall of over 0.9 with 8 tables.
SHARE, FALL = 0.33, 0.3


@lru_cache
def _hadamard(size: int) -> np.ndarray:
    return np.ones((1, 1)) if size == 1 else np.kron(_hadamard(size // 2), [[1.0, 1.0], [1.0, -1.0]])


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of rows whose length is a power of two. A row is transformed as a
    rectangle, first along one side and then along the other."""
    size = vectors.shape[1]
    side = 1 << size.bit_length() // 2
    for flip in np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, size)) / np.sqrt(size):
        lines = (vectors * flip).reshape(-1, side) @ _hadamard(side)
        vectors = (_hadamard(size // side) @ lines.reshape(len(vectors), size // side, side)).reshape(-1, size)
    return vectors


def axis_scores(vectors: np.ndarray, table: int, hashes: int) -> np.ndarray:
    """For each joined hash of a table, how near every row is to every signed axis."""
    turned = np.stack([rotate(vectors, 1000 * table + i) for i in range(hashes)])
    return np.concatenate([turned, -turned], axis=2)


def nearness_limits(scores: np.ndarray, probes: int) -> np.ndarray:
    """For each query, the summed axis scores of the bucket in place ``probes``, nearest first."""
    hashes, queries, axes = scores.shape
    if probes >= axes**hashes:
        return np.full(queries, -np.inf)
    # Only combinations of each hash's nearest axes are compared, several times as many as are wanted.
    best = -np.sort(-scores, axis=2)[:, :, :min(axes, math.ceil(2 * probes ** (1 / hashes)) + 1)]
    limits = []
    for start in range(0, queries, 64):
        sums = best[0, start:start + 64]
        for more in best[1:, start:start + 64]:
            sums = (sums[:, :, None] + more[:, None, :]).reshape(len(sums), -1)
        limits.append(np.partition(sums, sums.shape[1] - probes, axis=1)[:, sums.shape[1] - probes])
    return np.concatenate(limits)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _lifted(vectors: pd.Series, shares: np.ndarray, width: int, size: int) -> np.ndarray:
    """Unit vectors of ``size`` components: each row scaled to its share of the sphere's radius, and lifted onto it."""
    rows, radius = _matrix(vectors, size), np.minimum(shares, 1.0)
    rows /= np.abs(rows).max(axis=1)[:, None]
    rows *= (radius / np.linalg.norm(rows, axis=1))[:, None]
    rows[:, width] = np.sqrt(1 - radius**2)
    return rows


def first_places(q: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best ids, best first; an id counts once, by its best score."""
    order = np.lexsort((-scores, ids, q))
    order = order[np.r_[True, (np.diff(q[order]) != 0) | (np.diff(ids[order]) != 0)][:len(order)]]
    order = order[np.lexsort((ids[order], -scores[order], q[order]))]
    return order[np.arange(len(order)) - np.searchsorted(q[order], q[order]) < k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, nearness: np.ndarray, limits: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, buckets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` ids of largest inner product among the vectors in the buckets it looks into,
    itself left out: positions of the queries, ids and scores. Ties go to the smaller id.

    ``nearness`` gives for each joined hash the queries' axis scores, and ``buckets`` the vectors' axes.
    """
    order = np.lexsort(buckets[::-1])
    vectors, ids, buckets = vectors[order], ids[order], buckets[:, order]
    starts = np.flatnonzero(np.r_[True, (np.diff(buckets) != 0).any(axis=0)])
    sizes = np.diff(np.r_[starts, len(ids)])
    distinct, named = len(np.unique(ids)) == len(ids), buckets[:, starts]
    found = []
    for q in range(len(queries)):
        nearby = sum(scores[q, axes] for scores, axes in zip(nearness, named))
        probed = np.flatnonzero(nearby >= limits[q])
        counts = sizes[probed]
        at = np.arange(counts.sum()) + np.repeat(starts[probed] - np.cumsum(counts) + counts, counts)
        at = at[ids[at] != query_ids[q]]
        if distinct and len(at) > k:  # the k best and whatever is as good as the last of them, but for rounding
            scores = vectors[at] @ queries[q]
            least = np.partition(scores, len(at) - k)[len(at) - k]
            at = at[scores >= least - 1e-9 * abs(least)]
        found.append(at)
    q, v = np.repeat(np.arange(len(queries)), list(map(len, found))), np.concatenate(found)
    exact = np.einsum("ij,ij->i", queries[q], vectors[v])
    best = first_places(q, ids[v], exact, k)
    return q[best], ids[v[best]], exact[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 8, effort: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product among
    those that it shares a bucket with.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``, the inner product in
    double precision; equal scores are ranked by smaller id. More ``tables`` or ``effort`` (a factor on
    the buckets that a query looks into) find more of the true neighbours and cost more.

    Rows whose id is null, or whose vector is null, empty, zero or holds a null or a non-finite
    component, take no part. Shorter vectors count as padded with zeros. A row with a repeated
    id takes part like any other, but an id takes one place among the neighbours, by its best
    score, and no row is a neighbour of its own id. An empty table gives no rows; other columns
    are not read.
    """
    whole = F.transform(vectors[vector_col], lambda x: x.cast("double"))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks")).where(
        "id is not null and vector is not null "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    # Lengths are kept as logarithms to base 2, which neither overflow nor vanish.
    rows = rows.withColumn("peak", F.array_max(F.transform("vector", F.abs)))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x / F.col("peak")) * (x / F.col("peak")))
    rows = rows.withColumn("length", F.log2("peak") + F.log2(squares) / 2)
    rows = rows.withColumn("band", F.round(F.col("length") * BANDS).cast("int"))
    # One row per band, whose number the range of doubles bounds.
    bands = rows.groupBy("band").agg(F.max("length").alias("longest"), F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).collect()
    width = max((b["width"] for b in bands), default=1)
    size = 1 << width.bit_length()  # room for the added component
    axes = 2 * size
    hashes = max(2, round(math.log(max((b["n"] for b in bands), default=1), axes)))
    regions = {b["band"]: min(axes, -(-b["n"] // BLOCK_VECTORS)) for b in bands}
    probes = {b["band"]: math.ceil(axes**hashes * min(1.0, effort * SHARE * b["n"] ** -FALL + k / b["n"])) for b in bands}
    known = F.broadcast(vectors.sparkSession.createDataFrame(
        [(b["band"], b["longest"], regions[b["band"]]) for b in bands], "band int, longest double, regions int"))

    @F.pandas_udf("array<array<int>>")
    def nearest_axes(vectors: pd.Series, shares: pd.Series) -> pd.Series:
        lifted = _lifted(vectors, shares.to_numpy(), width, size)
        return pd.Series(list(np.stack([axis_scores(lifted, table, hashes).argmax(axis=2).T for table in range(tables)], axis=1).tolist()))

    @F.pandas_udf("array<struct<band int, table int, region int, limit double>>")
    def places(vectors: pd.Series) -> pd.Series:
        lifted, found = _lifted(vectors, np.ones(len(vectors)), width, size), [[] for _ in range(len(vectors))]
        for table in range(tables):
            scores = axis_scores(lifted, table, hashes)
            highest = scores[0] + scores[1:].max(axis=2).sum(axis=0)[:, None]  # of all buckets with this first axis
            for band, parts in regions.items():
                limits = nearness_limits(scores, probes[band])
                firsts = -(-np.arange(parts) * axes // parts)
                for q, region in np.argwhere(np.maximum.reduceat(highest, firsts, axis=1) >= limits[:, None]).tolist():
                    found[q].append({"band": band, "table": table, "region": region, "limit": limits[q]})
        return pd.Series(found)

    # Of equal vectors only those with the k + 1 smallest ids can be anyone's neighbours, each once.
    copies = Window.partitionBy("vector").orderBy("id")
    kept = rows.select("id", "vector", "length", "band").withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).distinct()
    share = F.pow(F.lit(2.0), F.col("length") - F.col("longest"))
    hashed = saved(kept.join(known, "band").select("id", "vector", "band", "regions", nearest_axes("vector", share).alias("tables")))
    stored = hashed.select("id", "vector", "band", "regions", F.posexplode("tables").alias("table", "bucket")).withColumn(
        "region", F.floor(F.col("bucket")[0] * F.col("regions") / axes).cast("int"))
    asking = saved(rows.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("query"), places("vector").alias("places")))
    asked = asking.select("query_id", "query", F.explode("places").alias("place")).select("query_id", "query", "place.*")

    # A region with many vectors or queries is searched in parts. At most one row per band and
    # region, and the regions' number depends on the tables and the vectors' width alone.
    keys = ["band", "table", "region"]
    many = stored.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"))
    asks = asked.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("turns"))
    split = F.broadcast(many.join(asks, keys))
    stored = stored.join(split, keys).select(
        "id", "vector", "bucket", *keys, F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
    asked = asked.join(split, keys).select(
        "query_id", "query", "limit", *keys, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("query_id"), F.col("turns")).cast("int").alias("turn"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        own, table = queries["query_id"].to_numpy(), int(block["table"].iloc[0])
        nearness = axis_scores(_lifted(queries["query"], np.ones(len(own)), width, size), table, hashes)
        q, near, score = search_block(_matrix(queries["query"], width), own, nearness, queries["limit"].to_numpy(), _matrix(block["vector"], width),
                                      block["id"].to_numpy(), np.stack(block["bucket"].to_list(), axis=1), k)
        return pd.DataFrame({"query_id": own[q], "id": near, "score": score})

    keys += ["part", "turn"]
    hits = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    # A neighbour found in several tables, or stored with several vectors, takes one place.
    hits = hits.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = hits.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
