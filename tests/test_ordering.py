"""Distributed ranking, exact quantiles and the substring join against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from cadenza.operators.ordering import global_rank, top_per_group
from cadenza.operators.profile import exact_quantiles


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(f"k{i}", rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(7)
    ranked = {r.id: r.rank for r in global_rank(df, [F.col("v").desc(), F.col("id").asc()]).collect()}
    expected = sorted(rows, key=lambda t: (-t[1], t[0]))
    assert [ranked[i] for i, _ in expected] == list(range(1, 501))


def test_exact_quantiles_match_numpy_per_group(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([1, 2, None]), float(rnd.randint(0, 50))) for _ in range(300)] + [(3, 7.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(4)
    got = {r.g: (r.q0, r.q1, r.q2, r._n) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g in (1, 2, None, 3):
        vals = np.array([v for gg, v in rows if gg == g])
        exp = tuple(np.percentile(vals, [25, 50, 75]))
        assert np.allclose(got[g][:3], exp) and got[g][3] == len(vals)


def test_top_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "p string, k int")
    out = sorted((r.p, r.k, r.position) for r in top_per_group(df, ["p"], [F.col("k").desc()], 2).collect())
    assert out == [("a", 8, 2), ("a", 9, 1), ("b", 1, 1)]


def test_artist_names_match_as_plain_substrings(spark, small):
    from cadenza.operators import catalog
    from cadenza.sources.tables import Catalog

    cat = Catalog(spark, small)
    names = catalog.sheet_album_artists(cat.sheet_rows)
    found = sorted((r["release_id"], r["name"]) for r in catalog.releases_by_artist_names(cat.releases, names).collect())
    wanted = [r["name"] for r in names.collect()]
    expected = [(r["id"], name) for r in cat.releases.collect() for name in wanted
                if any(name.lower() in (artist or "").lower() for artist in (r["album_artist"], r["track_artist"]))]
    assert found == sorted(expected)


def test_global_rank_holds_when_partitions_are_merged_differently(spark):
    """Wide rows over many small shuffle partitions: counting needs less data than numbering, so
    adaptive execution merges their partitions differently. One value is very frequent."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 100).alias("v"),
                                      F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("wide"))
        by_id = [r["id"] for r in global_rank(df, [F.col("v").desc(), F.col("id").asc()]).orderBy("rank").collect()]
        value = lambda i: 7 if i % 3 == 0 else i % 100
        assert by_id == sorted(range(6000), key=lambda i: (-value(i), i))
        tied = global_rank(df, [F.col("v").asc()]).orderBy("rank").collect()
        assert [r["rank"] for r in tied] == list(range(1, 6001))
        assert [r["v"] for r in tied] == sorted(map(value, range(6000)))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
