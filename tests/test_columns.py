"""Column helpers: trimming, URL keys, durations, codec names, stable ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadenza.functions.columns import album_id_from_url, fourcc_codec, hms_to_ms, region_from_url, stable_id, strip_ws


def test_strip_ws_removes_unicode_space_only_at_ends(spark):
    df = spark.createDataFrame([("\t a b ",), ("　x ",), ("",), (None,)], "c string")
    assert [r.v for r in df.select(strip_ws("c").alias("v")).collect()] == ["a b", "x", "", None]


def test_album_keys(spark):
    rows = [("https://store.example/us/album/some-name/123?i=9",), ("https://musicstore.test/vn/album/x/77",),
            ("not found",), ("Itunes_Album_Link",), ("",), ("nan",), ("short/1",)]
    df = spark.createDataFrame(rows, "u string")
    got = [(r.i, r.r) for r in df.select(album_id_from_url("u").alias("i"), region_from_url("u").alias("r")).collect()]
    assert got == [("123", "us"), ("77", "vn"), (None, None), (None, None), (None, None), (None, None), ("1", None)]


def test_hms_to_ms(spark):
    df = spark.createDataFrame([("01:02:03",), (" 0:04:17 ",), ("4:05",), ("",), ("a:b:c",), (None,)], "d string")
    assert [r.v for r in df.select(hms_to_ms("d").alias("v")).collect()] == [3723000, 257000, None, None, None, None]


def test_fourcc(spark):
    df = spark.createDataFrame([(828601953,), (0,), (None,)], "f long")
    assert [r.v for r in df.select(fourcc_codec("f").alias("v")).collect()] == ["avc1", None, None]


def test_stable_id_is_deterministic_and_distinct(spark):
    df = spark.createDataFrame([("b", "t1"), ("b", "t2"), ("b", None)], "x string, y string")
    first = [r.i for r in df.select(stable_id("x", "y").alias("i")).collect()]
    again = [r.i for r in df.repartition(3).orderBy("y").select(stable_id("x", "y").alias("i")).collect()]
    assert len(set(first)) == 3 and sorted(first) == sorted(again) and all(len(i) == 32 for i in first)
    assert df.select(F.count_distinct(stable_id("x", "y"))).first()[0] == 3
