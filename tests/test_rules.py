"""Single rules of the statistics, title and lookup jobs, on small made-up inputs."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from cadenza.operators.catalog import DuplicateKeyError, checked_left_join, name_ambiguity, releases_by_artist_names
from cadenza.operators.stats import shapiro_wilk


def test_shapiro_of_a_constant_group_is_one():
    assert shapiro_wilk(np.full(7, 239.554)) == (1.0, 1.0)


def test_repeated_keys_are_all_listed(spark):
    right = spark.range(60).select((F.col("id") % 30).alias("key"))
    with pytest.raises(DuplicateKeyError, match="30 values of key") as error:
        checked_left_join(spark.range(3), right, "id", "key")
    path = str(error.value).split("all listed in ")[1].split(": 0,")[0]
    assert spark.read.parquet(path).count() == 30


def test_more_than_a_thousand_names_match_like_few(spark):
    releases = spark.createDataFrame([(1, "t", "The Alphas feat. Bo", "1:00", "Various"), (2, "u", "Cy", "1:00", "cy")],
                                     "id long, track_title string, track_artist string, duration string, album_artist string")
    names = [("alphas",), ("BO",), ("x",), ("cy",)]
    many = spark.createDataFrame(names + [(f"nobody {i}",) for i in range(1500)], "name string")
    few = spark.createDataFrame(names, "name string")
    found = [sorted((r["release_id"], r["name"]) for r in releases_by_artist_names(releases, n).collect()) for n in (few, many)]
    assert found == [[(1, "BO"), (1, "alphas"), (2, "cy")]] * 2


def test_the_blank_name_is_reported(spark):
    artists = spark.createDataFrame([("u1", 1, " Ann "), ("u2", 1, "ann"), ("u3", 0, "")], "uuid string, valid int, name string")
    found = name_ambiguity(spark.createDataFrame([("ANN",), ("",)], "name string"), artists).collect()
    assert {tuple(r) for r in found} == {("ann", 2, "u1"), ("", 0, None)}
