"""Feature encoding and imputation: names and types don't depend on the data."""

from __future__ import annotations

import pytest

from cadenza.operators import features


def test_one_hot_keeps_known_levels_and_drops_the_first(spark):
    df = spark.createDataFrame([(1, 3), (2, 1), (3, None), (4, 7), (5, 3), (6, 3)], "id int, edu int")
    levels = features.fit_levels(df, "edu", (1, 2, 3))
    assert levels == [1, 2, 3, 7] and features.fit_levels(df, "edu") == [1, 3, 7]
    out = df.select("id", *features.one_hot_exprs("edu", levels)).orderBy("id")
    assert out.columns == ["id", "edu_2", "edu_3", "edu_7"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 1, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 1, 0), (0, 1, 0)]


def test_every_level_is_fitted(spark):
    df = spark.range(1500).withColumnRenamed("id", "v")
    assert features.fit_levels(df, "v") == list(range(1500))


@pytest.mark.parametrize("hole", [None, 4])
def test_imputed_types_do_not_depend_on_nulls(spark, hole):
    rows = [(1, 2, "a", None, 1.5), (None, hole, None, 8, None), (1, 3, "a", 9, None)]
    df = spark.createDataFrame(rows, "employee_id long, age int, note string, absenteeism_time_in_hours int, load double")
    out = features.impute(df)
    assert out.dtypes == [("employee_id", "bigint"), ("age", "double"), ("note", "string"), ("absenteeism_time_in_hours", "int"), ("load", "double")]
    assert [tuple(r) for r in out.collect()] == [(1, 2.0, "a", None, 1.5), (None, hole or 2.5, "unknown", 8, 1.5), (1, 3.0, "a", 9, 1.5)]
