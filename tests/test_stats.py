"""Statistics against closed forms, known values and numpy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from cadenza.operators import features, stats


def test_grubbs_critical_value_from_table(spark):
    df = spark.createDataFrame([(float(v),) for v in [2, 3, 3, 4, 4, 4, 5, 5, 6, 30]], "x double")
    r = stats.grubbs(df, "x").first()
    assert r.n == 10 and r.critical == pytest.approx(2.290, abs=1e-3) and r.outlier is True


def test_shapiro_wilk_properties():
    rnd = np.random.default_rng(4)
    w_norm, p_norm = stats.shapiro_wilk(rnd.normal(size=200))
    w_exp, p_exp = stats.shapiro_wilk(rnd.exponential(size=200))
    assert 0.97 < w_norm <= 1 and p_norm > 0.01
    assert w_exp < 0.95 and p_exp < 1e-4
    assert stats.shapiro_wilk(np.array([3.0, 3.0, 3.0])) == (1.0, 1.0)


def test_zscore_and_iqr_edges(spark):
    z = spark.createDataFrame([(float(v), i, "d") for i, v in enumerate([0, 0, 0, 0, 5])],
                              "v double, employee_id int, absence_date string")
    kept = features.zscore_outliers(z, "v").collect()
    assert len(kept) == 5 and max(r.z for r in kept) == pytest.approx(2.0)
    q = spark.createDataFrame([(v, i, "d") for i, v in enumerate([1, 2, 3, 4, 7])],
                              "v int, employee_id int, absence_date string")
    assert sorted(r.value for r in features.iqr_outliers(q, "v").collect()) == [1, 2, 3, 4]


def test_scaling_inverses(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (None, 5.0)], "a double, c double")
    fit = features.fit_minmax(df, ["a", "c"])
    scaled = df.select(features.minmax_expr("a", fit).alias("a"), features.minmax_expr("c", fit).alias("c"))
    back = scaled.select(features.minmax_inverse_expr("a", fit).alias("a")).collect()
    assert [r.a for r in back][:3] == [1.0, 2.0, 4.0]
    assert {r.c for r in scaled.collect()} == {0.0}
    logs = df.select(features.log_expr("a").alias("l")).select(features.exp_expr("l").alias("x")).collect()
    assert [r.x for r in logs][:3] == pytest.approx([1.0, 2.0, 4.0])
    assert math.isclose(features.fit_standardize(df, ["a"]).scale["a"], np.std([1, 2, 4]))


def test_moment_transforms_are_standard_normal():
    samples = np.random.default_rng(8).normal(size=(20_000, 60))
    samples = (samples - samples.mean(axis=1)[:, None]) / samples.std(axis=1)[:, None]
    for z in ([stats.skewness_z(g, 60) for g in (samples**3).mean(axis=1)], [stats.kurtosis_z(g, 60) for g in (samples**4).mean(axis=1) - 3]):
        assert abs(np.mean(z)) < 0.03 and np.std(z) == pytest.approx(1, abs=0.03)
    assert stats.skewness_z(0.0, 60) == 0


def test_correlated_columns_are_pruned(spark):
    rows = [(i, -2 * i + i % 3, i * 7 % 11, 5, None if i % 2 else i * 7 % 11) for i in range(40)]
    found = features.prune_correlated(spark.createDataFrame(rows, "a int, b int, c int, d int, e int")).orderBy("position").collect()
    assert [(r["column_name"], r["kept"]) for r in found] == [("a", True), ("b", False), ("c", True), ("d", True), ("e", False)]
    assert found[0]["max_abs_corr"] is None and found[3]["max_abs_corr"] == 0 and found[4]["max_abs_corr"] == pytest.approx(1)
    assert found[1]["max_abs_corr"] == pytest.approx(abs(np.corrcoef([r[0] for r in rows], [r[1] for r in rows])[0, 1]))
