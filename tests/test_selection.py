"""Forward selection and the unit-root test against numpy, on made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from cadenza.operators import stats


def test_unit_root_statistic_of_daily_counts(spark):
    counts = np.random.default_rng(4).poisson(3, 60)
    counts[[0, -1]], counts[7] = 2, 0  # a day without tasks counts as 0
    rows = [(f"{day}-{i}", "VIDEO_DOWNLOAD", datetime(2024, 1, 1, i % 24) + timedelta(days=day)) for day, n in enumerate(counts) for i in range(n)]
    found = stats.stationarity(spark.createDataFrame(rows, "id string, actionid string, created_at timestamp_ntz")).first()
    change = np.diff(counts.astype(float))
    design = np.column_stack([np.ones(58), counts[1:-1], change[:-1]])
    coef = np.linalg.lstsq(design, change[1:], rcond=None)[0]
    left = change[1:] - design @ coef
    error = np.sqrt(left @ left / (58 - 3) * np.linalg.inv(design.T @ design)[1, 1])
    assert (found.nobs, found.adf) == (58, pytest.approx(coef[1] / error))
    assert found.crit_1 < found.crit_5 < found.crit_10 < 0 and (found.p_value < 0.01) == (found.adf < found.crit_1)
