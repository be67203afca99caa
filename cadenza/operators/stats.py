"""Statistical tests. Spark computes every statistic over the whole table (or per
group); only the tail probability of a finished statistic is scalar work."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.distributions import (chi2_sf, f_sf, kolmogorov_sf, norm_cdf, norm_ppf, norm_sf, t_ppf)
from cadenza.operators.features import absence_date
from cadenza.operators.ordering import global_rank
from cadenza.operators.regression import (ABSENCE_REGRESSORS, ABSENCE_TARGET, complete_rows, gram, ols, residual,
                                          solve)


def shape_moments(df: DataFrame, column: str = "daily_work_load_average", group: str = "education",
                  large_n: int = 300) -> DataFrame:
    """Population skewness and excess kurtosis per group, with the large-sample rule of thumb."""
    x = F.col(column).cast("double")
    out = df.filter(x.isNotNull()).groupBy(F.col(group).alias("group_value")).agg(
        F.count(x).alias("n"), F.var_pop(x).alias("_m2"), F.skewness(x).alias("_skew"),
        F.kurtosis(x).alias("_kurt"))
    defined = F.col("_m2") > 0
    skew = F.when(defined, F.col("_skew"))
    kurt = F.when(defined, F.col("_kurt"))
    normal = F.when(F.col("n") > large_n, F.coalesce((F.abs(skew) < 2) & (F.abs(kurt) < 7), F.lit(False)))
    return out.select("group_value", "n", skew.alias("skewness"), kurt.alias("excess_kurtosis"),
                      normal.alias("normal"))


@F.pandas_udf(T.DoubleType())
def _normal_cdf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if v is None or v != v else norm_cdf(v)).astype("float64")


def ks_normality(df: DataFrame, column: str = "daily_work_load_average", mean: float = 0.0,
                 std: float = 1.0) -> DataFrame:
    """Kolmogorov-Smirnov distance of a column from N(mean, std) and its two-sided p-value.

    D is evaluated on both sides of every jump of the empirical CDF: with values ranked
    1..n, D = max(i/n - F(x_i), F(x_i) - (i-1)/n). Tied values may take any order.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    spark = df.sparkSession
    count = vals.count()
    if not count:
        return spark.createDataFrame([(0, None, None)], "n bigint, d double, p double")
    ranked = global_rank(vals, [F.col("v").asc()], name="i")
    cdf = ranked.withColumn("_f", _normal_cdf((F.col("v") - F.lit(mean)) / F.lit(std)))
    d_row = cdf.agg(F.max(F.col("i") / F.lit(float(count)) - F.col("_f")).alias("dp"),
                    F.max(F.col("_f") - (F.col("i") - 1) / F.lit(float(count))).alias("dm")).first()
    d = max(d_row["dp"], d_row["dm"])
    return spark.createDataFrame([(count, float(d), float(kolmogorov_sf(d, count)))], "n bigint, d double, p double")


# Royston (1992/1995) approximation constants for the Shapiro-Wilk test.
_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_C6 = [-0.4803, -0.082676, 0.0030302]
_G = [-2.273, 0.459]


def _poly(c, x):
    return sum(ci * x ** i for i, ci in enumerate(c))


def shapiro_wilk(values: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and p-value by Royston's approximation; (1, 1) for a constant sample."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if x[0] == x[-1]:
        return 1.0, 1.0
    ssq = float(((x - x.mean()) ** 2).sum())
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        mm = float((m ** 2).sum())
        u = 1.0 / math.sqrt(n)
        a = np.zeros(n)
        an = _poly(_C1, u) + m[-1] / math.sqrt(mm)
        if n > 5:
            an1 = _poly(_C2, u) + m[-2] / math.sqrt(mm)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    w = float((a @ x) ** 2 / ssq)
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, min(1.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))))
        return w, p
    y = math.log(1 - w) if w < 1 else -math.inf
    if n <= 11:
        gamma = _poly(_G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu, sigma = _poly(_C3, n), math.exp(_poly(_C4, n))
    else:
        ln = math.log(n)
        mu, sigma = _poly(_C5, ln), math.exp(_poly(_C6, ln))
    if y == -math.inf:
        return w, 1.0
    return w, float(norm_sf((y - mu) / sigma))


def shapiro_by_group(df: DataFrame, group: str = "employee_id", column: str = "daily_work_load_average",
                     min_n: int = 3, max_n: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p per group of ``min_n`` to ``max_n`` values.

    Group sizes are counted first (partial aggregate) and only groups within the bound
    are shuffled to the grouped pandas function, so no task holds more than ``max_n``
    values of a group.
    """
    vals = df.select(F.col(group).alias("_g"), F.col(column).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull())
    sizes = vals.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n").between(min_n, max_n))
    kept = vals.join(sizes.select("_g"), "_g", "left_semi")
    out_type = df.schema[group].dataType.simpleString()

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["_v"].to_numpy())
        return pd.DataFrame({"_g": [pdf["_g"].iloc[0]], "n": [len(pdf)], "w": [w], "p": [p]})

    res = kept.groupBy("_g").applyInPandas(per_group, f"_g {out_type}, n long, w double, p double")
    return res.withColumnRenamed("_g", group)


def grubbs(df: DataFrame, column: str = "transportation_expense", alpha: float = 0.05) -> DataFrame:
    """Grubbs test for one outlier (population std, two-sided critical value)."""
    x = F.col(column).cast("double")
    r = df.agg(F.count(x).alias("n"), F.avg(x).alias("m"), F.stddev_pop(x).alias("s"), F.min(x).alias("lo"),
               F.max(x).alias("hi")).first()
    n, mean, std = r["n"], r["m"], r["s"]
    spark = df.sparkSession
    schema = "n bigint, mean double, std double, g double, critical double, outlier boolean"
    if n < 3:
        return spark.createDataFrame([(n, None, None, None, None, None)], schema)
    g = None if not std else max(abs(r["hi"] - mean), abs(r["lo"] - mean)) / std
    t = t_ppf(1 - alpha / (2 * n), n - 2)
    critical = (n - 1) / math.sqrt(n) * math.sqrt(t * t / (n - 2 + t * t))
    outlier = None if g is None else g >= critical
    return spark.createDataFrame([(n, mean, std, g, critical, outlier)], schema)


def _aux_test(g, subset: list[int] | None = None):
    """LM and F forms of an auxiliary regression (intercept plus the ``subset`` columns)."""
    f = solve(g, subset)
    k = len(f.names) - 1
    r2 = f.r2
    n = g.n
    lm = n * r2
    dof = n - k - 1
    fstat = (r2 / k) / ((1 - r2) / dof) if k > 0 and dof > 0 and r2 < 1 else float("nan")
    return lm, chi2_sf(lm, k), fstat, (f_sf(fstat, k, dof) if fstat == fstat else float("nan"))


def distinct_design(g) -> list[int]:
    """Gram indices (intercept first) without constant columns and exact duplicates."""
    n = g.n
    keep = [0]
    for i in range(1, len(g.names)):
        var = g.xtx[i, i] / n - (g.xtx[0, i] / n) ** 2
        if var <= 1e-12 * max(1.0, abs(g.xtx[i, i] / n)):
            continue
        if any(abs(g.xtx[i, i] + g.xtx[j, j] - 2 * g.xtx[i, j]) <= 1e-9 * max(1.0, g.xtx[i, i])
               for j in keep[1:]):
            continue
        keep.append(i)
    return keep


def heteroscedasticity(df: DataFrame, y: str = ABSENCE_TARGET, regressors=ABSENCE_REGRESSORS) -> DataFrame:
    """Breusch-Pagan and White tests on the residuals of the least-squares model."""
    rows = complete_rows(df, [y, *regressors])
    fit = ols(rows, y, list(regressors))
    e2 = F.pow(residual(fit, y), 2)
    base = {c: F.col(c).cast("double") for c in regressors}
    white_cols = dict(base)
    regs = list(regressors)
    for i, a in enumerate(regs):
        for b in regs[i:]:
            white_cols[f"{a}*{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    # One pass gives the Gram of every White column; Breusch-Pagan uses its first block.
    g = gram(rows, white_cols, e2)
    bp = _aux_test(g, list(range(len(base) + 1)))
    wt = _aux_test(g, distinct_design(g))
    return df.sparkSession.createDataFrame(
        [("breusch_pagan", *map(float, bp)), ("white", *map(float, wt))],
        "test string, lm double, lm_p double, f double, f_p double")


def _ordered_residuals(df: DataFrame, y: str, regressors) -> tuple[DataFrame, object]:
    rows = complete_rows(df, [y, *regressors])
    fit = ols(rows, y, list(regressors))
    others = [c for c in df.columns if c not in ("absence_date", "employee_id")]
    order = [absence_date().asc_nulls_first(), F.col("employee_id").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in others]]
    with_e = rows.withColumn("_e", residual(fit, y))
    return global_rank(with_e, order, name="_t"), fit


def residual_autocorrelation(df: DataFrame, lags: int = 1, y: str = ABSENCE_TARGET,
                             regressors=ABSENCE_REGRESSORS) -> DataFrame:
    """Breusch-Godfrey test of the model residuals in date order (missing lags are 0)."""
    ranked, _ = _ordered_residuals(df, y, regressors)
    out = ranked
    for lag in range(1, lags + 1):
        shifted = ranked.select((F.col("_t") + lag).alias("_t"), F.col("_e").alias(f"_lag{lag}"))
        out = out.join(shifted, "_t", "left").withColumn(f"_lag{lag}", F.coalesce(f"_lag{lag}", F.lit(0.0)))
    base = {c: F.col(c).cast("double") for c in regressors}
    full = dict(base, **{f"_lag{i}": F.col(f"_lag{i}") for i in range(1, lags + 1)})
    g = gram(out, full, "_e")
    f_full = solve(g)
    f_rest = solve(g, list(range(len(base) + 1)))
    n = g.n
    lm = n * f_full.r2
    dof = n - len(full) - 1
    fstat = ((f_rest.sse - f_full.sse) / lags) / (f_full.sse / dof) if f_full.sse > 0 else float("nan")
    return df.sparkSession.createDataFrame(
        [(lags, float(lm), float(chi2_sf(lm, lags)), float(fstat), float(f_sf(fstat, lags, dof)))],
        "lags int, lm double, lm_p double, f double, f_p double")


def skewness_z(skewness: float, n: int) -> float:
    """D'Agostino's normal transform of a sample skewness."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    tails = 36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))  # its excess kurtosis
    w2 = math.sqrt(2 * tails + 4) - 1
    return math.asinh(skewness / math.sqrt(variance * 2 / (w2 - 1))) / math.sqrt(math.log(w2) / 2)


def kurtosis_z(excess: float, n: int) -> float:
    """Anscombe and Glynn's normal transform of a sample excess kurtosis."""
    mean, variance = -6 / (n + 1), 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    lean = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))  # its skewness
    a = 6 + 8 / lean * (2 / lean + math.sqrt(1 + 4 / lean**2))
    spread = 1 + (excess - mean) / math.sqrt(variance) * math.sqrt(2 / (a - 4))
    return math.sqrt(9 * a / 2) * (1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / spread)) if spread else float("nan")


def residual_normality(df: DataFrame, y: str = ABSENCE_TARGET, regressors=ABSENCE_REGRESSORS) -> DataFrame:
    """Jarque-Bera and omnibus (D'Agostino-Pearson) statistics of the model residuals."""
    rows = complete_rows(df, [y, *regressors])
    fit = ols(rows, y, list(regressors))
    e = residual(fit, y)
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.skewness(e).alias("s"), F.kurtosis(e).alias("k")).first()
    n, skew, kurt = r["n"], r["s"], (r["k"] + 3.0 if r["k"] is not None else None)
    jb = n / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0)
    omnibus = skewness_z(skew, n) ** 2 + kurtosis_z(kurt - 3, n) ** 2
    return df.sparkSession.createDataFrame(
        [(n, skew, kurt, jb, math.exp(-jb / 2), omnibus, math.exp(-omnibus / 2))],
        "n bigint, skew double, kurtosis double, jb double, jb_p double, omnibus double, omnibus_p double")


def leverage(df: DataFrame, y: str = ABSENCE_TARGET, regressors=ABSENCE_REGRESSORS,
             keep=("employee_id", "absence_date")) -> DataFrame:
    """Hat-matrix diagonal and squared normalised residual of every model row."""
    rows = complete_rows(df, [y, *regressors])
    g = gram(rows, list(regressors), y)
    fit = solve(g)
    inv = np.linalg.pinv(g.xtx)
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in regressors]
    h = None
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            coef = inv[i, j] * (1 if i == j else 2)
            term = F.lit(float(coef)) * xs[i] * xs[j]
            h = term if h is None else h + term
    e = residual(fit, y)
    st = rows.agg(F.avg(e).alias("m"), F.stddev_pop(e).alias("s")).first()
    z2 = F.pow((e - F.lit(st["m"])) / F.lit(st["s"]), 2) if st["s"] else F.lit(None).cast("double")
    return rows.select(*keep, h.alias("leverage"), z2.alias("resid2"))


# MacKinnon (1994) response-surface coefficients for the Dickey-Fuller tau with a
# constant and one variable, and MacKinnon (2010) critical-value coefficients.
_TAU_MAX, _TAU_MIN, _TAU_STAR = 2.74, -18.83, -1.61
_SMALL_P = [2.1659, 1.4412, 0.038269]
_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
_CRIT_2010 = {
    "crit_1": [-3.43035, -6.5393, -16.786, -79.433],
    "crit_5": [-2.86154, -2.8903, -4.234, -40.040],
    "crit_10": [-2.56677, -1.5384, -2.809, 0.0],
}


def mackinnon_p(tau: float) -> float:
    if tau > _TAU_MAX:
        return 1.0
    if tau < _TAU_MIN:
        return 0.0
    coefs = _SMALL_P if tau <= _TAU_STAR else _LARGE_P
    return norm_cdf(_poly(coefs, tau))


def mackinnon_crit(nobs: int) -> dict[str, float]:
    return {k: c[0] + c[1] / nobs + c[2] / nobs ** 2 + c[3] / nobs ** 3 for k, c in _CRIT_2010.items()}


def daily_counts(crawlingtasks: DataFrame) -> DataFrame:
    """Tasks created per action and day, every day from a series' first to last day (0 if none)."""
    days = crawlingtasks.filter(F.col("created_at").isNotNull()).select(
        "actionid", F.to_date("created_at").alias("day"))
    counts = days.groupBy("actionid", "day").agg(F.count(F.lit(1)).alias("y"))
    span = counts.groupBy("actionid").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    grid = span.select("actionid", F.explode(F.sequence("a", "b")).alias("day"))
    return grid.join(counts, ["actionid", "day"], "left").select(
        "actionid", "day", F.coalesce("y", F.lit(0)).cast("double").alias("y"))


def stationarity(crawlingtasks: DataFrame, lags: int = 1) -> DataFrame:
    """Augmented Dickey-Fuller statistic of daily task counts per action with MacKinnon's
    p-value and critical values."""
    series = daily_counts(crawlingtasks)
    w = Window.partitionBy("actionid").orderBy("day")
    s = series.withColumn("_lag_y", F.lag("y").over(w)).withColumn("dy", F.col("y") - F.col("_lag_y"))
    for i in range(1, lags + 1):
        s = s.withColumn(f"_d{i}", F.lag("dy", i).over(w))
    cols = ["_lag_y", *[f"_d{i}" for i in range(1, lags + 1)]]
    s = s.dropna(subset=["dy", *cols])
    xs = [F.lit(1.0), *[F.col(c) for c in cols]]
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("dy") * F.col("dy")).alias("yy")]
    for i in range(k):
        aggs.append(F.sum(xs[i] * F.col("dy")).alias(f"xy_{i}"))
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
    per_series = s.groupBy("actionid").agg(*aggs)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        n = int(r["n"])
        xtx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
        xty = np.array([r[f"xy_{i}"] for i in range(k)])
        inv = np.linalg.pinv(xtx)
        b = inv @ xty
        sse = max(r["yy"] - 2 * b @ xty + b @ xtx @ b, 0.0)
        dof = n - k
        se = math.sqrt(inv[1, 1] * sse / dof) if dof > 0 and sse > 0 else float("nan")
        adf = b[1] / se if se == se and se > 0 else float("nan")
        crit = mackinnon_crit(n) if n > 0 else {key: float("nan") for key in _CRIT_2010}
        return pd.DataFrame({"actionid": [r["actionid"]], "nobs": [n], "adf": [adf],
                             "p_value": [mackinnon_p(adf) if adf == adf else float("nan")], **{
                                 key: [val] for key, val in crit.items()}})

    return per_series.groupBy("actionid").applyInPandas(
        finish, "actionid string, nobs long, adf double, p_value double, crit_1 double, crit_5 double, "
                "crit_10 double")


# Independent SQL (DuckDB dialect) stating the result of ``shape_moments``.
SHAPE_MOMENTS_SQL = """
WITH v AS (SELECT education AS g, CAST(daily_work_load_average AS DOUBLE) AS x FROM absence_records
           WHERE daily_work_load_average IS NOT NULL),
m AS (SELECT g, count(*) AS n, avg(x) AS mu FROM v GROUP BY g),
c AS (SELECT m.g, m.n, avg(pow(v.x - m.mu, 2)) AS m2, avg(pow(v.x - m.mu, 3)) AS m3, avg(pow(v.x - m.mu, 4)) AS m4
      FROM v JOIN m ON v.g IS NOT DISTINCT FROM m.g GROUP BY m.g, m.n)
SELECT g AS group_value, n, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / pow(m2, 2) - 3 END AS excess_kurtosis,
       CASE WHEN n > 300 THEN coalesce(abs(m3 / pow(m2, 1.5)) < 2 AND abs(m4 / pow(m2, 2) - 3) < 7, false) END AS normal
FROM c
"""
