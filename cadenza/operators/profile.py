"""Profiling a table: schema clean-up, subsets, grouped counts, histogram and box-plot
data, a data dictionary and normal Q-Q data.

Every statistic is one aggregate pass (or one grouped pass) over the whole table.
Quantiles are exact, interpolating linearly between order statistics at position
p * (n - 1), and are computed from a distributed sort rather than by buffering a
group's values in one task (see ``exact_quantiles``).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.distributions import norm_ppf
from cadenza.operators.ordering import global_rank

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position p * (n - 1).

    Values are ranked in one range-partitioned sort (a large group spreads over many
    tasks), each group's size and first position come from an aggregate, and only
    the two order statistics around each wanted position are fetched back by an
    equi-join on position. Returns the group columns plus ``q{i}`` per probability
    and ``_n`` (non-null count). Groups are matched null-safely.
    """
    vals = df.select(*[F.col(g) for g in groups], F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull())
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_v").asc()]
    ranked = global_rank(vals, order, name="_pos")
    stats = ranked.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"))
    picks = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(h).cast("long")
        picks.append(F.struct(F.lit(i).alias("qi"), (F.col("_start") + lo).alias("lo"),
                              (F.col("_start") + F.least(lo + 1, F.col("_n") - 1)).alias("hi"),
                              (h - lo).alias("frac")))
    wanted = stats.select(*groups, "_n", "_start", F.explode(F.array(*picks)).alias("_q")).select(
        *groups, "_n", "_start", "_q.*")
    positions = wanted.select(F.explode(F.array("lo", "hi")).alias("_pos")).distinct()
    fetched = ranked.select("_pos", "_v").join(positions, "_pos", "left_semi")
    lo_v = fetched.select(F.col("_pos").alias("lo"), F.col("_v").alias("v_lo"))
    hi_v = fetched.select(F.col("_pos").alias("hi"), F.col("_v").alias("v_hi"))
    qs = wanted.join(lo_v, "lo").join(hi_v, "hi").withColumn(
        "q", F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    out = qs.groupBy("_start", *groups, "_n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return out.drop("_start")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def safe_name(name: str) -> str:
    """Runs of characters other than letters, digits and '_' become '_'; a leading digit
    gets a '_' prefix. Case is kept."""
    import re

    out = re.sub(r"[^\w]+", "_", name)
    return "_" + out if out[:1].isdigit() else out


def sanitize_schema(df: DataFrame, narrow=("education", "children", "pets")) -> DataFrame:
    """Identifier-safe column names; chosen columns narrowed to tinyint (out of range is NULL)."""
    cols = []
    for name in df.columns:
        new = safe_name(name)
        c = F.col(f"`{name}`")
        if new in narrow or name in narrow:
            c = c.try_cast("tinyint")
        cols.append(c.alias(new))
    return df.select(*cols)


def cohort_filter(df: DataFrame, equals: dict | None = None, ranges: dict | None = None) -> DataFrame:
    """Rows where every equality and inclusive range holds; NULL in a tested column fails."""
    equals = {"education": 1} if equals is None else equals
    ranges = {"age": (30, 45)} if ranges is None else ranges
    conds = [F.col(c) == F.lit(v) for c, v in equals.items()]
    conds += [F.col(c).between(lo, hi) for c, (lo, hi) in ranges.items()]
    if not conds:
        return df
    return df.filter(F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False)))


def group_non_null_counts(df: DataFrame, keys=("education", "children")) -> DataFrame:
    """Non-null count of every other column per key pair (rows with a NULL key dropped),
    with the position of the pair in key order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    counts = df.dropna(subset=keys).groupBy(*keys).agg(*[F.count(c).alias(c) for c in rest])
    # One row per distinct key pair: small, so a plain window numbers them.
    w = Window.orderBy(*keys)
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def histogram(df: DataFrame, column: str = "daily_work_load_average", bins: int = 25) -> DataFrame:
    """Equal-width bin counts and a Gaussian kernel density at each bin centre.

    The density needs every value against every centre; values are first counted per
    distinct value, and the (fixed, ``bins``-long) grid of centres is an array
    column, so the work is one aggregate over the distinct values.
    """
    x = F.col(column).cast("double")
    vals = df.select(x.alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                     F.stddev_samp("v").alias("sd")).first()
    n, lo, hi, sd = stats["n"], stats["lo"], stats["hi"], stats["sd"]
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint, density double"
    if not n:
        return spark.createDataFrame([], schema)
    nb = 1 if hi == lo else bins
    width = (hi - lo) / nb if nb > 1 else 0.0
    idx = (F.lit(0) if nb == 1 else
           F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(nb - 1)))
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    h = (sd or 0.0) * n ** (-0.2)
    centres = [lo + (i + 0.5) * width for i in range(nb)] if nb > 1 else [lo]
    if h > 0:
        grid = F.array(*[F.lit(c) for c in centres])
        weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
        kern = weighted.select(F.transform(grid, lambda c: F.col("w") * F.exp(
            F.lit(-0.5) * F.pow((c - F.col("v")) / F.lit(h), 2))).alias("k"))
        sums = kern.agg(*[F.sum(F.col("k")[i]).alias(f"d{i}") for i in range(nb)]).first()
        dens = [sums[f"d{i}"] / (n * h * math.sqrt(2 * math.pi)) for i in range(nb)]
    else:
        dens = [None] * nb
    frame = spark.createDataFrame(
        [(i, lo + i * width, (lo + (i + 1) * width) if nb > 1 else hi, dens[i]) for i in range(nb)],
        "bin int, lower double, upper double, density double")
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "density")


def box_summary(df: DataFrame, column: str = "transportation_expense", group: str = "education") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of a column per group (NULL group kept)."""
    x = F.col(column).cast("double")
    vals = df.select(F.col(group).alias("group_value"), x.alias("v")).filter(F.col("v").isNotNull())
    q = exact_quantiles(vals, ["group_value"], "v", [0.25, 0.5, 0.75]).select(
        "group_value", F.col("_n").alias("n"), F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    fences = q.select(F.col("group_value").alias("_gv"), "_lo", "_hi")
    joined = vals.join(fences, vals.group_value.eqNullSafe(fences._gv))
    whiskers = joined.groupBy(F.col("_gv")).agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.count(F.when((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi")), 1)).alias("n_outliers"))
    out = q.join(whiskers, q.group_value.eqNullSafe(whiskers._gv))
    return out.select("group_value", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      "n_outliers")


def table_profile_report(df: DataFrame) -> DataFrame:
    """Data dictionary: per column distinct, missing and zero counts, mode and, for numeric
    columns, mean, median, sample std, min and max.

    Counts and moments come from one wide aggregate; distinct values and modes from one
    unpivoted (column, value) count, so the table is scanned twice whatever its width.
    """
    numeric = set(numeric_columns(df))
    aggs = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        aggs += [F.count(F.when(col.isNull(), 1)).alias(f"{c}__missing")]
        if c in numeric:
            d = col.cast("double")
            aggs += [F.count(F.when(d == 0, 1)).alias(f"{c}__zero"), F.avg(d).alias(f"{c}__mean"),
                     F.stddev_samp(d).alias(f"{c}__std"),
                     F.min(d).alias(f"{c}__min"), F.max(d).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stacks = []
    for c in df.columns:
        dtype = df.schema[c].dataType.simpleString()
        is_num = c in numeric
        stacks.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(dtype).alias("data_type"),
            F.col(f"{c}__missing").cast("bigint").alias("n_missing"),
            (F.col(f"{c}__zero") if is_num else F.lit(0)).cast("bigint").alias("n_zero"),
            *[(F.col(f"{c}__{s}") if is_num else F.lit(None)).cast("double").alias(s)
              for s in ("mean", "std", "min", "max")]))
    summary = wide.select(F.explode(F.array(*stacks)).alias("s")).select("s.*")

    # Mode: most frequent non-null value; ties go to the smallest value (numeric
    # columns compare as numbers, others as text).
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"),
                 (F.col(f"`{c}`").cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"))
        for c in df.columns])).alias("cell")).select("cell.*").filter(F.col("value").isNotNull())
    freq = cells.groupBy("column_name", "value", "num").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("cnt")).alias("neg_cnt"), F.col("num"), F.col("value"))).alias("_mode"))
    modes = per_col.select("column_name", "n_distinct", F.col("_mode.value").alias("mode"),
                           (-F.col("_mode.neg_cnt")).cast("bigint").alias("mode_count"))
    numeric_cells = cells.filter(F.col("num").isNotNull())
    medians = exact_quantiles(numeric_cells, ["column_name"], "num", [0.5]).select(
        "column_name", F.col("q0").alias("median"))
    out = summary.join(modes, "column_name", "left").join(medians, "column_name", "left")
    return out.select("column_name", "data_type", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                      "n_missing", "n_zero", "mode", "mode_count", "mean", "median", "std", "min", "max")


def normal_qq(df: DataFrame, column: str = "daily_work_load_average") -> DataFrame:
    """Sorted values against normal quantiles (Filliben plotting positions) with the
    least-squares reference line."""
    vals = df.select(F.col(column).cast("double").alias("value")).filter(F.col("value").isNotNull())
    n = vals.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "i bigint, value double, theoretical double, slope double, intercept double")
    # Equal values are interchangeable, so ties need no breaking.
    ranked = global_rank(vals, [F.col("value").asc()], name="i")
    mn = 0.5 ** (1.0 / n)
    pos = (F.when(F.col("i") == n, F.lit(mn)).when(F.col("i") == 1, F.lit(1.0 - mn))
           .otherwise((F.col("i") - F.lit(0.3175)) / F.lit(n + 0.365)))
    inv_cdf = F.pandas_udf(lambda p: p.map(lambda x: norm_ppf(x) if 0 < x < 1 else float("nan")),
                           T.DoubleType())
    qq = ranked.withColumn("theoretical", inv_cdf(pos)).withColumn("i", F.col("i").cast("bigint"))
    # The reference line is two fitted numbers, attached to every row as literals.
    fit = qq.agg(F.regr_slope("value", "theoretical").alias("slope"),
                 F.regr_intercept("value", "theoretical").alias("intercept")).first()
    return qq.select("i", "value", "theoretical", F.lit(fit["slope"]).cast("double").alias("slope"),
                     F.lit(fit["intercept"]).cast("double").alias("intercept"))


# Independent SQL (DuckDB dialect) stating the result of two profiling queries.

COHORT_FILTER_SQL = """
SELECT * FROM absence_records WHERE education = 1 AND age BETWEEN 30 AND 45
"""

GROUP_NON_NULL_COUNTS_SQL = """
SELECT education, children, count(employee_id) AS employee_id, count(reason_for_absence) AS reason_for_absence,
       count(absence_date) AS absence_date, count(transportation_expense) AS transportation_expense,
       count(distance_to_work) AS distance_to_work, count(age) AS age,
       count(daily_work_load_average) AS daily_work_load_average, count(body_mass_index) AS body_mass_index,
       count(pets) AS pets, count(absenteeism_time_in_hours) AS absenteeism_time_in_hours,
       CAST(row_number() OVER (ORDER BY education, children) AS INTEGER) AS position
FROM absence_records WHERE education IS NOT NULL AND children IS NOT NULL
GROUP BY education, children
"""

SANITIZE_SCHEMA_SQL = """
SELECT employee_id, reason_for_absence, absence_date, transportation_expense, distance_to_work, age,
       daily_work_load_average, body_mass_index, try_cast(education AS TINYINT) AS education,
       try_cast(children AS TINYINT) AS children, try_cast(pets AS TINYINT) AS pets, absenteeism_time_in_hours
FROM absence_records
"""

BOX_SUMMARY_SQL = """
WITH v AS (SELECT education AS g, CAST(transportation_expense AS DOUBLE) AS v FROM absence_records
           WHERE transportation_expense IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS group_value, f.n, f.q1, f.median, f.q3, f.iqr,
       min(v.v) FILTER (WHERE v.v >= f.lo) AS lower_whisker, max(v.v) FILTER (WHERE v.v <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS n_outliers
FROM f JOIN v ON v.g IS NOT DISTINCT FROM f.g
GROUP BY f.g, f.n, f.q1, f.median, f.q3, f.iqr
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(daily_work_load_average AS DOUBLE) AS v FROM absence_records
           WHERE daily_work_load_average IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM v),
b AS (SELECT *, CASE WHEN hi = lo THEN 1 ELSE 25 END AS nb, (hi - lo) / (CASE WHEN hi = lo THEN 1 ELSE 25 END) AS w,
             sd * pow(n, -0.2) AS h FROM s),
bins AS (SELECT r.i AS bin, b.lo + r.i * b.w AS lower, CASE WHEN b.nb = 1 THEN b.hi ELSE b.lo + (r.i + 1) * b.w END AS upper,
                CASE WHEN b.nb = 1 THEN b.lo ELSE b.lo + (r.i + 0.5) * b.w END AS c, b.n, b.h
         FROM b, generate_series(0, b.nb - 1) AS r(i)),
cnt AS (SELECT CASE WHEN b.nb = 1 THEN 0 ELSE least(CAST(floor((v.v - b.lo) / b.w) AS INTEGER), b.nb - 1) END AS bin,
               count(*) AS c FROM v, b GROUP BY 1),
dens AS (SELECT bins.bin, sum(exp(-0.5 * pow((bins.c - v.v) / bins.h, 2))) / (bins.n * bins.h * sqrt(2 * pi())) AS d
         FROM bins, v WHERE bins.h > 0 GROUP BY bins.bin, bins.n, bins.h)
SELECT CAST(bins.bin AS INTEGER) AS bin, bins.lower, bins.upper, coalesce(cnt.c, 0) AS count, dens.d AS density
FROM bins LEFT JOIN cnt ON cnt.bin = bins.bin LEFT JOIN dens ON dens.bin = bins.bin
"""


def _table_profile_sql() -> str:
    columns = [("employee_id", "bigint"), ("reason_for_absence", "int"), ("absence_date", "string"),
               ("transportation_expense", "int"), ("distance_to_work", "int"), ("age", "int"),
               ("daily_work_load_average", "double"), ("body_mass_index", "int"), ("education", "int"),
               ("children", "int"), ("pets", "int"), ("absenteeism_time_in_hours", "int")]
    parts = []
    for name, dtype in columns:
        numeric = dtype != "string"
        # Most frequent value; ties go to the smallest (numbers compare as numbers).
        mode = (f"(SELECT CAST(v AS VARCHAR) FROM (SELECT {name} AS v, count(*) AS cnt FROM absence_records "
                f"WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY cnt DESC, v ASC LIMIT 1))")
        mode_count = (f"(SELECT max(cnt) FROM (SELECT count(*) AS cnt FROM absence_records "
                      f"WHERE {name} IS NOT NULL GROUP BY {name}))")
        stats = (f"avg({name}) AS mean, quantile_cont({name}, 0.5) AS median, stddev_samp({name}) AS std, "
                 f"CAST(min({name}) AS DOUBLE) AS min, CAST(max({name}) AS DOUBLE) AS max") if numeric else (
            "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std, "
            "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max")
        zero = f"count(*) FILTER (WHERE {name} = 0)" if numeric else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(DISTINCT {name}) AS n_distinct, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_missing, {zero} AS n_zero, {mode} AS mode, "
            f"{mode_count} AS mode_count, {stats} FROM absence_records")
    return "\nUNION ALL\n".join(parts)


# Independent SQL (DuckDB dialect) stating the data dictionary of the absence records.
TABLE_PROFILE_REPORT_SQL = _table_profile_sql()
