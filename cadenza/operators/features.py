"""Cleansing and feature engineering with fit and transform kept apart.

``fit_*`` functions run one aggregate over the whole table and return the fitted
statistics (a handful of numbers per column); the matching transform applies them
with column expressions, so the same statistics can score new rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.profile import exact_quantiles, numeric_columns

LABEL = "absenteeism_time_in_hours"


def fit_impute(df: DataFrame, exclude=("employee_id", LABEL)) -> dict[str, float]:
    """The mean of every numeric column but the excluded ones."""
    columns = [c for c in numeric_columns(df) if c not in exclude]
    return df.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict() if columns else {}


def apply_impute(df: DataFrame, means: dict[str, float], text_fill: str = "unknown") -> DataFrame:
    """Fill nulls of the fitted columns, which become double whether or not they hold any, and of text."""
    filled = {name: F.coalesce(F.col(name).cast("double"), F.lit(mean).cast("double")) for name, mean in means.items()}
    filled |= {f.name: F.coalesce(f.name, F.lit(text_fill)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(filled)


def impute(df: DataFrame, exclude=("employee_id", LABEL)) -> DataFrame:
    """Numeric nulls to the column's mean, text nulls to 'unknown'. The id and the label stay as they are."""
    return apply_impute(df, fit_impute(df, exclude))


def zscore_outliers(df: DataFrame, column: str = "daily_work_load_average", keep=("employee_id", "absence_date"),
                    limit: float = 2.0) -> DataFrame:
    """Add z with the population std and drop rows with |z| strictly above ``limit``;
    rows with undefined z stay."""
    st = df.agg(F.avg(column).alias("m"), F.stddev_pop(column).alias("s")).first()
    mean, std = st["m"], st["s"]
    x = F.col(column).cast("double")
    z = (F.lit(None).cast("double") if not std else (x - F.lit(mean)) / F.lit(std))
    out = df.select(*keep, x.alias("value"), z.alias("z"))
    return out.filter(F.col("z").isNull() | (F.abs("z") <= limit))


def iqr_fences(df: DataFrame, column: str) -> tuple[float, float, float, float] | None:
    q = exact_quantiles(df, [], column, [0.25, 0.75]).first()
    if q is None:
        return None
    q1, q3 = q["q0"], q["q1"]
    return q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def iqr_outliers(df: DataFrame, column: str = "transportation_expense",
                 keep=("employee_id", "absence_date")) -> DataFrame:
    """Drop values at or beyond the 1.5 IQR fences (strictly beyond when the IQR is 0);
    NULL values stay."""
    fences = iqr_fences(df, column)
    out = df.select(*keep, F.col(column).alias("value"))
    if fences is None:
        return out
    q1, q3, lo, hi = fences
    v = F.col("value")
    inside = (v > lo) & (v < hi) if q3 != q1 else (v >= lo) & (v <= hi)
    return out.filter(v.isNull() | inside)


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation where both are given; null, not an error, if either is constant there."""
    x, y = F.when(F.col(b).isNotNull(), F.col(a).cast("double")), F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def prune_correlated(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """For numeric columns in table order: greatest |corr| with any earlier column, and
    whether the column is kept (dropped when that exceeds ``threshold``)."""
    cols = numeric_columns(df)
    pairs = [(i, j) for j in range(len(cols)) for i in range(j)]
    row = df.agg(*[_correlation(cols[i], cols[j]).alias(f"c_{i}_{j}") for i, j in pairs]).first() if pairs else {}
    rows = []
    for j, name in enumerate(cols):
        vals = []
        for i in range(j):
            v = row[f"c_{i}_{j}"]
            vals.append(0.0 if v is None or v != v else abs(v))
        best = max(vals) if vals else None
        rows.append((j + 1, name, best, best is None or best <= threshold))
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, max_abs_corr double, kept boolean")


@dataclass
class Scaling:
    center: dict[str, float]
    scale: dict[str, float]


def fit_standardize(df: DataFrame, columns) -> Scaling:
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    return Scaling({c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})


def standardize_expr(c: str, fit: Scaling) -> Column:
    mean, std = fit.center[c], fit.scale[c]
    x = F.col(c).cast("double")
    if mean is None:
        return x
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def apply_standardize(df: DataFrame, fit: Scaling) -> DataFrame:
    return df.select(*[standardize_expr(c, fit).alias(c) if c in fit.center else F.col(c) for c in df.columns])


def fit_minmax(df: DataFrame, columns) -> Scaling:
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    return Scaling({c: row[f"lo_{c}"] for c in columns},
                   {c: (None if row[f"lo_{c}"] is None else row[f"hi_{c}"] - row[f"lo_{c}"]) for c in columns})


def minmax_expr(c: str, fit: Scaling) -> Column:
    lo, span = fit.center[c], fit.scale[c]
    x = F.col(c).cast("double")
    if lo is None:
        return x
    if not span:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(span))


def minmax_inverse_expr(c: str, fit: Scaling) -> Column:
    lo, span = fit.center[c], fit.scale[c]
    return F.lit(float(lo or 0)) + F.col(c) * F.lit(float(span or 0))


def log_expr(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(x > 0, F.ln(x))


def exp_expr(c: str) -> Column:
    return F.exp(F.col(c))


def fit_levels(df: DataFrame, column: str, known: tuple = ()) -> list:
    """The known levels of a categorical column and all others that it holds, sorted ascending. Each
    becomes a column of the one-hot output, so they have to fit on the Spark driver."""
    return sorted({*known, *(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())})


def one_hot_exprs(column: str, levels: list) -> list[Column]:
    """One 0/1 column per level except the first; a NULL value gives 0 everywhere."""
    return [F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{column}_{v}") for v in levels[1:]]


def absence_date(c: str = "absence_date") -> Column:
    return F.try_to_timestamp(F.col(c), F.lit("dd/MM/yyyy"))


# Independent SQL (DuckDB dialect) stating the result of ``zscore_outliers``.

ZSCORE_OUTLIERS_SQL = """
WITH s AS (SELECT avg(daily_work_load_average) AS m, stddev_pop(daily_work_load_average) AS sd FROM absence_records),
z AS (
  SELECT employee_id, absence_date, CAST(daily_work_load_average AS DOUBLE) AS value,
         CASE WHEN s.sd = 0 OR daily_work_load_average IS NULL THEN NULL
              ELSE (daily_work_load_average - s.m) / s.sd END AS z
  FROM absence_records, s)
SELECT * FROM z WHERE z IS NULL OR abs(z) <= 2
"""

IMPUTE_SQL = """
SELECT employee_id, coalesce(reason_for_absence, avg(reason_for_absence) OVER ()), coalesce(absence_date, 'unknown'),
       coalesce(transportation_expense, avg(transportation_expense) OVER ()), coalesce(distance_to_work, avg(distance_to_work) OVER ()),
       coalesce(age, avg(age) OVER ()), coalesce(daily_work_load_average, avg(daily_work_load_average) OVER ()),
       coalesce(body_mass_index, avg(body_mass_index) OVER ()), coalesce(education, avg(education) OVER ()),
       coalesce(children, avg(children) OVER ()), coalesce(pets, avg(pets) OVER ()), absenteeism_time_in_hours
FROM absence_records
"""

# For levels 1 to 4, whether or not the table holds them.
ONE_HOT_SQL = """
SELECT employee_id, absence_date, coalesce((education = 2)::INT, 0), coalesce((education = 3)::INT, 0), coalesce((education = 4)::INT, 0)
FROM absence_records
"""

STANDARDIZE_SQL = """
WITH s AS (SELECT avg(transportation_expense) AS m1, stddev_pop(transportation_expense) AS s1,
                  avg(age) AS m2, stddev_pop(age) AS s2,
                  avg(daily_work_load_average) AS m3, stddev_pop(daily_work_load_average) AS s3 FROM absence_records)
SELECT employee_id, absence_date,
       CASE WHEN s1 = 0 THEN CASE WHEN transportation_expense IS NOT NULL THEN 0.0 END
            ELSE (transportation_expense - m1) / s1 END AS transportation_expense,
       CASE WHEN s2 = 0 THEN CASE WHEN age IS NOT NULL THEN 0.0 END ELSE (age - m2) / s2 END AS age,
       CASE WHEN s3 = 0 THEN CASE WHEN daily_work_load_average IS NOT NULL THEN 0.0 END
            ELSE (daily_work_load_average - m3) / s3 END AS daily_work_load_average
FROM absence_records, s
"""

MINMAX_SCALE_SQL = """
WITH s AS (SELECT min(distance_to_work) AS a1, max(distance_to_work) AS b1, min(body_mass_index) AS a2,
                  max(body_mass_index) AS b2 FROM absence_records)
SELECT employee_id, absence_date,
       CASE WHEN b1 = a1 THEN CASE WHEN distance_to_work IS NOT NULL THEN 0.0 END
            ELSE CAST(distance_to_work - a1 AS DOUBLE) / (b1 - a1) END AS distance_to_work,
       CASE WHEN b2 = a2 THEN CASE WHEN body_mass_index IS NOT NULL THEN 0.0 END
            ELSE CAST(body_mass_index - a2 AS DOUBLE) / (b2 - a2) END AS body_mass_index
FROM absence_records, s
"""

LOG_SCALE_SQL = """
SELECT employee_id, absence_date,
       CASE WHEN transportation_expense > 0 THEN ln(transportation_expense) END AS transportation_expense
FROM absence_records
"""

IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(transportation_expense, 0.25) AS q1, quantile_cont(transportation_expense, 0.75) AS q3
           FROM absence_records),
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT employee_id, absence_date, transportation_expense AS value FROM absence_records, f
WHERE transportation_expense IS NULL
   OR (q3 <> q1 AND transportation_expense > lo AND transportation_expense < hi)
   OR (q3 = q1 AND transportation_expense >= lo AND transportation_expense <= hi)
"""
