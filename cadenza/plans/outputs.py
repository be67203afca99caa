"""Writing job outputs: new table snapshots, idempotent appends, statement files and
result columns placed beside the worksheet lines.

Nothing here overwrites a path that the same job reads: updated tables are written
as a new snapshot folder and readers pick the newest complete one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import saved, shared_folder

LINE_KEY = ["workbook_id", "tab", "row_no"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def write_snapshot(df: DataFrame, root: str, name: str, run_id: str | None = None) -> str:
    """Write ``df`` as a new snapshot ``<root>/<name>/snapshot=<run_id>`` and return its path."""
    run_id = run_id or new_run_id()
    path = os.path.join(root, name, f"snapshot={run_id}")
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete snapshot of a table, or None."""
    base = os.path.join(root, name)
    if not path_exists(spark, base):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if p.getName().startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            done.append((status.getModificationTime(), p.toString()))
    if not done:
        return None
    return spark.read.parquet(max(done)[1])


def append_new_rows(df: DataFrame, path: str, key: list[str]) -> int:
    """Append the rows of ``df`` whose key is not yet stored at ``path``; rerunning with
    the same rows appends nothing. Returns the number of rows appended."""
    spark = df.sparkSession
    fresh = df
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*key).distinct()
        fresh = df.join(stored, key, "left_anti")
    # Materialise once: the count and the write see the same rows.
    staged_root = shared_folder(spark)
    staged = os.path.join(staged_root, "staging", new_run_id())
    fresh.write.parquet(staged)
    rows = spark.read.parquet(staged)
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(path)
    return n


def write_statements(df: DataFrame, path: str, column: str = "statement", append: bool = False) -> None:
    """Write one statement per line as text files, overwriting or appending."""
    df.select(F.col(column).alias("value")).write.mode("append" if append else "overwrite").text(path)


def replace_tabs(sheet_rows: DataFrame, tabs: DataFrame) -> DataFrame:
    """All worksheet lines, with those of the tabs that occur in ``tabs`` replaced by the lines
    given there. Other tabs stay as they are."""
    replaced = tabs.select("workbook_id", "tab").distinct()
    return sheet_rows.join(replaced, ["workbook_id", "tab"], "left_anti").select(sheet_rows.columns).unionByName(tabs)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Lines of a worksheet store, a Parquet table with one folder per tab name."""
    return spark.read.schema("workbook_id string, row_no long, cells array<string>, tab string").parquet(store).select(
        *LINE_KEY, "cells")


def publish_tab(lines: DataFrame, store: str, tab: str) -> None:
    """Replace the tab ``tab`` of the workbooks in ``lines`` in a worksheet store. Only files of that tab
    are written; workbooks that ``lines`` leaves out keep theirs."""
    stored = read_store(lines.sparkSession, store).where(F.col("tab") == tab)
    # Saved first, since the files that are read here are replaced.
    saved(replace_tabs(stored, lines)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tab").parquet(store)


def beside_lines(lines: DataFrame, results: DataFrame, columns: list[str]) -> DataFrame:
    """Sheet lines with result columns on the same row; lines without a result get ''."""
    res = results.select(*LINE_KEY, *[F.col(c).cast("string").alias(c) for c in columns])
    joined = lines.join(res, LINE_KEY, "left")
    return joined.select(*lines.columns, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
