"""Catalog tables stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = (
    "sheet_rows",
    "crawlingtasks",
    "task_updates",
    "datasources",
    "object_inventory",
    "tracks",
    "albums",
    "artists",
    "album_track",
    "releases",
    "pointlogs",
    "absence_records",
    "review_tasks",
    "fetched_videos",
    "run_reports",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Catalog:
    """Accessor for the tables of one catalog folder: ``Catalog(spark, base).tracks``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

