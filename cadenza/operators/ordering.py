"""Ordering helpers that stay distributed.

``global_rank`` numbers rows in a total order without a single-partition window: rows are
range-partitioned and sorted once and saved with their partition's number, the saved rows
are counted per partition, and a running sum over these counts gives each partition's
offset. Counting and numbering read the same saved rows, so they agree however Spark plans
either of them. The counts have one row per shuffle partition, so broadcasting them is
bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import saved


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position (bigint) of each row in ``order``. Rows that ``order``
    leaves equal may take any order; they are divided among partitions like other rows."""
    keys = [*order, F.col("_row")]
    ranged = df.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = saved(ranged.select(*df.columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_at") + F.col("_offset")).alias(name))


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """First ``n`` rows in ``order`` with their position; the limit keeps the window bounded."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "position") -> DataFrame:
    """First ``n`` rows per group. ``row_number() <= n`` is planned with a partial group
    limit before the shuffle, so a large group sends at most ``n`` rows per map task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
