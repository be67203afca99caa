"""Runnable stream monitors: replay the status-change feed of a catalog folder through
the Structured Streaming monitors and return the per-batch results."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.columns import from_micros
from cadenza.plans import outputs
from cadenza.session import shared_folder
from cadenza.sources.tables import Catalog, table_path
from cadenza.streaming import deadlines, status


def _new_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(shared_folder(spark), "streams", f"{name}-{outputs.new_run_id()}")


def _run(spark: SparkSession, base_dir: str, kind: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or _new_folder(spark, kind)
    status.start_monitor(spark, table_path(base_dir, "task_updates"), Catalog(spark, base_dir).crawlingtasks, work_dir, kind).awaitTermination()
    if kind == "tasks":
        # The current-status table as of the last processed change, for readers outside the stream.
        status.read_current_status(spark, work_dir).write.mode("overwrite").parquet(os.path.join(work_dir, "current_status"))
    return status.read_results(spark, work_dir, kind)


def task_status_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per batch: task counts by current status and whether all are terminal."""
    return _run(spark, base_dir, "tasks", work_dir)


def album_chain_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per batch: album chains, how many are settled and how many are right."""
    return _run(spark, base_dir, "chains", work_dir)


def batch_deadline_stream(spark: SparkSession, base_dir: str, deadline: timedelta = timedelta(hours=24),
                          work_dir: str | None = None) -> DataFrame:
    """Per batch: when its last request ended, or that it had not by the deadline. Once the feed is
    read, the clock is moved on until all deadlines have passed."""
    work_dir = work_dir or _new_folder(spark, "deadlines")
    cat = Catalog(spark, base_dir)

    def catch_up() -> None:
        deadlines.start_deadline_monitor(spark, table_path(base_dir, "task_updates"), cat.crawlingtasks, work_dir, deadline).awaitTermination()

    catch_up()
    last = deadlines.read_watches(spark, work_dir).agg(from_micros(F.max("ends"))).first()[0]
    if last:
        deadlines.advance_clock(spark, work_dir, last + timedelta(hours=1))
        catch_up()
    return deadlines.read_reports(spark, work_dir)
