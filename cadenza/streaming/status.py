"""Monitoring crawl batches from the task status-change feed with Structured Streaming.

A unit is what a batch's result counts: a task, or a chain of an album task and the track task it
names. Spark keeps the newest change (greatest ``(seq, updated_at)``) of every task as keyed state,
in groups of about ``GROUP_TASKS``, and each micro-batch adds a line to the ``changes`` table for
every unit whose statuses it altered: what they were, and what they are now. Late and repeated
deliveries alter nothing that a newer change has settled.

Results start from the stored statuses of the queue and add up the changes. So they equal a batch
computation over the whole feed, also after a restart, and a micro-batch costs what its changes cost.

The work folder holds the ``units`` (the queue as it was when the folder was first used), the
``changes`` and the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cadenza.functions.columns import micros
from cadenza.functions.payloads import newest, task_view
from cadenza.plans.outputs import path_exists
from cadenza.streaming.feed import TERMINAL, read_feed, start_stateful

GROUP_TASKS = 1000
FEED_SCHEMA = "task_id string, seq long, status string, updated_at timestamp_ntz"
CHANGES_SCHEMA = ("batch string, unit string, has_child boolean, parent_before string, child_before string, parent string, "
                  "child string, seq long, at long")


def task_units(crawlingtasks: DataFrame) -> DataFrame:
    """Every task, as a unit of its own."""
    return task_view(crawlingtasks).select(
        "batch", F.col("task_id").alias("unit"), F.col("status").alias("parent"), F.lit(None).cast("string").alias("child"),
        F.lit(False).alias("has_child"), F.array("task_id").alias("tasks"))


def chain_units(crawlingtasks: DataFrame) -> DataFrame:
    """The newest album task per batch and album, with the track task it names if there is one."""
    view = task_view(crawlingtasks)
    parents = newest(view.where("actionid = 'ALBUM_CRAWL'"), ["batch", "album_id"], ["created_at", "task_id"],
                     ["task_id", "status", "child_task_id"])
    children = view.select(F.col("task_id").alias("child_id"), F.col("status").alias("child"))
    return parents.join(children, F.col("child_task_id") == F.col("child_id"), "left").select(
        "batch", F.col("task_id").alias("unit"), F.col("status").alias("parent"), "child",
        F.col("child_id").isNotNull().alias("has_child"), F.array("task_id", "child_id").alias("tasks"))


def _task_marks(parent: Column, child: Column, has_child: Column) -> dict[str, Column]:
    return {"n_complete": parent == "complete", "n_incomplete": parent == "incomplete"}


def _chain_marks(parent: Column, child: Column, has_child: Column) -> dict[str, Column]:
    """A chain has ended when its parent failed, or is complete and its child has ended."""
    over = (parent == "incomplete") | ((parent == "complete") & has_child & child.isin(TERMINAL))
    return {"n_terminal": over, "n_right": (parent == "complete") & (child == "complete")}


#: Per kind of monitor: its units, the marks that are counted, and the result's columns.
KINDS = {
    "tasks": (task_units, _task_marks, ["batch", "n_units AS n_tasks", "n_complete", "n_incomplete",
                                        "n_units - n_complete - n_incomplete AS n_running",
                                        "n_units = n_complete + n_incomplete AS settled"]),
    "chains": (chain_units, _chain_marks, ["batch", "n_units AS n_chains", "n_terminal", "n_right", "n_terminal = n_units AS settled"]),
}


class NewestChanges(StatefulProcessor):
    """Keeps the newest change per task, and tells which units a micro-batch altered."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getListState("newest", "unit string, is_child boolean, seq long, at long, status string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        known = {(unit, is_child): tuple(change) for unit, is_child, *change in self.newest.get()}
        altered = {}

        def statuses(row: Row) -> tuple[str | None, str | None]:
            return tuple(known[place][2] if (place := (row["unit"], is_child)) in known else row[name]
                         for is_child, name in ((False, "parent"), (True, "child")))

        for row in rows:
            place, change = (row["unit"], row["is_child"]), (row["seq"], row["at"], row["status"])
            last = known.get(place)
            if last is None or (*change[:2], change[2] or "") > (*last[:2], last[2] or ""):
                altered.setdefault(row["unit"], (row, statuses(row)))
                known[place] = change
        if altered:
            self.newest.put([(*place, *change) for place, change in known.items()])
        for unit, (row, before) in altered.items():
            parent, child = statuses(row)
            seq, at, _ = known.get((unit, False), (None, None, None))
            yield Row(batch=row["batch"], unit=unit, has_child=row["has_child"], parent_before=before[0], child_before=before[1],
                      parent=parent, child=child, seq=seq, at=at)

    def close(self) -> None:
        pass


def start_monitor(spark: SparkSession, updates_path: str, crawlingtasks: DataFrame, work_dir: str, kind: str = "tasks",
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the monitor over a folder of status-change files, and reuse ``work_dir`` to resume it."""
    path = os.path.join(work_dir, "units")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        KINDS[kind][0](crawlingtasks).write.mode("overwrite").parquet(path)
    units = spark.read.parquet(path)
    groups = max(1, units.count() // GROUP_TASKS)
    members = units.select("batch", "unit", "parent", "child", "has_child", F.posexplode("tasks").alias("place", "task_id")).select(
        "*", (F.col("place") == 1).alias("is_child"), F.pmod(F.xxhash64("unit"), F.lit(groups)).alias("part"))
    feed = read_feed(spark, updates_path, FEED_SCHEMA, max_files_per_trigger).withColumn("at", micros("updated_at"))
    changes = feed.join(members, "task_id").groupBy("part").transformWithState(NewestChanges(), CHANGES_SCHEMA, "Append", "None")
    return start_stateful(changes, os.path.join(work_dir, "changes"), os.path.join(work_dir, "checkpoint"), available_now)


def read_results(spark: SparkSession, work_dir: str, kind: str = "tasks") -> DataFrame:
    """The current result of every crawl batch."""
    _, marks, columns = KINDS[kind]
    units = spark.read.parquet(os.path.join(work_dir, "units"))
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(os.path.join(work_dir, "changes"))

    def counted(parent: str, child: str) -> dict[str, Column]:
        found = marks(F.col(parent), F.col(child), F.col("has_child"))
        return {name: F.coalesce(mark, F.lit(False)).cast("long") for name, mark in found.items()}

    now, before = counted("parent", "child"), counted("parent_before", "child_before")
    stored = units.select("batch", F.lit(1).cast("long").alias("n_units"), *[mark.alias(name) for name, mark in now.items()])
    since = changes.select("batch", F.lit(0).cast("long").alias("n_units"), *[(now[name] - before[name]).alias(name) for name in now])
    totals = stored.unionByName(since).groupBy("batch").agg(*[F.sum(name).alias(name) for name in ("n_units", *now)])
    return totals.selectExpr(*columns)


def read_current_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every task with its crawl batch and current status, from the folder of a monitor of tasks."""
    units = spark.read.parquet(os.path.join(work_dir, "units")).select(F.col("unit").alias("task_id"), "batch", F.col("parent").alias("stored"))
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(os.path.join(work_dir, "changes"))
    last = changes.groupBy(F.col("unit").alias("task_id")).agg(F.max(F.struct("seq", "at", "parent")).alias("last"))
    status = F.when(F.col("last").isNotNull(), F.col("last.parent")).otherwise(F.col("stored"))
    return units.join(last, "task_id", "left").select("task_id", "batch", status.alias("status"))


# Independent SQL (DuckDB dialect) stating what the monitors must report once the feed is read.

TASK_STATUS_STREAM_SQL = """
WITH last AS (
  SELECT task_id, arg_max(status, (seq, updated_at)) AS status, bool_and(true) AS changed FROM
    (SELECT task_id, seq, updated_at, coalesce(status, '') AS status FROM task_updates) GROUP BY task_id),
current AS (
  SELECT try(json_extract_string(taskdetail, '$.PIC')) AS batch, CASE WHEN l.changed THEN l.status ELSE t.status END AS status
  FROM crawlingtasks t LEFT JOIN last l ON l.task_id = t.id)
SELECT batch, count(*), count(*) FILTER (status = 'complete'), count(*) FILTER (status = 'incomplete'),
       count(*) FILTER (status IS NULL OR status NOT IN ('complete', 'incomplete')),
       bool_and(coalesce(status IN ('complete', 'incomplete'), false))
FROM current GROUP BY batch
"""

ALBUM_CHAIN_STREAM_SQL = """
WITH last AS (
  SELECT task_id, arg_max(coalesce(status, ''), (seq, updated_at)) AS status FROM task_updates GROUP BY task_id),
current AS (
  SELECT t.id, actionid, created_at, taskdetail, ext, coalesce(l.status, t.status) AS status
  FROM crawlingtasks t LEFT JOIN last l ON l.task_id = t.id),
parents AS (
  SELECT try(json_extract_string(taskdetail, '$.PIC')) AS batch, try(json_extract_string(ext, '$.itunes_track_task_id')) AS child_id, status,
         row_number() OVER (PARTITION BY try(json_extract_string(taskdetail, '$.PIC')), try(json_extract_string(taskdetail, '$.album_id'))
                            ORDER BY created_at DESC, id DESC) AS age
  FROM current WHERE actionid = 'ALBUM_CRAWL'),
chains AS (
  SELECT batch, p.status = 'complete' AND c.status = 'complete' AS is_right,
         p.status = 'incomplete' OR (p.status = 'complete' AND c.status IN ('complete', 'incomplete')) AS over
  FROM parents p LEFT JOIN current c ON c.id = p.child_id WHERE age = 1)
SELECT batch, count(*), count(*) FILTER (over), count(*) FILTER (is_right), count(*) FILTER (over) = count(*) FROM chains GROUP BY batch
"""
