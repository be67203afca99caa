"""Waiting for crawl batches with a deadline, from the task status-change feed.

A batch is settled at the first moment at which all its requests have ended, and given up when
its deadline passes without such a moment. Moments are those at which changes were received, so
the answer depends on the feed alone and not on when or how often the monitor ran.

Two stateful steps share the work. The first keeps the newest change per request, in groups of
about ``GROUP_REQUESTS`` of one batch, and passes on how the number of ended requests changes.
The second adds these up per batch and decides. Changes count in the order in which they were
received: the first step holds them back until the watermark has passed. Timers wake both steps
then, also for a batch of which nothing more is heard.

The work folder holds the watches (what is waited for, fixed when the folder is first used), the
feed's ticks, the checkpoint, and the reports, to which every batch is added once.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cadenza.functions.columns import from_micros, micros
from cadenza.operators.catalog import latest_task
from cadenza.plans.outputs import path_exists
from cadenza.streaming.feed import TERMINAL, read_feed, start_stateful

GROUP_REQUESTS = 1000
CHANGE_SCHEMA = "task_id string, seq long, status string, updated_at timestamp_ntz, received_at timestamp_ntz"
REPORT_SCHEMA = "batch string, n_requests long, outcome string, decided_at timestamp_ntz, n_ended long"


def ended(status: Column) -> Column:
    return F.coalesce(status.isin(TERMINAL), F.lit(False))


def watched_requests(crawlingtasks: DataFrame, deadline: timedelta) -> DataFrame:
    """The newest task per object, action and batch, with the watch on its batch: from the creation of
    the batch's newest request (``starts``) until the deadline (``ends``), in microseconds."""
    requests = latest_task(crawlingtasks).where("batch is not null").select(
        "batch", "task_id", ended(F.col("status")).alias("stored"), micros("created_at").alias("created"))
    watches = requests.groupBy("batch").agg(F.max("created").alias("starts"), F.count("*").alias("n_requests"))
    return requests.join(watches, "batch").select(
        "batch", "task_id", "stored", "starts", (F.col("starts") + deadline // timedelta(microseconds=1)).alias("ends"),
        F.pmod(F.xxhash64("task_id"), F.ceil(F.col("n_requests") / GROUP_REQUESTS)).alias("part"))


class EndedRequests(StatefulProcessor):
    """For some requests of a batch, how the number of those that have ended changes, by moment.

    Rows are kept in state together, as Spark's cost is per value and not per row in it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState(
            "held", "changes array<struct<moment: long, task_id: string, seq: long, at: long, has_ended: boolean, stored: boolean>>")
        self.newest = handle.getValueState("newest", "changes array<struct<task_id: string, seq: long, at: long, has_ended: boolean>>")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        for some in rows:
            fields = some[["moment", "task_id", "seq", "at", "has_ended", "stored"]]
            self._hold(list(fields.itertuples(index=False, name=None)))
        batch, _, ends = key
        self.handle.registerTimer(ends // 1000 + 1)
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        batch, _, ends = key
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        changes: Counter = Counter()
        if rows := self._due(watermark):
            newest = {task_id: tuple(last) for task_id, *last in (self.newest.get() or [[]])[0]}
            for moment, task_id, seq, at, has_ended, stored in rows:
                last = newest.get(task_id)
                if last is None or (seq, at) > last[:2]:
                    changes[moment] += has_ended - (stored if last is None else last[2])
                    newest[task_id] = (seq, at, has_ended)
            if ends >= watermark:
                self.newest.update(([(task_id, *last) for task_id, last in newest.items()],))
        if ends < watermark:
            self.newest.clear()
        if steps := [(batch, moment, change) for moment, change in changes.items() if change]:
            found = pd.DataFrame(steps, columns=["batch", "moment", "change"])
            yield found.assign(received=pd.to_datetime(found["moment"], unit="us", utc=True))

    def _hold(self, rows: list[tuple]) -> None:
        if rows:
            self.held.appendValue((rows,))
            self.handle.registerTimer(min(rows)[0] // 1000 + 1)

    def _due(self, watermark: int) -> list[tuple]:
        """The held rows that no other can precede any more, in order; the rest stays."""
        rows = sorted(tuple(row) for (delivery,) in self.held.get() for row in delivery)
        passed = [row for row in rows if row[0] < watermark]
        if passed:
            self.held.clear()
            self._hold(rows[len(passed):])
        return passed

    def close(self) -> None:
        pass


class BatchWatch(StatefulProcessor):
    """Decides about a batch, once. With each watermark the first step passes on all changes before it
    that it had not yet passed on, so they are counted as they come and not kept."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.watch = handle.getValueState("watch", "n_requests long, n_ended long, starts long, ends long")

    def handleInitialState(self, key: Any, initialState: pd.DataFrame, timerValues: Any) -> None:
        watch = initialState[["n_requests", "n_ended", "starts", "ends"]].iloc[0].tolist()
        self.watch.update(tuple(watch))
        for moment in watch[2:]:  # a batch can be decided then without a change
            self.handle.registerTimer(moment // 1000 + 1)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        changes: Counter = Counter()
        for some in rows:
            for moment, change in zip(some["moment"], some["change"]):
                changes[moment] += change
        return self._decide(key, changes, timerValues)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        return self._decide(key, Counter(), timerValues)

    def _decide(self, key: Any, changes: Counter, timerValues: Any) -> Iterator[pd.DataFrame]:
        watch = self.watch.get()
        if watch is None:
            return
        n_requests, n_ended, starts, ends = watch
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        for moment in sorted({*changes, *(moment for moment in (starts, ends) if moment < watermark)}):
            n_ended += changes[moment]
            if moment >= starts and (n_ended == n_requests or moment == ends):
                self.watch.clear()
                outcome = "settled" if n_ended == n_requests else "gave up"
                yield pd.DataFrame({"batch": [key[0]], "n_requests": n_requests, "outcome": outcome, "moment": moment, "n_ended": n_ended})
                return
        self.watch.update((n_requests, n_ended, starts, ends))

    def close(self) -> None:
        pass


def advance_clock(spark: SparkSession, work_dir: str, moment: datetime) -> None:
    """Tell the monitor that the feed has come to ``moment``, so that deadlines pass although no
    change was received. It takes note the next time it runs."""
    tick = spark.createDataFrame([("", moment)], "task_id string, received_at timestamp_ntz")
    missing = {name: F.lit(None) for name in ("seq", "status", "updated_at")}
    tick.withColumns(missing).select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in CHANGE_SCHEMA.split(", ")]).coalesce(1).write.mode(
        "append").parquet(os.path.join(work_dir, "ticks"))


def start_deadline_monitor(spark: SparkSession, updates_path: str, crawlingtasks: DataFrame, work_dir: str,
                           deadline: timedelta = timedelta(hours=24), lateness: str = "1 minute", available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the monitor over a folder of status-change files, and reuse ``work_dir`` to resume it.
    Files may arrive out of order by ``lateness``. ``deadline`` counts only when ``work_dir`` is new."""
    watches = os.path.join(work_dir, "watches")
    if not path_exists(spark, os.path.join(watches, "_SUCCESS")):
        watched_requests(crawlingtasks, deadline).write.mode("overwrite").parquet(watches)
        advance_clock(spark, work_dir, datetime(1970, 1, 1))
    requests = read_watches(spark, work_dir)
    changes = read_feed(spark, updates_path, CHANGE_SCHEMA, max_files_per_trigger)
    ticks = spark.readStream.schema(CHANGE_SCHEMA).parquet(os.path.join(work_dir, "ticks"))
    clocked = changes.unionByName(ticks).withColumn("moment", micros("received_at"))
    clocked = clocked.withColumn("received", F.timestamp_micros("moment")).withWatermark("received", lateness)
    # A change without number or time is older than any with one; whole numbers without nulls stay exact in pandas.
    number, at = (F.coalesce(value, F.lit(-2**63)) for value in (F.col("seq"), micros("updated_at")))
    known = clocked.join(requests, "task_id").where("moment <= ends").select(
        "batch", "part", "ends", "moment", "task_id", number.alias("seq"), at.alias("at"),
        ended(F.col("status")).alias("has_ended"), "stored", "received")
    steps = known.groupBy("batch", "part", "ends").transformWithStateInPandas(
        EndedRequests(), "batch string, moment long, change long, received timestamp", "Append", "EventTime", eventTimeColumnName="received")
    batches = requests.groupBy("batch", "starts", "ends").agg(F.count("*").alias("n_requests"), F.count_if("stored").alias("n_ended"))
    decided = steps.groupBy("batch").transformWithStateInPandas(
        BatchWatch(), "batch string, n_requests long, outcome string, moment long, n_ended long", "Append", "EventTime",
        initialState=batches.groupBy("batch"))
    reports = decided.select("batch", "n_requests", "outcome", from_micros("moment").alias("decided_at"), "n_ended")
    return start_stateful(reports, os.path.join(work_dir, "reports"), os.path.join(work_dir, "checkpoint"), available_now)


def read_watches(spark: SparkSession, work_dir: str) -> DataFrame:
    """The requests that are waited for, with the watch on their batch."""
    return spark.read.parquet(os.path.join(work_dir, "watches"))


def read_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every batch decided so far."""
    return spark.read.schema(REPORT_SCHEMA).parquet(os.path.join(work_dir, "reports"))


# Independent SQL (DuckDB dialect) stating what is reported once all deadlines of 24 hours have passed.
BATCH_DEADLINE_SQL = """
WITH requests AS (
  SELECT batch, id AS task_id, coalesce(status IN ('complete', 'incomplete'), false) AS stored, created_at FROM (
    SELECT *, try(json_extract_string(taskdetail, '$.PIC')) AS batch, row_number() OVER (
      PARTITION BY objectid, actionid, try(json_extract_string(taskdetail, '$.PIC')) ORDER BY created_at DESC, id DESC) AS age
    FROM crawlingtasks) WHERE age = 1 AND batch IS NOT NULL),
watches AS (
  SELECT batch, count(*) AS n, count(*) FILTER (stored) AS n_stored, max(created_at) AS starts, max(created_at) + INTERVAL 24 HOUR AS ends
  FROM requests GROUP BY batch),
told AS (
  SELECT DISTINCT task_id, received_at, (max(row(seq, updated_at, -epoch_us(received_at), coalesce(status, ''))) OVER (
    PARTITION BY task_id ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))[4] IN ('complete', 'incomplete') AS now
  FROM task_updates),
steps AS (
  SELECT batch, received_at AS moment, now::INT - lag(now, 1, stored) OVER (PARTITION BY task_id ORDER BY received_at)::INT AS step
  FROM told JOIN requests USING (task_id)
  UNION ALL SELECT batch, starts, 0 FROM watches UNION ALL SELECT batch, ends, 0 FROM watches),
counts AS (
  SELECT DISTINCT batch, moment, n, n_stored + sum(step) OVER (PARTITION BY batch ORDER BY moment) AS n_ended, starts, ends
  FROM steps JOIN watches USING (batch)),
decided AS (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY moment) AS place FROM counts
  WHERE moment BETWEEN starts AND ends AND (n_ended = n OR moment = ends))
SELECT batch, n, CASE WHEN n_ended = n THEN 'settled' ELSE 'gave up' END, moment, n_ended FROM decided WHERE place = 1
"""
