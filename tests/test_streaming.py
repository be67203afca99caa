"""The stream monitors equal independent SQL over the whole feed, also after stops and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.sources.tables import Catalog, table_path
from cadenza.streaming import deadlines, status
from conftest import as_rows

NOON = datetime(2024, 5, 1, 12)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="cadenza-stream-test-")


def feed_in_thirds(spark, folder: str, target: str):
    """Writes a third of the feed of a small catalog, in the order of arrival, each time it is called."""
    ordered = Catalog(spark, folder).task_updates.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "task_id", "seq")))
    for part in (1, 2, 3):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(target)
        yield part


def from_sql(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("crawlingtasks", "task_updates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize(("kind", "sql"), [("tasks", status.TASK_STATUS_STREAM_SQL), ("chains", status.ALBUM_CHAIN_STREAM_SQL)])
def test_status_monitor_resumes_where_it_stopped(spark, tiny, root, monkeypatch, kind, sql):
    monkeypatch.setattr(status, "GROUP_TASKS", 40)
    feed, work, queue = os.path.join(root, "feed"), os.path.join(root, "work"), Catalog(spark, tiny).crawlingtasks
    thirds = feed_in_thirds(spark, tiny, feed)
    next(thirds)
    status.start_monitor(spark, feed, queue, work, kind).awaitTermination()
    list(thirds)  # arrives while the monitor is stopped
    status.start_monitor(spark, feed, queue, work, kind, max_files_per_trigger=1).awaitTermination()
    assert as_rows(status.read_results(spark, work, kind).collect()) == as_rows(from_sql(tiny, sql))
    changes = os.path.join(work, "changes")
    before = spark.read.parquet(changes).count()
    Catalog(spark, tiny).task_updates.coalesce(1).write.mode("append").parquet(feed)  # everything is delivered again
    status.start_monitor(spark, feed, queue, work, kind).awaitTermination()
    assert spark.read.parquet(changes).count() == before


def test_deadlines_after_restarts_equal_one_run(spark, tiny, root, monkeypatch):
    monkeypatch.setattr(deadlines, "GROUP_REQUESTS", 3)
    feed, work, queue = os.path.join(root, "feed"), os.path.join(root, "work"), Catalog(spark, tiny).crawlingtasks
    seen = 0
    for _ in feed_in_thirds(spark, tiny, feed):
        deadlines.start_deadline_monitor(spark, feed, queue, work).awaitTermination()
        reports = deadlines.read_reports(spark, work).count()
        assert reports > seen
        seen = reports
    deadlines.advance_clock(spark, work, datetime(2030, 1, 1))
    deadlines.start_deadline_monitor(spark, feed, queue, work).awaitTermination()
    assert as_rows(deadlines.read_reports(spark, work).collect()) == as_rows(from_sql(tiny, deadlines.BATCH_DEADLINE_SQL))


def task(key: str, batch: str | None, state: str | None, hours: int = 0) -> tuple:
    """A made-up queue row of a batch."""
    return key, "VIDEO_DOWNLOAD", key, 1, batch and f'{{"PIC": "{batch}"}}', None, state, NOON + timedelta(hours=hours), NOON


def made_up_queue(spark, *tasks: tuple):
    return spark.createDataFrame(
        tasks, "id string, actionid string, objectid string, priority short, taskdetail string, ext string, status string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")


def deliver(spark, feed: str, *changes: tuple) -> None:
    schema = "task_id string, seq long, status string, updated_at timestamp_ntz, received_at timestamp_ntz"
    spark.createDataFrame(changes, schema).coalesce(1).write.mode("append").parquet(feed)


def test_changes_wait_together_and_may_lack_a_number(spark, root):
    queue = made_up_queue(spark, *[task(f"a{i}", "a", "pending") for i in range(5)])
    feed, work = os.path.join(root, "feed"), os.path.join(root, "work")
    minutes = lambda n: NOON + timedelta(minutes=n)
    deliver(spark, feed, *[(f"a{i}", 2, "complete", minutes(9), minutes(i)) for i in range(4)], ("a4", None, "processing", None, minutes(5)),
            ("a4", None, "complete", minutes(1), minutes(6)), ("a0", None, "processing", minutes(9), minutes(7)))
    deadlines.start_deadline_monitor(spark, feed, queue, work, lateness="1 hour").awaitTermination()
    # The watermark has not yet passed the changes, so all are still held: as one value.
    held = spark.read.format("statestore").options(operatorId=1, stateVarName="held").load(os.path.join(work, "checkpoint"))
    assert held.count() == 1
    deadlines.advance_clock(spark, work, NOON + timedelta(hours=3))
    deadlines.start_deadline_monitor(spark, feed, queue, work, lateness="1 hour").awaitTermination()
    assert [tuple(r) for r in deadlines.read_reports(spark, work).collect()] == [("a", 5, "settled", minutes(6), 5)]


def test_batches_settle_once_or_are_given_up(spark, root):
    queue = made_up_queue(
        spark,
        task("a1", "a", "pending"), task("a2", "a", None, 1), task("b1", "never ends", "pending"), task("c1", "too late", "pending"),
        task("d1", "stored", "complete", 2), task("e1", "reopened", "complete"), task("e2", "reopened", "pending"),
        task("f1", "at the end", "pending"), task("g1", None, "pending"))
    feed, work = os.path.join(root, "feed"), os.path.join(root, "work")

    def run(*changes: tuple[str, int, str | None, float]) -> dict[str, tuple]:
        rows = [(key, seq, state, NOON + timedelta(hours=seq), NOON + timedelta(hours=hours)) for key, seq, state, hours in changes]
        deliver(spark, feed, *rows)
        deadlines.start_deadline_monitor(spark, feed, queue, work, deadline=timedelta(hours=10)).awaitTermination()
        rows = deadlines.read_reports(spark, work).collect()
        assert len({r["batch"] for r in rows}) == len(rows)
        return {r["batch"]: (r["outcome"], r["decided_at"] - NOON, r["n_ended"]) for r in rows}

    hours = lambda n: timedelta(hours=n)
    expected = {"stored": ("settled", hours(2), 1)}
    # One request runs again just before the other ends.
    assert run(("a1", 2, "complete", 0.5), ("e1", 1, "processing", 2.9), ("e2", 1, "complete", 3), ("g1", 1, "complete", 4)) == expected
    expected["a"] = ("settled", hours(5), 2)
    # An older change of a1 arrives late and does not count.
    assert run(("a1", 1, "processing", 4.5), ("a2", 1, "incomplete", 5), ("zz", 1, None, 6)) == expected
    # a is settled, whatever follows. Repeated deliveries change nothing.
    assert run(("a1", 3, "processing", 6.5), ("a2", 1, "incomplete", 7), ("f1", 1, "complete", 10), ("zz", 1, None, 10)) == expected
    given_up = {"never ends": ("gave up", hours(10), 0), "too late": ("gave up", hours(10), 0), "reopened": ("gave up", hours(10), 1)}
    expected |= given_up | {"at the end": ("settled", hours(10), 1)}
    assert run(("c1", 1, "complete", 10.01), ("zz", 1, None, 12)) == expected
    deadlines.advance_clock(spark, work, NOON + timedelta(days=9))
    assert run(("b1", 1, "complete", 400)) == expected
