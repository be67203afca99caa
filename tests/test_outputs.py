"""Output writers: idempotent appends, snapshots, report upserts and results beside lines."""

from __future__ import annotations

import os
import tempfile
from cadenza.plans import outputs
from cadenza.session import shared_folder


def test_append_new_rows_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cadenza-out-"), "tasks")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "task_id string, v int")
    assert outputs.append_new_rows(df, path, ["task_id"]) == 2
    assert outputs.append_new_rows(df, path, ["task_id"]) == 0
    more = spark.createDataFrame([("b", 2), ("c", 3)], "task_id string, v int")
    assert outputs.append_new_rows(more, path, ["task_id"]) == 1
    assert sorted(r.task_id for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]


def test_beside_lines_fills_blanks(spark):
    lines = spark.createDataFrame([("w", "MP_4", 2, "x"), ("w", "MP_4", 3, "y")],
                                  "workbook_id string, tab string, row_no long, cell string")
    res = spark.createDataFrame([("w", "MP_4", 2, "t1")], "workbook_id string, tab string, row_no long, task_id string")
    got = sorted((r.row_no, r.task_id) for r in outputs.beside_lines(lines, res, ["task_id"]).collect())
    assert got == [(2, "t1"), (3, "")]


class _StubContext:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _StubConf:
    def get(self, key, default=None):
        return default


class _StubSession:
    """Stands in for a session without a checkpoint folder; the master URL is made up for the test."""

    def __init__(self, master):
        self.sparkContext = _StubContext(master)
        self.conf = _StubConf()


def test_shared_folder_refuses_local_folder_on_cluster():
    import pytest

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(_StubSession("spark://cluster-head:7077"))


def test_shared_folder_uses_session_checkpoint_folder(spark):
    assert shared_folder(spark) == spark.sparkContext.getCheckpointDir()


def test_publishing_a_tab_leaves_other_files_alone(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="cadenza-out-"), "sheets")
    schema = "workbook_id string, tab string, row_no long, cells array<string>"
    lines = [("w", "MP_4", 1, [" Memo "]), ("w", "result", 1, ["old"]), ("w", "result", 2, ["old"]), ("v", "result", 1, ["kept"])]
    spark.createDataFrame(lines, schema).write.partitionBy("tab").parquet(store)
    others = lambda: {f: os.path.getmtime(os.path.join(store, "tab=MP_4", f)) for f in os.listdir(os.path.join(store, "tab=MP_4"))}
    before, new = others(), spark.createDataFrame([("w", "result", 1, ["new"])], schema)
    for _ in range(2):
        outputs.publish_tab(new, store, "result")
        assert sorted(tuple(r) for r in outputs.read_store(spark, store).collect()) == [
            ("v", "result", 1, ["kept"]), ("w", "MP_4", 1, [" Memo "]), ("w", "result", 1, ["new"])]
    assert others() == before


def test_rescoring_keeps_scores_of_other_rows(spark, small):
    from cadenza.plans import catalog

    root = tempfile.mkdtemp(prefix="cadenza-out-")
    scores = lambda *rows: [tuple(r) for r in catalog.rescore_row_range(spark, small, "TopSingle_master", "MP_4", *rows).collect()]
    low, high = scores(5, 20), scores(21, 40)
    assert low and high and sorted(low + high) == sorted(scores(5, 40))
    read = lambda path: {(r["workbook_id"], r["tab"], r["row_no"]): r["similarity"] for r in spark.read.parquet(path).collect()}
    first = read(catalog.run_rescore_row_range(spark, small, root, start_row=5, stop_row=20))
    both = read(catalog.run_rescore_row_range(spark, small, root, start_row=21, stop_row=40))
    assert {k for k, v in first.items() if v} == {r[:3] for r in low}
    assert {k for k, v in both.items() if v} == {r[:3] for r in low + high}
    assert all(both[k] == v for k, v in first.items() if v)
