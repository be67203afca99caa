"""Runnable worksheet jobs: each takes a session and the folder holding the catalog
tables, and returns the job's result with its documented columns.

The ``run_*`` functions also perform the job's writes (tasks, change sets, reports,
result columns beside the sheet lines) under an output folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import contributions, reconcile, tasks, validation, wiki
from cadenza.operators.catalog import url_keys as _url_keys
from cadenza.operators.requests import keep_first_report
from cadenza.plans import outputs
from cadenza.session import saved
from cadenza.sources import sheets
from cadenza.sources.tables import Catalog


def sheet_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed grid of every worksheet data line, one row per line and header position."""
    return sheets.sheet_scan(Catalog(spark, base_dir).sheet_rows)


def tab_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tab to read per workbook and sheet kind, with the artist-image retry rules."""
    return sheets.tab_routing(Catalog(spark, base_dir).sheet_rows)


def conform_headers(spark: SparkSession, base_dir: str, tab: str = "MP_4") -> DataFrame:
    """Video lines (or another kind) with canonical columns and provenance."""
    return sheets.conform(Catalog(spark, base_dir).sheet_rows, tab)


def header_collisions(spark: SparkSession, base_dir: str, tab: str = "MP_4") -> DataFrame:
    """Tabs left out of ``conform_headers`` because two headers map to one column."""
    return sheets.header_collisions(Catalog(spark, base_dir).sheet_rows, sheets.kind_of_tab(tab))


def union_workbooks(spark: SparkSession, base_dir: str, kind: str = "MP_3") -> DataFrame:
    """One sheet kind stacked across workbooks, plus 'tab not found' rows."""
    return sheets.union_workbooks(Catalog(spark, base_dir).sheet_rows, kind)


def keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First video line per (workbook, tab, track, URL) with the number of copies."""
    return keep_first_report(Catalog(spark, base_dir).sheet_rows)


def url_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store album id and region of album and contribution links."""
    return _url_keys(Catalog(spark, base_dir).sheet_rows)


def validate_audio(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_audio(Catalog(spark, base_dir).sheet_rows)


def validate_video(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_video(Catalog(spark, base_dir).sheet_rows)


def validate_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_versions(Catalog(spark, base_dir).sheet_rows)


def validate_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_images(Catalog(spark, base_dir).sheet_rows)


def validate_wiki(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_wiki(Catalog(spark, base_dir).sheet_rows)


def validate_album_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.validate_album_urls(Catalog(spark, base_dir).sheet_rows)


def validate_contributions(spark: SparkSession, base_dir: str, review_date: str | None = None) -> DataFrame:
    return validation.validate_contributions(Catalog(spark, base_dir).sheet_rows, review_date)


def workbook_check_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.workbook_check_report(Catalog(spark, base_dir).sheet_rows)


def video_sheet_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.video_sheet_tasks(Catalog(spark, base_dir).sheet_rows)


def audio_sheet_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.audio_sheet_tasks(Catalog(spark, base_dir).sheet_rows)


def image_sheet_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.image_sheet_tasks(Catalog(spark, base_dir).sheet_rows)


def album_sheet_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.album_sheet_tasks(Catalog(spark, base_dir).sheet_rows)


def contribution_review(spark: SparkSession, base_dir: str, review_date: str = "2024-12-31") -> DataFrame:
    cat = Catalog(spark, base_dir)
    return tasks.contribution_review(cat.sheet_rows, cat.pointlogs, review_date)


def stamp_pending(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    cat = Catalog(spark, base_dir)
    return tasks.stamp_pending(cat.sheet_rows, cat.pointlogs, as_of).select(
        "workbook_id", "tab", "row_no", "pointlogsid", "pre_valid", "changed")


def patch_batch_rows(spark: SparkSession, base_dir: str, review_date: str | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return tasks.patch_batch_rows(cat.sheet_rows, cat.releases, review_date)


def retire_media(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return tasks.retire_media(cat.sheet_rows, cat.datasources)


def video_task_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.video_task_payloads(Catalog(spark, base_dir).sheet_rows)


def contribution_verdicts(spark: SparkSession, base_dir: str, review_date: str | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return tasks.contribution_verdicts(cat.sheet_rows, cat.pointlogs, review_date).select(
        "pointlog_id", "verdict", "new_valid", "target_id", "verified_info")


def json_patch(spark: SparkSession, base_dir: str, reviewer: str = "editor_01",
               batch: str = "Contribution_2024") -> DataFrame:
    return tasks.json_patch(Catalog(spark, base_dir).pointlogs, reviewer, batch)


def change_script_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return tasks.change_script_export(Catalog(spark, base_dir).sheet_rows)


def video_crawl_check(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reconcile.video_crawl_check_lines(cat.sheet_rows, cat.crawlingtasks)


def image_crawl_check(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reconcile.image_crawl_check(cat.sheet_rows, cat.crawlingtasks, cat.artists, cat.albums).drop("batch")


def album_crawl_check(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reconcile.album_crawl_check(cat.sheet_rows, cat.crawlingtasks).drop("batch")


def batch_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reconcile.batch_completion(cat.sheet_rows, cat.crawlingtasks)


def report_upsert(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31 00:00:00") -> DataFrame:
    """Run report after upserting the video tabs' new rows into a never-run report."""
    cat = Catalog(spark, base_dir)
    old = reconcile.never_run_report(cat.sheet_rows)
    new = reconcile.video_run_report(cat.sheet_rows, cat.crawlingtasks, as_of)
    return reconcile.report_upsert(old, new)


# --- Jobs with writes ----------------------------------------------------------------


def _report_rows(checked: DataFrame, sheet_rows: DataFrame, as_of: str, terminal: list[str]) -> DataFrame:
    workbooks = sheet_rows.select("workbook_id", "workbook").distinct()
    named = checked.join(workbooks, "workbook_id")
    status = F.col("status")
    return named.groupBy("workbook", "tab").agg(
        F.count_if(status == "complete").alias("count_complete"),
        F.count_if(~F.coalesce(status == "complete", F.lit(False))).alias("count_incomplete"),
        F.bool_and(F.coalesce(status.isin(terminal), F.lit(False))).alias("_done"),
    ).select("workbook", "tab", F.lit(as_of).cast("timestamp_ntz").alias("running_time"),
             F.when(F.col("_done"), F.lit("done")).otherwise(F.lit("running")).alias("status"),
             "count_complete", "count_incomplete", F.lit("").alias("notice"))


def _upsert_report(spark: SparkSession, out_dir: str, sheet_rows: DataFrame, new: DataFrame, run_id: str) -> str:
    old = outputs.latest_snapshot(spark, out_dir, "run_report")
    if old is None:
        old = reconcile.never_run_report(sheet_rows)
    return outputs.write_snapshot(reconcile.report_upsert(old, new), out_dir, "run_report", run_id)


def run_video_sheet_tasks(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Conform and validate the video sheets, append new tasks idempotently and write the
    failing lines and the retirement changes."""
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    written = {
        "failing_lines": outputs.write_snapshot(validation.validate_video(cat.sheet_rows), out_dir,
                                                "video_failing_lines", run_id),
        "header_collisions": outputs.write_snapshot(sheets.header_collisions(cat.sheet_rows, "MP_4"), out_dir,
                                                    "video_header_collisions", run_id),
        "retirements": outputs.write_snapshot(tasks.retire_media(cat.sheet_rows, cat.datasources), out_dir,
                                              "media_retirements", run_id),
    }
    path = os.path.join(out_dir, "video_tasks")
    outputs.append_new_rows(tasks.video_sheet_tasks(cat.sheet_rows), path, ["task_id"])
    written["tasks"] = path
    return written


def run_audio_sheet_tasks(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    failing = outputs.write_snapshot(validation.validate_audio(cat.sheet_rows), out_dir, "audio_failing_lines",
                                     run_id)
    path = os.path.join(out_dir, "audio_tasks")
    outputs.append_new_rows(tasks.audio_sheet_tasks(cat.sheet_rows), path, ["task_id"])
    return {"failing_lines": failing, "tasks": path}


def run_image_sheet_tasks(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    cat = Catalog(spark, base_dir)
    path = os.path.join(out_dir, "image_tasks")
    outputs.append_new_rows(tasks.image_sheet_tasks(cat.sheet_rows), path, ["task_id"])
    return {"tasks": path}


def run_album_sheet_tasks(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    cat = Catalog(spark, base_dir)
    path = os.path.join(out_dir, "album_tasks")
    outputs.append_new_rows(tasks.album_sheet_tasks(cat.sheet_rows), path, ["task_id"])
    return {"tasks": path}


def run_contribution_review(spark: SparkSession, base_dir: str, out_dir: str,
                            review_date: str = "2024-12-31") -> dict[str, str]:
    """Stamp pending lines and write the sheet back, then append the review's album tasks."""
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    stamped = tasks.stamp_pending(cat.sheet_rows, cat.pointlogs, review_date).drop("old_pre_valid", "changed")
    sheet = outputs.write_snapshot(stamped, out_dir, "contribution_sheet", run_id)
    path = os.path.join(out_dir, "album_tasks")
    outputs.append_new_rows(tasks.contribution_review(cat.sheet_rows, cat.pointlogs, review_date), path,
                            ["task_id"])
    return {"sheet": sheet, "tasks": path}


def run_patch_batch_rows(spark: SparkSession, base_dir: str, out_dir: str,
                         review_date: str | None = None) -> str:
    cat = Catalog(spark, base_dir)
    lines = sheets.conform(cat.sheet_rows, "C_11").drop("itune_id", "region", "checking_validate_itune")
    patched = tasks.patch_batch_rows(cat.sheet_rows, cat.releases, review_date)
    beside = outputs.beside_lines(lines, patched, ["itune_id", "region", "checking_validate_itune"])
    return outputs.write_snapshot(beside, out_dir, "contribution_sheet")


def run_contribution_verdicts(spark: SparkSession, base_dir: str, out_dir: str,
                              review_date: str | None = None) -> dict[str, str]:
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    verdicts = tasks.contribution_verdicts(cat.sheet_rows, cat.pointlogs, review_date)
    return {
        "changes": outputs.write_snapshot(verdicts.filter(F.col("verdict") != "unchanged").drop("reason"), out_dir,
                                          "contribution_changes", run_id),
        "unchanged": outputs.write_snapshot(verdicts.filter(F.col("verdict") == "unchanged").select(
            "pointlog_id", "reason"), out_dir, "contribution_unchanged", run_id),
    }


def run_change_script_export(spark: SparkSession, base_dir: str, path: str, append: bool = False) -> None:
    outputs.write_statements(change_script_export(spark, base_dir), path, append=append)


def run_video_crawl_check(spark: SparkSession, base_dir: str, out_dir: str,
                          as_of: str = "2024-12-31 00:00:00") -> dict[str, str]:
    """Write task id, status and URL check beside the video lines and upsert the run report."""
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    checked = reconcile.video_crawl_check_lines(cat.sheet_rows, cat.crawlingtasks)
    lines = sheets.conform(cat.sheet_rows, "MP_4")
    sheet = outputs.write_snapshot(outputs.beside_lines(lines, checked, ["task_id", "status", "url_check"]),
                                   out_dir, "video_sheet", run_id)
    new = _report_rows(checked, cat.sheet_rows, as_of, ["complete", "incomplete", "missing"])
    return {"sheet": sheet, "report": _upsert_report(spark, out_dir, cat.sheet_rows, new, run_id)}


def image_retry_tab(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reconcile.image_retry_tab(cat.sheet_rows, cat.crawlingtasks, cat.artists, cat.albums)


def run_image_crawl_check(spark: SparkSession, base_dir: str, out_dir: str,
                          as_of: str = "2024-12-31 00:00:00") -> dict[str, str]:
    """Write the worksheets with their retry tabs replaced, and upsert the run report with
    accuracy notices."""
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    checked = reconcile.image_crawl_check(cat.sheet_rows, cat.crawlingtasks, cat.artists, cat.albums)
    tabs = outputs.replace_tabs(cat.sheet_rows, image_retry_tab(spark, base_dir))
    tab_path = outputs.write_snapshot(tabs, out_dir, "sheet_rows", run_id)
    accuracy = reconcile.image_batch_accuracy(checked)
    new = _report_rows(checked.drop("batch"), cat.sheet_rows, as_of, ["complete", "incomplete"])
    notices = checked.select("workbook_id", "tab", "batch").distinct().join(accuracy, "batch").join(
        cat.sheet_rows.select("workbook_id", "workbook").distinct(), "workbook_id").select(
        "workbook", "tab", F.when(F.col("accuracy") == "ok", F.lit("")).otherwise(F.col("accuracy")).alias("_n"))
    new = new.join(notices, ["workbook", "tab"], "left").withColumn(
        "notice", F.coalesce("_n", F.lit(""))).drop("_n")
    return {"sheets": tab_path, "report": _upsert_report(spark, out_dir, cat.sheet_rows, new, run_id)}


def run_album_crawl_check(spark: SparkSession, base_dir: str, out_dir: str,
                          as_of: str = "2024-12-31 00:00:00") -> dict[str, str]:
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    checked = reconcile.album_crawl_check(cat.sheet_rows, cat.crawlingtasks)
    lines = sheets.conform(cat.sheet_rows, "S_11")
    cols = ["album_id", "parent_id", "parent_status", "child_id", "child_status", "right"]
    sheet = outputs.write_snapshot(outputs.beside_lines(lines, checked, cols), out_dir, "album_sheet", run_id)
    as_status = checked.select("workbook_id", "tab", F.when(F.col("right"), F.lit("complete"))
                               .when((F.col("parent_status") == "incomplete") | (F.col("child_status") == "incomplete"),
                                     F.lit("incomplete"))
                               .otherwise(F.lit("running")).alias("status"))
    new = _report_rows(as_status, cat.sheet_rows, as_of, ["complete", "incomplete"])
    return {"sheet": sheet, "report": _upsert_report(spark, out_dir, cat.sheet_rows, new, run_id)}


def resolve_contributions(spark: SparkSession, base_dir: str, review_date: str | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return contributions.resolve_contributions(cat.sheet_rows, cat.review_tasks, cat.albums, cat.album_track, cat.tracks,
                                               cat.datasources, cat.fetched_videos, review_date)


def run_resolve_contributions(spark: SparkSession, base_dir: str, out_dir: str, review_date: str | None = None) -> str:
    """Write crawl tasks, tracks and similarity beside the contribution lines; lines of other
    review dates keep the values they have."""
    found = resolve_contributions(spark, base_dir, review_date)
    lines = sheets.conform(Catalog(spark, base_dir).sheet_rows, "C_11")
    lines = lines.drop("track_id", "track_title", "similarity")
    return outputs.write_snapshot(outputs.beside_lines(lines, found, contributions.RESULT), out_dir, "contribution_sheet")


def apply_contribution_review(spark: SparkSession, base_dir: str, review_date: str | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return contributions.apply_contribution_review(cat.sheet_rows, cat.pointlogs, cat.review_tasks, cat.albums, cat.album_track,
                                                   cat.tracks, review_date).drop("reason")


def run_apply_contribution_review(spark: SparkSession, base_dir: str, out_dir: str, review_date: str | None = None) -> dict[str, str]:
    """Write all contributions as they stand after the review, and why some lines changed nothing."""
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    reviewed = saved(contributions.apply_contribution_review(cat.sheet_rows, cat.pointlogs, cat.review_tasks, cat.albums,
                                                             cat.album_track, cat.tracks, review_date))
    values = reviewed.select(F.col("pointlog_id").alias("id"), "valid", "target_id", "verified_info")
    after = cat.pointlogs.drop("valid", "target_id", "verified_info").join(values, "id").select(cat.pointlogs.columns)
    return {"pointlogs": outputs.write_snapshot(after, out_dir, "pointlogs", run_id),
            "unchanged": outputs.write_snapshot(reviewed.where("verdict = 'unchanged'").select("pointlog_id", "reason"), out_dir,
                                                "contribution_unchanged", run_id)}


def apply_wiki_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every album and track with its ``info`` after the wiki round that the worksheets hold."""
    cat = Catalog(spark, base_dir)
    changes = saved(wiki.first_changes(wiki.wiki_requests(cat.sheet_rows)))
    albums = wiki.with_wiki_changes(cat.albums, "uuid", changes.where("kind = 'album'"))
    tracks = wiki.with_wiki_changes(cat.tracks, "id", changes.where("kind = 'track'"))
    return albums.select(F.lit("album").alias("kind"), F.col("id").cast("string").alias("id"), "applied", "info").unionByName(
        tracks.select(F.lit("track").alias("kind"), "id", "applied", "info"))


def run_apply_wiki_sheets(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write albums and tracks as they stand after the wiki round, and the lines that could not be applied."""
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    requests = saved(wiki.wiki_requests(cat.sheet_rows))
    changes = saved(wiki.first_changes(requests))
    albums = wiki.with_wiki_changes(cat.albums, "uuid", changes.where("kind = 'album'")).drop("applied")
    tracks = wiki.with_wiki_changes(cat.tracks, "id", changes.where("kind = 'track'")).drop("applied")
    return {"albums": outputs.write_snapshot(albums, out_dir, "albums", run_id),
            "tracks": outputs.write_snapshot(tracks, out_dir, "tracks", run_id),
            "unapplied": outputs.write_snapshot(wiki.unapplied_lines(requests, cat.albums, cat.tracks), out_dir, "wiki_unapplied", run_id)}


def publish_check_report(sheet_rows: DataFrame, store: str) -> None:
    """Publish the check report of every workbook as its tab ``check_result`` in a worksheet store."""
    outputs.publish_tab(validation.check_report_tab(sheet_rows), store, "check_result")
