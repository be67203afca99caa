"""Runnable catalog, matching and storage jobs over a folder of catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import audit, catalog, matching, reconcile, references, reports, store
from cadenza.plans import outputs
from cadenza.sources import sheets
from cadenza.sources.tables import Catalog


def live_records(spark: SparkSession, base_dir: str, format_id: str = "MP4_FULL") -> DataFrame:
    """Live media of one format for the tracks named in the video sheets, newest first."""
    cat = Catalog(spark, base_dir)
    return catalog.live_records(cat.datasources, catalog.sheet_track_ids(cat.sheet_rows), format_id)


def wiki_and_lyrics(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.wiki_and_lyrics(cat.albums, cat.tracks)


def changed_since(spark: SparkSession, base_dir: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    return catalog.changed_since(Catalog(spark, base_dir).datasources, cutoff)


def batch_tasks(spark: SparkSession, base_dir: str, actionid: str = "VIDEO_DOWNLOAD") -> DataFrame:
    return catalog.batch_tasks(Catalog(spark, base_dir).crawlingtasks, actionid)


def task_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.task_chain(Catalog(spark, base_dir).crawlingtasks)


def task_outputs(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.task_outputs(cat.crawlingtasks, cat.datasources, as_of)


def image_task_subjects(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.image_task_subjects(cat.crawlingtasks, cat.artists, cat.albums,
                                       catalog.sheet_subject_ids(cat.sheet_rows), as_of)


def tracks_by_natural_key(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.tracks_by_natural_key(cat.albums, cat.releases, cat.tracks)


def track_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.track_by_position(cat.albums, cat.album_track, cat.tracks)


def checked_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.album_track_with_album(cat.album_track, cat.albums)


def _names(cat: Catalog, names: list[str] | None) -> DataFrame:
    """Artist names to look up: the given ones, else those typed in the album sheets."""
    if names is None:
        return catalog.sheet_album_artists(cat.sheet_rows)
    return cat.spark.createDataFrame([(name,) for name in names], "name string")


def artist_media(spark: SparkSession, base_dir: str, format_id: str = "MP4_FULL",
                 names: list[str] | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.artist_media(cat.releases, cat.tracks, cat.datasources, _names(cat, names), format_id)


def artist_media_counts(spark: SparkSession, base_dir: str, format_id: str = "MP4_FULL",
                        names: list[str] | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.artist_media_counts(cat.releases, cat.tracks, cat.datasources, _names(cat, names), format_id)


def artist_page_similarity(spark: SparkSession, base_dir: str, format_id: str = "MP4_FULL",
                           names: list[str] | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return matching.artist_page_similarity(cat.releases, cat.tracks, cat.datasources, _names(cat, names), format_id)


def name_ambiguity(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.name_ambiguity(catalog.sheet_album_artists(cat.sheet_rows, blank=True), cat.artists)


def latest_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.latest_task(Catalog(spark, base_dir).crawlingtasks)


def latest_live_record(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.latest_live_record(Catalog(spark, base_dir).datasources)


def ordered_page(spark: SparkSession, base_dir: str, offset: int = 1000, limit: int = 1000) -> DataFrame:
    return catalog.ordered_page(Catalog(spark, base_dir).crawlingtasks, offset, limit)


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.distinct_values(Catalog(spark, base_dir).datasources)


def review_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.review_cutoff(Catalog(spark, base_dir).pointlogs)


def video_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.video_metadata(catalog.sheet_video_urls(cat.sheet_rows), cat.datasources)


def contribution_queue_export(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return catalog.contribution_queue(cat.pointlogs, cat.crawlingtasks, cat.album_track, cat.albums, cat.tracks,
                                      cat.datasources, cutoff)


def run_contribution_queue_export(spark: SparkSession, base_dir: str, path: str) -> str:
    """Write the review queue as a file set (CSV with a header) for reviewers."""
    contribution_queue_export(spark, base_dir).orderBy("rank").write.mode("overwrite").option(
        "header", True).csv(path)
    return path


def document_search(spark: SparkSession, base_dir: str, hour: str = "2024-06-30 14:00:00") -> DataFrame:
    return catalog.document_search(Catalog(spark, base_dir).crawlingtasks, hour)


def _documents(cat: Catalog) -> dict[str, tuple[DataFrame, str]]:
    """The catalog's JSON columns, by name."""
    columns = {"crawlingtasks": ["taskdetail", "ext"], "datasources": ["info", "ext"], "pointlogs": ["info", "verified_info", "ext"],
               "tracks": ["info"], "albums": ["info"]}
    return {f"{table}.{column}": (getattr(cat, table), column) for table, names in columns.items() for column in names}


def document_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.document_fields(_documents(Catalog(spark, base_dir)))


def media_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every media row is used, to see what its retirement touches."""
    cat = Catalog(spark, base_dir)
    return references.media_references(cat.datasources, {name: (table, "id", text) for name, (table, text) in _documents(cat).items()})


def album_artists(spark: SparkSession, base_dir: str, external_ids: list[int] | None = None) -> DataFrame:
    cat = Catalog(spark, base_dir)
    wanted = None if external_ids is None else spark.createDataFrame([(i,) for i in external_ids], "external_id int")
    return references.album_artists(cat.albums, cat.artists, wanted)


def object_listing(spark: SparkSession, base_dir: str, prefixes=("videos/", "audio/", "tmp/"),
                   max_items: int = 200) -> DataFrame:
    return catalog.object_listing(Catalog(spark, base_dir).object_inventory, prefixes, max_items)


def log_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.log_difference(Catalog(spark, base_dir).crawlingtasks)


def duration_ms(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.duration_ms(Catalog(spark, base_dir).releases)


def task_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reconcile.task_latest_state(cat.crawlingtasks, cat.task_updates)


def run_task_latest_state(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the current task state as a new snapshot of the queue."""
    return outputs.write_snapshot(task_latest_state(spark, base_dir), out_dir, "task_state")


def normalize_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.normalize_titles(Catalog(spark, base_dir).tracks)


def title_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return matching.title_similarity(cat.datasources, cat.tracks)


def match_tracks_to_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return matching.match_tracks_to_videos(cat.sheet_rows, cat.tracks, cat.datasources)


def _as_cells(scores: DataFrame) -> DataFrame:
    """Scores, or why there is none, as the text that goes beside the sheet lines."""
    return scores.select(*outputs.LINE_KEY, F.coalesce(F.col("score").cast("string"), F.col("status")).alias("similarity"))


def _video_lines(sheet_rows: DataFrame) -> DataFrame:
    return sheets.conform(sheet_rows, "MP_4").unionByName(sheets.conform(sheet_rows, "MP_3"), allowMissingColumns=True)


def run_match_tracks_to_videos(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write similarity scores beside the audio and video sheet lines."""
    scores = _as_cells(match_tracks_to_videos(spark, base_dir))
    lines = _video_lines(Catalog(spark, base_dir).sheet_rows)
    return outputs.write_snapshot(outputs.beside_lines(lines, scores, ["similarity"]), out_dir, "similarity_sheet")


def rescore_row_range(spark: SparkSession, base_dir: str, workbook: str = "TopSingle_master", tab: str = "MP_4",
                      start_row: int = 5, stop_row: int = 5000) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return matching.rescore_row_range(cat.sheet_rows, cat.tracks, cat.datasources, cat.fetched_videos, workbook, tab, start_row, stop_row)


def run_rescore_row_range(spark: SparkSession, base_dir: str, out_dir: str, workbook: str = "TopSingle_master", tab: str = "MP_4",
                          start_row: int = 5, stop_row: int = 5000) -> str:
    """Write new scores beside the chosen rows. All other rows keep the scores last written to ``out_dir``."""
    scores = _as_cells(rescore_row_range(spark, base_dir, workbook, tab, start_row, stop_row)).withColumnRenamed("similarity", "_new")
    sheet = outputs.latest_snapshot(spark, out_dir, "similarity_sheet")
    if sheet is None:
        sheet = _video_lines(Catalog(spark, base_dir).sheet_rows).withColumn("similarity", F.lit(""))
    updated = sheet.join(scores, outputs.LINE_KEY, "left").withColumn("similarity", F.coalesce("_new", "similarity"))
    return outputs.write_snapshot(updated.select(sheet.columns), out_dir, "similarity_sheet")


def verify_albums(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return matching.verify_albums(cat.sheet_rows, cat.releases)


def audit_media_files(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return audit.audit_media_files(cat.datasources, cat.object_inventory)


def audit_thumbnails(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return audit.audit_thumbnails(cat.datasources, cat.object_inventory)


def audit_backgrounds(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return audit.audit_backgrounds(cat.datasources, cat.object_inventory)


def audit_static_video(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return audit.audit_static_video(cat.datasources, cat.tracks, cat.object_inventory)


def media_storage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return audit.media_storage_audit(cat.datasources, cat.tracks, cat.object_inventory)


def run_media_storage_audit(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the audit and the lost list as their own tables."""
    run_id = outputs.new_run_id()
    audited = media_storage_audit(spark, base_dir)
    path = outputs.write_snapshot(audited, out_dir, "media_audit", run_id)
    stored = spark.read.parquet(path)
    lost = outputs.write_snapshot(stored.filter("lost"), out_dir, "lost_media", run_id)
    return {"audit": path, "lost": lost}


def media_probe_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.media_probe_metrics(Catalog(spark, base_dir).object_inventory)


def run_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.run_report_history(Catalog(spark, base_dir).run_reports)


def missing_media_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reports.missing_media_worklist(cat.tracks, cat.datasources, cat.crawlingtasks, cat.task_updates)


def lost_media_by_cdn(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return reports.lost_media_by_cdn(cat.datasources, cat.object_inventory)


def run_lost_media_by_cdn(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the lost files and their counts as tables."""
    cat = Catalog(spark, base_dir)
    run_id = outputs.new_run_id()
    return {"lost_files": outputs.write_snapshot(reports.lost_files(cat.datasources, cat.object_inventory), out_dir, "lost_files", run_id),
            "counts": outputs.write_snapshot(lost_media_by_cdn(spark, base_dir), out_dir, "lost_media_by_cdn", run_id)}


def unused_media_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored media files that no live media row names, with the retired row they belonged to."""
    cat = Catalog(spark, base_dir)
    return reports.unused_media_files(cat.object_inventory, cat.datasources)


def task_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes and waiting times of crawl tasks per kind and month."""
    cat = Catalog(spark, base_dir)
    return reports.task_turnaround(cat.crawlingtasks, cat.task_updates)


def suggest_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best fetched video for every live track that lacks a live full video."""
    cat = Catalog(spark, base_dir)
    return matching.suggest_videos(cat.tracks, cat.datasources, cat.fetched_videos)


def run_store_album_import(spark: SparkSession, responses_path: str, pages_path: str, out_dir: str) -> dict[str, str]:
    """Import albums from tables of stored lookups (``album_id``, ``region``, ``response``) and stored
    album pages (``album_id``, ``region``, ``html``). Writes the albums' tracks, and the unusable
    responses with the reason, as tables."""
    run_id = outputs.new_run_id()
    payloads = spark.read.parquet(outputs.write_snapshot(store.album_payloads(spark.read.parquet(responses_path)), out_dir, "payloads", run_id))
    albums = store.import_albums(payloads, spark.read.parquet(pages_path))
    return {"albums": outputs.write_snapshot(albums, out_dir, "store_albums", run_id),
            "problems": outputs.write_snapshot(payloads.where("problem is not null").select(*store.ALBUM, "problem"), out_dir, "unusable_responses", run_id)}
