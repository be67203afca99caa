"""From reviewed contribution lines to the tracks they are about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import album_id_from_url, truth
from cadenza.functions.payloads import newest
from cadenza.functions.text import with_match_score
from cadenza.operators.catalog import task_chain, track_by_position
from cadenza.operators.matching import DEFAULT_KEYWORDS, video_titles
from cadenza.operators.tasks import judged_contributions
from cadenza.operators.validation import review_lines
from cadenza.sources.sheets import LINE_KEY, conform

#: Content type whose videos are full audio with a still image.
STILL_IMAGE = "STATIC_IMAGE_VIDEO"
RESULT = ["parent_id", "parent_status", "child_id", "child_status", "track_id", "track_title", "similarity", "outcome"]


def _located(lines: DataFrame, review_tasks: DataFrame, albums: DataFrame, album_track: DataFrame, tracks: DataFrame) -> DataFrame:
    """Contribution lines of one review date with their album crawl, whether all crawls of their
    batch are right (``settled``) and, if so, the track at the given position of the album.
    ``track_id`` and ``track_title`` are those found, not the cells of the line."""
    chains = newest(task_chain(review_tasks).withColumnRenamed("parent_created_at", "created_at"), ["batch", "album_id"],
                    ["created_at", "parent_id"], ["parent_id", "parent_status", "child_id", "child_status"]).drop("n_rows")
    asked = lines.select(
        *LINE_KEY, F.concat_ws("_", "workbook", "tab", "pre_valid").alias("batch"), "itune_album_url", "contribution_link", "content_type",
        "pointlogsid", album_id_from_url("itune_album_url").alias("album_id"), F.col("track_title_track_num").try_cast("int").alias("track_number"))
    linked = asked.join(chains, ["batch", "album_id"], "left")
    right = F.when(F.col("itune_album_url").isin("", "not found"), F.col("parent_id").isNull()).otherwise(
        truth((F.col("parent_status") == "complete") & (F.col("child_status") == "complete")))
    settled = linked.groupBy("batch").agg(F.bool_and(right).alias("settled"))
    positions = track_by_position(albums, album_track, tracks).select(
        F.col("external_id").cast("string").alias("_album"), F.col("track_number").cast("int").alias("_number"), "track_id",
        F.col("title").alias("track_title"))
    return linked.join(settled, "batch").join(
        positions, F.col("settled") & (F.col("album_id").cast("string") == F.col("_album")) & (F.col("track_number") == F.col("_number")), "left")


def resolve_contributions(sheet_rows: DataFrame, review_tasks: DataFrame, albums: DataFrame, album_track: DataFrame,
                          tracks: DataFrame, datasources: DataFrame, fetched_videos: DataFrame,
                          review_date: str | None = None, keywords: list[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """For each contribution line of one review date (default: the latest), its album crawl, the
    track at the given position of the album, and how well the video matches it.

    A batch is the lines of one tab and date. Until the album crawls of all its lines are right
    its lines are ``waiting``; then each is ``resolved``, or ``no track`` if its album has none at
    that position. Lines of other dates are ``kept`` with the cells they hold.
    """
    lines = conform(sheet_rows, "C_11")
    if review_date is None:
        review_date = lines.agg(F.max("pre_valid")).first()[0]
    due = truth(F.col("pre_valid") == F.lit(review_date))
    blank = lambda c: F.when(F.col(c) != "", F.col(c))
    kept = lines.where(~due).select(
        *LINE_KEY, blank("_06_id").alias("parent_id"), blank("_06_status").alias("parent_status"), blank("e5_id").alias("child_id"),
        blank("e5_status").alias("child_status"), blank("track_id").alias("track_id"), blank("track_title").alias("track_title"),
        F.col("similarity").try_cast("int").alias("similarity"), F.lit("kept").alias("outcome"))

    found = _located(lines.where(due), review_tasks, albums, album_track, tracks)
    lengths = tracks.select(F.col("id").alias("track_id"), F.col("duration_ms").alias("track_ms"))
    videos = video_titles(lines.where(due).select(F.col("contribution_link").alias("url")).distinct(), datasources, fetched_videos
                          ).withColumnRenamed("url", "contribution_link")
    titled = found.join(lengths, "track_id", "left").join(videos, "contribution_link", "left").withColumn(
        "_format", F.when(F.col("content_type") == STILL_IMAGE, F.lit("MP3_FULL")).otherwise(F.lit("MP4_FULL")))
    scored = with_match_score(titled, "track_title", "video_title", "_format", "track_ms", "video_ms", keywords, out="similarity")
    outcome = F.when(~F.col("settled"), F.lit("waiting")).when(F.col("track_id").isNotNull(), F.lit("resolved")).otherwise(F.lit("no track"))
    resolved = scored.withColumn("similarity", F.col("similarity").cast("int")).withColumn("outcome", outcome)
    return resolved.select(*LINE_KEY, *RESULT).unionByName(kept)


def apply_contribution_review(sheet_rows: DataFrame, pointlogs: DataFrame, review_tasks: DataFrame, albums: DataFrame,
                              album_track: DataFrame, tracks: DataFrame, review_date: str | None = None) -> DataFrame:
    """Every contribution as it stands after the review of one date (default: the latest).

    A contribution's first line decides. It is accepted only with the track that its album crawl
    led to, whatever track the line names. Contributions without a line have no verdict and keep
    their values, and so do ``unchanged`` ones, which have a ``reason``.
    """
    found = _located(review_lines(sheet_rows, review_date), review_tasks, albums, album_track, tracks)
    fields = ["content_type", "track_id", "contribution_link", F.col("batch").alias("review_batch")]
    first = found.groupBy("pointlogsid").agg(F.min(F.struct(*LINE_KEY, *fields)).alias("_first")).select("pointlogsid", "_first.*")
    return judged_contributions(first, pointlogs, "right").withColumnRenamed("new_valid", "valid")
