"""Catalog queries: live records, JSON fields, task chains, natural-key joins and
per-key "newest row" lookups, all as joins and aggregates over whole tables.

Conventions: ``valid = 1`` is live. Newest means greatest ``created_at`` then greatest
id. Names and titles compare case-insensitively after trimming; ids and URLs exactly.
"""

from __future__ import annotations

import os
import uuid

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import (album_id_from_url, hms_to_ms, json_str, not_blank, region_from_url,
                                       strip_ws)
from cadenza.functions.payloads import (CONTRIBUTION_EXT, CONTRIBUTION_INFO, media_view, newest, parse,
                                        task_view)
from cadenza.functions.substring_index import contains_pairs
from cadenza.operators.ordering import global_rank, top_per_group, top_rows
from cadenza.session import shared_folder
from cadenza.sources.sheets import conform, conform_kinds


def fold(c) -> Column:
    """Case-insensitive comparison key: trimmed and lower-cased (accents kept)."""
    return F.lower(strip_ws(c))


def sheet_track_ids(sheet_rows: DataFrame, kind: str = "MP_4") -> DataFrame:
    """Distinct non-blank track ids named in one sheet kind."""
    return conform(sheet_rows, kind).select("track_id").filter(not_blank("track_id")).distinct()


def live_records(datasources: DataFrame, track_ids: DataFrame, format_id: str = "MP4_FULL") -> DataFrame:
    """Live media of one format for a set of track ids, ranked newest first."""
    media = datasources.filter((F.col("valid") == 1) & (F.col("format_id") == format_id)).select(
        F.col("id").alias("media_id"), "track_id", "source_uri", "created_at")
    picked = media.join(track_ids.select("track_id").distinct(), "track_id", "left_semi")
    return global_rank(picked, [F.col("created_at").desc(), F.col("media_id").desc()]).select(
        "media_id", "track_id", "source_uri", "created_at", "rank")


def wiki_and_lyrics(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Title, artist, wiki link and brief for every album and track, plus track lyrics."""
    def part(df: DataFrame, kind: str, id_col: str, lyrics: Column) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), F.col(id_col).cast("string").alias("id"), "title", "artist",
            json_str("info", "$.wiki_url").alias("wiki_url"), json_str("info", "$.wiki.brief").alias("wiki_brief"),
            lyrics.alias("lyrics"))
    return part(albums, "album", "uuid", F.lit(None).cast("string")).unionByName(
        part(tracks, "track", "id", F.col("lyrics")))


def changed_since(datasources: DataFrame, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Live media updated strictly after ``cutoff``, newest first."""
    rows = datasources.filter((F.col("valid") == 1) & (F.col("updated_at") > F.lit(cutoff).cast("timestamp_ntz")))
    rows = rows.select(F.col("id").alias("media_id"), "updated_at")
    return global_rank(rows, [F.col("updated_at").desc(), F.col("media_id").desc()])


def batch_tasks(crawlingtasks: DataFrame, actionid: str = "VIDEO_DOWNLOAD", batch: str | None = None) -> DataFrame:
    """Every attempt of one action with batch, URL, policy, status and message from the JSON."""
    view = task_view(crawlingtasks.filter(F.col("actionid") == actionid))
    if batch is not None:
        view = view.filter(F.col("batch") == batch)
    return view.select("task_id", "objectid", "batch", "url", "format_id", "when_exists", "status", "message",
                       "created_at")


def task_chain(crawlingtasks: DataFrame, batch: str | None = None, as_of: str | None = None) -> DataFrame:
    """Album crawl tasks linked to the child track task named in their JSON."""
    view = task_view(crawlingtasks)
    parents = view.filter(F.col("actionid") == "ALBUM_CRAWL")
    if batch is not None:
        parents = parents.filter(F.col("batch") == batch)
    if as_of is not None:
        parents = parents.filter(F.to_date("created_at") == F.lit(as_of).cast("date"))
    children = crawlingtasks.select(F.col("id").alias("child_id"), F.col("status").alias("child_status"))
    joined = parents.join(children, parents.child_task_id == children.child_id, "left")
    return joined.select(
        F.col("task_id").alias("parent_id"), "batch", "album_id", "region",
        F.col("status").alias("parent_status"), F.col("created_at").alias("parent_created_at"),
        "child_id", "child_status")


def task_outputs(crawlingtasks: DataFrame, datasources: DataFrame, as_of: str = "2024-06-30") -> DataFrame:
    """For video tasks of one day, the newest task and newest live media per (track, URL, format)."""
    tasks = task_view(crawlingtasks.filter(
        (F.col("actionid") == "VIDEO_DOWNLOAD") & F.col("priority").isin(999, 10000)
        & (F.to_date("created_at") == F.lit(as_of).cast("date"))))
    keys = ["track_id", "youtube_url", "format_id"]
    tasks = tasks.select(F.col("objectid").alias("track_id"), F.col("url").alias("youtube_url"), "format_id",
                         "created_at", "task_id")
    latest_task = newest(tasks, keys, ["created_at", "task_id"], ["task_id"]).drop("n_rows")
    media = datasources.filter(F.col("valid") == 1).select(
        "track_id", F.col("source_uri").alias("youtube_url"), "format_id", "created_at", F.col("id").alias("media_id"))
    media = media.join(latest_task.select(*keys), keys, "left_semi")
    latest_media = newest(media, keys, ["created_at", "media_id"], ["media_id"]).drop("n_rows")
    return latest_task.join(latest_media, keys, "left").select(*keys, "task_id", "media_id")


def sheet_subject_ids(sheet_rows: DataFrame) -> DataFrame:
    """Distinct uuids named in artist and album image sheets."""
    lines = conform_kinds(sheet_rows, ["Artist_image", "Album_image"]).select("uuid")
    return lines.filter(not_blank("uuid")).distinct()


def image_task_subjects(crawlingtasks: DataFrame, artists: DataFrame, albums: DataFrame, subject_ids: DataFrame,
                        as_of: str = "2024-06-30") -> DataFrame:
    """Image tasks of one day for the given subjects, with the artist name or album title."""
    tasks = task_view(crawlingtasks.filter(
        (F.col("actionid") == "IMAGE_CRAWL") & (F.to_date("created_at") == F.lit(as_of).cast("date"))))
    tasks = tasks.join(subject_ids.select(F.col("uuid").alias("objectid")), "objectid", "left_semi")
    artist_names = artists.groupBy(F.col("uuid").alias("_a_uuid")).agg(F.min("name").alias("_artist"))
    album_titles = albums.groupBy(F.col("uuid").alias("_b_uuid")).agg(F.min("title").alias("_album"))
    joined = (tasks.join(artist_names, tasks.objectid == artist_names._a_uuid, "left")
              .join(album_titles, tasks.objectid == album_titles._b_uuid, "left"))
    is_artist = F.col("_a_uuid").isNotNull()
    return joined.filter(is_artist | F.col("_b_uuid").isNotNull()).select(
        "task_id", "objectid",
        F.when(is_artist, F.lit("artist")).otherwise(F.lit("album")).alias("subject_type"),
        F.when(is_artist, F.col("_artist")).otherwise(F.col("_album")).alias("name"),
        "status", "url")


def tracks_by_natural_key(albums: DataFrame, releases: DataFrame, tracks: DataFrame) -> DataFrame:
    """Release lines of live store albums and the live tracks sharing their title and artist."""
    live_albums = albums.filter((F.col("valid") == 1) & F.col("external_id").isNotNull()).select(
        F.col("uuid").alias("album_uuid"), "external_id").distinct()
    rel = releases.filter(F.col("valid") == 1).join(live_albums, "album_uuid").select(
        F.col("id").alias("release_id"), "external_id", "track_seq", "track_title", "track_artist",
        fold("track_title").alias("_t"), fold("track_artist").alias("_a"))
    live_tracks = tracks.filter(F.col("valid") == 1).select(
        F.col("id").alias("track_id"), fold("title").alias("_t"), fold("artist").alias("_a"))
    return rel.join(live_tracks, ["_t", "_a"], "left").select(
        "release_id", "external_id", "track_seq", "track_title", "track_artist", "track_id")


def track_by_position(albums: DataFrame, album_track: DataFrame, tracks: DataFrame) -> DataFrame:
    """One live track per (store album id, track number); disc number only breaks ties."""
    live_albums = albums.filter((F.col("valid") == 1) & F.col("external_id").isNotNull()).select(
        F.col("uuid").alias("album_uuid"), "external_id")
    live_tracks = tracks.filter(F.col("valid") == 1).select(F.col("id").alias("track_id"), "title", "artist")
    cands = album_track.join(live_albums, "album_uuid").join(live_tracks, "track_id")
    best = cands.groupBy("external_id", "track_number").agg(
        F.min(F.struct("disc_number", "track_id", "title", "artist")).alias("_b"))
    return best.select("external_id", "track_number", "_b.track_id", "_b.title", "_b.artist")


class DuplicateKeyError(ValueError):
    """A join that must keep one side unique found repeated keys."""


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys (non-null) that occur more than once, with their count."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def checked_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join that fails when ``right`` repeats a key (many-to-one is required).

    All repeated keys with their counts are then in a Parquet table in the session's shared
    folder; the error names its path, how many keys it holds, and the first of them.
    """
    dups = duplicate_keys(right, right_key)
    if not dups.isEmpty():
        path = os.path.join(shared_folder(right.sparkSession), f"repeated-{right_key}-{uuid.uuid4().hex}")
        dups.write.parquet(path)
        stored = right.sparkSession.read.parquet(path)
        first = ", ".join(str(r[right_key]) for r in stored.orderBy(right_key).limit(20).collect())
        raise DuplicateKeyError(f"right side repeats {stored.count()} values of {right_key}, all listed in {path}: {first}")
    return left.join(right, left[left_key] == right[right_key], "left")


def album_track_with_album(album_track: DataFrame, albums: DataFrame) -> DataFrame:
    """Bridge rows with their album, failing if an album uuid repeats."""
    right = albums.select(F.col("uuid").alias("_uuid"), F.col("id").alias("album_id"),
                          F.col("title").alias("album_title"))
    joined = checked_left_join(album_track, right, "album_uuid", "_uuid")
    return joined.select("album_uuid", "track_id", "track_number", "album_id", "album_title")


def releases_by_artist_names(releases: DataFrame, names: DataFrame) -> DataFrame:
    """(name, release) pairs where the album or track artist contains the name, case ignored.
    ``names`` has a ``name`` column; the match is literal (no wildcards)."""
    wanted = names.select(F.lower(F.col("name")).alias("_needle"), "name").distinct()
    rel = releases.select(F.col("id").alias("release_id"), "track_title", "track_artist", "duration",
                          F.concat_ws("\u0000", F.lower("album_artist"), F.lower("track_artist")).alias("_hay"))
    pairs = contains_pairs(rel, "_hay", wanted, "_needle")
    return pairs.drop("_hay", "_needle")


def artist_media(releases: DataFrame, tracks: DataFrame, datasources: DataFrame, names: DataFrame,
                 format_id: str = "MP4_FULL") -> DataFrame:
    """Per requested artist name: live tracks of matching releases and their live YouTube media."""
    rel = releases_by_artist_names(releases, names).select(
        "name", "release_id", "duration", fold("track_title").alias("_t"), fold("track_artist").alias("_a"))
    live_tracks = tracks.filter(F.col("valid") == 1).select(
        F.col("id").alias("track_id"), fold("title").alias("_t"), fold("artist").alias("_a"))
    media = media_view(datasources.filter(
        (F.col("valid") == 1) & (F.col("format_id") == format_id) & (F.lower("source_name") == "youtube"))).select(
        "media_id", "track_id", "source_uri", F.col("title").alias("video_title"),
        F.col("duration_ms").alias("media_duration_ms"))
    joined = rel.join(live_tracks, ["_t", "_a"]).join(media, "track_id")
    best = joined.groupBy("name", "track_id", "media_id").agg(
        F.min(F.struct("release_id", "duration")).alias("_r"),
        F.first("source_uri").alias("source_uri"), F.first("video_title").alias("video_title"),
        F.first("media_duration_ms").alias("media_duration_ms"))
    return best.select("name", "track_id", "media_id", "source_uri", "video_title", "media_duration_ms",
                       hms_to_ms(F.col("_r.duration")).alias("release_duration_ms"))


def artist_media_counts(releases: DataFrame, tracks: DataFrame, datasources: DataFrame, names: DataFrame,
                        format_id: str = "MP4_FULL") -> DataFrame:
    """Distinct (track, media) pairs per requested name; 0 when there are none."""
    pairs = artist_media(releases, tracks, datasources, names, format_id)
    counts = pairs.groupBy("name").agg(F.count_distinct("track_id", "media_id").alias("n_pairs"))
    return (names.select("name").distinct().join(counts, "name", "left")
            .select("name", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs")))


def sheet_album_artists(sheet_rows: DataFrame, blank: bool = False) -> DataFrame:
    """Distinct artist names typed in album sheets, trimmed; the blank name only if asked for."""
    names = conform(sheet_rows, "S_11").select(F.col("album_artist").alias("name")).distinct()
    return names if blank else names.filter(not_blank("name"))


def name_ambiguity(names: DataFrame, artists: DataFrame) -> DataFrame:
    """Per requested name (trimmed, lower-cased): live artists carrying it and the smallest uuid."""
    wanted = names.select(fold("name").alias("name")).distinct()
    live = artists.filter(F.col("valid") == 1).groupBy(fold("name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_live"), F.min("uuid").alias("uuid"))
    return wanted.join(live, "name", "left").select(
        "name", F.coalesce("n_live", F.lit(0)).cast("bigint").alias("n_live"), "uuid")


def latest_task(crawlingtasks: DataFrame) -> DataFrame:
    """Newest task per (object, action, batch), with the number of attempts."""
    view = task_view(crawlingtasks).select("objectid", "actionid", "batch", "created_at", "task_id", "status")
    out = newest(view, ["objectid", "actionid", "batch"], ["created_at", "task_id"],
                 ["task_id", "status", "created_at"])
    return out.withColumnRenamed("n_rows", "n_attempts")


def latest_live_record(datasources: DataFrame) -> DataFrame:
    """Newest live media per (track, format) with its video title and uploader."""
    live = media_view(datasources.filter((F.col("valid") == 1) & not_blank("track_id")))
    out = newest(live, ["track_id", "format_id"], ["created_at", "media_id"],
                 ["media_id", "source_uri", "title", "uploader"])
    return out.drop("n_rows")


def ordered_page(crawlingtasks: DataFrame, offset: int = 1000, limit: int = 1000) -> DataFrame:
    """Rows (offset, offset + limit] of the queue by priority desc, created_at asc (NULLs first), id."""
    order = [F.col("priority").desc(), F.col("created_at").asc_nulls_first(), F.col("id").asc()]
    ranked = global_rank(crawlingtasks.select("id", "priority", "created_at", "status"), order, "position")
    return ranked.where((F.col("position") > offset) & (F.col("position") <= offset + limit)).select(
        "position", F.col("id").alias("task_id"), "priority", "created_at", "status")


def distinct_values(datasources: DataFrame) -> DataFrame:
    """Each distinct thumbnail file name listed by media rows, with how many media list it."""
    files = media_view(datasources).select("media_id", F.explode("resize_images").alias("file_name"))
    return files.filter(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count_distinct("media_id").alias("n_media"))


def review_cutoff(pointlogs: DataFrame) -> DataFrame:
    """Creation time of the newest reviewed video contribution and the number reviewed."""
    reviewed = pointlogs.filter((F.col("action_type") == "CY") & F.col("valid").isNotNull() & (F.col("valid") != 0))
    return reviewed.agg(F.max("created_at").alias("cutoff"), F.count(F.lit(1)).alias("n_reviewed"))


def sheet_video_urls(sheet_rows: DataFrame, prefix: str = "https://clipsharer.test/") -> DataFrame:
    """Distinct video URLs requested in audio and video sheets."""
    lines = conform_kinds(sheet_rows, ["MP_3", "MP_4"]).select(F.col("url_to_add").alias("url"))
    return lines.filter(F.col("url").startswith(prefix)).distinct()


def video_metadata(urls: DataFrame, datasources: DataFrame) -> DataFrame:
    """Title, uploader and duration per URL from the newest live media row that has them."""
    media = media_view(datasources.filter(F.col("valid") == 1)).filter(
        F.col("title").isNotNull() & F.col("uploader").isNotNull() & (F.col("title") != "_")
    ).select(F.col("source_uri").alias("url"), "created_at", "media_id", "title", "uploader", "duration_ms")
    media = media.join(urls.select("url"), "url", "left_semi")
    best = newest(media, ["url"], ["created_at", "media_id"], ["media_id", "title", "uploader", "duration_ms"])
    out = urls.select("url").distinct().join(best.drop("n_rows"), "url", "left")
    return out.select("url", "media_id", "title", "uploader", "duration_ms",
                      F.when(F.col("media_id").isNotNull(), F.lit("found")).otherwise(F.lit("not found"))
                      .alias("status"))


def contribution_queue(pointlogs: DataFrame, crawlingtasks: DataFrame, album_track: DataFrame, albums: DataFrame,
                       tracks: DataFrame, datasources: DataFrame, cutoff=None) -> DataFrame:
    """Pending video contributions after ``cutoff`` with task, album, track and media, newest first.

    ``cutoff`` defaults to the creation time of the newest reviewed contribution, a
    single aggregated value.
    """
    if cutoff is None:
        cutoff = review_cutoff(pointlogs).first()["cutoff"]
    pending = pointlogs.filter((F.col("action_type") == "CY") & (F.col("valid") == 0))
    if cutoff is not None:
        pending = pending.filter(F.col("created_at") > F.lit(cutoff).cast("timestamp_ntz"))
    info = parse("info", CONTRIBUTION_INFO)
    ext = parse("ext", CONTRIBUTION_EXT)
    contrib = pending.select(
        F.col("id").alias("pointlog_id"), "created_at", info.email.alias("email"),
        info.youtube_url.alias("youtube_url"), info.content_type.alias("content_type"),
        ext.crawler_id.alias("_crawler_id"), F.col("target_id").alias("_target_id"))
    tasks = task_view(crawlingtasks).select(F.col("task_id"), F.col("status").alias("task_status"),
                                            F.col("data_source_id").alias("_media_ref"))
    track = tracks.select(F.col("id").alias("track_id"), F.col("title").alias("track_title"))
    first_album = album_track.groupBy(F.col("track_id").alias("_bt")).agg(
        F.min(F.struct("disc_number", "track_number", "album_uuid")).alias("_p")).select(
        "_bt", F.col("_p.album_uuid").alias("album_uuid"))
    album = albums.groupBy(F.col("uuid").alias("_au")).agg(F.max_by("title", "id").alias("album_title"))
    media = datasources.select(F.col("id").alias("media_id"), F.col("format_id").alias("media_format"))
    joined = (
        contrib.join(tasks, contrib._crawler_id == tasks.task_id, "left")
        .join(track, F.col("_target_id") == track.track_id, "left")
        .join(first_album, F.col("track_id") == first_album._bt, "left")
        .join(album, F.col("album_uuid") == album._au, "left")
        .join(media, F.col("_media_ref") == media.media_id, "left")
    )
    out = joined.select("pointlog_id", "created_at", "email", "youtube_url", "content_type", "task_id",
                        "task_status", "track_id", "track_title", "album_uuid", "album_title", "media_id",
                        "media_format")
    ranked = global_rank(out, [F.col("created_at").desc(), F.col("pointlog_id").desc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def document_search(crawlingtasks: DataFrame, hour: str = "2024-06-30 14:00:00", cap: int = 10000) -> DataFrame:
    """Queue documents created in one hour, newest first, capped, with the total hit count."""
    start = F.date_trunc("hour", F.lit(hour).cast("timestamp_ntz")).cast("timestamp_ntz")
    hits = crawlingtasks.filter((F.col("created_at") >= start)
                                & (F.col("created_at") < start + F.expr("INTERVAL 1 HOUR")))
    hits = hits.select(F.col("id").alias("task_id"), "created_at")
    # The hit count is one aggregated number; it is attached to the capped rows as a literal.
    total = hits.agg(F.count(F.lit(1)).alias("hits")).first()["hits"]
    top = top_rows(hits, [F.col("created_at").desc(), F.col("task_id").asc()], cap, name="rank")
    return top.select("task_id", "created_at", F.col("rank").cast("int").alias("rank"),
                      F.lit(total).cast("bigint").alias("hits"))


def document_fields(collections: dict[str, Column | tuple[DataFrame, str]]) -> DataFrame:
    """Top-level JSON field names per document collection with how many documents carry each.

    ``collections`` maps a collection name to (table, JSON column). Values that are not
    JSON objects (NULL, arrays, scalars, malformed text) are skipped.
    """
    parts = []
    for name, (df, column) in collections.items():
        keys = F.array_distinct(F.json_object_keys(F.col(column)))
        parts.append(df.select(F.lit(name).alias("collection"), F.explode(keys).alias("field")))
    return reduce(DataFrame.unionByName, parts).groupBy("collection", "field").agg(
        F.count(F.lit(1)).alias("n_docs"))


def object_listing(object_inventory: DataFrame, prefixes=("videos/", "audio/", "tmp/"), max_items: int = 200) -> DataFrame:
    """Keys under each prefix in byte order, at most ``max_items`` per prefix, with the total."""
    prefix_arr = F.array(*[F.lit(p) for p in prefixes])
    keyed = object_inventory.select(
        F.explode(F.filter(prefix_arr, lambda p: F.col("key").startswith(p))).alias("prefix"),
        "key", "size", "modified_at")
    totals = keyed.groupBy("prefix").agg(F.count(F.lit(1)).alias("n_total"))
    top = top_per_group(keyed, ["prefix"], [F.col("key").asc()], max_items)
    return top.join(totals, "prefix").select(
        "prefix", "key", "size", "modified_at", F.col("position").cast("int").alias("position"), "n_total")


def log_difference(crawlingtasks: DataFrame) -> DataFrame:
    """Monthly task counts per action and the change in their natural log from the previous month."""
    from pyspark.sql import Window

    monthly = crawlingtasks.filter(F.col("created_at").isNotNull()).groupBy(
        "actionid", F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_tasks"))
    w = Window.partitionBy("actionid").orderBy("month")
    with_prev = monthly.withColumn("_prev", F.lag("n_tasks").over(w))
    return with_prev.filter(F.col("_prev").isNotNull()).select(
        "actionid", "month", "n_tasks", (F.ln("n_tasks") - F.ln("_prev")).alias("log_diff"))


def url_keys(sheet_rows: DataFrame) -> DataFrame:
    """Store album id and region of the album links in album and contribution sheets."""
    lines = conform_kinds(sheet_rows, ["S_11", "C_11"]).select(
        "workbook_id", "tab", "row_no", F.col("itune_album_url").alias("url"))
    return lines.select("workbook_id", "tab", "row_no", "url", album_id_from_url("url").alias("album_id"),
                        region_from_url("url").alias("region"))


def duration_ms(releases: DataFrame) -> DataFrame:
    """Store durations ('H:M:S') in milliseconds."""
    return releases.select(F.col("id").alias("release_id"), "duration", hms_to_ms("duration").alias("duration_ms"))


# Independent SQL (DuckDB dialect, tables as views under their names) stating the
# result of several queries above; the tests compare each query with its statement.

WIKI_AND_LYRICS_SQL = """
SELECT 'album' AS kind, uuid AS id, title, artist,
       try(json_extract_string(info, '$.wiki_url')) AS wiki_url,
       try(json_extract_string(info, '$.wiki.brief')) AS wiki_brief, CAST(NULL AS VARCHAR) AS lyrics
FROM albums
UNION ALL
SELECT 'track', id, title, artist, try(json_extract_string(info, '$.wiki_url')),
       try(json_extract_string(info, '$.wiki.brief')), lyrics
FROM tracks
"""

CHANGED_SINCE_SQL = """
SELECT id AS media_id, updated_at,
       CAST(row_number() OVER (ORDER BY updated_at DESC, id DESC) AS INTEGER) AS rank
FROM datasources
WHERE valid = 1 AND updated_at > TIMESTAMP '2024-12-01 00:00:00'
"""

BATCH_TASKS_SQL = """
SELECT id AS task_id, objectid, try(json_extract_string(taskdetail, '$.PIC')) AS batch,
       try(json_extract_string(taskdetail, '$.youtube_url')) AS url,
       try(json_extract_string(taskdetail, '$.data_source_format_id')) AS format_id,
       try(json_extract_string(taskdetail, '$.when_exists')) AS when_exists, status,
       try(json_extract_string(ext, '$.message')) AS message, created_at
FROM crawlingtasks
WHERE actionid = 'VIDEO_DOWNLOAD'
"""

TASK_CHAIN_SQL = """
SELECT p.id AS parent_id, try(json_extract_string(p.taskdetail, '$.PIC')) AS batch,
       try(json_extract_string(p.taskdetail, '$.album_id')) AS album_id,
       try(json_extract_string(p.taskdetail, '$.region')) AS region,
       p.status AS parent_status, p.created_at AS parent_created_at, c.id AS child_id, c.status AS child_status
FROM crawlingtasks p
LEFT JOIN crawlingtasks c ON c.id = try(json_extract_string(p.ext, '$.itunes_track_task_id'))
WHERE p.actionid = 'ALBUM_CRAWL'
"""

LATEST_TASK_SQL = """
WITH t AS (
  SELECT id, objectid, actionid, try(json_extract_string(taskdetail, '$.PIC')) AS batch, status, created_at
  FROM crawlingtasks),
r AS (
  SELECT *, row_number() OVER (PARTITION BY objectid, actionid, batch ORDER BY created_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY objectid, actionid, batch) AS n
  FROM t)
SELECT objectid, actionid, batch, id AS task_id, status, created_at, n AS n_attempts FROM r WHERE rn = 1
"""

LATEST_LIVE_RECORD_SQL = """
WITH m AS (
  SELECT id, track_id, format_id, source_uri, created_at,
         try(json_extract_string(info, '$.source.title')) AS title,
         try(json_extract_string(info, '$.source.uploader')) AS uploader
  FROM datasources WHERE valid = 1 AND track_id IS NOT NULL AND track_id <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id, format_id ORDER BY created_at DESC, id DESC) AS rn FROM m)
SELECT track_id, format_id, id AS media_id, source_uri, title, uploader FROM r WHERE rn = 1
"""

DISTINCT_VALUES_SQL = """
WITH f AS (SELECT id, unnest(try(json_extract_string(ext, '$.resize_images[*]'))) AS file_name FROM datasources)
SELECT file_name, count(DISTINCT id) AS n_media FROM f WHERE file_name IS NOT NULL GROUP BY file_name
"""

REVIEW_CUTOFF_SQL = """
SELECT max(created_at) AS cutoff, count(*) AS n_reviewed
FROM pointlogs WHERE action_type = 'CY' AND valid IS NOT NULL AND valid <> 0
"""

DURATION_MS_SQL = """
WITH d AS (SELECT id, duration, regexp_replace(duration, '^\\s+|\\s+$', '', 'g') AS s FROM releases)
SELECT id AS release_id, duration,
       CASE WHEN regexp_full_match(s, '[0-9]+:[0-9]+:[0-9]+')
            THEN CAST(split_part(s, ':', 1) AS BIGINT) * 3600000 + CAST(split_part(s, ':', 2) AS BIGINT) * 60000
                 + CAST(split_part(s, ':', 3) AS BIGINT) * 1000 END AS duration_ms
FROM d
"""

OBJECT_LISTING_SQL = """
WITH p(prefix) AS (VALUES ('videos/'), ('audio/'), ('tmp/')),
k AS (SELECT p.prefix, o.key, o.size, o.modified_at FROM object_inventory o JOIN p ON starts_with(o.key, p.prefix)),
r AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY key) AS pos,
             count(*) OVER (PARTITION BY prefix) AS n_total FROM k)
SELECT prefix, key, size, modified_at, CAST(pos AS INTEGER) AS position, n_total FROM r WHERE pos <= 200
"""

ORDERED_PAGE_SQL = """
WITH r AS (
  SELECT id, priority, created_at, status,
         row_number() OVER (ORDER BY priority DESC NULLS LAST, created_at ASC NULLS FIRST, id ASC) AS pos
  FROM crawlingtasks)
SELECT pos AS position, id AS task_id, priority, created_at, status FROM r WHERE pos > 1000 AND pos <= 2000
"""

TRACK_BY_POSITION_SQL = """
WITH c AS (
  SELECT a.external_id, b.track_number, b.disc_number, b.track_id, t.title, t.artist
  FROM albums a JOIN album_track b ON a.uuid = b.album_uuid JOIN tracks t ON t.id = b.track_id
  WHERE a.valid = 1 AND a.external_id IS NOT NULL AND t.valid = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY external_id, track_number
                                   ORDER BY disc_number ASC NULLS FIRST, track_id) AS rn FROM c)
SELECT external_id, track_number, track_id, title, artist FROM r WHERE rn = 1
"""

CHECKED_LEFT_JOIN_SQL = """
SELECT b.album_uuid, b.track_id, b.track_number, a.id AS album_id, a.title AS album_title
FROM album_track b LEFT JOIN albums a ON b.album_uuid = a.uuid
"""

LOG_DIFFERENCE_SQL = """
WITH m AS (
  SELECT actionid, strftime(created_at, '%Y-%m') AS month, count(*) AS n_tasks
  FROM crawlingtasks WHERE created_at IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(n_tasks) OVER (PARTITION BY actionid ORDER BY month) AS prev FROM m)
SELECT actionid, month, n_tasks, ln(n_tasks) - ln(prev) AS log_diff FROM l WHERE prev IS NOT NULL
"""

DOCUMENT_SEARCH_SQL = """
WITH h AS (
  SELECT id, created_at FROM crawlingtasks
  WHERE created_at >= TIMESTAMP '2024-06-30 14:00:00' AND created_at < TIMESTAMP '2024-06-30 15:00:00'),
r AS (SELECT id AS task_id, created_at, CAST(row_number() OVER (ORDER BY created_at DESC, id ASC) AS INTEGER) AS rank,
             count(*) OVER () AS hits FROM h)
SELECT * FROM r WHERE rank <= 10000
"""


def _url_keys_sql() -> str:
    from cadenza.functions.columns import ALBUM_URL_PLACEHOLDERS
    from cadenza.sources.sheets import conform_sql_ctes

    placeholders = ", ".join(f"'{p}'" for p in ALBUM_URL_PLACEHOLDERS)
    return ("WITH " + conform_sql_ctes("S_11", "s") + "," + conform_sql_ctes("C_11", "c") + f""",
u AS (SELECT workbook_id, tab, row_no, itune_album_url AS url FROM s
      UNION ALL SELECT workbook_id, tab, row_no, itune_album_url FROM c)
SELECT workbook_id, tab, row_no, url,
       CASE WHEN url IN ({placeholders}) THEN NULL ELSE split_part(string_split(url, '/')[-1], '?', 1) END AS album_id,
       CASE WHEN url IN ({placeholders}) THEN NULL ELSE string_split(url, '/')[4] END AS region
FROM u
""")


URL_KEYS_SQL = _url_keys_sql()


def _more_catalog_sql() -> dict[str, str]:
    from cadenza.sources.sheets import _sql_trim, conform_sql_ctes

    out = {}
    out["task_outputs"] = """
WITH t AS (
  SELECT id, objectid AS track_id, try(json_extract_string(taskdetail, '$.youtube_url')) AS youtube_url,
         try(json_extract_string(taskdetail, '$.data_source_format_id')) AS format_id, created_at
  FROM crawlingtasks
  WHERE actionid = 'VIDEO_DOWNLOAD' AND priority IN (999, 10000) AND CAST(created_at AS DATE) = DATE '2024-06-30'),
tn AS (SELECT *, row_number() OVER (PARTITION BY track_id, youtube_url, format_id ORDER BY created_at DESC, id DESC) AS rn
       FROM t),
j AS (SELECT tn.track_id, tn.youtube_url, tn.format_id, tn.id AS task_id, m.id AS media_id,
             row_number() OVER (PARTITION BY tn.track_id, tn.youtube_url, tn.format_id
                                ORDER BY m.created_at DESC NULLS LAST, m.id DESC NULLS LAST) AS r2
      FROM tn LEFT JOIN datasources m ON m.valid = 1 AND m.track_id = tn.track_id AND m.source_uri = tn.youtube_url
                                         AND m.format_id = tn.format_id
      WHERE tn.rn = 1)
SELECT track_id, youtube_url, format_id, task_id, media_id FROM j WHERE r2 = 1
"""
    out["tracks_by_natural_key"] = f"""
WITH a AS (SELECT DISTINCT uuid, external_id FROM albums WHERE valid = 1 AND external_id IS NOT NULL),
r AS (SELECT r.id AS release_id, a.external_id, r.track_seq, r.track_title, r.track_artist
      FROM releases r JOIN a ON r.album_uuid = a.uuid WHERE r.valid = 1),
t AS (SELECT id, lower({_sql_trim('title')}) AS tt, lower({_sql_trim('artist')}) AS ta FROM tracks WHERE valid = 1)
SELECT r.release_id, r.external_id, r.track_seq, r.track_title, r.track_artist, t.id AS track_id
FROM r LEFT JOIN t ON t.tt = lower({_sql_trim('r.track_title')}) AND t.ta = lower({_sql_trim('r.track_artist')})
"""
    out["live_records"] = "WITH " + conform_sql_ctes("MP_4", "conf") + """,
m AS (SELECT id AS media_id, track_id, source_uri, created_at FROM datasources
      WHERE valid = 1 AND format_id = 'MP4_FULL' AND track_id IN (SELECT track_id FROM conf WHERE track_id <> ''))
SELECT *, row_number() OVER (ORDER BY created_at DESC, media_id DESC) AS rank FROM m
"""
    out["name_ambiguity"] = "WITH " + conform_sql_ctes("S_11", "s") + f""",
n AS (SELECT DISTINCT lower(album_artist) AS name FROM s),
a AS (SELECT lower({_sql_trim('name')}) AS name, count(*) AS n_live, min(uuid) AS uuid
      FROM artists WHERE valid = 1 GROUP BY 1)
SELECT n.name, coalesce(a.n_live, 0) AS n_live, a.uuid FROM n LEFT JOIN a ON a.name = n.name
"""
    out["video_metadata"] = ("WITH " + conform_sql_ctes("MP_3", "a3") + "," + conform_sql_ctes("MP_4", "a4") + """,
u AS (SELECT url_to_add AS url FROM a3 WHERE starts_with(url_to_add, 'https://clipsharer.test/')
      UNION SELECT url_to_add FROM a4 WHERE starts_with(url_to_add, 'https://clipsharer.test/')),
m AS (SELECT id, source_uri, created_at, duration_ms, try(json_extract_string(info, '$.source.title')) AS title,
             try(json_extract_string(info, '$.source.uploader')) AS uploader FROM datasources WHERE valid = 1),
c AS (SELECT *, row_number() OVER (PARTITION BY source_uri ORDER BY created_at DESC, id DESC) AS rn FROM m
      WHERE title IS NOT NULL AND uploader IS NOT NULL AND title <> '_')
SELECT u.url, c.id AS media_id, c.title, c.uploader, c.duration_ms,
       CASE WHEN c.id IS NULL THEN 'not found' ELSE 'found' END AS status
FROM u LEFT JOIN (SELECT * FROM c WHERE rn = 1) c ON c.source_uri = u.url
""")
    docs = [("crawlingtasks", "taskdetail"), ("crawlingtasks", "ext"), ("datasources", "info"), ("datasources", "ext"),
            ("pointlogs", "info"), ("pointlogs", "verified_info"), ("pointlogs", "ext"), ("tracks", "info"),
            ("albums", "info")]
    union = "\n      UNION ALL ".join(f"SELECT '{t}.{c}' AS collection, {c} AS doc FROM {t}" for t, c in docs)
    out["document_fields"] = f"""
WITH d AS ({union}),
k AS (SELECT collection, unnest(list_distinct(json_keys(doc))) AS field FROM d WHERE try(json_type(doc)) = 'OBJECT')
SELECT collection, field, count(*) AS n_docs FROM k GROUP BY collection, field
"""
    return out


_MORE_SQL = _more_catalog_sql()
TASK_OUTPUTS_SQL = _MORE_SQL["task_outputs"]
TRACKS_BY_NATURAL_KEY_SQL = _MORE_SQL["tracks_by_natural_key"]
LIVE_RECORDS_SQL = _MORE_SQL["live_records"]
NAME_AMBIGUITY_SQL = _MORE_SQL["name_ambiguity"]
VIDEO_METADATA_SQL = _MORE_SQL["video_metadata"]
DOCUMENT_FIELDS_SQL = _MORE_SQL["document_fields"]

CONTRIBUTION_QUEUE_SQL = """
WITH pending AS (
  SELECT *, try(json_extract_string(ext, '$.crawler_id')) AS crawler_id FROM pointlogs WHERE action_type = 'CY' AND valid = 0
    AND created_at > (SELECT max(created_at) FROM pointlogs WHERE action_type = 'CY' AND valid <> 0)),
places AS (
  SELECT track_id, album_uuid, row_number() OVER (PARTITION BY track_id ORDER BY disc_number NULLS FIRST, track_number NULLS FIRST, album_uuid) AS place
  FROM album_track)
SELECT p.id, p.created_at, try(json_extract_string(p.info, '$.email')), try(json_extract_string(p.info, '$.youtube_url')),
       try(json_extract_string(p.info, '$.content_type')), t.id, t.status, r.id, r.title, a.album_uuid,
       (SELECT arg_max(title, id) FROM albums b WHERE b.uuid = a.album_uuid), d.id, d.format_id,
       row_number() OVER (ORDER BY p.created_at DESC, p.id DESC)
FROM pending p LEFT JOIN crawlingtasks t ON t.id = p.crawler_id LEFT JOIN tracks r ON r.id = p.target_id
  LEFT JOIN places a ON a.track_id = r.id AND a.place = 1 LEFT JOIN datasources d ON d.id = try(json_extract_string(t.ext, '$.data_source_id'))
"""
