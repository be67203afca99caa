"""Turning worksheet requests into crawl tasks and record changes.

Generated rows are typed DataFrames, not SQL text. Task ids are a hash of the batch
and the business key, so a rerun over the same input yields the same ids and an
idempotent append can skip rows already written.

A batch (workbook + '_' + tab) is gated: if any of its lines fails its rule set,
no task is made for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import (album_id_from_url, is_blank, json_str, not_blank, page_priority,
                                       region_from_url, stable_id, truth)
from cadenza.operators.requests import keep_first
from cadenza.operators.validation import (album_url_allowed, audio_allowed, contribution_allowed, image_allowed,
                                          image_lines, lowered, video_allowed)
from cadenza.sources.sheets import conform, conform_kinds

CONTRIBUTION_PRIORITY = 1997

# Known contribution content types: the media format and conflict policy they imply.
CONTENT_TYPES = {
    "OFFICIAL_MUSIC_VIDEO": ("MP4_FULL", "skip"),
    "OFFICIAL_MUSIC_VIDEO_2": ("MP4_FULL", "keep both"),
    "STATIC_IMAGE_VIDEO": ("MP3_FULL", "skip"),
    "LYRIC_VIDEO": ("MP4_LYRIC", "keep both"),
    "REMIX_VIDEO": ("MP4_REMIX", "keep both"),
    "COVER_VIDEO": ("MP4_COVER", "keep both"),
    "LIVE_VIDEO": ("MP4_LIVE", "keep both"),
}

# Formats a video task can carry, and what each needs beyond the base payload.
BASE_FORMATS = ["MP3_FULL", "MP4_FULL", "MP4_STATIC", "MP4_LYRIC"]
PLACE_OR_YEAR_FORMATS = ["MP4_LIVE", "MP4_FANCAM"]
COVER_FORMATS = ["MP4_COVER"]


def passing_batches(lines: DataFrame, allowed: Column, batch_col: str = "batch") -> DataFrame:
    """Lines of batches in which every line passes ``allowed``."""
    state = lines.groupBy(batch_col).agg(F.bool_and(truth(allowed)).alias("_batch_ok"))
    return lines.join(state.filter("_batch_ok").select(batch_col), batch_col, "left_semi")


def _policy_from_memo() -> Column:
    return (F.when(F.col("memo") == "added", F.lit("skip"))
            .when((F.col("memo") == "not ok") & (F.col("url_to_add") != "none"), F.lit("replace")))


def video_sheet_tasks(sheet_rows: DataFrame) -> DataFrame:
    """Full-video crawl tasks from video lines of batches that pass the video rules."""
    lines = passing_batches(conform(sheet_rows, "MP_4"), video_allowed())
    wanted = lines.filter(F.col("memo").isin("added", "not ok") & not_blank("url_to_add"))
    first = keep_first(wanted.select("batch", "track_id", "url_to_add", "row_no", "memo", "page_type"),
                       ["batch", "track_id", "url_to_add"])
    tasks = first.select(
        "batch", "track_id", F.col("url_to_add").alias("youtube_url"), F.lit("MP4_FULL").alias("format_id"),
        _policy_from_memo().alias("when_exists"), page_priority("page_type").alias("priority"),
    ).filter(F.col("when_exists").isNotNull())
    return tasks.withColumn("task_id", stable_id("batch", "track_id", "youtube_url", "format_id"))


def audio_sheet_tasks(sheet_rows: DataFrame) -> DataFrame:
    """Full-audio tasks plus companion static or lyric video tasks from audio lines."""
    lines = passing_batches(conform(sheet_rows, "MP_3"), audio_allowed())
    wanted = lines.filter(F.col("memo").isin("added", "not ok") & not_blank("url_to_add"))
    first = keep_first(wanted.select("batch", "track_id", "url_to_add", "type", "row_no", "memo", "page_type"),
                       ["batch", "track_id", "url_to_add", "type"])
    main = first.select("*", _policy_from_memo().alias("_policy")).filter(F.col("_policy").isNotNull())
    kind = F.lower("type")
    companion = F.when(kind.isin("c", "z"), F.lit("MP4_STATIC")).when(kind == "d", F.lit("MP4_LYRIC"))
    entries = F.array(
        F.struct(F.lit("MP3_FULL").alias("format_id"), F.col("_policy").alias("when_exists")),
        F.struct(companion.alias("format_id"), F.lit("skip").alias("when_exists")),
    )
    exploded = main.select(
        "batch", "track_id", F.col("url_to_add").alias("youtube_url"), "row_no",
        page_priority("page_type").alias("priority"),
        F.explode(F.filter(entries, lambda e: e.format_id.isNotNull())).alias("_t"),
    ).select("batch", "track_id", "youtube_url", "row_no", "priority", "_t.format_id", "_t.when_exists")
    tasks = keep_first(exploded, ["batch", "track_id", "youtube_url", "format_id"])
    return tasks.select("batch", "track_id", "youtube_url", "format_id", "when_exists", "priority").withColumn(
        "task_id", stable_id("batch", "track_id", "youtube_url", "format_id"))


def image_sheet_tasks(sheet_rows: DataFrame) -> DataFrame:
    """Image crawl tasks from artist and album image lines of passing batches."""
    lines = passing_batches(image_lines(sheet_rows), image_allowed(F.col("_album"), lowered))
    wanted = lines.filter(F.col("memo").isin("missing", "added") & not_blank("url_to_add")
                          & (F.col("url_to_add") != "none"))
    first = keep_first(wanted.select("batch", "uuid", "url_to_add", "row_no", "page_type", "_album"),
                       ["batch", "uuid", "url_to_add"])
    return first.select(
        "batch", F.col("uuid").alias("object_id"),
        F.when(F.col("_album"), F.lit("album")).otherwise(F.lit("artist")).alias("object_type"),
        F.col("url_to_add").alias("url"), F.lit("replace").alias("when_exists"),
        page_priority("page_type").alias("priority"),
    ).withColumn("task_id", stable_id("batch", "object_id", "url"))


def album_sheet_tasks(sheet_rows: DataFrame) -> DataFrame:
    """Album crawl tasks from album links of batches whose every link is usable."""
    lines = passing_batches(conform(sheet_rows, "S_11"), album_url_allowed())
    wanted = lines.filter(not_blank("itune_album_url") & (F.lower("itune_album_url") != "not found"))
    keyed = wanted.select(
        "batch", "row_no", "page_type",
        album_id_from_url("itune_album_url").alias("album_id"), region_from_url("itune_album_url").alias("region"),
    )
    first = keep_first(keyed, ["batch", "album_id", "region"])
    return first.select(
        "batch", "album_id", "region", (F.col("page_type") == "NewClassic").alias("is_new_release"),
        page_priority("page_type").alias("priority"),
    ).withColumn("task_id", stable_id("batch", "album_id", "region"))


def stamp_pending(sheet_rows: DataFrame, pointlogs: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Contribution lines whose contribution is still pending get ``as_of`` as review date."""
    lines = conform(sheet_rows, "C_11")
    pending = pointlogs.filter(F.col("valid") == 0).select(F.col("id").alias("_pending_id")).distinct()
    joined = lines.join(pending, lines.pointlogsid == pending._pending_id, "left")
    new_value = F.when(F.col("_pending_id").isNotNull(), F.lit(as_of)).otherwise(F.col("pre_valid"))
    return joined.select(
        *[c for c in lines.columns if c != "pre_valid"],
        new_value.alias("pre_valid"),
        F.col("pre_valid").alias("old_pre_valid"),
    ).withColumn("changed", ~F.col("pre_valid").eqNullSafe(F.col("old_pre_valid")))


def contribution_review(sheet_rows: DataFrame, pointlogs: DataFrame, review_date: str = "2024-12-31") -> DataFrame:
    """Album crawl tasks for accepted contribution lines of one review date."""
    stamped = stamp_pending(sheet_rows, pointlogs, review_date)
    lines = stamped.filter(F.col("pre_valid") == F.lit(review_date)).withColumn(
        "review_batch", F.concat_ws("_", "workbook", "tab", F.lit(review_date)))
    passing = passing_batches(lines, contribution_allowed(), "review_batch")
    wanted = passing.filter(~truth(F.col("content_type").contains("REJECT")) & not_blank("itune_album_url"))
    keyed = wanted.select(
        F.col("review_batch").alias("batch"), "row_no",
        album_id_from_url("itune_album_url").alias("album_id"), region_from_url("itune_album_url").alias("region"),
    )
    first = keep_first(keyed, ["batch", "album_id"])
    return first.select(
        "batch", "album_id", "region", F.lit(False).alias("is_new_release"),
        F.lit(CONTRIBUTION_PRIORITY).cast("smallint").alias("priority"),
    ).withColumn("task_id", stable_id("batch", "album_id"))


def store_album_keys(releases: DataFrame) -> DataFrame:
    """Distinct (album_id, region) of live store release rows."""
    return releases.filter(F.col("valid") == 1).select(
        album_id_from_url("itunes_url").alias("album_id"), region_from_url("itunes_url").alias("region"),
    ).filter(F.col("album_id").isNotNull()).distinct()


def patch_batch_rows(sheet_rows: DataFrame, releases: DataFrame, review_date: str | None = None) -> DataFrame:
    """Recompute album id, region and validity for contribution lines of the review date that
    have a link; other lines keep their stored values."""
    lines = conform(sheet_rows, "C_11")
    if review_date is None:
        # One-row frame; an equi-join on the date marks the lines of the latest review.
        latest = lines.agg(F.max("pre_valid").alias("_review_date"))
        lines = lines.join(F.broadcast(latest), lines.pre_valid == latest._review_date, "left")
    else:
        lines = lines.withColumn("_review_date", F.when(F.col("pre_valid") == review_date, F.lit(review_date)))
    patched = truth(F.col("_review_date").isNotNull() & not_blank("itune_album_url"))
    keyed = lines.select(
        "workbook_id", "tab", "row_no", "itune_id", "region", "checking_validate_itune", patched.alias("patched"),
        album_id_from_url("itune_album_url").alias("_album_id"), region_from_url("itune_album_url").alias("_region"),
    )
    store = store_album_keys(releases).withColumn("_found", F.lit(True))
    joined = keyed.join(store, (keyed._album_id == store.album_id) & (keyed._region == store.region), "left")
    p = F.col("patched")
    return joined.select(
        "workbook_id", "tab", "row_no",
        F.when(p, F.coalesce(F.col("_album_id"), F.lit(""))).otherwise(keyed.itune_id).alias("itune_id"),
        F.when(p, F.coalesce(F.col("_region"), F.lit(""))).otherwise(keyed.region).alias("region"),
        F.when(p, F.when(F.col("_found"), F.lit("TRUE")).otherwise(F.lit("FALSE")))
        .otherwise(F.col("checking_validate_itune")).alias("checking_validate_itune"),
        "patched",
    )


def retire_media(sheet_rows: DataFrame, datasources: DataFrame) -> DataFrame:
    """Live media rows to retire for lines that call the current video wrong and give no new one."""
    lines = conform_kinds(sheet_rows, ["MP_4", "MP_3"]).filter(
        (F.col("memo") == "not ok") & (F.col("url_to_add") == "none"))
    is_video = F.col("kind") == "MP_4"
    lines = lines.select(
        "workbook_id", "tab", "row_no", "track_id",
        F.when(is_video, F.col("mp4_link")).otherwise(F.col("mp3_link")).alias("old_url"),
        F.when(is_video, F.lit("MP4_FULL")).otherwise(F.lit("MP3_FULL")).alias("format_id"))
    media = datasources.filter(F.col("valid") == 1).select(
        F.col("id").alias("media_id"), F.col("track_id").alias("_track"), F.col("source_uri").alias("_uri"),
        F.col("format_id").alias("_fmt"))
    joined = lines.join(media, (lines.track_id == media._track) & (lines.old_url == media._uri)
                        & (lines.format_id == media._fmt), "left")
    matched = F.col("media_id").isNotNull()
    return joined.select(
        "workbook_id", "tab", "row_no", "track_id", "old_url", "media_id",
        F.when(matched, F.lit("retire")).otherwise(F.lit("no match")).alias("action"),
        F.when(matched, F.lit(-10)).cast("smallint").alias("new_valid"),
    )


def video_task_payloads(sheet_rows: DataFrame) -> DataFrame:
    """Video task payloads for version requests; unsupported or incomplete ones get a reason."""
    lines = conform(sheet_rows, "Version_done")
    year = F.coalesce(F.col("live_year").try_cast("int"), F.lit(0))
    requests = F.array(
        F.struct(F.lit("MP4_REMIX").alias("format_id"), F.col("remix_url").alias("youtube_url"),
                 F.lit(None).cast("string").alias("place"), F.lit(0).alias("year"),
                 F.lit(None).cast("string").alias("covered")),
        F.struct(F.lit("MP4_LIVE").alias("format_id"), F.col("live_url").alias("youtube_url"),
                 F.col("live_venue").alias("place"), year.alias("year"),
                 F.lit(None).cast("string").alias("covered")),
    )
    exploded = lines.select(
        "workbook_id", "tab", "row_no", "batch",
        F.explode(F.filter(requests, lambda r: r.youtube_url != "")).alias("_r"),
    ).select("workbook_id", "tab", "row_no", "batch", "_r.*")
    fmt = F.col("format_id")
    has_place_or_year = not_blank("place") | (F.col("year") != 0)
    reason = (F.when(fmt.isin(BASE_FORMATS), F.lit(None))
              .when(fmt.isin(PLACE_OR_YEAR_FORMATS),
                    F.when(has_place_or_year, F.lit(None)).otherwise(F.lit("missing place or year")))
              .when(fmt.isin(COVER_FORMATS),
                    F.when(not_blank("covered"), F.lit(None)).otherwise(F.lit("missing covered artist")))
              .otherwise(F.lit("unsupported format")))
    is_live = fmt.isin(PLACE_OR_YEAR_FORMATS)
    payload = F.to_json(F.struct(
        F.lit("keep both").alias("when_exists"), F.col("youtube_url"), fmt.alias("data_source_format_id"),
        F.col("batch").alias("PIC"),
        F.when(is_live & not_blank("place"), F.col("place")).alias("concert_live_name"),
        F.when(is_live & (F.col("year") != 0), F.col("year")).alias("year"),
        F.when(fmt.isin(COVER_FORMATS), F.col("covered")).alias("covered_artist_name"),
    ))
    return exploded.select(
        "workbook_id", "tab", "row_no", "format_id", "youtube_url",
        F.when(reason.isNull(), payload).alias("payload"), reason.alias("reject_reason"),
    )


def _variant_of(c: Column) -> Column:
    """A JSON value (string, number, ...) as a variant."""
    return F.variant_get(F.parse_json(F.to_json(F.array(c))), "$[0]", "variant")


def json_members(doc: Column) -> Column:
    """The keys of a JSON object with their values, of a repeated key the last one. A NULL,
    malformed or non-object document counts as {}."""
    parsed = F.from_json(doc, "map<string,variant>")
    names = F.array_distinct(F.map_keys(parsed))
    values = F.transform(names, lambda name: F.element_at(F.filter(F.map_entries(parsed), lambda e: e.key == name), -1).value)
    return F.coalesce(F.map_from_arrays(names, values), F.create_map().cast("map<string,variant>"))


def json_drop(doc: Column, names: list[str]) -> Column:
    """A JSON object without some of its top-level keys."""
    return F.to_json(F.map_filter(json_members(doc), lambda k, v: ~k.isin(names)))


def json_set(doc: Column, updates: dict[str, Column]) -> Column:
    """Set or overwrite top-level keys of a JSON object, keeping every other key with its
    type; a NULL, malformed or non-object document counts as {}."""
    kept = F.map_filter(json_members(doc), lambda k, v: ~k.isin(list(updates)))
    added = F.create_map(*[x for name, value in updates.items() for x in (F.lit(name), _variant_of(value))])
    return F.to_json(F.map_concat(kept, added))


def json_patch(pointlogs: DataFrame, reviewer: str = "editor_01", batch: str = "Contribution_2024") -> DataFrame:
    """Set the reviewer and batch keys in every contribution's verified payload."""
    return pointlogs.select(
        "id",
        json_str("verified_info", "$.PIC").alias("old_pic"),
        json_set(F.col("verified_info"), {"reviewed_by": F.lit(reviewer), "PIC": F.lit(batch)}).alias(
            "verified_info"),
    )


def contribution_verdicts(sheet_rows: DataFrame, pointlogs: DataFrame, review_date: str | None = None) -> DataFrame:
    """Accept, reject or leave unchanged each reviewed contribution, with the merged payload."""
    from cadenza.operators.validation import review_lines

    lines = review_lines(sheet_rows, review_date).withColumn(
        "review_batch", F.concat_ws("_", "workbook", "tab", "pre_valid"))
    first = keep_first(
        lines.select("pointlogsid", "row_no", "content_type", "track_id", "contribution_link", "review_batch"),
        ["pointlogsid"])
    return judged_contributions(first, pointlogs)


def judged_contributions(lines: DataFrame, pointlogs: DataFrame, how: str = "inner") -> DataFrame:
    """Verdict and new values of the contributions that ``lines`` (one per ``pointlogsid``) review.
    With ``how`` = "right", contributions without a line are there too, with a null verdict."""
    type_map = F.create_map(*[x for k, (fmt, pol) in CONTENT_TYPES.items()
                              for x in (F.lit(k), F.struct(F.lit(fmt).alias("format_id"),
                                                           F.lit(pol).alias("when_exists")))])
    looked = lines.withColumn("_type", F.try_element_at(type_map, F.col("content_type")))
    logs = pointlogs.select(F.col("id").alias("pointlog_id"), "valid", "target_id", "verified_info")
    joined = looked.join(logs, looked.pointlogsid == logs.pointlog_id, how)
    accept = F.col("_type").isNotNull() & not_blank("track_id")
    reject = ~accept & truth(F.col("content_type").contains("REJECT"))
    verdict = F.when(accept, F.lit("accept")).when(reject, F.lit("reject")).otherwise(F.lit("unchanged"))
    merged = json_set(F.col("verified_info"), {
        "PIC": F.col("review_batch"), "when_exists": F.col("_type.when_exists"),
        "youtube_url": F.col("contribution_link"), "data_source_format_id": F.col("_type.format_id"),
    })
    return joined.select(
        "pointlog_id", F.when(F.col("pointlogsid").isNotNull(), verdict).alias("verdict"),
        F.when(accept, F.lit(1)).when(reject, F.lit(-2)).otherwise(F.col("valid")).cast("smallint").alias("new_valid"),
        F.when(accept, F.col("track_id")).otherwise(F.col("target_id")).alias("target_id"),
        F.when(accept, merged).otherwise(F.col("verified_info")).alias("verified_info"),
        F.when(F.col("pointlogsid").isNotNull() & ~accept & ~reject,
               F.when(F.col("_type").isNull(), F.lit("unknown content type")).otherwise(F.lit("no track id")))
        .alias("reason"),
    )


def _sql_literal(c: Column) -> Column:
    """Quoted SQL string literal with quotes and backslashes doubled."""
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def change_script(tasks: DataFrame) -> DataFrame:
    """One INSERT statement per video task, every literal escaped; NULL payload keys omitted."""
    detail = F.to_json(F.struct(
        F.col("when_exists"), F.col("youtube_url"), F.col("format_id").alias("data_source_format_id"),
        F.col("batch").alias("PIC")))
    statement = F.concat(
        F.lit("INSERT INTO crawlingtasks (id, actionid, objectid, taskdetail, priority) VALUES ("),
        _sql_literal(F.col("task_id")), F.lit(", 'VIDEO_DOWNLOAD', "), _sql_literal(F.col("track_id")),
        F.lit(", "), _sql_literal(detail), F.lit(", "), F.coalesce(F.col("priority").cast("string"), F.lit("NULL")),
        F.lit(");"),
    )
    return tasks.select("task_id", statement.alias("statement"))


def change_script_export(sheet_rows: DataFrame) -> DataFrame:
    """INSERT statements for the video tasks generated from the worksheets."""
    return change_script(video_sheet_tasks(sheet_rows))


__all__ = [
    "video_sheet_tasks", "audio_sheet_tasks", "image_sheet_tasks", "album_sheet_tasks", "contribution_review",
    "stamp_pending", "patch_batch_rows", "retire_media", "video_task_payloads", "json_patch", "json_set",
    "contribution_verdicts", "change_script", "change_script_export", "passing_batches", "is_blank",
]


def _task_sql() -> dict[str, str]:
    from cadenza.sources.sheets import conform_sql_ctes

    stamp = "WITH " + conform_sql_ctes("C_11", "c") + """,
p AS (SELECT DISTINCT id FROM pointlogs WHERE valid = 0)
SELECT c.workbook_id, c.tab, c.row_no, c.pointlogsid,
       CASE WHEN p.id IS NOT NULL THEN '2024-12-31' ELSE c.pre_valid END AS pre_valid,
       (CASE WHEN p.id IS NOT NULL THEN '2024-12-31' ELSE c.pre_valid END) IS DISTINCT FROM c.pre_valid AS changed
FROM c LEFT JOIN p ON p.id = c.pointlogsid
"""
    retire = "WITH " + conform_sql_ctes("MP_4", "m4") + "," + conform_sql_ctes("MP_3", "m3") + """,
l AS (SELECT workbook_id, tab, row_no, track_id, mp4_link AS old_url, 'MP4_FULL' AS fmt FROM m4
      WHERE memo = 'not ok' AND url_to_add = 'none'
      UNION ALL
      SELECT workbook_id, tab, row_no, track_id, mp3_link, 'MP3_FULL' FROM m3
      WHERE memo = 'not ok' AND url_to_add = 'none')
SELECT l.workbook_id, l.tab, l.row_no, l.track_id, l.old_url, d.id AS media_id,
       CASE WHEN d.id IS NULL THEN 'no match' ELSE 'retire' END AS action,
       CAST(CASE WHEN d.id IS NOT NULL THEN -10 END AS SMALLINT) AS new_valid
FROM l LEFT JOIN datasources d
  ON d.valid = 1 AND d.track_id = l.track_id AND d.source_uri = l.old_url AND d.format_id = l.fmt
"""
    return {"stamp": stamp, "retire": retire}


# Independent SQL (DuckDB dialect) stating the results of ``stamp_pending`` and ``retire_media``.
STAMP_PENDING_SQL = _task_sql()["stamp"]
RETIRE_MEDIA_SQL = _task_sql()["retire"]


def _patch_batch_rows_sql() -> str:
    from cadenza.sources.sheets import conform_sql_ctes

    return "WITH " + conform_sql_ctes("C_11", "s") + """,
links AS (
  SELECT *, coalesce(pre_valid = (SELECT max(pre_valid) FROM s), false) AND itune_album_url <> '' AS patched,
         itune_album_url NOT IN ('None', 'none', 'not found', 'non', 'nan', 'Itunes_Album_Link') AS linked FROM s),
keys AS (
  SELECT *, CASE WHEN linked THEN split_part(split_part(itune_album_url, '/', -1), '?', 1) ELSE '' END AS album_id,
         CASE WHEN linked THEN split_part(itune_album_url, '/', 4) ELSE '' END AS album_region FROM links)
SELECT workbook_id, tab, row_no, CASE WHEN patched THEN album_id ELSE itune_id END, CASE WHEN patched THEN album_region ELSE region END,
       CASE WHEN NOT patched THEN checking_validate_itune WHEN linked AND EXISTS (
         SELECT 1 FROM releases r WHERE r.valid = 1 AND split_part(split_part(itunes_url, '/', -1), '?', 1) = album_id
           AND split_part(itunes_url, '/', 4) = album_region) THEN 'TRUE' ELSE 'FALSE' END, patched
FROM keys
"""


PATCH_BATCH_ROWS_SQL = _patch_batch_rows_sql()
