"""Summaries for the people who watch crawls and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import micros, truth
from cadenza.functions.payloads import media_view, task_view
from cadenza.operators.audit import BACKGROUND_FORMATS, STATIC_FORMAT, main_file_key, thumb_prefix
from cadenza.operators.profile import exact_quantiles
from cadenza.operators.reconcile import current_tasks, latest_changes
from cadenza.session import saved

#: Formats that every live track should have.
FULL_FORMATS = ["MP3_FULL", "MP4_FULL"]


def run_report_history(run_reports: DataFrame) -> DataFrame:
    """Every run-report snapshot with its place in its batch's history and the status before it.

    A batch is a workbook's tab. Snapshots that differ only in their id count once, under the
    smallest id. A null status is a mere note and changes nothing.
    """
    stored = [c for c in run_reports.columns if c != "report_id"]
    once = run_reports.groupBy(*stored).agg(F.min("report_id").alias("report_id"))
    batch = Window.partitionBy("workbook", "tab")
    order = batch.orderBy("running_time", "report_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("status", ignorenulls=True).over(before)
    final = F.last("status", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return once.select(
        "report_id", "workbook", "tab", "running_time", "status", "count_complete", "count_incomplete", "notice",
        F.row_number().over(order).cast("bigint").alias("snapshot_no"), previous.alias("previous_status"),
        (F.col("status").isNotNull() & ~F.col("status").eqNullSafe(previous)).alias("changed"), final.alias("last_status"),
        F.coalesce(F.max(F.col("status") == "done").over(batch), F.lit(False)).alias("ever_done"))


def named_files(datasources: DataFrame, any_format: bool = False) -> DataFrame:
    """Storage keys that media rows name, with the kind of file and the row's id, CDN, ``valid`` and
    ``created_at``. Backgrounds and static videos count only in formats that need them, unless
    ``any_format``."""
    media = media_view(datasources)
    under = lambda kind, name, folder: F.struct(F.lit(kind).alias("kind"), F.when(F.trim(name) != "", F.concat(folder, name)).alias("key"))
    videos = F.lit("videos/")
    background = F.lit(any_format) | truth(F.col("format_id").isin(BACKGROUND_FORMATS))
    still = F.lit(any_format) | truth(F.col("format_id") == STATIC_FORMAT)
    files = F.concat(
        F.array(F.struct(F.lit("file").alias("kind"), F.when(F.trim("file_name") != "", main_file_key()).alias("key"))),
        F.transform(F.coalesce("resize_images", F.array().cast("array<string>")), lambda name: under("thumbnail", name, thumb_prefix())),
        F.array(*[under("background", F.when(background, F.col(c)), videos) for c in ("bg_720_file_name", "bg_360_file_name")],
                under("static_video", F.when(still, F.col("static_file_name")), videos)))
    row = ["cdn", "media_id", "valid", "created_at"]
    return media.select(*row, F.explode(files).alias("_f")).select(*row, "_f.*").where("key is not null")


def expected_files(datasources: DataFrame) -> DataFrame:
    """Storage keys that live media rows need, with CDN, kind of file and media id."""
    return named_files(datasources.where("valid = 1")).select("cdn", "media_id", "kind", "key")


def unused_media_files(object_inventory: DataFrame, datasources: DataFrame) -> DataFrame:
    """Stored media files that no live media row names, whatever its format, with the newest row that
    they belonged to ('retired'), or none ('unknown')."""
    media = F.col("key").startswith("videos/") | F.col("key").startswith("audio/")
    named = named_files(datasources, any_format=True).groupBy("key").agg(
        F.bool_or(truth(F.col("valid") == 1)).alias("used"), F.max(F.struct("created_at", "media_id")).alias("newest"))
    unused = object_inventory.where(media).join(named, "key", "left").where("used is null or not used")
    return unused.select("key", "size", "modified_at", F.col("newest.media_id").alias("media_id"),
                         F.when(F.col("newest").isNull(), "unknown").otherwise("retired").alias("reason"))


def task_turnaround(crawlingtasks: DataFrame, task_updates: DataFrame) -> DataFrame:
    """Per kind of task and month of creation: how many tasks succeeded, failed or still run, and the
    median and 95th percentile of the hours that the ended ones took."""
    group = ["actionid", "month"]
    tasks = current_tasks(crawlingtasks.select("id", "actionid", "status", "created_at", "updated_at"), task_updates)
    ended = F.col("status").isin("complete", "incomplete")
    hours = (micros("updated_at") - micros("created_at")) / 3.6e9
    # Saved, since both the counts and the quantiles read it.
    timed = saved(tasks.select("actionid", F.date_format("created_at", "yyyy-MM").alias("month"), "status", F.when(ended, hours).alias("hours")))
    counts = timed.groupBy(*group).agg(
        F.count("*").alias("n_tasks"), F.count_if(F.col("status") == "complete").alias("n_complete"),
        F.count_if(F.col("status") == "incomplete").alias("n_incomplete"))
    times = exact_quantiles(timed, group, "hours", [0.5, 0.95])
    return counts.join(times, group, "left").select(
        *group, "n_tasks", "n_complete", "n_incomplete", (F.col("n_tasks") - F.col("n_complete") - F.col("n_incomplete")).alias("n_running"),
        F.col("q0").alias("median_hours"), F.col("q1").alias("p95_hours"))


def lost_files(datasources: DataFrame, object_inventory: DataFrame) -> DataFrame:
    """Expected files that storage lacks: CDN, media id, kind and key."""
    return expected_files(datasources).join(object_inventory.select("key"), "key", "left_anti").select("cdn", "media_id", "kind", "key").distinct()


def lost_media_by_cdn(datasources: DataFrame, object_inventory: DataFrame) -> DataFrame:
    """Per CDN and kind of file: keys expected, keys lost, and media rows that lost any."""
    stored = object_inventory.select("key").distinct().withColumn("stored", F.lit(True))
    checked = expected_files(datasources).join(stored, "key", "left")
    lost = F.col("stored").isNull()
    return checked.groupBy("cdn", "kind").agg(
        F.count_distinct("key").alias("n_expected"), F.count_distinct(F.when(lost, F.col("key"))).alias("n_lost"),
        F.count_distinct(F.when(lost, F.col("media_id"))).alias("n_media"))


def missing_media_worklist(tracks: DataFrame, datasources: DataFrame, crawlingtasks: DataFrame, task_updates: DataFrame) -> DataFrame:
    """Live tracks without live full audio or video and without a download under way, with their
    failed downloads and the newest one."""
    keys, full = ["track_id", "format_id"], F.col("format_id").isin(FULL_FORMATS)
    downloads = task_view(crawlingtasks.where("actionid = 'VIDEO_DOWNLOAD'")).where(full).select(
        "task_id", F.col("objectid").alias("track_id"), "format_id", "status", "created_at")
    state = F.when(F.col("_last").isNotNull(), F.col("_last.status")).otherwise(F.col("status"))
    current = downloads.join(latest_changes(task_updates), "task_id", "left").withColumn("status", state)
    ended = F.coalesce(F.col("status").isin("complete", "incomplete"), F.lit(False))
    history = current.groupBy(*keys).agg(
        F.bool_and(ended).alias("ended"), F.count_if(F.col("status") == "incomplete").alias("n_failed"),
        F.max(F.struct("created_at", "task_id", "status")).alias("last"))
    wanted = tracks.where("valid = 1").select(
        F.col("id").alias("track_id"), F.explode(F.array(*map(F.lit, FULL_FORMATS))).alias("format_id"), "title", "artist")
    held = datasources.where(full & (F.col("valid") == 1)).select(*keys)
    return wanted.join(held, keys, "left_anti").join(history, keys, "left").where("ended is null or ended").select(
        *keys, "title", "artist", F.coalesce("n_failed", F.lit(0)).alias("n_failed"), F.col("last.task_id").alias("last_task_id"),
        F.col("last.status").alias("last_status"))


# Independent SQL (DuckDB dialect) stating the results.

MISSING_MEDIA_WORKLIST_SQL = """
WITH c AS (SELECT task_id, max(row(seq, updated_at, status)) AS newest FROM task_updates GROUP BY task_id),
t AS (SELECT id, objectid, taskdetail->>'$.data_source_format_id' AS format_id, created_at,
             CASE WHEN c.task_id IS NULL THEN k.status ELSE newest[3] END AS state
      FROM crawlingtasks k LEFT JOIN c ON c.task_id = k.id WHERE actionid = 'VIDEO_DOWNLOAD'),
w AS (SELECT id AS track_id, format_id, title, artist FROM tracks, (VALUES ('MP3_FULL'), ('MP4_FULL')) f(format_id) WHERE valid = 1)
SELECT w.*, (SELECT count(*) FROM t WHERE objectid = track_id AND t.format_id = w.format_id AND state = 'incomplete') AS n_failed,
       n.id AS last_task_id, n.state AS last_status
FROM w LEFT JOIN (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY objectid, format_id ORDER BY created_at DESC, id DESC) = 1) n
  ON n.objectid = w.track_id AND n.format_id = w.format_id
WHERE NOT EXISTS (SELECT 1 FROM datasources d WHERE d.valid = 1 AND d.track_id = w.track_id AND d.format_id = w.format_id)
  AND NOT EXISTS (SELECT 1 FROM t WHERE objectid = w.track_id AND t.format_id = w.format_id
                  AND (state IS NULL OR state NOT IN ('complete', 'incomplete')))
"""

RUN_REPORT_HISTORY_SQL = """
WITH once AS (SELECT min(report_id) AS report_id, workbook, tab, running_time, status, count_complete, count_incomplete, notice
              FROM run_reports GROUP BY ALL)
SELECT *, row_number() OVER w AS snapshot_no,
       last_value(status IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_status,
       status IS NOT NULL AND status IS DISTINCT FROM
         last_value(status IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS changed,
       last_value(status IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_status,
       coalesce(bool_or(status = 'done') OVER (PARTITION BY workbook, tab), false) AS ever_done
FROM once WINDOW w AS (PARTITION BY workbook, tab ORDER BY running_time, report_id)
"""
LOST_MEDIA_BY_CDN_SQL = """
WITH m AS (SELECT * FROM datasources WHERE valid = 1),
e AS (
  SELECT cdn, id, 'file' AS kind, CASE WHEN is_video = 1 THEN 'videos/' ELSE 'audio/' END AS folder, file_name AS name FROM m
  UNION ALL SELECT cdn, id, 'thumbnail', CASE WHEN contains(cdn, 'video') THEN 'videos/' ELSE 'audio/' END,
    unnest(CAST(json_extract_string(ext, '$.resize_images[*]') AS VARCHAR[])) FROM m
  UNION ALL SELECT cdn, id, 'background', 'videos/', unnest([ext->>'$.bg_720_file_name', ext->>'$.bg_360_file_name'])
    FROM m WHERE format_id IN ('MP4_FULL', 'MP4_LIVE')
  UNION ALL SELECT cdn, id, 'static_video', 'videos/', ext->>'$.static_video.file_name' FROM m WHERE format_id = 'MP3_FULL'),
k AS (SELECT cdn, id, kind, folder || name AS key FROM e WHERE trim(name) <> '')
SELECT cdn, kind, count(DISTINCT k.key) AS n_expected, count(DISTINCT k.key) FILTER (o.key IS NULL) AS n_lost,
       count(DISTINCT id) FILTER (o.key IS NULL) AS n_media
FROM k LEFT JOIN (SELECT DISTINCT key FROM object_inventory) o ON o.key = k.key GROUP BY cdn, kind
"""

UNUSED_MEDIA_FILES_SQL = """
WITH e AS (
  SELECT id, valid, created_at, CASE WHEN is_video = 1 THEN 'videos/' ELSE 'audio/' END AS folder, file_name AS name FROM datasources
  UNION ALL SELECT id, valid, created_at, CASE WHEN contains(cdn, 'video') THEN 'videos/' ELSE 'audio/' END,
    unnest(CAST(json_extract_string(ext, '$.resize_images[*]') AS VARCHAR[])) FROM datasources
  UNION ALL SELECT id, valid, created_at, 'videos/',
    unnest([ext->>'$.bg_720_file_name', ext->>'$.bg_360_file_name', ext->>'$.static_video.file_name']) FROM datasources),
k AS (SELECT id, valid, created_at, folder || name AS key FROM e WHERE trim(name) <> '')
SELECT key, size, modified_at, n.id AS media_id, CASE WHEN n.id IS NULL THEN 'unknown' ELSE 'retired' END AS reason
FROM object_inventory o
LEFT JOIN (SELECT key, id FROM k QUALIFY row_number() OVER (PARTITION BY key ORDER BY created_at DESC, id DESC) = 1) n USING (key)
WHERE (starts_with(key, 'videos/') OR starts_with(key, 'audio/')) AND key NOT IN (SELECT key FROM k WHERE valid = 1)
"""

TASK_TURNAROUND_SQL = """
WITH c AS (SELECT * FROM task_updates
           QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC, updated_at DESC, status DESC NULLS LAST) = 1),
t AS (SELECT actionid, strftime(k.created_at, '%Y-%m') AS month, CASE WHEN task_id IS NULL THEN k.status ELSE c.status END AS state,
             epoch_us(CASE WHEN task_id IS NULL THEN k.updated_at ELSE c.updated_at END) - epoch_us(k.created_at) AS took
      FROM crawlingtasks k LEFT JOIN c ON task_id = id)
SELECT actionid, month, count(*) AS n_tasks, count(*) FILTER (state = 'complete') AS n_complete,
       count(*) FILTER (state = 'incomplete') AS n_incomplete,
       count(*) FILTER (state IS NULL OR state NOT IN ('complete', 'incomplete')) AS n_running,
       quantile_cont(took / 3600000000.0, 0.5) FILTER (state IN ('complete', 'incomplete')) AS median_hours,
       quantile_cont(took / 3600000000.0, 0.95) FILTER (state IN ('complete', 'incomplete')) AS p95_hours
FROM t GROUP BY actionid, month
"""
