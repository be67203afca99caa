"""Worksheet validation: each rule set names the allowed line shapes as Column
predicates, and a line fails when it matches none of them.

All rule sets share one mechanism (``failing_lines``): a single filter pass over the
conformed lines, so mixed page types are checked together. Predicates are wrapped
so that a NULL never lets a line pass silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import truth
from cadenza.sources.sheets import conform, conform_kinds

WAIVER = "no need to check"
WIKI_PREFIX = "https://en.wikinfo.test/"
US_ALBUM_PREFIX = "https://musicstore.test/us/album"
STORE_PREFIX = "https://musicstore.test/"
VIDEO_URL_LENGTH = 43


def any_of(*shapes: Column) -> Column:
    return reduce(lambda a, b: a | b, [truth(s) for s in shapes])


def failing_lines(lines: DataFrame, allowed: Column) -> DataFrame:
    """Lines that match none of the allowed shapes."""
    return lines.filter(~truth(allowed))


def _c(name: str) -> Column:
    return F.col(name)


def _len(name: str) -> Column:
    return F.length(_c(name))


def _filled(name: str) -> Column:
    return _c(name) != ""


def audio_allowed() -> Column:
    """Allowed shapes of audio lines, per page type."""
    page = _c("page_type")
    key = _filled("track_id")
    type_cdz = F.lower(_c("type")).isin("c", "d", "z")
    due_top = (_c("checking_mp3") == "TRUE") & (_c("already_existed") == "null")
    due_classic = (_c("checking_mp3") == "TRUE") & (_c("is_released") == "TRUE")

    def shapes(due: Column) -> Column:
        return any_of(
            (_c("memo") == "added") & (_len("url_to_add") == VIDEO_URL_LENGTH) & type_cdz & due & key,
            (_c("memo") == "not found") & (_len("url_to_add") == 0) & due & key,
            (_c("memo") == "") & (_c("url_to_add") == "") & (_c("type") == "") & ~truth(due) & key,
        )

    artist_page = any_of(
        (_c("memo") == "added") & (_len("url_to_add") == VIDEO_URL_LENGTH) & type_cdz & key,
        (_c("memo") == "not found") & (_c("url_to_add") == "none") & (F.lower(_c("type")) == "none") & key,
        _c("assignee") == WAIVER,
    )
    return (F.when(page.isin("TopSingle", "TopAlbum"), shapes(due_top))
            .when(page == "NewClassic", shapes(due_classic))
            .when(page == "ArtistPage", artist_page)
            .otherwise(F.lit(False)))


def video_allowed() -> Column:
    """Allowed shapes of video lines, per page type."""
    page = _c("page_type")
    key = _filled("track_id")
    checking = _c("checking_mp4") == "TRUE"
    due_single = checking
    due_classic = checking & (_c("is_released") == "TRUE") & (_c("verified") == "null")
    due_album = checking & (_c("already_existed") == "null") & (_c("verified") == "null")

    def shapes(due: Column) -> Column:
        return any_of(
            (_c("memo") == "added") & (_len("url_to_add") == VIDEO_URL_LENGTH) & due & key,
            (_c("memo") == "not found") & (_len("url_to_add") == 0) & due & key,
            (_c("memo") == "") & (_c("url_to_add") == "") & ~truth(due) & key,
        )

    artist_page = any_of(
        (_c("memo") == "ok") & (_c("url_to_add") == "") & key,
        _c("memo").isin("added", "not ok") & (_len("url_to_add") == VIDEO_URL_LENGTH) & key,
        _c("memo").isin("not found", "not ok") & (_c("url_to_add") == "none") & key,
        _c("assignee") == WAIVER,
    )
    return (F.when(page == "TopSingle", shapes(due_single))
            .when(page == "NewClassic", shapes(due_classic))
            .when(page == "TopAlbum", shapes(due_album))
            .when(page == "ArtistPage", artist_page)
            .otherwise(F.lit(False)))


def lowered(name: str) -> Column:
    """Accessor for rule sets that compare lower-cased cells."""
    return F.lower(F.col(name))


def version_allowed(get=F.col) -> Column:
    """Remix and live parts of a version line must both be well formed."""
    year = F.coalesce(get("live_year").try_cast("int"), F.lit(0))
    remix_ok = any_of(
        (F.length(get("remix_url")) == VIDEO_URL_LENGTH) & (get("remix_artist") != ""),
        (get("remix_url") == "") & (get("remix_artist") == ""),
    )
    live_ok = any_of(
        (F.length(get("live_url")) == VIDEO_URL_LENGTH) & (get("live_venue") != "")
        & ((year == 0) | year.between(1950, 2030)),
        (get("live_url") == "") & (get("live_venue") == "") & (year == 0),
    )
    return remix_ok & live_ok


def image_allowed(is_album: Column, get=F.col) -> Column:
    key = get("uuid") != ""
    return any_of(
        (get("memo") == "ok") & (get("url_to_add") == "") & key,
        (get("memo") == "added") & (get("url_to_add") != "") & key,
        is_album & (get("memo") == "not found") & (get("url_to_add") == "none") & key,
        get("assignee") == WAIVER,
    )


def wiki_allowed(key_col: str, is_album: Column, get=F.col) -> Column:
    key = get(key_col) != ""
    content = get("content_to_add")
    album_ok_1 = ~is_album | (content == "")
    album_ok_2 = ~is_album | (content != "")
    album_ok_3 = ~is_album | (content == "none")
    return any_of(
        (get("memo") == "ok") & (get("url_to_add") == "") & key & album_ok_1,
        get("memo").isin("added", "not ok") & get("url_to_add").startswith(WIKI_PREFIX) & key & album_ok_2,
        get("memo").isin("not found", "not ok") & (get("url_to_add") == "none") & key & album_ok_3,
        get("assignee") == WAIVER,
    )


def validate_audio(sheet_rows: DataFrame) -> DataFrame:
    """Audio lines matching none of the allowed shapes for their page type."""
    lines = conform(sheet_rows, "MP_3")
    return failing_lines(lines, audio_allowed()).select("workbook_id", "tab", "row_no", "track_id", "page_type")


def validate_video(sheet_rows: DataFrame) -> DataFrame:
    """Video lines matching none of the allowed shapes for their page type."""
    lines = conform(sheet_rows, "MP_4")
    return failing_lines(lines, video_allowed()).select("workbook_id", "tab", "row_no", "track_id", "page_type")


def validate_versions(sheet_rows: DataFrame) -> DataFrame:
    """Version lines whose remix or live part is malformed; keys reported upper-cased."""
    lines = conform(sheet_rows, "Version_done")
    return failing_lines(lines, version_allowed(lowered)).select(
        "workbook_id", "tab", "row_no", F.upper("track_id").alias("track_id"))


def validate_images(sheet_rows: DataFrame) -> DataFrame:
    """Artist and album image lines matching none of the allowed shapes."""
    lines = image_lines(sheet_rows)
    return failing_lines(lines, image_allowed(F.col("_album"), lowered)).select(
        "workbook_id", "tab", "row_no", F.upper("uuid").alias("uuid"))


def image_lines(sheet_rows: DataFrame) -> DataFrame:
    """Artist image lines (retry tabs included) and album image lines, flagged by ``_album``."""
    lines = conform_kinds(sheet_rows, ["Artist_image", "Album_image"])
    return lines.withColumn("_album", F.col("kind") == "Album_image").drop("kind")


def wiki_lines(sheet_rows: DataFrame, kinds: list[str]) -> DataFrame:
    """Wiki lines of these sheet kinds with the id of their subject as ``key``."""
    lines = conform_kinds(sheet_rows, kinds)
    key = F.when(F.col("kind") == "Track_wiki", F.col("id")).otherwise(F.col("uuid"))
    return lines.select("workbook_id", "tab", "row_no", key.alias("key"), "memo", "url_to_add", "content_to_add",
                        "assignee", (F.col("kind") == "Album_wiki").alias("_album"))


def validate_wiki(sheet_rows: DataFrame) -> DataFrame:
    """Wiki lines matching none of the allowed shapes; keys reported upper-cased."""
    lines = wiki_lines(sheet_rows, ["Artist_wiki", "Album_wiki", "Track_wiki"])
    return failing_lines(lines, wiki_allowed("key", F.col("_album"), lowered)).select(
        "workbook_id", "tab", "row_no", F.upper("key").alias("key"))


def album_url_allowed() -> Column:
    url = _c("itune_album_url")
    return (url == "not found") | url.startswith(US_ALBUM_PREFIX)


def validate_album_urls(sheet_rows: DataFrame) -> DataFrame:
    """Album lines whose link is neither 'not found' nor a US store album link."""
    lines = conform(sheet_rows, "S_11")
    return failing_lines(lines, album_url_allowed()).select("workbook_id", "tab", "row_no", "itune_album_url")


def latest_review_date(lines: DataFrame) -> DataFrame:
    """One-row frame holding the greatest review date (``pre_valid``) of contribution lines."""
    return lines.agg(F.max("pre_valid").alias("review_date"))


def review_lines(sheet_rows: DataFrame, review_date: str | None = None) -> DataFrame:
    """Contribution lines of one review date (default: the greatest present)."""
    lines = conform(sheet_rows, "C_11")
    if review_date is not None:
        return lines.filter(F.col("pre_valid") == F.lit(review_date))
    latest = latest_review_date(lines)
    return lines.join(F.broadcast(latest), lines.pre_valid == latest.review_date, "left_semi")


def contribution_allowed() -> Column:
    rejected = truth(_c("content_type").contains("REJECT"))
    url = _c("itune_album_url")
    return (~rejected & url.startswith(STORE_PREFIX)) | (rejected & (url == ""))


def validate_contributions(sheet_rows: DataFrame, review_date: str | None = None) -> DataFrame:
    """Contribution lines of one review date whose verdict and album link disagree."""
    lines = review_lines(sheet_rows, review_date)
    return failing_lines(lines, contribution_allowed()).select(
        "workbook_id", "tab", "row_no", "pointlogsid", "content_type")


REPORT_TABS = ["MP_3", "MP_4", "Version_done", "Artist_image", "Album_image", "Artist_wiki", "Album_wiki"]
_TAB_GROUP = {"image": "Artist_image", "Artist_image_cant_crawl": "Artist_image"}


def report_allowed() -> Column:
    """The rule set of each checked kind, chosen per line by its ``kind``."""
    kind = F.col("kind")
    return (F.when(kind == "MP_3", audio_allowed())
            .when(kind == "MP_4", video_allowed())
            .when(kind == "Version_done", version_allowed(lowered))
            .when(kind.isin("Artist_image", "Album_image"), image_allowed(kind == "Album_image", lowered))
            .when(kind.isin("Artist_wiki", "Album_wiki"), wiki_allowed("uuid", kind == "Album_wiki", lowered)))


def report_key() -> Column:
    """Key cell reported for a failing line (upper-cased for the lower-casing rule sets)."""
    kind = F.col("kind")
    return (F.when(kind.isin("MP_3", "MP_4"), F.col("track_id"))
            .when(kind == "Version_done", F.upper("track_id"))
            .otherwise(F.upper("uuid")))


def workbook_check_report(sheet_rows: DataFrame) -> DataFrame:
    """Per workbook and checked tab: 'ok', 'not ok' with the failing keys, or 'tab not found'.

    All seven kinds are conformed together and checked in one pass, each line against
    its own kind's rule set.
    """
    lines = conform_kinds(sheet_rows, REPORT_TABS)
    group_map = F.create_map(*[x for k, v in _TAB_GROUP.items() for x in (F.lit(k), F.lit(v))])

    def report_tab(c: Column) -> Column:
        return F.coalesce(F.try_element_at(group_map, c), c)

    failed = (
        failing_lines(lines, report_allowed())
        .select("workbook_id", report_tab(F.col("tab")).alias("tab"), report_key().alias("key"))
        .groupBy("workbook_id", "tab")
        .agg(F.count(F.lit(1)).alias("n_failed"), F.array_sort(F.collect_set("key")).alias("failed_keys"))
    )
    present = (
        sheet_rows.select("workbook_id", report_tab(F.col("tab")).alias("tab"))
        .filter(F.col("tab").isin(REPORT_TABS)).distinct().withColumn("_present", F.lit(True))
    )
    # Every workbook paired with each checked tab (a fixed list of seven).
    workbooks = sheet_rows.select("workbook_id").distinct()
    grid = workbooks.withColumn("tab", F.explode(F.array(*[F.lit(t) for t in REPORT_TABS])))
    out = grid.join(present, ["workbook_id", "tab"], "left").join(failed, ["workbook_id", "tab"], "left")
    status = (F.when(F.col("_present").isNull(), F.lit("tab not found"))
              .when(F.coalesce(F.col("n_failed"), F.lit(0)) > 0, F.lit("not ok"))
              .otherwise(F.lit("ok")))
    out = out.select(
        "workbook_id", "tab", status.alias("status"),
        F.when(F.col("_present").isNull(), F.lit(0)).otherwise(F.coalesce("n_failed", F.lit(0)))
        .cast("bigint").alias("n_failed"),
        F.when(F.col("_present").isNull(), F.array().cast("array<string>"))
        .otherwise(F.coalesce("failed_keys", F.array().cast("array<string>"))).alias("failed_keys"),
    )
    workbook_state = out.groupBy("workbook_id").agg(
        F.bool_and(F.col("status") != "not ok").alias("workbook_ok"))
    return out.join(workbook_state, "workbook_id")


def check_report_tab(sheet_rows: DataFrame, tab: str = "check_result") -> DataFrame:
    """The check report of each workbook as lines of a worksheet tab: a header, then one line per
    checked tab with its status and the failing keys."""
    place = F.array_position(F.array(*map(F.lit, REPORT_TABS)), F.col("tab"))
    report = workbook_check_report(sheet_rows)
    lines = report.select("workbook_id", F.lit(tab).alias("tab"), (place + 1).alias("row_no"),
                          F.array("tab", "status", F.array_join("failed_keys", ", ")).alias("cells"))
    header = sheet_rows.select("workbook_id").distinct().select(
        "workbook_id", F.lit(tab).alias("tab"), F.lit(1).cast("long").alias("row_no"),
        F.array(*map(F.lit, ["sheet_name", "status", "comment"])).alias("cells"))
    return header.unionByName(lines)


# Independent SQL (DuckDB dialect) stating the failing lines of several rule sets.

def _rule_sql() -> dict[str, str]:
    from cadenza.sources.sheets import conform_sql_ctes

    video = "WITH " + conform_sql_ctes("MP_4", "conf") + """,
x AS (SELECT *, length(url_to_add) AS len, track_id <> '' AS has_key,
             CASE page_type WHEN 'TopSingle' THEN checking_mp4 = 'TRUE'
                            WHEN 'NewClassic' THEN checking_mp4 = 'TRUE' AND is_released = 'TRUE' AND verified = 'null'
                            WHEN 'TopAlbum' THEN checking_mp4 = 'TRUE' AND already_existed = 'null'
                                                 AND verified = 'null' END AS due
      FROM conf)
SELECT workbook_id, tab, row_no, track_id, page_type FROM x
WHERE NOT coalesce(CASE
  WHEN page_type IN ('TopSingle', 'NewClassic', 'TopAlbum') THEN
       (memo = 'added' AND len = 43 AND due AND has_key) OR (memo = 'not found' AND len = 0 AND due AND has_key)
    OR (memo = '' AND url_to_add = '' AND NOT due AND has_key)
  WHEN page_type = 'ArtistPage' THEN
       (memo = 'ok' AND url_to_add = '' AND has_key) OR (memo IN ('added', 'not ok') AND len = 43 AND has_key)
    OR (memo IN ('not found', 'not ok') AND url_to_add = 'none' AND has_key) OR assignee = 'no need to check'
  ELSE false END, false)
"""
    audio = "WITH " + conform_sql_ctes("MP_3", "conf") + """,
x AS (SELECT *, length(url_to_add) AS len, track_id <> '' AS has_key, lower(type) IN ('c', 'd', 'z') AS cdz,
             CASE WHEN page_type IN ('TopSingle', 'TopAlbum') THEN checking_mp3 = 'TRUE' AND already_existed = 'null'
                  WHEN page_type = 'NewClassic' THEN checking_mp3 = 'TRUE' AND is_released = 'TRUE' END AS due
      FROM conf)
SELECT workbook_id, tab, row_no, track_id, page_type FROM x
WHERE NOT coalesce(CASE
  WHEN page_type IN ('TopSingle', 'NewClassic', 'TopAlbum') THEN
       (memo = 'added' AND len = 43 AND cdz AND due AND has_key) OR (memo = 'not found' AND len = 0 AND due AND has_key)
    OR (memo = '' AND url_to_add = '' AND type = '' AND NOT due AND has_key)
  WHEN page_type = 'ArtistPage' THEN
       (memo = 'added' AND len = 43 AND cdz AND has_key)
    OR (memo = 'not found' AND url_to_add = 'none' AND lower(type) = 'none' AND has_key)
    OR assignee = 'no need to check'
  ELSE false END, false)
"""
    album_urls = "WITH " + conform_sql_ctes("S_11", "conf") + """
SELECT workbook_id, tab, row_no, itune_album_url FROM conf
WHERE NOT (itune_album_url = 'not found' OR starts_with(itune_album_url, 'https://musicstore.test/us/album'))
"""
    contributions = "WITH " + conform_sql_ctes("C_11", "conf") + """,
r AS (SELECT * FROM conf WHERE pre_valid = (SELECT max(pre_valid) FROM conf))
SELECT workbook_id, tab, row_no, pointlogsid, content_type FROM r
WHERE NOT ((NOT contains(content_type, 'REJECT') AND starts_with(itune_album_url, 'https://musicstore.test/'))
           OR (contains(content_type, 'REJECT') AND itune_album_url = ''))
"""
    return {"video": video, "audio": audio, "album_urls": album_urls, "contributions": contributions}


_RULE_SQL = _rule_sql()
VALIDATE_VIDEO_SQL = _RULE_SQL["video"]
VALIDATE_AUDIO_SQL = _RULE_SQL["audio"]
VALIDATE_ALBUM_URLS_SQL = _RULE_SQL["album_urls"]
VALIDATE_CONTRIBUTIONS_SQL = _RULE_SQL["contributions"]


def _lowered_rule_sql() -> dict[str, str]:
    from cadenza.sources.sheets import conform_sql_ctes

    versions = "WITH " + conform_sql_ctes("Version_done", "conf") + """,
x AS (SELECT *, lower(remix_url) AS ru, lower(remix_artist) AS ra, lower(live_url) AS lu, lower(live_venue) AS lv,
             coalesce(try_cast(lower(live_year) AS INTEGER), 0) AS yr FROM conf)
SELECT workbook_id, tab, row_no, upper(track_id) AS track_id FROM x
WHERE NOT (((length(ru) = 43 AND ra <> '') OR (ru = '' AND ra = ''))
           AND ((length(lu) = 43 AND lv <> '' AND (yr = 0 OR yr BETWEEN 1950 AND 2030)) OR (lu = '' AND lv = '' AND yr = 0)))
"""
    images = ("WITH " + conform_sql_ctes("Artist_image", "a") + "," + conform_sql_ctes("Album_image", "b") + """,
u AS (SELECT workbook_id, tab, row_no, lower(uuid) AS k, lower(memo) AS m, lower(url_to_add) AS url,
             lower(assignee) AS who, false AS is_album FROM a
      UNION ALL
      SELECT workbook_id, tab, row_no, lower(uuid), lower(memo), lower(url_to_add), lower(assignee), true FROM b)
SELECT workbook_id, tab, row_no, upper(k) AS uuid FROM u
WHERE NOT ((m = 'ok' AND url = '' AND k <> '') OR (m = 'added' AND url <> '' AND k <> '')
           OR (is_album AND m = 'not found' AND url = 'none' AND k <> '') OR who = 'no need to check')
""")
    wiki = ("WITH " + conform_sql_ctes("Artist_wiki", "aw") + "," + conform_sql_ctes("Album_wiki", "bw") + ","
            + conform_sql_ctes("Track_wiki", "tw") + """,
u AS (SELECT workbook_id, tab, row_no, uuid AS k, memo, url_to_add, content_to_add, assignee, false AS is_album FROM aw
      UNION ALL SELECT workbook_id, tab, row_no, uuid, memo, url_to_add, content_to_add, assignee, true FROM bw
      UNION ALL SELECT workbook_id, tab, row_no, id, memo, url_to_add, content_to_add, assignee, false FROM tw),
x AS (SELECT workbook_id, tab, row_no, lower(k) AS k, lower(memo) AS m, lower(url_to_add) AS url,
             lower(content_to_add) AS c, lower(assignee) AS who, is_album FROM u)
SELECT workbook_id, tab, row_no, upper(k) AS key FROM x
WHERE NOT ((m = 'ok' AND url = '' AND k <> '' AND (NOT is_album OR c = ''))
           OR (m IN ('added', 'not ok') AND starts_with(url, 'https://en.wikinfo.test/') AND k <> ''
               AND (NOT is_album OR c <> ''))
           OR (m IN ('not found', 'not ok') AND url = 'none' AND k <> '' AND (NOT is_album OR c = 'none'))
           OR who = 'no need to check')
""")
    return {"versions": versions, "images": images, "wiki": wiki}


_LOWERED_SQL = _lowered_rule_sql()
VALIDATE_VERSIONS_SQL = _LOWERED_SQL["versions"]
VALIDATE_IMAGES_SQL = _LOWERED_SQL["images"]
VALIDATE_WIKI_SQL = _LOWERED_SQL["wiki"]
