"""Worksheet lines: scanning, tab routing and header conforming.

Raw worksheets arrive as one row per sheet line (``sheet_rows``): the workbook, the
tab, the 1-based line number (line 1 is the header) and the cells left to right.
Headers drift between workbooks (aliases, mixed case, swapped or extra columns),
lines are ragged and cells carry stray white space. Everything here is a join of
the data lines with a small per-tab header table, so work is spread over all
lines even when one workbook holds a large share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import PAGE_PRIORITY, page_priority, strip_ws

LINE_KEY = ["workbook_id", "tab", "row_no"]

# Canonical columns of each sheet kind, in canonical order.
KIND_COLUMNS = {
    "MP_3": ["track_id", "memo", "mp3_link", "url_to_add", "type", "checking_mp3", "already_existed",
             "is_released", "assignee"],
    "MP_4": ["track_id", "memo", "mp4_link", "url_to_add", "checking_mp4", "already_existed", "is_released",
             "verified", "assignee"],
    "Version_done": ["track_id", "remix_url", "remix_artist", "live_url", "live_venue", "live_year"],
    "Artist_image": ["uuid", "memo", "url_to_add", "assignee"],
    "Album_image": ["uuid", "memo", "url_to_add", "assignee"],
    "Artist_wiki": ["uuid", "memo", "url_to_add", "content_to_add", "assignee"],
    "Album_wiki": ["uuid", "memo", "url_to_add", "content_to_add", "assignee"],
    "Track_wiki": ["id", "memo", "url_to_add", "content_to_add", "assignee"],
    "S_11": ["release_date", "album_title", "album_artist", "itune_album_url", "sportify_album_url"],
    # Contribution sheets; header names are made identifier-safe (see canonical_header).
    "C_11": ["pre_valid", "p_i_c", "itune_album_url", "official_music_video_2", "artist_name", "year",
             "live_concert_name_place", "track_title_track_num", "contribution_link", "content_type",
             "pointlogsid", "itune_id", "region", "checking_validate_itune", "_06_id", "_06_status", "e5_id",
             "e5_status", "track_title", "track_id", "similarity", "d9", "d9_status"],
}

# Tabs read for a kind. Artist images may come from a retry tab.
KIND_TABS = {kind: [kind] for kind in KIND_COLUMNS}
KIND_TABS["Artist_image"] = ["Artist_image", "image", "Artist_image_cant_crawl"]
RETRY_TABS = ["Artist_image_cant_crawl", "image"]

# Header aliases, matched on the whole trimmed, lower-cased header.
HEADER_ALIASES = {
    "track id": "track_id",
    "trackid": "track_id",
    "s12": "memo",
    "a12": "memo",
    "mp3link": "mp3_link",
    "mp4link": "mp4_link",
    "url to add": "url_to_add",
    "artist_url_to_add": "url_to_add",
    "artist_uuid": "uuid",
    "album_uuid": "uuid",
    "objectid": "uuid",
    "content tomadd": "content_to_add",
    "albumtitle": "album_title",
    "albumartist": "album_artist",
    "itunes_album_url": "itune_album_url",
    "itunes_album_link": "itune_album_url",
    "albumurl": "sportify_album_url",
}


def kind_of_tab(tab: str) -> str:
    for kind, tabs in KIND_TABS.items():
        if tab in tabs:
            return kind
    raise ValueError(f"unknown sheet kind or tab: {tab}")


def safe_identifier(c: Column) -> Column:
    """Runs of characters other than letters, digits and '_' become one '_';
    a leading digit gets a '_' prefix."""
    s = F.regexp_replace(c, r"[^\p{L}\p{N}_]+", "_")
    return F.when(s.rlike(r"^\p{N}"), F.concat(F.lit("_"), s)).otherwise(s)


def canonical_header(c: Column) -> Column:
    """Canonical column name of one header cell."""
    h = F.lower(strip_ws(c))
    alias_map = F.create_map(*[x for k, v in HEADER_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    return safe_identifier(F.coalesce(F.try_element_at(alias_map, h), h))


def distinct_lines(sheet_rows: DataFrame, tabs: list[str] | None = None) -> DataFrame:
    """Sheet lines with verbatim re-deliveries (same workbook, tab and line number) counted once."""
    df = sheet_rows
    if tabs is not None:
        df = df.filter(F.col("tab").isin(tabs))
    return df.dropDuplicates(LINE_KEY)


def sheet_scan(sheet_rows: DataFrame) -> DataFrame:
    """One row per data line and header position, cells trimmed and aligned to the header."""
    lines = distinct_lines(sheet_rows)
    headers = lines.filter(F.col("row_no") == 1).select("workbook_id", "tab", F.col("cells").alias("header_cells"))
    data = lines.filter(F.col("row_no") >= 2).select("workbook_id", "tab", "row_no", "cells")
    joined = data.join(headers, ["workbook_id", "tab"])
    exploded = joined.select(
        "workbook_id", "tab", "row_no", "cells", F.posexplode("header_cells").alias("pos", "header_cell")
    )
    return exploded.select(
        "workbook_id",
        "tab",
        "row_no",
        (F.col("pos") + 1).cast("int").alias("col_no"),
        F.coalesce(strip_ws("header_cell"), F.lit("")).alias("header"),
        F.coalesce(strip_ws(F.get(F.col("cells"), F.col("pos"))), F.lit("")).alias("value"),
    )


def _kind_of_tab_map(kinds: list[str]) -> Column:
    pairs = [(tab, kind) for kind in kinds for tab in KIND_TABS[kind]]
    return F.create_map(*[x for tab, kind in pairs for x in (F.lit(tab), F.lit(kind))])


def union_columns(kinds: list[str]) -> list[str]:
    """Canonical columns of several kinds, in first-seen order."""
    out: list[str] = []
    for kind in kinds:
        out += [c for c in KIND_COLUMNS[kind] if c not in out]
    return out


def header_layouts(sheet_rows: DataFrame, kinds: list[str] | str) -> DataFrame:
    """Per tab of the given kinds: its kind, the position of every canonical column of
    that kind (0 when absent) and whether two headers map to the same canonical column."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    columns = union_columns(kinds)
    tabs = [t for k in kinds for t in KIND_TABS[k]]
    heads = sheet_rows.filter(F.col("tab").isin(tabs) & (F.col("row_no") == 1))
    # A header line delivered twice is the same line; keep one per tab.
    heads = heads.groupBy("workbook_id", "tab").agg(F.max("cells").alias("cells"))
    headers = heads.select("workbook_id", "tab", F.try_element_at(_kind_of_tab_map(kinds), F.col("tab")).alias(
        "kind"), F.transform("cells", canonical_header).alias("names"))

    def equals(name: str):
        return lambda x: x == F.lit(name)

    def owners(c: str) -> list[str]:
        return [k for k in kinds if c in KIND_COLUMNS[k]]

    pos = [F.when(F.col("kind").isin(owners(c)), F.array_position("names", c)).otherwise(F.lit(0))
           .cast("int").alias(f"_pos_{c}") for c in columns]
    dup = {c: F.col("kind").isin(owners(c)) & (F.size(F.filter("names", equals(c))) > 1) for c in columns}
    collided = F.lit(False)
    for d in dup.values():
        collided = collided | d
    colliding = F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in dup.items()]))
    return headers.select("workbook_id", "tab", "kind", *pos, collided.alias("collision"),
                          colliding.alias("colliding_columns"))


def header_collisions(sheet_rows: DataFrame, kind: str) -> DataFrame:
    """Tabs of a kind left out because two headers map to one canonical column."""
    return header_layouts(sheet_rows, kind_of_tab(kind)).filter("collision").select(
        "workbook_id", "tab", "colliding_columns")


def conform_kinds(sheet_rows: DataFrame, kinds: list[str]) -> DataFrame:
    """Data lines of several sheet kinds in one pass: provenance, ``kind`` and the union of
    the kinds' canonical columns (a column a line's kind lacks is '').

    One de-duplication of the lines and one join with the small per-tab header table,
    however many kinds are asked for.
    """
    kinds = [kind_of_tab(k) for k in kinds]
    columns = union_columns(kinds)
    tabs = [t for k in kinds for t in KIND_TABS[k]]
    layouts = header_layouts(sheet_rows, kinds).filter(~F.col("collision")).drop("collision", "colliding_columns")
    data = distinct_lines(sheet_rows, tabs).filter(F.col("row_no") >= 2)
    # Trim every cell once per line; columns then pick from the trimmed array.
    data = data.withColumn("cells", F.transform("cells", lambda c: F.coalesce(strip_ws(c), F.lit(""))))
    joined = data.join(layouts, ["workbook_id", "tab"])

    def cell(c: str) -> Column:
        p = F.col(f"_pos_{c}")
        return F.when(p > 0, F.coalesce(F.get(F.col("cells"), p - 1), F.lit(""))).otherwise(F.lit("")).alias(c)

    return joined.select(
        "workbook_id", "workbook", "tab", "page_type", "row_no",
        F.concat_ws("_", "workbook", "tab").alias("batch"), "kind", *[cell(c) for c in columns])


def conform(sheet_rows: DataFrame, kind: str = "MP_4") -> DataFrame:
    """Data lines of one sheet kind with provenance and the kind's canonical columns.

    A canonical column missing from a tab's header is ''. Unknown headers are dropped.
    Tabs whose headers collide are left out (see ``header_collisions``).
    """
    kind = kind_of_tab(kind)
    return conform_kinds(sheet_rows, [kind]).drop("kind")


def conform_headers(sheet_rows: DataFrame, tab: str = "MP_4") -> DataFrame:
    """``conform`` for one kind (named by one of its tabs)."""
    return conform(sheet_rows, tab)


def tab_routing(sheet_rows: DataFrame) -> DataFrame:
    """The tab to read for each workbook and sheet kind.

    Artist images prefer the retry tab, then ``image``, then ``Artist_image``. A
    retry tab whose only data line is the success note ('Upload...') means there
    is no work, and there is no fallback to a lower tab.
    """
    spark = sheet_rows.sparkSession
    routes = []
    kind_names = {"MP_3": "audio", "MP_4": "video", "Version_done": "versions", "Album_image": "album_image",
                  "Artist_wiki": "artist_wiki", "Album_wiki": "album_wiki", "Track_wiki": "track_wiki",
                  "S_11": "albums", "C_11": "contributions"}
    for kind, name in kind_names.items():
        routes.append((kind, name, 1))
    for pref, tab in enumerate(["Artist_image_cant_crawl", "image", "Artist_image"], start=1):
        routes.append((tab, "artist_image", pref))
    route_df = spark.createDataFrame(routes, "tab string, kind string, preference int")

    tabs = sheet_rows.select("workbook_id", "tab").distinct()
    chosen = (
        tabs.join(F.broadcast(route_df), "tab")
        .groupBy("workbook_id", "kind")
        .agg(F.min_by("tab", "preference").alias("tab"))
    )
    retry_lines = distinct_lines(sheet_rows, RETRY_TABS).filter(F.col("row_no") >= 2)
    retry_state = retry_lines.groupBy("workbook_id", "tab").agg(
        F.count("*").alias("n_lines"),
        F.max(strip_ws(F.get(F.col("cells"), 0))).alias("first_cell"),
    )
    out = chosen.join(retry_state, ["workbook_id", "tab"], "left")
    done = (
        F.col("tab").isin(RETRY_TABS)
        & F.coalesce(F.col("n_lines") == 1, F.lit(False))
        & F.coalesce(F.col("first_cell").startswith("Upload"), F.lit(False))
    )
    return out.select("workbook_id", "kind", "tab", (~done).alias("work"))


def union_workbooks(sheet_rows: DataFrame, kind: str = "MP_3") -> DataFrame:
    """One sheet kind stacked across all workbooks with provenance and priority, plus one
    'tab not found' row per workbook that lacks the tab."""
    kind = kind_of_tab(kind)
    columns = KIND_COLUMNS[kind]
    found = conform(sheet_rows, kind).select(
        "workbook_id", "workbook", "tab", "page_type", page_priority("page_type").alias("priority"), "row_no",
        F.lit("ok").alias("status"), *columns,
    )
    workbooks = sheet_rows.groupBy("workbook_id").agg(
        F.min("workbook").alias("workbook"), F.min("page_type").alias("page_type"),
        F.max(F.col("tab").isin(KIND_TABS[kind]).cast("int")).alias("has_tab"),
    )
    missing = workbooks.filter(F.col("has_tab") == 0).select(
        "workbook_id", "workbook", F.lit(kind).alias("tab"), "page_type",
        page_priority("page_type").alias("priority"), F.lit(None).cast("bigint").alias("row_no"),
        F.lit("tab not found").alias("status"), *[F.lit(None).cast("string").alias(c) for c in columns],
    )
    return found.unionByName(missing)


# Independent SQL (DuckDB dialect, tables as views under their names) for the scan and
# for conforming video lines; the tests compare the jobs with them.

_SQL_WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"


def _sql_trim(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _SQL_WS + "+|" + _SQL_WS + "+$', '', 'g')"


SHEET_SCAN_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM sheet_rows),
h AS (SELECT workbook_id, tab, cells AS hc FROM l WHERE row_no = 1),
d AS (SELECT * FROM l WHERE row_no >= 2)
SELECT d.workbook_id, d.tab, d.row_no, CAST(r.i AS INTEGER) AS col_no,
       coalesce({_sql_trim('h.hc[r.i]')}, '') AS header,
       coalesce({_sql_trim('d.cells[r.i]')}, '') AS value
FROM d JOIN h ON d.workbook_id = h.workbook_id AND d.tab = h.tab, range(1, len(h.hc) + 1) r(i)
"""

def _sql_canon(x: str) -> str:
    trimmed = "lower(" + _sql_trim(x) + ")"
    aliased = ("CASE " + trimmed + " " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in HEADER_ALIASES.items())
               + " ELSE " + trimmed + " END")
    safe = "regexp_replace(" + aliased + ", '[^\\p{L}\\p{N}_]+', '_', 'g')"
    return "CASE WHEN regexp_matches(" + safe + ", '^[0-9]') THEN '_' || " + safe + " ELSE " + safe + " END"


def conform_sql_ctes(kind: str, out: str) -> str:
    """SQL common table expressions (DuckDB) ending in ``out``: the conformed lines of one
    sheet kind, written independently of the DataFrame implementation."""
    columns = KIND_COLUMNS[kind]
    tabs = ", ".join(f"'{t}'" for t in KIND_TABS[kind])
    p = out + "_"
    pivot = ", ".join(f"coalesce(max(value) FILTER (WHERE name = '{c}'), '') AS {c}" for c in columns)
    return f"""
{p}l AS (SELECT DISTINCT * FROM sheet_rows WHERE tab IN ({tabs})),
{p}h AS (SELECT workbook_id, tab, cells AS hc FROM {p}l WHERE row_no = 1),
{p}n AS (SELECT h.workbook_id, h.tab, r.i AS pos, {_sql_canon("h.hc[r.i]")} AS name
         FROM {p}h h, range(1, len(h.hc) + 1) r(i)),
{p}bad AS (SELECT DISTINCT workbook_id, tab FROM {p}n
           WHERE name IN ({", ".join(f"'{c}'" for c in columns)})
           GROUP BY workbook_id, tab, name HAVING count(*) > 1),
{p}v AS (SELECT d.workbook_id, d.workbook, d.tab, d.page_type, d.row_no, n.name,
                coalesce({_sql_trim('d.cells[n.pos]')}, '') AS value
         FROM {p}l d JOIN {p}n n ON d.workbook_id = n.workbook_id AND d.tab = n.tab
         WHERE d.row_no >= 2
           AND NOT EXISTS (SELECT 1 FROM {p}bad b WHERE b.workbook_id = d.workbook_id AND b.tab = d.tab)),
{out} AS (SELECT workbook_id, workbook, tab, page_type, row_no, workbook || '_' || tab AS batch, {pivot}
          FROM {p}v GROUP BY workbook_id, workbook, tab, page_type, row_no)
"""


_MP4_CONFORM_CTES = conform_sql_ctes("MP_4", "conf")

CONFORM_HEADERS_SQL = "WITH " + _MP4_CONFORM_CTES + "SELECT * FROM conf"
