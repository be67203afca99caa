"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (Unicode white space plus the
# ASCII information separators), as a Java regex class.
_WS_CLASS = (
    r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TRIM_PATTERN = rf"^{_WS_CLASS}+|{_WS_CLASS}+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove all Unicode white space at both ends; inner text and case are kept."""
    return F.regexp_replace(col_(c), _TRIM_PATTERN, "")


def is_blank(c) -> Column:
    """True for NULL or ''. Sheet cells are already trimmed."""
    return F.coalesce(col_(c) == F.lit(""), F.lit(True))


def not_blank(c) -> Column:
    return ~is_blank(c)


def truth(c: Column) -> Column:
    """Two-valued logic: a NULL predicate counts as false."""
    return F.coalesce(c, F.lit(False))


def json_str(c, path: str) -> Column:
    """Text of a JSON path; string values come unquoted, malformed JSON gives NULL."""
    return F.get_json_object(col_(c), path)


# Cells an editor writes instead of an album link.
ALBUM_URL_PLACEHOLDERS = ["", "None", "none", "not found", "non", "nan", "Itunes_Album_Link"]


def album_id_from_url(c) -> Column:
    """Store album id: the text after the last '/' up to the first '?'."""
    url = col_(c)
    value = F.substring_index(F.substring_index(url, "/", -1), "?", 1)
    return F.when(url.isNull() | url.isin(ALBUM_URL_PLACEHOLDERS), F.lit(None)).otherwise(value)


def region_from_url(c) -> Column:
    """Store region: the fourth '/'-separated piece of the album link."""
    url = col_(c)
    value = F.get(F.split(url, "/"), 3)
    return F.when(url.isNull() | url.isin(ALBUM_URL_PLACEHOLDERS), F.lit(None)).otherwise(value)


def hms_to_ms(c) -> Column:
    """'H:M:S' (three digit groups) to milliseconds; anything else gives NULL."""
    s = strip_ws(col_(c))
    pattern = r"^(\d+):(\d+):(\d+)$"
    h = F.regexp_extract(s, pattern, 1).try_cast("long")
    m = F.regexp_extract(s, pattern, 2).try_cast("long")
    sec = F.regexp_extract(s, pattern, 3).try_cast("long")
    total = h * F.lit(3600000) + m * F.lit(60000) + sec * F.lit(1000)
    return F.when(s.rlike(pattern), total).otherwise(F.lit(None).cast("long"))


def fourcc_codec(c) -> Column:
    """Four-character codec name from a little-endian packed integer; 0 gives NULL."""
    v = col_(c).cast("long")
    chars = [F.char(F.shiftright(v, 8 * i).bitwiseAND(F.lit(255))) for i in range(4)]
    return F.when(v.isNull() | (v == 0), F.lit(None)).otherwise(F.concat(*chars))


PAGE_PRIORITY = {
    # Crawl priority of a worksheet's page type.
    "TopSingle": 1999,
    "NewClassic": 1998,
    "Contribution": 1997,
    "ArtistPage": 1202,
    "TopAlbum": 999,
}


def page_priority(c) -> Column:
    """Crawl priority by page type; unknown types give NULL."""
    mapping = F.create_map(*[x for k, v in PAGE_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, col_(c)).cast("smallint")


def stable_id(*cols) -> Column:
    """Deterministic 32-hex id from business-key columns: reruns give the same id."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("\u001f", *parts), 256), 1, 32)


def micros(moment) -> Column:
    """Microseconds since 1970 of a time without zone."""
    value = F.col(moment) if isinstance(moment, str) else moment
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), value)


def from_micros(value) -> Column:
    """The time without zone so many microseconds after 1970."""
    return F.timestamp_add("MICROSECOND", F.col(value) if isinstance(value, str) else value, F.lit("1970-01-01").cast("timestamp_ntz"))
