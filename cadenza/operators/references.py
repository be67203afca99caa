"""Where catalog records are used: media ids in JSON documents, and artists of store albums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import not_blank, strip_ws


def mentioned_ids(text: Column, alphabet: list[str], lengths: list[int]) -> Column:
    """Every substring of ``text`` that has one of the ``lengths`` and only characters of the ``alphabet``."""
    letters = "".join(f"\\x{{{ord(letter):X}}}" for letter in alphabet)
    runs = F.regexp_extract_all(text, F.lit(f"[{letters}]{{{min(lengths)},}}"), F.lit(0))
    windows = lambda run, n: F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.length(run) - n + 1, F.lit(1))), lambda i: i + n <= F.length(run) + 1), lambda i: F.substr(run, i, n))
    return F.array_distinct(F.flatten(F.transform(runs, lambda run: F.flatten(
        F.transform(F.array(*[F.lit(n) for n in lengths]), lambda n: windows(run, n))))))


def media_references(datasources: DataFrame, documents: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Every document that holds a media row's id anywhere in its text, one row per media row and document.

    ``documents`` maps a collection's name to its table, id column and text column. Ids can only
    stand where a text has a long enough run of the characters that ids consist of. The pieces of
    id length in these runs, for hexadecimal ids mostly the ids themselves, are joined with the
    ids. That finds what a search of every text for every id would.
    """
    media = datasources.where(not_blank("id")).select(F.col("id").alias("media_id"), "valid")
    # Bounded by the characters there are and by the longest id.
    alphabet = sorted(r[0] for r in media.select(F.explode(F.split("media_id", ""))).distinct().collect() if r[0])
    lengths = sorted(r[0] for r in media.select(F.length("media_id")).distinct().collect())
    if not lengths:
        return media.selectExpr("media_id", "'' AS collection", "'' AS document_id", "valid")
    parts = [table.where(F.col(text).isNotNull()).select(
        F.lit(name).alias("collection"), F.col(key).cast("string").alias("document_id"),
        F.explode(mentioned_ids(F.col(text), alphabet, lengths)).alias("media_id")) for name, (table, key, text) in documents.items()]
    return reduce(DataFrame.unionByName, parts).join(media, "media_id").select("media_id", "collection", "document_id", "valid").distinct()


def album_artists(albums: DataFrame, artists: DataFrame, external_ids: DataFrame | None = None) -> DataFrame:
    """The live artists who carry the artist name of each album that has one of the store ids in
    ``external_ids`` (column ``external_id``; default: any). Case and outer white space don't matter.

    Whether an album is live decides only about its artists, so a dead album stays, without artist.
    """
    wanted = albums.where("external_id is not null")
    if external_ids is not None:
        wanted = wanted.join(external_ids.select("external_id").distinct(), "external_id", "left_semi")
    name = lambda column: F.lower(strip_ws(column))
    left = wanted.select(F.col("id").alias("album_id"), F.col("uuid").alias("album_uuid"), "external_id", "valid", name("artist").alias("_wanted"))
    live = artists.where("valid = 1").select(F.col("uuid").alias("artist_uuid"), F.col("name").alias("artist_name"), name("name").alias("_name"))
    joined = left.join(live.where(not_blank("_name")), (left["_wanted"] == live["_name"]) & (left["valid"] == 1), "left")
    return joined.select("album_id", "album_uuid", "external_id", "artist_uuid", "artist_name")


# Independent SQL (DuckDB dialect, tables as views under their names) stating the results.

MEDIA_REFERENCES_SQL = """
WITH documents AS (
  SELECT 'crawlingtasks.taskdetail' AS collection, id, taskdetail AS text FROM crawlingtasks
  UNION ALL SELECT 'crawlingtasks.ext', id, ext FROM crawlingtasks
  UNION ALL SELECT 'datasources.info', id, info FROM datasources
  UNION ALL SELECT 'datasources.ext', id, ext FROM datasources
  UNION ALL SELECT 'pointlogs.info', id, info FROM pointlogs
  UNION ALL SELECT 'pointlogs.verified_info', id, verified_info FROM pointlogs
  UNION ALL SELECT 'pointlogs.ext', id, ext FROM pointlogs
  UNION ALL SELECT 'tracks.info', id, info FROM tracks
  UNION ALL SELECT 'albums.info', CAST(id AS VARCHAR), info FROM albums)
SELECT DISTINCT m.id, collection, d.id, valid FROM datasources m JOIN documents d ON contains(d.text, m.id) WHERE m.id <> ''
"""

ALBUM_ARTISTS_SQL = """
WITH space AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) AS s)
SELECT b.id, b.uuid, external_id, a.uuid, a.name
FROM space, albums b LEFT JOIN (SELECT a.*, lower(trim(name, s)) AS key FROM artists a, space) a
  ON b.valid = 1 AND a.valid = 1 AND a.key <> '' AND a.key = lower(trim(b.artist, s))
WHERE external_id IS NOT NULL
"""
