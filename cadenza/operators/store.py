"""Albums and track lists from stored answers of the music store.

The store's lookup answers with a list of mixed entries, one for the album and one per track.
Where an answer is unusable, the album's stored web page is read instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.html import Mark, marked_texts

#: Fields of the lookup's entries.
ENTRIES = ("results array<struct<wrapperType string, collectionCensoredName string, trackCensoredName string, artistName string>>, "
           "malformed string")
#: Where an album page has its texts.
PAGE_MARKS = {
    "title": Mark("title"),
    "album_title": Mark(element_id="page-container__first-linked-element"),
    "album_artist": Mark("div", css_class="product-creator typography-large-title"),
    "tracks": Mark("div", css_class="songs-list-row__song-name"),
}
ALBUM = ["album_id", "region"]


def album_payloads(responses: DataFrame) -> DataFrame:
    """Each stored lookup (``album_id``, ``region``, ``response``) with its album's title and artist
    and its ``tracks`` in order. ``problem`` says why a response is unusable; it is null for those
    that have both an album and a track entry."""
    found = responses.select(*ALBUM, "response", F.from_json("response", ENTRIES, {"columnNameOfCorruptRecord": "malformed"}).alias("found"))
    entries = F.coalesce("found.results", F.array())
    albums = F.filter(entries, lambda entry: entry["wrapperType"] == "collection")
    problem = (F.when(F.col("response").isNull(), "no response").when(F.col("found.malformed").isNotNull(), "malformed response")
               .when(F.size(albums) == 0, "no album entry")
               .when(~F.exists(entries, lambda entry: F.coalesce(entry["wrapperType"] == "track", F.lit(False))), "no track entry"))
    tracks = F.transform(F.filter(entries, lambda entry: ~entry["wrapperType"].eqNullSafe(F.lit("collection"))), lambda entry: F.struct(
        entry["trackCensoredName"].alias("track_title"), entry["artistName"].alias("track_artist")))
    album = F.get(albums, 0)
    return found.select(*ALBUM, problem.alias("problem"), album["collectionCensoredName"].alias("album_title"),
                        album["artistName"].alias("album_artist"), tracks.alias("tracks"))


def album_pages(pages: DataFrame) -> DataFrame:
    """Title, artist and tracks on each stored album page (``album_id``, ``region``, ``html``) that has
    a title element. Tracks have the album's artist."""
    found = pages.select(*ALBUM, marked_texts(F.col("html"), PAGE_MARKS).alias("found")).where(F.size("found.title") > 0)
    artist = F.get("found.album_artist", 0)
    return found.select(*ALBUM, F.get("found.album_title", 0).alias("album_title"), artist.alias("album_artist"), F.transform(
        "found.tracks", lambda title: F.struct(title.alias("track_title"), artist.alias("track_artist"))).alias("tracks"))


def import_albums(payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per track of every album in ``payloads`` (from ``album_payloads``), with the ``source`` it
    comes from: 'lookup', else 'page'. An album without tracks gives one row without position, and
    one with neither a usable response nor a usable page has source 'none'.

    Only pages of albums without a usable response are parsed.
    """
    usable = payloads.where("problem is null").withColumn("source", F.lit("lookup")).drop("problem")
    rest = payloads.where("problem is not null").select(*ALBUM)
    same = lambda a, b: a["album_id"].eqNullSafe(b["album_id"]) & a["region"].eqNullSafe(b["region"])
    read = album_pages(pages.join(rest, same(pages, rest), "left_semi")).withColumn("source", F.lit("page"))
    found = rest.join(read, same(rest, read), "left").select(
        rest["album_id"], rest["region"], "album_title", "album_artist", "tracks", F.coalesce("source", F.lit("none")).alias("source"))
    return usable.unionByName(found).select(*ALBUM, "source", "album_title", "album_artist", F.posexplode_outer("tracks").alias("place", "track")).select(
        *ALBUM, "source", "album_title", "album_artist", (F.col("place") + 1).alias("position"), "track.track_title", "track.track_artist")
