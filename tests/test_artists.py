"""Media of artists found by name, against a plain loop over made-up releases."""

from __future__ import annotations

from cadenza.operators import catalog


def test_media_are_counted_per_requested_name(spark):
    releases = spark.createDataFrame([
        (1, "Song", "Ana Lopez", "Ana", "0:03:00"), (2, "song ", "ana lopez", "ana", "0:01:00"), (3, "Other", "Bo", "Bo & Ana", None),
        (4, "Gone", "Ana", "Ana", None), (5, None, None, "Xi", None)],
        "id long, track_title string, album_artist string, track_artist string, duration string")
    tracks = spark.createDataFrame([("t1", 1, "Song", "Ana"), ("t2", 1, "OTHER", "bo & ana"), ("t3", 0, "Gone", "Ana")],
                                   "id string, valid short, title string, artist string")
    media = [("m1", "t1", 1, "MP4_FULL", "YouTube"), ("m2", "t1", 1, "MP4_FULL", "youtube"), ("m3", "t1", 0, "MP4_FULL", "youtube"),
             ("m4", "t2", 1, "MP4_LIVE", "youtube"), ("m5", "t2", 1, "MP4_FULL", "other"), ("m6", "t2", 1, "MP4_FULL", "youtube"), ("m7", "t3", 1, "MP4_FULL", "youtube")]
    table = spark.createDataFrame(media, "id string, track_id string, valid short, format_id string, source_name string").selectExpr(
        "*", "concat('u/', id) AS source_uri", "CAST(NULL AS string) AS info", "CAST(NULL AS string) AS ext", "'c' AS cdn", "'f' AS file_name",
        "1 AS is_video", "1000 AS duration_ms", "now() AS created_at", "now() AS updated_at")
    names = spark.createDataFrame([("Ana",), ("Ana",), ("bo",), ("LOPEZ",), ("Q",), ("%",)], "name string")
    counts = {r["name"]: r["n_pairs"] for r in catalog.artist_media_counts(releases, tracks, table, names).collect()}
    assert counts == {"Ana": 3, "bo": 1, "LOPEZ": 2, "Q": 0, "%": 0}
    found = {(r["name"], r["media_id"]): r["release_duration_ms"] for r in catalog.artist_media(releases, tracks, table, names).collect()}
    assert found == {("Ana", "m1"): 180_000, ("Ana", "m2"): 180_000, ("Ana", "m6"): None, ("bo", "m6"): None, ("LOPEZ", "m1"): 180_000, ("LOPEZ", "m2"): 180_000}
