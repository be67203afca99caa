"""Where records are used, and checks of claims, on small tables made up for the tests."""

from __future__ import annotations

import random

from cadenza.operators import references


def test_references_equal_a_search_of_every_text(spark):
    drawn = random.Random(3)
    ids = ["".join(drawn.choices("0123456789abcdef", k=8)) for _ in range(30)] + ["a]b-^\\", "xx", "x", "", "é1", None]
    texts = [f'{{"{drawn.choice(ids)}": "pre{drawn.choice(ids)}{drawn.choice(ids)}.mp4", "n": [{i}' for i in range(60)]
    texts += [None, "", "xxx", ids[0] + ids[0], ids[1].upper(), ids[2][:-1], "A]B-^\\", "a]b-^\\a]b-^\\"]
    media = spark.createDataFrame([(key, i % 3 - 1) for i, key in enumerate(ids)], "id string, valid short")
    table = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    found = references.media_references(media, {"t.text": (table, "key", "text"), "t.again": (table.limit(0), "key", "text")})
    expected = {(key, "t.text", str(n), i % 3 - 1) for i, key in enumerate(ids) if key for n, text in enumerate(texts) if key in (text or "")}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert references.media_references(media.where("id is null"), {"t.text": (table, "key", "text")}).count() == 0


def test_dead_albums_and_unknown_artists_stay(spark):
    albums = spark.createDataFrame([
        (1, "u1", 1, " Ana ", 100), (2, "u2", 0, "Ana", 100), (3, "u3", 1, "Dead", 101), (4, "u4", 1, "Twin", 102), (5, "u5", 1, None, 103),
        (6, "u6", 1, "Ana", None), (7, "u7", 1, " ", 104)], "id long, uuid string, valid short, artist string, external_id int")
    artists = spark.createDataFrame([("a", 1, "ANA"), ("d", 0, "Dead"), ("t1", 1, "twin "), ("t2", 1, "Twin"), ("n", 1, None), ("b", 1, " "), ("x", 1, "Aná")],
                                    "uuid string, valid short, name string")
    rows = lambda found: sorted((r["album_id"], r["artist_uuid"] or "") for r in found.collect())
    every = [(1, "a"), (2, ""), (3, ""), (4, "t1"), (4, "t2"), (5, ""), (7, "")]
    assert rows(references.album_artists(albums, artists)) == every
    wanted = spark.createDataFrame([(100,), (100,), (104,), (999,), (None,)], "external_id int")
    assert rows(references.album_artists(albums, artists, wanted)) == [(1, "a"), (2, ""), (7, "")]
