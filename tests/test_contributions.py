"""Resolving contribution lines, on a made-up batch per case."""

from __future__ import annotations

import json

from cadenza.operators.contributions import apply_contribution_review, resolve_contributions

HEADER = ["pre_valid", "itune_album_url", "track_title/track_num", "contribution_link", "content type", "06_id", "track_id", "similarity"]
URL = "https://musicstore.test/us/album/some-name/{}"
VIDEO = "https://clipsharer.test/watch?v=AAAAAAAAAA{}"

SHEET = "workbook_id string, workbook string, tab string, page_type string, row_no long, cells array<string>"
ALBUM = "id long, uuid string, valid short, external_id int"
BRIDGE = "album_uuid string, track_id string, disc_number short, track_number short"


def test_contributions_wait_until_every_album_crawl_is_right(spark):
    def tab(book: str, *lines: list[str]) -> list[tuple]:
        return [(book, book, "C_11", "Contribution", i, cells) for i, cells in enumerate([HEADER, *lines], 1)]

    sheets = tab("good", ["2024-02-01", URL.format(11), "2", VIDEO.format(1), "LYRIC_VIDEO"],
                 ["2024-02-01", URL.format(11), "9", VIDEO.format(1), "LYRIC_VIDEO"],
                 ["2024-02-01", "not found", "A title", VIDEO.format(1), "REJECT"],
                 ["2024-02-01", URL.format(11), "2", VIDEO.format(2), "STATIC_IMAGE_VIDEO"],
                 ["2024-01-01", URL.format(11), "2", VIDEO.format(1), "LYRIC_VIDEO", "old", "t9", "55"])
    sheets += tab("bad", ["2024-02-01", URL.format(11), "2", VIDEO.format(1), "LYRIC_VIDEO"],
                  ["2024-02-01", URL.format(12), "2", VIDEO.format(1), "LYRIC_VIDEO"])
    rows = spark.createDataFrame(sheets, SHEET)

    def crawl(book: str, album: int, parent: str, child: str, day: int = 2) -> list[tuple]:
        pic, key = f"{book}_C_11_2024-02-01", f"{book}{album}{day}"
        detail = f'{{"album_id": "{album}", "region": "us", "PIC": "{pic}"}}'
        when = f"2024-02-0{day} 00:00:00"
        return [("p" + key, "ALBUM_CRAWL", "u", 1, detail, f'{{"itunes_track_task_id": "c{key}"}}', parent, when, when),
                ("c" + key, "ALBUM_TRACK_CRAWL", "u", 1, detail, None, child, when, when)]

    tasks = spark.createDataFrame(
        crawl("good", 11, "incomplete", "incomplete", 1) + crawl("good", 11, "complete", "complete")
        + crawl("bad", 11, "complete", "complete") + crawl("bad", 12, "complete", "pending"),
        "id string, actionid string, objectid string, priority short, taskdetail string, ext string, status string, created_at string, updated_at string",
    ).selectExpr("* except (created_at, updated_at)", "created_at::timestamp_ntz", "updated_at::timestamp_ntz")
    albums = spark.createDataFrame([(1, "a1", 1, 11)], ALBUM)
    bridge = spark.createDataFrame([("a1", "t1", 1, 2)], BRIDGE)
    tracks = spark.createDataFrame([("t1", 1, "Quiet River", "Ann", 200_000)], "id string, valid short, title string, artist string, duration_ms int")
    media = spark.createDataFrame(
        [("m1", "t5", 1, "MP4_FULL", "YouTube", VIDEO.format(1), 1, '{"source": {"title": "Quiet River", "uploader": "x"}}', 200_000, "2024-01-01")],
        "id string, track_id string, valid short, format_id string, source_name string, source_uri string, is_video short, info string, duration_ms int, created_at string",
    ).selectExpr("* except (created_at)", "created_at::timestamp_ntz", "'' cdn", "'' file_name", "'{}' ext", "created_at::timestamp_ntz updated_at")
    fetched = spark.createDataFrame([(VIDEO.format(2), "Quiet River", "x", 900, "2024-01-01")],
                                    "url string, title string, uploader string, duration_s int, fetched_at string")
    found = {(r["workbook_id"], r["row_no"]): r for r in resolve_contributions(rows, tasks, albums, bridge, tracks, media, fetched).collect()}
    assert {k: (r["outcome"], r["track_id"], r["similarity"]) for k, r in found.items()} == {
        ("good", 2): ("resolved", "t1", 100), ("good", 3): ("no track", None, None), ("good", 4): ("no track", None, None),
        ("good", 5): ("resolved", "t1", 0),  # full audio whose length is far from the track's
        ("good", 6): ("kept", "t9", 55), ("bad", 2): ("waiting", None, None), ("bad", 3): ("waiting", None, None)}
    assert [found["good", 2][c] for c in ("parent_id", "parent_status", "child_id", "child_status")] == ["pgood112", "complete", "cgood112", "complete"]
    assert found["good", 6]["parent_id"] == "old" and found["bad", 3]["child_status"] == "pending"


def test_a_review_is_applied_to_all_contributions(spark):
    header = ["pre_valid", "itune_album_url", "track_title/track_num", "contribution_link", "content type", "pointlogsid", "track_id"]
    line = lambda number, kind, log, track="", day="2024-02-01": [day, URL.format(11), number, VIDEO.format(1), kind, log, track]
    cells = [header, line("2", "LIVE_VIDEO", "found"), line("2", "REJECT", "found"), line("9", "LIVE_VIDEO", "lost", "t9"),
             line("9", "REJECT: blurred", "bad"), line("2", "LIVE_VIDEO", "old", day="2024-01-01")]
    rows = spark.createDataFrame([("w", "w", "C_11", "Contribution", i, c) for i, c in enumerate(cells, 1)], SHEET)
    detail = '{"album_id": "11", "region": "us", "PIC": "w_C_11_2024-02-01"}'
    tasks = spark.createDataFrame(
        [("p", "ALBUM_CRAWL", "u", 1, detail, '{"itunes_track_task_id": "c"}', "complete"), ("c", "ALBUM_TRACK_CRAWL", "u", 1, detail, None, "complete")],
        "id string, actionid string, objectid string, priority short, taskdetail string, ext string, status string",
    ).selectExpr("*", "timestamp_ntz '2024-02-01' created_at", "timestamp_ntz '2024-02-01' updated_at")
    albums = spark.createDataFrame([(1, "a1", 1, 11)], ALBUM)
    bridge = spark.createDataFrame([("a1", "t1", 1, 2)], BRIDGE)
    tracks = spark.createDataFrame([("t1", 1, "Quiet River", "Ann", 200_000)], "id string, valid short, title string, artist string, duration_ms int")
    logs = spark.createDataFrame([(i, 0, "stored", '{"note": "x"}') for i in ("found", "lost", "bad", "old", "none")],
                                 "id string, valid short, target_id string, verified_info string")
    first = {r["pointlog_id"]: r for r in apply_contribution_review(rows, logs, tasks, albums, bridge, tracks).collect()}
    assert {k: (r["verdict"], r["valid"], r["target_id"]) for k, r in first.items()} == {
        "found": ("accept", 1, "t1"), "lost": ("unchanged", 0, "stored"), "bad": ("reject", -2, "stored"),
        "old": (None, 0, "stored"), "none": (None, 0, "stored")}
    assert json.loads(first["found"]["verified_info"]) == {
        "note": "x", "PIC": "w_C_11_2024-02-01", "when_exists": "keep both", "youtube_url": VIDEO.format(1), "data_source_format_id": "MP4_LIVE"}
    after = spark.createDataFrame([(k, r["valid"], r["target_id"], r["verified_info"]) for k, r in first.items()], logs.schema)
    again = apply_contribution_review(rows, after, tasks, albums, bridge, tracks).collect()
    assert {r["pointlog_id"]: r for r in again} == first
