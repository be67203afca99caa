"""Task generation, gating, payloads and change scripts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cadenza.operators import tasks as T
from sheets_fixture import URL, frame, line

MP3 = ["track_id", "memo", "mp3_link", "url_to_add", "type", "checking_mp3", "already_existed", "is_released",
       "assignee"]
MP4 = ["track_id", "memo", "mp4_link", "url_to_add", "checking_mp4", "already_existed", "is_released", "verified",
       "assignee"]


def test_audio_not_ok_with_type_d_gives_full_audio_replace_and_lyric_skip(spark):
    rows = [line("w", "MP_3", 1, MP3, page="ArtistPage"),
            # 'not ok' passes the audio rules only under the waiver.
            line("w", "MP_3", 2, ["t1", "not ok", "old", URL, "D", "", "", "", "no need to check"], page="ArtistPage"),
            line("w", "MP_3", 3, ["t2", "added", "", URL, "z"], page="ArtistPage")]
    got = sorted((r.track_id, r.format_id, r.when_exists, r.priority)
                 for r in T.audio_sheet_tasks(frame(spark, rows)).collect())
    assert got == [("t1", "MP3_FULL", "replace", 1202), ("t1", "MP4_LYRIC", "skip", 1202),
                   ("t2", "MP3_FULL", "skip", 1202), ("t2", "MP4_STATIC", "skip", 1202)]


def test_video_batch_is_gated_when_a_line_fails(spark):
    good = [line("a", "MP_4", 1, MP4), line("a", "MP_4", 2, ["t1", "added", "", URL, "TRUE"]),
            line("a", "MP_4", 3, ["t1", "added", "", URL, "TRUE"])]
    bad = [line("b", "MP_4", 1, MP4), line("b", "MP_4", 2, ["t9", "added", "", URL, "TRUE"]),
           line("b", "MP_4", 3, ["t9", "added", "", "short", "TRUE"])]
    out = T.video_sheet_tasks(frame(spark, good + bad)).collect()
    assert [(r.batch, r.track_id, r.when_exists) for r in out] == [("book_a_MP_4", "t1", "skip")]
    again = T.video_sheet_tasks(frame(spark, good + bad)).collect()
    assert out[0].task_id == again[0].task_id


def test_json_set_keeps_other_keys_and_types(spark):
    # Made-up payloads for the test.
    df = spark.createDataFrame([('{"a": 1.5, "b": {"x": [1, 2]}, "PIC": "old", "t": true}',), (None,), ("[1]",)],
                               "v string")
    out = [json.loads(r.j) for r in df.select(T.json_set(F.col("v"), {"PIC": F.lit("new")}).alias("j")).collect()]
    assert out[0] == {"a": 1.5, "b": {"x": [1, 2]}, "PIC": "new", "t": True}
    assert out[1] == {"PIC": "new"} and out[2] == {"PIC": "new"}


def test_change_script_escapes_and_round_trips(spark):
    tasks = spark.createDataFrame([("id'1", "tr\\ack", "https://x/?a='b'", "MP4_FULL", "skip", 1999, "bat'ch")],
                                  "task_id string, track_id string, youtube_url string, format_id string, "
                                  "when_exists string, priority int, batch string")
    stmt = T.change_script(tasks).first().statement
    assert stmt.startswith("INSERT INTO crawlingtasks (id, actionid, objectid, taskdetail, priority) VALUES (")
    import duckdb
    con = duckdb.connect()
    con.execute("CREATE TABLE crawlingtasks (id VARCHAR, actionid VARCHAR, objectid VARCHAR, taskdetail VARCHAR, "
                "priority INTEGER)")
    con.execute(stmt.replace("\\\\", "\\"))
    row = con.execute("SELECT * FROM crawlingtasks").fetchone()
    assert row[0] == "id'1" and row[2] == "tr\\ack" and row[4] == 1999
    assert json.loads(row[3]) == {"when_exists": "skip", "youtube_url": "https://x/?a='b'",
                                  "data_source_format_id": "MP4_FULL", "PIC": "bat'ch"}


def test_video_payloads_reject_remix_and_need_place_or_year(spark):
    header = ["track_id", "remix_url", "remix_artist", "live_url", "live_venue", "live_year"]
    rows = [line("w", "Version_done", 1, header), line("w", "Version_done", 2, ["t", URL, "dj", URL, "", "0"]),
            line("w", "Version_done", 3, ["t", "", "", URL, "Hall", ""])]
    got = {(r.row_no, r.format_id): (r.reject_reason, r.payload) for r in T.video_task_payloads(frame(spark, rows)).collect()}
    assert got[(2, "MP4_REMIX")][0] == "unsupported format"
    assert got[(2, "MP4_LIVE")][0] == "missing place or year"
    assert got[(3, "MP4_LIVE")][0] is None and json.loads(got[(3, "MP4_LIVE")][1])["concert_live_name"] == "Hall"
