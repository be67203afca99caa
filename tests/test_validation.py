"""Truth tables of the worksheet rule sets: each allowed shape passes, near misses fail."""

from __future__ import annotations

from cadenza.operators import validation as V
from sheets_fixture import URL, frame, line

MP4 = ["track_id", "memo", "mp4_link", "url_to_add", "checking_mp4", "already_existed", "is_released", "verified",
       "assignee"]
MP3 = ["track_id", "memo", "mp3_link", "url_to_add", "type", "checking_mp3", "already_existed", "is_released",
       "assignee"]


def failing_rows(spark, fn, tab, header, lines, page):
    rows = [line("w", tab, 1, header, page=page)] + [line("w", tab, i + 2, c, page=page) for i, c in enumerate(lines)]
    return sorted(r.row_no for r in fn(frame(spark, rows)).collect())


def test_video_top_single_shapes(spark):
    lines = [
        ["t", "added", "", URL, "TRUE"],            # added, 43, due: pass
        ["t", "not found", "", "", "TRUE"],         # not found, blank, due: pass
        ["t", "", "", "", ""],                      # blank, not due: pass
        ["t", "added", "", URL[:-1], "TRUE"],       # 42 characters: fail
        ["t", "added", "", URL, ""],                # not due: fail
        ["", "added", "", URL, "TRUE"],             # no key: fail
        ["t", "Added", "", URL, "TRUE"],            # case matters: fail
        ["t", "", "", "", "TRUE"],                  # blank but due: fail
    ]
    assert failing_rows(spark, V.validate_video, "MP_4", MP4, lines, "TopSingle") == [5, 6, 7, 8, 9]


def test_video_new_classic_needs_verified_null(spark):
    lines = [["t", "added", "", URL, "TRUE", "", "TRUE", "null"], ["t", "added", "", URL, "TRUE", "", "TRUE", "x"]]
    assert failing_rows(spark, V.validate_video, "MP_4", MP4, lines, "NewClassic") == [3]


def test_video_artist_page_and_waiver_and_unknown_page(spark):
    lines = [["t", "ok", "", ""], ["t", "not ok", "", URL], ["t", "not ok", "", "none"], ["", "junk", "", "", "", "",
             "", "", "no need to check"], ["t", "ok", "", URL]]
    assert failing_rows(spark, V.validate_video, "MP_4", MP4, lines, "ArtistPage") == [6]
    assert failing_rows(spark, V.validate_video, "MP_4", MP4, [["t", "", "", ""]], "Mystery") == [2]


def test_audio_type_rule_ignores_case(spark):
    lines = [["t", "added", "", URL, "D", "TRUE", "null"], ["t", "added", "", URL, "x", "TRUE", "null"],
             ["t", "", "", "", "", "", ""], ["t", "", "", "", "c", "", ""]]
    assert failing_rows(spark, V.validate_audio, "MP_3", MP3, lines, "TopAlbum") == [3, 5]


def test_versions_years(spark):
    header = ["track_id", "remix_url", "remix_artist", "live_url", "live_venue", "live_year"]
    lines = [["t", "", "", URL, "Hall", "1949"], ["t", "", "", URL, "Hall", "1950"], ["t", "", "", URL, "Hall", "abc"],
             ["t", URL, "", "", "", ""], ["t", "", "", "", "", "2000"]]
    rows = [line("w", "Version_done", 1, header)] + [line("w", "Version_done", i + 2, c) for i, c in enumerate(lines)]
    out = {r.row_no: r.track_id for r in V.validate_versions(frame(spark, rows)).collect()}
    assert sorted(out) == [2, 5, 6] and out[2] == "T"


def test_images_and_album_urls(spark):
    img = [["u", "ok", ""], ["u", "added", "http://x"], ["u", "not found", "none"], ["u", "Added", "http://y"]]
    rows = [line("w", "Album_image", 1, ["uuid", "memo", "url_to_add"])] + [
        line("w", "Album_image", i + 2, c) for i, c in enumerate(img)] + [
        line("w", "Artist_image", 1, ["uuid", "memo", "url_to_add"]), line("w", "Artist_image", 2, ["u", "not found", "none"])]
    got = sorted((r.tab, r.row_no) for r in V.validate_images(frame(spark, rows)).collect())
    assert got == [("Artist_image", 2)]
    s11 = [line("w", "S_11", 1, ["itunes_album_link"]), line("w", "S_11", 2, ["not found"]),
           line("w", "S_11", 3, ["https://musicstore.test/us/album/x/1"]), line("w", "S_11", 4, [""]),
           line("w", "S_11", 5, ["https://musicstore.test/gb/album/x/1"])]
    assert sorted(r.row_no for r in V.validate_album_urls(frame(spark, s11)).collect()) == [4, 5]


def test_workbook_report_statuses(spark):
    rows = [line("w", "MP_4", 1, MP4), line("w", "MP_4", 2, ["t1", "added", "", "bad", "TRUE"]),
            line("w", "MP_3", 1, MP3), line("w", "MP_3", 2, ["t2", "", "", "", "", "", "", ""])]
    got = {r.tab: (r.status, r.n_failed, list(r.failed_keys), r.workbook_ok)
           for r in V.workbook_check_report(frame(spark, rows)).collect()}
    assert got["MP_4"] == ("not ok", 1, ["t1"], False)
    assert got["MP_3"] == ("ok", 0, [], False)
    assert got["Album_wiki"][0] == "tab not found"
