"""Worksheet scanning, header conforming and tab routing on made-up lines."""

from __future__ import annotations

from cadenza.sources import sheets
from sheets_fixture import URL, frame, line

MP4_HEADER = ["TrackID ", "S12", "mp4_link", "URL to add", "checking_mp4", "already_existed", "is_released",
              "verified", "assignee", "note"]


def test_conform_matches_aliases_pads_short_lines_and_drops_copies(spark):
    rows = [
        line("w1", "MP_4", 1, MP4_HEADER),
        line("w1", "MP_4", 2, [" t1 ", "added", "", URL, "TRUE"]),
        line("w1", "MP_4", 2, [" t1 ", "added", "", URL, "TRUE"]),   # delivered twice
        line("w1", "MP_4", 3, ["t2", "ok", "", "", "TRUE", "null", "TRUE", "null", "ed", "x", "extra"]),
    ]
    out = sheets.conform(frame(spark, rows), "MP_4").orderBy("row_no").collect()
    assert [r.row_no for r in out] == [2, 3]
    assert out[0].track_id == "t1" and out[0].memo == "added" and out[0].url_to_add == URL
    assert out[0].verified == "" and out[0].assignee == ""
    assert out[1].assignee == "ed" and out[0].batch == "book_w1_MP_4"


def test_colliding_headers_leave_the_tab_out_and_are_reported(spark):
    rows = [line("w1", "MP_4", 1, ["track_id", "memo", "A12", "url_to_add"]), line("w1", "MP_4", 2, ["t", "a", "b", "c"]),
            line("w2", "MP_4", 1, ["track_id", "memo"]), line("w2", "MP_4", 2, ["t", "m"])]
    df = frame(spark, rows)
    assert [r.workbook_id for r in sheets.conform(df, "MP_4").collect()] == ["w2"]
    assert [tuple(r.colliding_columns) for r in sheets.header_collisions(df, "MP_4").collect()] == [("memo",)]


def test_sheet_scan_aligns_cells_to_header(spark):
    rows = [line("w1", "S_11", 1, [" a ", "b"]), line("w1", "S_11", 2, ["1"]), line("w2", "S_11", 2, ["orphan"])]
    out = sorted((r.row_no, r.col_no, r.header, r.value) for r in sheets.sheet_scan(frame(spark, rows)).collect())
    assert out == [(2, 1, "a", "1"), (2, 2, "b", "")]


def test_tab_routing_prefers_retry_tab_and_reads_success_note(spark):
    rows = [line("w1", "Artist_image", 1, ["uuid"]), line("w1", "image", 1, ["uuid"]),
            line("w1", "Artist_image_cant_crawl", 1, ["note"]),
            line("w1", "Artist_image_cant_crawl", 2, [" Upload successfully"]),
            line("w2", "image", 1, ["uuid"]), line("w2", "image", 2, ["u1"]), line("w2", "MP_3", 1, ["track_id"])]
    got = {(r.workbook_id, r.kind): (r.tab, r.work) for r in sheets.tab_routing(frame(spark, rows)).collect()}
    assert got[("w1", "artist_image")] == ("Artist_image_cant_crawl", False)
    assert got[("w2", "artist_image")] == ("image", True)
    assert got[("w2", "audio")] == ("MP_3", True)


def test_union_workbooks_reports_missing_tab(spark):
    rows = [line("w1", "MP_3", 1, ["track_id"]), line("w1", "MP_3", 2, ["t1"]),
            line("w2", "MP_4", 1, ["track_id"], page="NewClassic")]
    out = {r.workbook_id: r for r in sheets.union_workbooks(frame(spark, rows), "MP_3").collect()}
    assert out["w1"].status == "ok" and out["w1"].priority == 1999
    assert out["w2"].status == "tab not found" and out["w2"].row_no is None and out["w2"].priority == 1998
