"""Store albums from stored responses and pages, made up for the tests."""

from __future__ import annotations

import json

import pytest

from cadenza.functions.html import Mark, read_page
from cadenza.operators import store
from cadenza.plans.catalog import run_store_album_import

MARKS = {"title": Mark("title"), "name": Mark(element_id="n"), "songs": Mark("div", css_class="song big")}


@pytest.mark.parametrize(("html", "expected"), [
    ("<title> A &amp; B &lt;live&gt; </title><h1 id=n>Été</h1>", (["A & B <live>"], ["Été"], [])),
    ('<div class="big song">one <div>and</div> more</div>outside<div class="song">small</div>', ([], [], ["one and more"])),
    ('<div class="song big">one<div class="song big">two<p>three', ([], [], ["one", "twothree"])),  # end tags missing
    ("<TITLE></TITLE><p id='n'> \n</p></div></div>", ([None], [None], [])),
    ("<title>cut off", (["cut off"], [], [])),
    ("no page < at all", ([], [], [])), ("", ([], [], [])), (None, ([], [], [])),
])
def test_marked_elements(html, expected):
    assert tuple(read_page(html, MARKS).values()) == expected


ALBUM = {"wrapperType": "collection", "collectionCensoredName": "Night & Day", "artistName": "Ana"}
TRACK = {"wrapperType": "track", "trackCensoredName": " First ", "artistName": "Ana, Bo"}
OTHER = {"wrapperType": "video", "trackCensoredName": "Second", "artistName": None}
PAGE = ('<title>t</title><h1 id="page-container__first-linked-element"> Night </h1><div class="product-creator typography-large-title">Ana</div>'
        '<div class="songs-list-row__song-name">One</div><div class="songs-list-row__song-name"> </div>')


def answer(*entries: dict) -> str:
    return json.dumps({"resultCount": len(entries), "results": entries})


def test_albums_come_from_the_response_else_the_page(spark, tmp_path):
    responses = {
        "good": answer(ALBUM, TRACK, OTHER), "late album": answer(TRACK, ALBUM), "no tracks": answer(ALBUM), "no album": answer(TRACK),
        "cut": answer(ALBUM, TRACK)[:-20], "nothing": None, "untitled": "[]", "no page": "{}", "no songs": answer()}
    pages = {name: PAGE for name in ("good", "no tracks", "no album", "cut", "nothing")} | {
        "untitled": PAGE.replace("title>", "b>"), "no songs": "<title></title>", "never looked up": PAGE}
    table = lambda rows, name: spark.createDataFrame([(key, "us", value) for key, value in rows.items()], f"album_id string, region string, {name} string")
    table(responses, "response").write.parquet(str(tmp_path / "responses"))
    table(pages, "html").write.parquet(str(tmp_path / "pages"))
    written = run_store_album_import(spark, str(tmp_path / "responses"), str(tmp_path / "pages"), str(tmp_path / "out"))
    found = {}
    for r in spark.read.parquet(written["albums"]).orderBy("album_id", "position").collect():
        found.setdefault(r["album_id"], []).append(tuple(r[2:]))
    from_page = [("page", "Night", "Ana", 1, "One", "Ana"), ("page", "Night", "Ana", 2, None, "Ana")]
    none = [("none", None, None, None, None, None)]
    assert found == {
        "good": [("lookup", "Night & Day", "Ana", 1, " First ", "Ana, Bo"), ("lookup", "Night & Day", "Ana", 2, "Second", None)],
        "late album": [("lookup", "Night & Day", "Ana", 1, " First ", "Ana, Bo")],
        "no tracks": from_page, "no album": from_page, "cut": from_page, "nothing": from_page,
        "untitled": none, "no page": none, "no songs": [("page", None, None, None, None, None)]}
    problems = {r["album_id"]: r["problem"] for r in spark.read.parquet(written["problems"]).collect()}
    assert problems == {
        "no tracks": "no track entry", "no album": "no album entry", "cut": "malformed response", "nothing": "no response",
        "untitled": problems["untitled"], "no page": "no album entry", "no songs": "no album entry"}


def test_pages_of_albums_with_a_usable_response_are_not_read(spark, monkeypatch):
    payloads = store.album_payloads(spark.createDataFrame([("1", None, answer(ALBUM, TRACK))], "album_id string, region string, response string"))
    monkeypatch.setitem(store.PAGE_MARKS, "tracks", None)  # parsing any page would fail
    pages = spark.createDataFrame([("1", None, PAGE)], "album_id string, region string, html string")
    assert [r["source"] for r in store.import_albums(payloads, pages).collect()] == ["lookup"]
