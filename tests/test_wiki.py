"""Applying wiki worksheets to albums and tracks. All sheet lines are made up for the test."""

from __future__ import annotations

import json

import pytest

from cadenza.operators import wiki

SHEET = "workbook_id string, workbook string, tab string, page_type string, row_no long, cells array<string>"
LINK = "https://en.wikinfo.test/"


@pytest.fixture
def requests(spark):
    def tab(book: str, name: str, key: str, *lines: list[str]) -> list[tuple]:
        header = [key, "memo", "url_to_add", "content_to_add", "assignee"]
        return [(book, book, name, "TopAlbum", i, cells) for i, cells in enumerate([header, *lines], 1)]

    rows = tab("w1", "Album_wiki", "uuid",
               ["a1", "Added", LINK + "First", "About It"],
               ["a1", "added", LINK + "Second", "later line"],
               ["a2", "not ok", "None", "none"],
               ["A3", "added", LINK + "x", "another case of the id"],
               ["a4", "added", LINK + "x", ""],  # albums need a text
               ["a5", "ok", "", ""],
               ["a6", "not found", "none", "none"])
    rows += tab("w2", "Track_wiki", "id",
                ["t1", "not ok", LINK.upper() + "Tune", ""],
                ["t2", "added", "https://elsewhere.test/", "x"],
                ["t3", "whatever", "", "", "no need to check"],
                ["a1", "added", LINK + "y", "an album's id among tracks"])
    return wiki.wiki_requests(spark.createDataFrame(rows, SHEET))


def applied(records, key, changes):
    return {r[key]: (r.applied, r.info) for r in wiki.with_wiki_changes(records, key, changes).collect()}


def test_first_allowed_line_of_a_subject_is_applied(spark, requests):
    changes = wiki.first_changes(requests)
    stored = '{"genre": "folk", "none": null, "wiki_url": "old", "wiki": {"brief": "old", "lang": "en"}}'
    albums = spark.createDataFrame([(f"a{i}", stored) for i in range(1, 7)], "uuid string, info string")
    got = applied(albums, "uuid", changes.where("kind = 'album'"))
    assert {k: v[0] for k, v in got.items()} == {"a1": True, "a2": True, "a3": False, "a4": False, "a5": False, "a6": False}
    assert json.loads(got["a1"][1]) == {"genre": "folk", "none": None, "wiki_url": LINK + "First", "wiki": {"brief": "About It", "lang": "en"}}
    assert json.loads(got["a2"][1]) == {"genre": "folk", "none": None}
    assert {got[k][1] for k in ("a3", "a4", "a5", "a6")} == {stored}
    again = applied(spark.createDataFrame([(k, v[1]) for k, v in got.items()], albums.schema), "uuid", changes.where("kind = 'album'"))
    assert {k: json.loads(v[1]) for k, v in again.items()} == {k: json.loads(v[1]) for k, v in got.items()}


@pytest.mark.parametrize("stored, kept", [
    (None, {}), ("", {}), ("{broken", {}), ("[1]", {}), ('"text"', {}), ('{"wiki": "{\\"a\\": 1}"}', {}), ('{"wiki": null, "b": 1.5}', {"b": 1.5}),
    ('{"b": 1, "b": 2}', {"b": 2})])
def test_what_is_no_object_counts_as_an_empty_one(spark, requests, stored, kept):
    changes = wiki.first_changes(requests).where("kind = 'track'")
    found = applied(spark.createDataFrame([("t1", stored), ("t2", stored)], "id string, info string"), "id", changes)
    assert json.loads(found["t1"][1]) == kept | {"wiki_url": LINK.upper() + "Tune", "wiki": {"brief": ""}}
    assert found["t2"] == (False, stored)


def test_lines_that_change_nothing_are_reported(spark, requests):
    albums = spark.createDataFrame([("a1",), ("a2",), ("a3",)], "uuid string")
    tracks = spark.createDataFrame([("t1",)], "id string")
    assert sorted((r.kind, r.key, r.reason) for r in wiki.unapplied_lines(requests, albums, tracks).collect()) == [
        ("album", "A3", "not found"), ("album", "a4", "not allowed"), ("track", "a1", "not found"), ("track", "t2", "not allowed")]
