"""Closing a wiki round: the links and texts that editors entered in worksheets go into the
``info`` documents of albums and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import truth
from cadenza.operators.tasks import json_drop, json_members, json_set
from cadenza.operators.validation import WIKI_PREFIX, lowered, wiki_allowed, wiki_lines
from cadenza.sources.sheets import LINE_KEY


def wiki_requests(sheet_rows: DataFrame) -> DataFrame:
    """Album and track wiki lines with their subject (``kind`` and ``key``), whether their shape is
    ``allowed``, and the ``change`` they ask for: 'set' a link and text, 'remove' them, or null."""
    lines = wiki_lines(sheet_rows, ["Album_wiki", "Track_wiki"])
    memo, url = lowered("memo"), lowered("url_to_add")
    change = (F.when(memo.isin("added", "not ok") & url.startswith(WIKI_PREFIX), "set")
              .when((memo == "not ok") & (url == "none"), "remove"))
    return lines.select(
        *LINE_KEY, F.when(F.col("_album"), "album").otherwise("track").alias("kind"), "key",
        truth(wiki_allowed("key", F.col("_album"), lowered)).alias("allowed"), change.alias("change"), "url_to_add", "content_to_add")


def first_changes(requests: DataFrame) -> DataFrame:
    """The change to make per subject: that of its first allowed line that asks for one."""
    first = F.min(F.struct(*LINE_KEY, "change", "url_to_add", "content_to_add")).alias("_first")
    return requests.where("allowed and change is not null").groupBy("kind", "key").agg(first).select(
        "kind", "key", "_first.change", "_first.url_to_add", "_first.content_to_add")


def with_wiki_changes(records: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """All ``records`` with their ``info`` after the changes, and whether one was ``applied``.

    ``changes`` has one row per ``key``, matched exactly. Other keys of ``info`` and of its ``wiki``
    keep their values. Making the same changes again alters nothing.
    """
    asked = changes.select(F.col("key").alias("_key"), F.struct("change", "url_to_add", "content_to_add").alias("_asked"))
    info = F.col("info")
    wiki = F.to_json(F.try_element_at(json_members(info), F.lit("wiki")))
    filled = json_set(info, {"wiki_url": F.col("_asked.url_to_add"),
                             "wiki": F.parse_json(json_set(wiki, {"brief": F.col("_asked.content_to_add")}))})
    after = (F.when(F.col("_asked.change") == "set", filled)
             .when(F.col("_asked.change") == "remove", json_drop(info, ["wiki_url", "wiki"])).otherwise(info))
    return records.join(asked, records[key] == F.col("_key"), "left").withColumns(
        {"info": after, "applied": F.col("_asked").isNotNull()}).select(*records.columns, "applied")


def unapplied_lines(requests: DataFrame, albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Lines that change nothing though they should: of a shape that is not allowed, or asking for
    a change of an album or track that does not exist."""
    known = albums.select(F.lit("album").alias("kind"), F.col("uuid").alias("key")).union(
        tracks.select(F.lit("track"), "id")).distinct()
    columns = [*LINE_KEY, "kind", "key"]
    lost = requests.where("allowed and change is not null").join(known, ["kind", "key"], "left_anti")
    return requests.where("not allowed").select(*columns, F.lit("not allowed").alias("reason")).unionByName(
        lost.select(*columns, F.lit("not found").alias("reason")))
