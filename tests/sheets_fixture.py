"""Small made-up worksheet lines used by several tests (invented ids and links)."""

from __future__ import annotations

SCHEMA = "workbook_id string, workbook string, tab string, page_type string, row_no long, cells array<string>"
URL = "https://clipsharer.test/watch?v=" + "A" * 11   # 43 characters, made up for the tests


def line(wb, tab, row_no, cells, page="TopSingle", name=None):
    return (wb, name or f"book_{wb}", tab, page, row_no, cells)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
