"""Delimited files made up for the tests: other separators, quotes, malformed lines, and files read in blocks."""

from __future__ import annotations

from cadenza.sources.delimited import csv_scan, numbered_lines


def test_files_of_different_form_become_one_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ID,Name,Size\n1,"Smith, ""Al""",3\noops\n2,,\n3,"",4.5\n1,2,3,4\n')
    (tmp_path / "b.txt").write_text("size;id;when\r\n7;-4;2024-01-01\r\n;;\r\nx;y;\"z\r\n")
    (tmp_path / "c.csv").write_text("name|code\n12|00012345678901234567890\n13|1e3\n")
    (tmp_path / "d.csv").write_text("only\n5\n")
    (tmp_path / "empty.csv").write_text("")
    found = csv_scan(spark, str(tmp_path))
    assert dict(found.dtypes) == {"file": "string", "id": "bigint", "name": "string", "size": "double", "when": "string", "code": "double",
                                  "only": "bigint", "bad_line_no": "bigint", "bad_line": "string"}
    assert found.columns == ["file", "id", "name", "size", "when", "code", "only", "bad_line_no", "bad_line"]
    rows = sorted((tuple(r) for r in found.collect()), key=repr)
    none = (None,) * 6
    assert rows == sorted([
        ("a.csv", 1, 'Smith, "Al"', 3.0, None, None, None, None, None), ("a.csv", *none, 3, "oops"), ("a.csv", 2, *(None,) * 7),
        ("a.csv", 3, None, 4.5, None, None, None, None, None), ("a.csv", *none, 6, "1,2,3,4"),
        ("b.txt", -4, None, 7.0, "2024-01-01", None, None, None, None), ("b.txt", *none, None, None), ("b.txt", *none, 4, 'x;y;"z'),
        ("c.csv", None, "12", None, None, 12345678901234567890.0, None, None, None), ("c.csv", None, "13", None, None, 1000.0, None, None, None),
        ("d.csv", *(None,) * 5, 5, None, None)], key=repr)


def test_lines_are_numbered_through_blocks(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = numbered_lines(spark, str(tmp_path))
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 10_000 and all(r["line"] == f"{r['file']} {r['line_no']}" for r in rows)


def test_an_empty_folder_of_files_gives_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n")
    assert csv_scan(spark, str(tmp_path)).count() == 0
