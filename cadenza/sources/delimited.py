"""Delimited text files with different separators and headers, read into one typed table.

A plain CSV reader takes one separator and one order of columns for all files, and either drops
malformed lines or lets them turn a column into text. Here each file's header says how to read
it, types are inferred over all files from well-formed lines alone, and malformed lines stay in
the result with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.session import saved

SEPARATORS = [",", ";", "\t", "|"]
WHOLE = r"^[+-]?\d+$"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``path``, ``file`` (its name), ``line_no`` (from 1) and ``line`` of text files. Large files are
    read in blocks; a block's lines are numbered from the count of those in the blocks before it."""
    block = ["path", "start"]
    lines = saved(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        *block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(blocks, block).select("path", "file", (F.col("at") + F.col("offset")).alias("line_no"), "line")


def header_separator(line: Column) -> Column:
    """The separator that occurs most often in a header, the first of ``SEPARATORS`` if there is none."""
    counts = [F.struct(F.regexp_count(line, F.lit(f"[{s}]")).alias("n"), F.lit(-i), F.lit(s).alias("separator")) for i, s in enumerate(SEPARATORS)]
    return F.greatest(*counts)["separator"]


def split_line(line: Column, separator: Column) -> Column:
    """The fields of a line. Quoted fields may hold separators, and quotes written twice."""
    outside_quotes = F.concat(F.lit("["), separator, F.lit(']'), F.lit(r'(?=(?:[^"]*"[^"]*")*[^"]*$)'))
    quoted = F.transform(F.split(line, outside_quotes, -1), lambda field: F.when(
        field.rlike('^".*"$'), F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, F.concat(F.lit("["), separator, F.lit("]")), -1))


def csv_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line below the headers of all files at ``path``.

    Returns ``file``, a column per lower-cased header name in order of first appearance, and for
    lines whose number of fields differs from their header's ``bad_line_no`` and ``bad_line``. A
    column is bigint if all its fields are whole numbers, else double if all are numbers, else string.
    Empty fields are null, and so is a column that a file lacks; of columns with one name, a file's
    first counts. Records must not span lines. A file without lines adds nothing.
    """
    lines = numbered_lines(spark, path)
    headers = lines.where("line_no = 1").select("path", "file", header_separator(F.col("line")).alias("separator"), F.col("line").alias("header"))
    names = F.transform(split_line(F.col("header"), F.col("separator")), lambda name: F.lower(F.trim(name)))
    headers = saved(headers.select("path", "file", "separator", names.alias("names")))
    rows = lines.where("line_no > 1").join(headers.drop("file"), "path").withColumn("fields", split_line(F.col("line"), F.col("separator")))
    good = F.size("fields") == F.size("names")

    # Both results have a row for each column name.
    order = headers.select("file", F.posexplode("names").alias("place", "name")).groupBy("name").agg(F.min(F.struct("file", "place")).alias("first"))
    columns = [r["name"] for r in order.orderBy("first").collect()]
    cells = rows.where(good).select(F.explode(F.arrays_zip("names", "fields")).alias("cell")).select("cell.*").where("fields != ''")
    whole = F.col("fields").rlike(WHOLE) & F.col("fields").try_cast("long").isNotNull()
    kinds = {r["names"]: "long" if r["whole"] else "double" if r["number"] else "string" for r in cells.groupBy("names").agg(
        F.bool_and(whole).alias("whole"), F.bool_and(F.col("fields").rlike(NUMBER)).alias("number")).collect()}

    def typed(name: str) -> Column:
        field = F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1)
        return F.when(good & (field != ""), field).try_cast(kinds.get(name, "long")).alias(name)

    return rows.select("file", *map(typed, columns), F.when(~good, F.col("line_no")).alias("bad_line_no"), F.when(~good, F.col("line")).alias("bad_line"))
