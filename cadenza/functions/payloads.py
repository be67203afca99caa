"""Typed views of the JSON document columns.

Each JSON column is parsed once with a narrow schema (``from_json``) instead of one
``get_json_object`` call per field. String fields receive the raw text of numbers and
nested values, so ``album_id`` stored as a number still reads as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


TASKDETAIL = _strings(
    "PIC", "youtube_url", "url", "data_source_format_id", "when_exists", "album_id", "region", "object_type",
    "is_new_release", "concert_live_name", "year", "covered_artist_name",
)
TASK_EXT = _strings("itunes_track_task_id", "message", "data_source_id")
MEDIA_INFO = T.StructType([T.StructField("source", _strings("title", "uploader"))])
MEDIA_EXT = T.StructType([
    T.StructField("resize_images", T.ArrayType(T.StringType())),
    T.StructField("bg_720_file_name", T.StringType()),
    T.StructField("bg_360_file_name", T.StringType()),
    T.StructField("static_video", _strings("file_name", "image_url")),
])
CONTRIBUTION_INFO = _strings("email", "youtube_url", "content_type", "comment")
CONTRIBUTION_EXT = _strings("crawler_id")

_JSON_OPTS = {"mode": "PERMISSIVE"}


def parse(c, schema: T.StructType) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(col, schema, _JSON_OPTS)


def task_view(crawlingtasks: DataFrame) -> DataFrame:
    """Queue rows with the JSON fields the jobs use as real columns.

    ``url`` is the image URL for image tasks and the video URL otherwise.
    """
    td = parse("taskdetail", TASKDETAIL)
    ext = parse("ext", TASK_EXT)
    return crawlingtasks.select(
        F.col("id").alias("task_id"),
        "actionid",
        "objectid",
        "priority",
        "status",
        "created_at",
        "updated_at",
        td.alias("_td"),
        ext.alias("_ext"),
    ).select(
        "task_id", "actionid", "objectid", "priority", "status", "created_at", "updated_at",
        F.col("_td.PIC").alias("batch"),
        F.when(F.col("actionid") == "IMAGE_CRAWL", F.col("_td.url")).otherwise(F.col("_td.youtube_url")).alias("url"),
        F.col("_td.data_source_format_id").alias("format_id"),
        F.col("_td.when_exists").alias("when_exists"),
        F.col("_td.album_id").alias("album_id"),
        F.col("_td.region").alias("region"),
        F.col("_ext.itunes_track_task_id").alias("child_task_id"),
        F.col("_ext.message").alias("message"),
        F.col("_ext.data_source_id").alias("data_source_id"),
    )


def media_view(datasources: DataFrame) -> DataFrame:
    """Media rows with title, uploader and the stored-file names as columns."""
    info = parse("info", MEDIA_INFO)
    ext = parse("ext", MEDIA_EXT)
    return datasources.select(
        F.col("id").alias("media_id"), "track_id", "valid", "format_id", "source_name", "source_uri", "is_video",
        "cdn", "file_name", "duration_ms", "created_at", "updated_at",
        info.source.title.alias("title"), info.source.uploader.alias("uploader"),
        ext.resize_images.alias("resize_images"), ext.bg_720_file_name.alias("bg_720_file_name"),
        ext.bg_360_file_name.alias("bg_360_file_name"),
        ext.static_video.file_name.alias("static_file_name"),
        ext.static_video.image_url.alias("static_image_url"),
    )


def newest(df: DataFrame, keys: list[str], order: list[str], fields: list[str], prefix: str = "") -> DataFrame:
    """Newest row per key by ``order`` (later wins; the last order column must make it unique).

    An aggregate rather than a window: partial aggregation combines rows before the
    shuffle, so a hot key does not land whole in one task.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_f_{c}") for c in fields]))
    agg = df.groupBy(*keys).agg(packed.alias("_newest"), F.count(F.lit(1)).alias(f"{prefix}n_rows"))
    return agg.select(*keys, *[F.col(f"_newest._f_{c}").alias(f"{prefix}{c}") for c in fields], f"{prefix}n_rows")
