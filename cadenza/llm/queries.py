"""Jobs over a folder of text tables (``documents``, ``embeddings``, ``pages``, ``labels``,
``conversations``), each applying one operator to its whole table with production settings.

Where an operator returns texts or token ids, the job reports digests of them, which are
small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm import (
    bpe,
    chat,
    harmonic,
    importance,
    language_id,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    spelling,
    toxicity,
    url_filter,
)
from cadenza.llm.tokens import vocabulary_path
from cadenza.llm.url_filter import UrlRule
from cadenza.sources.tables import read_table

SHARDS = 8
URL_RULES = [
    UrlRule("org", "/", allow=True),
    UrlRule("example.org", "/es/", allow=False),
    UrlRule("example.org", "/en/1", allow=False),
    UrlRule("com", "/fr/", allow=True),
    UrlRule("com", "/de/", allow=False),
]


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in shards of equal bytes."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen a third of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    predicted = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            language_id.predict_language(F.col("text"), model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    return _packed(read_table(spark, folder, "documents"))


def _packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(docs, vocabulary_path(), capacity=2048, end_token=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=3)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), vocabulary_path())
    decoded = bpe.decode_documents(encoded, vocabulary_path())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, by rules and else by the URL models."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    graded = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("found"))
    return graded.select("doc_id", "found.severity", "found.toxic")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of conversations' turns and learnt texts, read back from the rendered chats.

    ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) hold one finished message each; equal
    turns are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.select(F.col("conv_id").alias("conversation"), F.row_number().over(order).alias("seq"), "role", "text")
    events = numbered.withColumns({"message": F.col("seq"), "action": F.lit(chat.APPEND)})
    rendered = chat.render(chat.fold_events(events))
    read = rendered.select("conversation", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                           chat.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents")
    rules = quality.fit(docs, read_table(spark, folder, "labels"))
    judged = docs.select("doc_id", quality.quality_report(F.col("text"), rules).alias("found"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")
    return judged.select("doc_id", *[F.col(f"found.{name}") for name in names])


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with every document's score."""
    drawn = importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The usual form of every word in ``docs`` of six letters or more that occurs five times."""
    return spelling.spelling_variants(docs, min_length=6, min_count=5, times=5)


def class_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1,024, without padding."""
    pieces = harmonic.pack_by_class(read_table(spark, folder, "documents"), vocabulary_path(), capacity=1024, end_token=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
