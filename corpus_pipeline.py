"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the text tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import packing, quality, simhash, toxicity
from cadenza.llm.tokens import vocabulary_path
from cadenza.session import shared_folder
from cadenza.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, fitted to those labelled as good."""
    return quality.keep_good_documents(docs, quality.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model trained on the labelled ones among them."""
    return toxicity.keep_harmless_documents(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle_words=3, radius=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary_path(), capacity=2048, end_token=0)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("toxicity", drop_toxic_documents),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. What each stage returns is written as Parquet to a new
    folder under the session's shared checkpoint folder, and the next stage reads it there."""
    folder = os.path.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
