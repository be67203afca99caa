"""Grouping spelling variants of the words in a collection.

A permuterm index finds words that differ in one character. Each word gets an end mark and is
turned around in every way: ``colour|``, ``olour|c``, ``lour|co`` and so on. A rotation that
ends just before some character of the word is a prefix of the one that ends with it, and what
another word has in that place does not matter to the prefix. So all words that share a prefix
and differ by one character more, in whatever place of the word, stand next to each other once
rotations are sorted: a replaced character leaves two words with one prefix, and an inserted or
deleted one makes the whole rotation of one word the prefix of the other.

A group has at most one word for each character of the alphabet and one more. It is scanned for
the number of each word's neighbours and the most frequent of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import saved

#: What the Latin-1 bytes of a text become: ASCII letters lower-cased, letters from U+00C0 on as
#: they are, everything else white space.
_LETTERS = bytes(b if b >= 0xC0 or (b < 0x80 and chr(b).isalpha()) else 0x20 for b in range(256)).lower()
END = "|"
#: Different words that a task counts before it hands the counts on.
WORDS_AT_ONCE = 200_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters in the whole text, in Latin-1, ASCII letters lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(texts: DataFrame, min_length: int = 1) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts (one column)."""

    def rows(found: Counter) -> pa.RecordBatch:
        kept = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) >= WORDS_AT_ONCE:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (``word``, ``n``) that has any: ``n_near``, how many others
    differ from it by one inserted, deleted or replaced character, and ``nearest``, a struct of the
    most frequent one's ``less`` (its n, negative) and ``word``. Ties go to the smaller word."""
    word, at = F.col("word"), F.col("at")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).select(
        "word", "n", "at", F.concat(word.substr(at + 1, F.length(word)), F.lit(END), word.substr(F.lit(1), at)).alias("rotation"))
    # Dropping any character of a run gives the same word, so only the first of a run counts for that.
    first = (at == 1) | (word.substr(at, F.lit(1)) != word.substr(at - 1, F.lit(1)))
    cut = F.when(at > 0, F.col("rotation").substr(F.lit(1), F.length(word)))
    places = F.array(*[F.struct(prefix.alias("prefix"), whole.alias("whole"), counts.alias("first")) for prefix, whole, counts in (
        (F.col("rotation"), F.lit(True), F.lit(True)), (cut, F.lit(False), F.coalesce(first, F.lit(False))))])
    member = F.struct("word", (-F.col("n")).alias("less"), "whole", "first")
    placed = turned.select("word", "n", F.explode(places).alias("place")).select("word", "n", "place.*").where("prefix is not null")
    # Most rotations stand alone. Once sorted they are easy to tell, and gathering only the others costs little.
    met = placed.withColumn("n_members", F.count("*").over(Window.partitionBy("prefix"))).where("n_members > 1")
    groups = met.groupBy("prefix").agg(F.collect_list(member).alias("members"))

    def near(own: Column, other: Column) -> Column:
        return (own["word"] != other["word"]) & (~own["whole"] | other["first"]) & (~other["whole"] | own["first"])

    found = groups.select("members", F.explode("members").alias("own")).select(
        F.col("own.word").alias("word"), F.filter("members", lambda other: near(F.col("own"), other)).alias("near"))
    return found.groupBy("word").agg(
        F.sum(F.size("near")).alias("n_near"),
        F.min(F.array_min(F.transform("near", lambda x: F.struct(x["less"].alias("less"), x["word"].alias("word"))))).alias("nearest")
    ).where("n_near > 0")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """Group the spellings of words: each word with its usual ``form``.

    Words are runs of Latin letters of at least ``min_length`` characters that occur at least
    ``min_count`` times in the whole texts. A word's form is the most frequent word that differs by
    one character, if it is at least ``times`` (over 1) as frequent. Returns ``word``, ``form`` and
    ``root`` (the last of its form's forms; the word itself if it has none), ``n``, ``n_near`` and
    ``form_n``.

    A null text has no words; repeated rows count as often as they occur; an empty table gives no
    rows; other columns are not read.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counted = word_counts(docs.select(docs[text_col].cast("string")), min_length)
    words = saved(counted.where(F.col("n") >= min_count))
    usual = -F.col("nearest.less") >= times * F.col("n")
    found = saved(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("nearest.word")).alias("form"), F.when(usual, -F.col("nearest.less")).alias("form_n")))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is so many times as frequent, which bounds the chains; every join doubles the steps followed.
    most = words.agg(F.max("n")).first()[0] or min_count
    longest = 1 + math.log(max(most / min_count, 1), times)
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.toDF("root", "next")
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
