"""Near-duplicate documents by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in few bits are linked, and linked documents form
groups. Fingerprints within distance r agree in at least one of r + 1 blocks of bits, so
only those that share a block are compared. The comparison is bit-sliced: bit k of many
fingerprints lies in one machine word, so one XOR gives bit k of the differences of 64
pairs, bitwise carry-save counters add them up for all pairs at once, and a block of pairs
is abandoned as soon as every counter has run over the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.session import saved

BITS, HASH_SEED = 64, 42
#: Fingerprints that share a block are compared in parts of about this many.
PART_ROWS = 2048
#: Rows gathered before a task compares them.
ROWS_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Bit k is set if it is set in over half of the shingles' hashes. Shorter texts are one
    shingle; a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each whole text, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return prints(text.cast("string"))


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of fingerprints at most ``radius`` bits apart. Each i is compared
    with the fingerprints up to ``ends[i]`` at least (``ends`` must not fall)."""
    n = len(prints)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    padded = np.zeros((BITS, -(-n // 64) * 64), dtype=np.uint8)
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flips = np.negative(bits.astype(np.uint64))  # all ones where the bit is set
    ones, levels = np.uint64(0xFFFFFFFFFFFFFFFF), max(1, radius.bit_length())
    start = 2**levels - 1 - radius  # the counters run over just beyond the radius
    columns = np.arange(padded.shape[1])
    for first in range(0, n, 64):
        last, word, stop = min(first + 64, n), first // 64, -(-int(ends[min(first + 64, n) - 1]) // 64)
        spans = columns[word * 64:stop * 64]
        skipped = (spans <= np.arange(first, last)[:, None]) | (spans >= n)
        over = np.packbits(skipped, axis=1, bitorder="little").view("<u8")
        counters = [np.full_like(over, ones if start >> k & 1 else 0) for k in range(levels)]
        for k in range(0, BITS, 2):
            x = planes[k, word:stop] ^ flips[k, first:last, None]
            y = planes[k + 1, word:stop] ^ flips[k + 1, first:last, None]
            either = x ^ y
            carry = x & y | counters[0] & either
            counters[0] ^= either
            for counter in counters[1:]:
                carry, counter[...] = counter & carry, counter ^ carry
            over |= carry
            if k % 8 == 6 and (over == ones).all():
                break
        else:
            found = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little").nonzero()
            yield found[0] + first, found[1] + first


def joined_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect whatever ``close_pairs`` connects: at most one per fingerprint."""
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for left, right in close_pairs(prints, ends, radius):
        while not np.array_equal(higher := root[root], root):
            root[:] = higher
        pairs = np.stack([root[left], root[right]])
        pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        for i, j in pairs.T.tolist():
            i, j = top(i), top(j)
            root[max(i, j)] = min(i, j)
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return prints[moved], prints[root[moved]]


def block_masks(shared: int, blocks: int) -> list[int]:
    """Masks that add one of ``blocks`` blocks of the other bits to the ``shared`` ones. Masks are signed
    like fingerprints."""
    free = [k for k in range(BITS) if not shared >> k & 1]
    edges = [len(free) * i // blocks for i in range(blocks + 1)]
    masks = [shared % 2**BITS | sum(1 << k for k in free[low:high]) for low, high in zip(edges, edges[1:])]
    return [mask - 2**BITS if mask >> BITS - 1 else mask for mask in masks]


def _crowds(rows: DataFrame) -> DataFrame:
    """``rows`` with ``crowd``, the number of fingerprints that share the key where they are many."""
    crowds = rows.groupBy("mask", "bits").agg(F.count("*").alias("crowd")).where(F.col("crowd") > PART_ROWS)
    return rows.join(crowds, ["mask", "bits"], "left")


def fingerprint_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links that connect all fingerprints at most ``radius`` bits apart, directly or through
    others. ``distinct`` has one column of distinct fingerprints.

    Where many fingerprints share a block, those within the radius also agree in a block of the
    other bits, so only those that share both are compared. What is still crowded then is
    compared part against part.
    """
    blocks = radius + 1
    first = block_masks(0, blocks)
    literals = lambda masks: F.array(*[F.lit(mask).cast("long") for mask in masks])
    narrower = F.create_map(*[x for mask in first for x in (F.lit(mask).cast("long"), literals(block_masks(mask, blocks)))])

    def keyed(rows: DataFrame, masks: Column) -> DataFrame:
        return rows.select("print", F.explode(masks).alias("mask")).withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))

    rows = _crowds(keyed(distinct.toDF("print"), literals(first)))
    rows = _crowds(keyed(rows, F.when(F.col("crowd").isNull(), F.array("mask")).otherwise(narrower[F.col("mask")])))
    rows = rows.withColumn("parts", F.coalesce(F.ceil(F.col("crowd") / PART_ROWS), F.lit(1)).cast("int"))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (j != F.col("own")) | (F.col("parts") == 1))
    grouped = (rows.withColumn("own", own).select("print", "mask", "bits", "own", F.explode(others).alias("other"))
               .select("print", "mask", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    keys = ["mask", "bits", "low", "high"]
    dealt = grouped.repartition(*keys).sortWithinPartitions(*keys)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
                table = pa.Table.from_batches(held)
                whole = _last_group(table)
                if whole:
                    yield from _links(table.slice(0, whole), radius)
                    held = table.slice(whole).to_batches()
        if held:
            yield from _links(pa.Table.from_batches(held), radius)

    return dealt.mapInArrow(link, "a long, b long")


def _group_starts(table: pa.Table) -> np.ndarray:
    """Where a new group of rows begins."""
    columns = [table.column(c).to_numpy() for c in table.column_names if c != "print"]
    return np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1


def _last_group(table: pa.Table) -> int:
    starts = _group_starts(table)
    return int(starts[-1]) if len(starts) else 0


def _links(table: pa.Table, radius: int) -> Iterator[pa.RecordBatch]:
    if table.num_rows > 1:
        starts = np.append(_group_starts(table), table.num_rows)
        ends = np.repeat(starts, np.diff(starts, prepend=0))
        a, b = joined_pairs(table.column("print").to_numpy(), ends, radius)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or
    through other documents.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the document's group. Texts that are null, empty or
    without words have fingerprint 0 and are linked like any other. Ids may repeat; null ids
    are passed over when the smallest id is taken. An empty table gives no rows; other
    columns are not read.
    """
    prints = saved(docs.select(docs[id_col].alias("id"), fingerprints(docs[text_col], shingle_words).alias("print")))
    classes = saved(prints.groupBy("print").agg(F.min("id").alias("first_id")))
    roots = connected_components(fingerprint_links(classes.select("print"), radius))
    groups = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = groups.join(smallest, "root").select("print", "component_id")
    return prints.join(labelled, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its
    columns. Where an id repeats, equal ids are told apart by a hash of the text; of rows that
    equal each other in both, the first by their other columns stays."""
    keyed = docs.withColumn("_row", F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text")))
    groups = near_duplicates(keyed.select(F.col("_row").alias("row"), F.col(text_col).alias("text")), shingle_words, radius, "row", "text")
    first = groups.select(F.col("component_id").alias("_row")).distinct()
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    # The join and the window share one key, so that texts are moved once.
    turn = F.row_number().over(Window.partitionBy("_row").orderBy(F.to_json(F.struct(*others)) if others else F.lit(0)))
    return keyed.join(first, "_row", "left_semi").withColumn("_turn", turn).where("_turn = 1").drop("_row", "_turn")
