"""Shards of equal size by histogram sort.

Rows are ordered by a key hashed from the text, so copies of a text stand together, and then
from the id, so a text with very many copies can still be divided. To cut the order into
shards of equal size, the exact bytes below some candidate keys are counted over all
partitions, and the candidates next to each wanted cut are refined until a cut is close
enough. Shards are divided into ranges small enough for a task, and only then are the rows
exchanged, once, each range to a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import saved

#: Candidate keys counted per cut and round, and bits of the key that come from the id.
PROBES, ID_BITS = 64, 32
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def sort_key(row_id: Column, text: Column) -> Column:
    """64-bit key: the upper half from the text, the lower half from the id."""
    low = 2**ID_BITS - 1
    return F.xxhash64(text).bitwiseAND(~low).bitwiseOR(F.xxhash64(row_id).bitwiseAND(low))


def interval_of(key: Column, cuts: np.ndarray) -> Column:
    """How many of the sorted ``cuts`` lie at or below the key."""

    @F.pandas_udf("int")
    def found(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right").astype(np.int32))

    return found(key)


def _bytes_below(sizes: DataFrame, keys: np.ndarray) -> np.ndarray:
    """The exact bytes of the rows below each of the sorted ``keys``."""
    counted = dict(sizes.groupBy(interval_of(F.col("key"), keys).alias("at")).agg(F.sum("size")).collect())
    return np.cumsum([counted.get(i, 0) for i in range(len(keys))])


def find_cuts(sizes: DataFrame, parts: int, tolerance: float) -> np.ndarray:
    """Keys that cut the rows (``key``, ``size``) into ``parts`` of equal total size. A cut may
    miss its place by ``tolerance`` parts, or by the rows of a single key."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / parts for i in range(1, parts)]
    spans = [((LOWEST, 0), (HIGHEST, total))] * len(targets)  # keys around each cut, and the bytes below them
    cuts = [None if total else LOWEST] * len(targets)
    while None in cuts:
        probes = sorted({p for cut, (low, high) in zip(cuts, spans) if cut is None for p in _candidates(low[0], high[0])})
        below = _bytes_below(sizes, np.array(probes))
        for i, target in enumerate(targets):
            if cuts[i] is None:
                low, high = spans[i]
                at = int(np.searchsorted(below, target))
                if at < len(probes) and probes[at] < high[0]:
                    high = (probes[at], int(below[at]))
                if at and probes[at - 1] > low[0]:
                    low = (probes[at - 1], int(below[at - 1]))
                spans[i] = low, high
                key, found = min(low, high, key=lambda known: abs(known[1] - target))
                if abs(found - target) <= tolerance * total / parts or high[0] - low[0] <= 1:
                    cuts[i] = key
    return np.array(cuts, dtype=np.int64)


def _candidates(low: int, high: int) -> list[int]:
    """Keys strictly between two keys, evenly spread; between texts while there are several."""
    step = max(1, (high - low) // PROBES)
    found = [low + step * i for i in range(1, PROBES + 1)]
    if step >= 2**ID_BITS:
        found = [k >> ID_BITS << ID_BITS for k in found]
    return [k for k in found if low < k < high]


def range_starts(sizes: DataFrame, cuts: np.ndarray, range_bytes: int) -> np.ndarray:
    """First keys of ranges that hold at most ``range_bytes``, or a single key, and never cross a cut.

    Keys are hashes, so even steps divide most rows evenly. Only steps that hold too much, as with
    a text of very many copies, are divided further.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    steps = 1 + 2 * total // range_bytes
    edges = np.unique([LOWEST, *cuts.tolist(), *(LOWEST + 2**64 * i // steps for i in range(steps))])
    while True:
        found = sizes.groupBy((interval_of(F.col("key"), edges) - 1).alias("at")).agg(
            F.sum("size").alias("held"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        finer = {r["low"] + (r["high"] - r["low"]) * i // PROBES for r in found if r["held"] > range_bytes and r["low"] < r["high"]
                 for i in range(1, PROBES + 1)}
        if not finer:
            break
        edges = np.unique([*edges.tolist(), *finer])
    held, fixed, starts, size = {r["at"]: r["held"] for r in found}, {LOWEST, *cuts.tolist()}, [], 0
    for at, edge in enumerate(edges.tolist()):
        if edge in fixed or size + held.get(at, 0) > range_bytes:
            starts.append(edge)
            size = 0
        size += held.get(at, 0)
    return np.array(starts, dtype=np.int64)


def shard_documents(docs: DataFrame, shards: int = 8, range_bytes: int = 32 << 20, tolerance: float = 0.002,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Divide all rows among ``shards`` whose sizes are nearly equal, a row's size being the
    UTF-8 bytes of its text plus 1.

    Returns the id and text with ``size``, ``shard`` (from 0) and ``slot``, the row's place in
    its shard (from 0, without gaps). Each task of the exchange gets a range of at most
    ``range_bytes``, or one larger text. Equal texts share a shard unless a cut has to divide them.

    A null text has size 1 and stays null; ids may be null or repeat. Rows that equal each other
    in id and text stay together, so sizes are only as equal as these allow; an empty table gives no
    rows; other columns are not read.
    """
    size = F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long") + 1
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), size.alias("size"),
                       sort_key(docs[id_col], docs[text_col]).alias("key"))
    sizes = saved(rows.select("key", "size"))
    cuts = find_cuts(sizes, shards, tolerance)
    starts = range_starts(sizes, cuts, range_bytes)
    at = interval_of(F.col("key"), starts) - 1
    counts = dict(sizes.groupBy(at.alias("at")).count().collect())
    ranges, slot = [], 0
    for i, shard in enumerate(np.searchsorted(cuts, starts, side="right").tolist()):
        slot = slot if ranges and ranges[-1][1] == shard else 0
        ranges.append((i, shard, slot))
        slot += counts.get(i, 0)
    known = F.broadcast(docs.sparkSession.createDataFrame(ranges, "at int, shard int, first long"))
    placed = rows.withColumn("at", at).repartitionById(len(ranges), F.col("at")).sortWithinPartitions("key", "id")
    # The lower bits of these ids count the rows of a partition, here of a range.
    numbered = placed.withColumn("place", F.monotonically_increasing_id().bitwiseAND(2**33 - 1))
    return numbered.join(known, "at").select(F.col("id").alias(id_col), F.col("text").alias(text_col), "size", "shard",
                                             (F.col("first") + F.col("place")).alias("slot"))
