"""Packing token sequences of documents into fixed-length training sequences.

Bounded-space online best fit: documents are taken as they come; each piece goes into the
open sequence with the least free space that still holds it. A fixed number of sequences
stays open; one more, and the fullest is closed. The open sequences are kept by free
space, with one bit per free space that occurs, so the best fit is the lowest set bit at
or above the piece's length.

Documents are taken about a thousand at a time, their longest pieces first, which leaves
short pieces to fill the gaps. Every task tokenises and packs its own part of the table in one pass: nothing is shuffled,
a lost task is redone by itself with the same result, and memory holds one Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cadenza.llm.tokens import load_vocabulary

#: A task's sequences are numbered from its partition's number times this.
SEQUENCES_PER_TASK = 1 << 40
#: Tokens gathered before their pieces are placed and handed back to Spark.
TOKENS_AT_ONCE = 1 << 20


class OpenBins:
    """At most ``limit`` open bins of ``capacity``, found by free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.occupied = 0  # bit f is set while a bin with f free places is open
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for a piece of ``length`` (1 to capacity)."""
        fitting = self.occupied >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        if free > length:
            if self.open == self.limit:
                self._take((self.occupied & -self.occupied).bit_length() - 1)
            self.by_free[free - length].append(number)
            self.occupied |= 1 << (free - length)
            self.open += 1
        return number, self.capacity - free

    def _take(self, free: int) -> int:
        number = self.by_free[free].pop()
        if not self.by_free[free]:
            self.occupied ^= 1 << free
        self.open -= 1
        return number


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: one, or full ones after a first that may be shorter."""
    first = tokens % capacity
    return [first] * (first > 0) + [capacity] * (tokens // capacity)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_token: int = 0,
                   open_sequences: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents and place them in sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_token``; only a document longer than a
    sequence is cut. Returns one row per piece: the id, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids`` (little-endian 32-bit token ids),
    ``sequence_id`` and ``offset`` (its place in the sequence; no gaps).

    A null text counts as empty (its piece is the end token alone); ids may be null or
    repeat, each row is packed by itself; an empty table gives no rows; other columns are
    not read.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_vocabulary(vocabulary).encode
        bins = OpenBins(capacity, open_sequences)
        base = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        for batch in batches:
            pieces, size = [], 0
            for number, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_token))
                start = 0
                for piece, length in enumerate(piece_lengths(len(tokens), capacity)):
                    pieces.append((number, piece, start, length, tokens[start:start + length]))
                    start += length
                size += start
                if size >= TOKENS_AT_ONCE:
                    yield _placed(batch.column(0), pieces, bins, base)
                    pieces, size = [], 0
            if pieces:
                yield _placed(batch.column(0), pieces, bins, base)

    schema = f"id {id_type}, piece int, start long, length long, sequence_id long, offset long, ids binary"
    return source.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def _placed(ids: pa.Array, pieces: list[tuple], bins: OpenBins, base: int) -> pa.RecordBatch:
    """Rows of ``pieces`` with their places, the longest placed first."""
    pieces.sort(key=lambda piece: -piece[3])
    places = np.array([bins.place(piece[3]) for piece in pieces], dtype=np.int64)
    number, piece, start, length = np.array([p[:4] for p in pieces], dtype=np.int64).T
    tokens = pa.array([p[4].astype("<u4").tobytes() for p in pieces], pa.binary())
    columns = [ids.take(pa.array(number)), piece.astype(np.int32), start, length, places[:, 0] + base, places[:, 1], tokens]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      names=["id", "piece", "start", "length", "sequence_id", "offset", "ids"])
