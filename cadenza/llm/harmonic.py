"""Harmonic packing of documents' tokens into fixed-length training sequences.

Piece lengths fall into classes: the capacity of a sequence divided by 1, 2, 4 and so on.
A document is cut into whole sequences and, for what remains, at most one piece of each
shorter class. As every piece has exactly the length of its class, a fixed number of them,
the class's divisor, fills a sequence to the last place: no search for room is needed, and a
class never waits for another.

Every task cuts and packs its own part of the table in one pass. It holds fewer pieces of
each class than fill a sequence; those left when its rows end go together into sequences
whose lengths are powers of two, the lengths that need no padding. Nothing is shuffled, and a
lost task is redone by itself with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cadenza.llm.tokens import load_vocabulary

#: A task's sequences are numbered from its partition's number times this.
SEQUENCES_PER_TASK = 1 << 40
#: Tokens of full sequences gathered before they are handed back to Spark.
TOKENS_AT_ONCE = 1 << 20


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces, longest first; ``capacity`` is a power of two."""
    rest = tokens % capacity
    shorter = [1 << bit for bit in reversed(range(capacity.bit_length())) if rest >> bit & 1]
    return [capacity] * (tokens // capacity) + shorter


class LengthClasses:
    """Pieces, as tuples that begin with their length, waiting for others of their class."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> list[tuple]:
        """The pieces of a full sequence if this one completes it, else none."""
        length = piece[0]
        group = self.waiting.setdefault(length, [])
        group.append(piece)
        return self.waiting.pop(length) if len(group) == self.capacity // length else []

    def close(self) -> Iterator[list[tuple]]:
        """Sequences of the pieces still waiting, each as long as a power of two. Taken longest
        first, powers of two add up to every larger one that their sum reaches."""
        left = sorted((piece for group in self.waiting.values() for piece in group), key=lambda piece: -piece[0])
        total = sum(piece[0] for piece in left)
        while left:
            length = min(self.capacity, 1 << total.bit_length() - 1)
            ends = np.cumsum([piece[0] for piece in left])
            taken = int(np.searchsorted(ends, length)) + 1
            yield left[:taken]
            left, total = left[taken:], total - length
        self.waiting = {}


def pack_by_class(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_token: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Tokenise whole documents and place them in sequences of at most ``capacity`` tokens, a
    power of two. Only sequences as long as a power of two occur, so none needs padding.

    Each document is its token ids followed by ``end_token``. Returns one row per piece: the
    id, ``start`` (the document's tokens before it), ``length``, ``doc_tokens`` (of the whole
    document), ``sequence_id``, ``offset`` (its place in the sequence; no gaps) and ``ids``
    (little-endian 32-bit token ids).

    A null text counts as empty (its piece is the end token alone); ids may be null or repeat,
    each row is packed by itself; an empty table gives no rows; other columns are not read.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_vocabulary(vocabulary).encode
        classes, number, ready, size = LengthClasses(capacity), TaskContext.get().partitionId() * SEQUENCES_PER_TASK, [], 0
        kind = None

        def placed(sequence: list[tuple]) -> None:
            nonlocal number, size
            offset = 0
            for length, start, tokens, row_id, ids in sequence:
                ready.append((row_id, start, length, tokens, number, offset, ids))
                offset += length
            number, size = number + 1, size + offset

        def rows() -> pa.RecordBatch:
            row_ids, *numbers, ids = zip(*ready)
            return pa.RecordBatch.from_arrays(
                [pa.array([i.as_py() for i in row_ids], kind), *(pa.array(n, pa.int64()) for n in numbers), pa.array(ids, pa.binary())],
                names=["id", *names, "ids"])

        for batch in batches:
            kind = batch.column(0).type
            for row_id, text in zip(*batch.columns):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_token)).astype("<u4")
                start = 0
                for length in piece_lengths(len(tokens), capacity):
                    if full := classes.add((length, start, len(tokens), row_id, tokens[start:start + length].tobytes())):
                        placed(full)
                    start += length
                    if size >= TOKENS_AT_ONCE:
                        yield rows()
                        ready, size = [], 0
        for sequence in classes.close():
            placed(sequence)
        if ready:
            yield rows()

    schema = StructType([source.schema["id"], *(StructField(name, LongType()) for name in names), StructField("ids", BinaryType())])
    return source.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
