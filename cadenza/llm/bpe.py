"""BPE encoding that reuses the encodings of text chunks found in several documents.

A rolling hash of the last bytes decides where a text is cut, so the same passage is cut
into the same chunks in whatever document it stands. Every task keeps the encodings of the
chunks it has seen and encodes each of them once. Where two chunks meet, the tokens next to
the cut can differ from those of the whole text; the text around the cut is encoded again,
from the last place in the left chunk to the first place in the right one at which any
encoding of the text must start a new token. There both chunks' tokens and those of the
whole text agree exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from cadenza.llm.tokens import Vocabulary, load_vocabulary

#: Bytes under the rolling hash, mean bytes between cuts (a power of two), and bytes of
#: chunk text that a task remembers, twice.
WINDOW, MEAN_CHUNK, REMEMBERED_BYTES = 24, 1024, 8 << 20
#: Where a token ends whatever stands around it: no rule of the split pattern matches a character and
#: then white space, or a letter and then punctuation. The second is used for Chinese and Japanese,
#: which have no spaces; its punctuation occurs in no special token.
TOKEN_BREAK = re.compile("(?<=\\S)(?=[ \n])|(?<=[A-Za-zぁ-ゖァ-ヺ一-龥])(?=[、。，！？：；（）])")

#: The last token break of a chunk is looked for in so many characters; if none is there, any break serves.
NEAR_END = 64

_BYTE_HASHES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def content_cuts(data: bytes) -> list[int]:
    """Positions at which ``data`` is cut, decided by the ``WINDOW`` bytes before each and
    always at the start of a character."""
    if len(data) <= WINDOW:
        return []
    octets = np.frombuffer(data, np.uint8)
    sums = np.cumsum(_BYTE_HASHES[octets], dtype=np.uint64)
    rolling = (sums[WINDOW:] - sums[:-WINDOW]) * np.uint64(0x9E3779B97F4A7C15)
    found = np.flatnonzero(rolling >> np.uint64(64 - MEAN_CHUNK.bit_length() + 1) == 0) + WINDOW + 1
    found = found[found < len(data)]
    return found[octets[found] & 0xC0 != 0x80].tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk, with a memory of chunks already encoded."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_BYTES):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.recent: dict[bytes, tuple[str, np.ndarray | None, str]] = {}
        self.older, self.size, self.reused = {}, 0, 0

    def _encode(self, text: str) -> np.ndarray:
        return self.vocabulary.encode(text).view(np.int32)

    def _chunk(self, data: bytes) -> tuple[str, np.ndarray | None, str]:
        """Text before the chunk's first token break, tokens between the first and the last
        break, text after the last. Without a break all text is in the first part."""
        known = self.recent.get(data) or self.older.get(data)
        if known:
            self.reused += known[1] is not None
        else:
            text = data.decode()
            first = TOKEN_BREAK.search(text)
            if first is None:
                known = (text, None, "")
            else:
                last = max(TOKEN_BREAK.finditer(text, max(0, len(text) - NEAR_END)), key=re.Match.start, default=first)
                known = (text[:first.start()], self._encode(text[first.start():last.start()]), text[last.start():])
        if data not in self.recent:
            if self.size > self.remembered:
                self.older, self.recent, self.size = self.recent, {}, 0
            self.recent[data] = known
            self.size += len(data)
        return known

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        data = text.encode()
        parts, open_texts, start = [], [], 0
        for end in [*content_cuts(data), len(data)]:
            head, tokens, tail = self._chunk(data[start:end])
            open_texts.append(head)
            if tokens is not None:
                parts += [self._encode("".join(open_texts)), tokens]
                open_texts = [tail]
            start = end
        parts.append(self._encode("".join(open_texts)))
        return np.concatenate(parts)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids (array ``ids``) of every whole text, as the ``tokenizers`` library gives
    them without added special tokens.

    A null text counts as empty and has no tokens; ids may be null or repeat; an empty table
    gives no rows; other columns are not read.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_vocabulary(vocabulary))
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["id", "ids"])

    schema = f"id {source.schema['id'].dataType.simpleString()}, ids array<int>"
    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``ids``, special tokens included. Null
    ids give an empty text. A column already named ``decoded`` is replaced."""
    kept = encoded.drop("decoded")
    names = kept.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        back = load_vocabulary(vocabulary).decode
        where = names.index("ids")
        for batch in batches:
            texts = [back(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in batch.column(where)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField("decoded", StringType())]))
