"""Quality rules for whole texts: repetition counts, and bands of compression ratios.

How far zstandard shrinks a text shows how much it repeats itself. Prose stays within a
band that depends on its length; text above the band repeats itself, text below it is
random characters. Both the whole text and its fixed-size chunks are measured, so a long
document that is junk only in parts is found too. The bands can be fitted to texts known to
be good, which makes them far narrower than bands for any prose.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
#: Words in a window whose repetition counts.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class CompressionBand:
    """Allowed ratio of a text's bytes to its compressed bytes, for texts of ``min_bytes``
    or more (up to the next band)."""

    min_bytes: int
    lowest: float
    highest: float


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. ``bands`` go from short to long texts. A document is also
    rejected if more than ``max_bad_chunks`` of its bytes are in chunks of ``chunk_bytes`` or,
    at its end, less that lie outside the band of their size."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[CompressionBand, ...] = (
        CompressionBand(0, 0.0, 4.0),
        CompressionBand(256, 1.15, 4.5),
        CompressionBand(1024, 1.4, 5.0),
        CompressionBand(4096, 1.5, 6.0),
        CompressionBand(32768, 1.6, 8.0),
    )
    chunk_bytes: int = 2048
    max_bad_chunks: float = 0.5


RESULT = ("word_chars long, n_words long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, "
          "bad_chunks double, base_failed boolean, kept boolean")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``window`` words (a power of two) found twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    width = 1
    while width < window:  # ids of neighbouring windows make ids of windows twice as wide
        _, ids = np.unique(ids[:-width] * len(words) + ids[width:], return_inverse=True)
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges) > 0))


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False)


def compression_ratio(data: bytes) -> float:
    return len(data) / len(_compressor().compress(data)) if data else 1.0


def band_of(size: int, bands: tuple[CompressionBand, ...]) -> CompressionBand:
    return bands[bisect(bands, size, key=lambda b: b.min_bytes) - 1]


def in_band(size: int, ratio: float, rules: QualityRules) -> bool:
    band = band_of(size, rules.bands)
    return band.lowest <= ratio <= band.highest


def chunks_of(data: bytes, rules: QualityRules) -> list[bytes]:
    """All of a text in chunks, the last one maybe shorter; none if it would be the only one."""
    if len(data) <= rules.chunk_bytes:
        return []
    return [data[i:i + rules.chunk_bytes] for i in range(0, len(data), rules.chunk_bytes)]


def fails_base(words: int, repeats: int, rules: QualityRules) -> bool:
    """Whether a text has too few words, or too many that lie in repeated windows."""
    return words < rules.min_words or 100 * repeats > rules.max_repeat_percent * words


def judge(text: str | None, rules: QualityRules) -> tuple:
    """The fields of ``RESULT`` for one text."""
    data = (text or "").encode()
    words = data.split()
    seen: set[bytes] = set()
    duplicates = 0
    for line in data.split(b"\n"):
        if line in seen:
            duplicates += 1
        elif line and not line.isspace():
            seen.add(line)
    repeats = repeated_words(words)
    chars = sum(map(len, words)) if data.isascii() else len(b"".join(words).decode())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    failed = fails_base(len(words), repeats, rules)
    ratio = compression_ratio(data)
    chunks = chunks_of(data, rules)
    bad = sum(len(c) for c in chunks if not in_band(len(c), compression_ratio(c), rules)) / max(1, len(data))
    kept = not failed and in_band(len(data), ratio, rules) and bad <= rules.max_bad_chunks
    return chars, len(words), symbols, duplicates, repeats, ratio, bad, failed, kept


#: Where length classes begin, in bytes: two for each doubling.
CLASS_STARTS = (0, *(round(2 ** (half / 2)) for half in range(8, 64)))


def fit(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules(), least_pieces: int = 50, outside: float = 0.005,
        margin: float = 0.03, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityRules:
    """``rules`` with bands fitted to good texts: all those labelled 1 that pass the other rules.
    Ids whose labels contradict each other are passed over.

    A length class's band leaves the share ``outside`` of its texts and chunks out on either side,
    and is then widened by ``margin``. Longer texts shrink further, so a class with fewer than
    ``least_pieces`` takes the lower limit of the next shorter class that has enough, and the upper
    limit of the next longer one; where there is none, the limit stays as it was.

    Every text is measured where it is read, and only its measures meet the labels: texts are never shuffled.
    """
    good = labels.where(labels[id_col].isNotNull() & labels[label_col].isNotNull()).groupBy(labels[id_col].alias("id")).agg(
        F.min(label_col).cast("int").alias("low"), F.max(label_col).cast("int").alias("high")).where("low = 1 and high = 1")

    @F.pandas_udf("array<struct<place int, ratio double>>")
    def measured(found: pd.Series) -> pd.Series:
        out = []
        for text in found:
            data = text.encode()
            words = data.split()
            pieces = [] if fails_base(len(words), repeated_words(words), rules) else [data, *chunks_of(data, rules)]
            out.append([{"place": bisect(CLASS_STARTS, len(p)) - 1, "ratio": round(compression_ratio(p), 3)} for p in pieces])
        return pd.Series(out)

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).where("id is not null and text is not null")
    pieces = texts.select("id", F.explode(measured("text")).alias("piece")).select("id", "piece.*")
    limits = pieces.join(good.select("id"), "id").groupBy("place").agg(F.count("*").alias("n"), F.percentile("ratio", [outside, 1 - outside]).alias("ends"))
    ends = {r["place"]: r["ends"] for r in limits.collect() if r["n"] >= least_pieces}
    bands = []
    for place, start in enumerate(CLASS_STARTS):
        usual = band_of(start, rules.bands)
        shorter, longer = [p for p in ends if p <= place], [p for p in ends if p >= place]
        bands.append(CompressionBand(start, ends[max(shorter)][0] * (1 - margin) if shorter else usual.lowest,
                                     ends[min(longer)][1] * (1 + margin) if longer else usual.highest))
    return replace(rules, bands=tuple(bands))


def quality_report(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """A struct of counts, compression ratios and the verdict ``kept`` for each whole text.

    Words are runs of anything but ASCII white space. A null or empty text has no words, so
    it fails.
    """

    @F.pandas_udf(RESULT)
    def report(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.DataFrame([judge(text, rules) for text in texts], columns=names)

    return report(text.cast("string"))


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, unchanged. Each row is judged by its
    text alone: repeated rows are all kept or all dropped."""
    return docs.where(quality_report(docs[text_col], rules)["kept"])
