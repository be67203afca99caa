"""Language identification with averaged subword embeddings.

Every run of one to four bytes inside a word, word ends included, is hashed to an embedding.
A text is the mean of its subwords' embeddings, and a linear layer with softmax gives the
languages' probabilities. Both layers are trained by stochastic gradient descent on a
bounded sample; a temperature fitted on texts kept out of it calibrates the probabilities,
and a threshold on them says which predictions to reject.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
MAX_LENGTH = 4
#: Whole texts are learnt from in excerpts of so many words.
EXCERPT_WORDS = 25
#: ASCII letters stay, other ASCII characters end a word; other bytes belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def has_letter(text: str) -> bool:
    """Signs for numbers, such as ² or Ⅷ, are not letters."""
    return any(map(str.isalpha, text))


def thinned(text: str, excerpt_words: int, most_excerpts: int) -> str:
    """The text, or as many excerpts of it as allowed, evenly spread. None exceeds 1,000 characters."""
    words = text.split()
    starts = range(0, len(words), excerpt_words)
    step = max(1, -(-len(starts) // most_excerpts))
    return " ".join(" ".join(words[i:i + excerpt_words])[:1000] for i in starts[::step])


def subwords(text: str, buckets: int) -> np.ndarray:
    """Hashed subwords of the whole text, repeats included; ``buckets`` is a power of two."""
    data = b" " + b" ".join(text.lower().encode().translate(_WORD_BYTES).split()) + b" "
    octets = np.frombuffer(data, np.uint8).astype(np.uint64)
    shift, gap, found = np.uint64(65 - buckets.bit_length()), octets == 0x20, []
    code, inner = octets.copy(), np.zeros(len(octets), dtype=bool)
    for length in range(1, MAX_LENGTH + 1):
        if length > 1:
            if len(code) < 2:
                break
            # One more byte; a subword may start or end with a gap, but not span one.
            inner = (inner[:-1] | gap[length - 2:-1]) if length > 2 else np.zeros(len(code) - 1, dtype=bool)
            code = code[:-1] << np.uint64(8) | octets[length - 1:]
        found.append(((code[~inner] + np.uint64(length << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> shift)
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    """``scores`` holds each subword's embedding times the linear layer: as a text is a mean of
    embeddings, its logits are the mean of these rows, plus ``bias``."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        return self.scores[subwords(text, len(self.scores))].mean(axis=0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether it reaches the threshold."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        odds = np.exp((z := self.logits(text) / self.temperature) - z.max())
        best = int(odds.argmax())
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, score >= self.threshold


def train(texts: list[str], languages: list[str], buckets: int = 1 << 16, size: int = 16, passes: int = 3,
          rate: float = 0.5, excerpt_words: int = EXCERPT_WORDS, seed: int = 0, wanted_precision: float = 0.99) -> LanguageModel:
    """Fit a model. Whole texts are cut into excerpts, so that it also learns to judge short
    texts. Every fifth text is kept out of the descent and calibrates the model."""
    known = sorted(set(languages))
    if not known:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0))
    random = np.random.default_rng(seed)
    fitted, held = [], []
    for number, (text, language) in enumerate(zip(texts, languages)):
        words = text.split()
        for start in range(0, len(words), excerpt_words):
            part = " ".join(words[start:start + excerpt_words])
            if has_letter(part):
                (held if number % 5 == 4 else fitted).append((subwords(part, buckets), known.index(language)))
    embeddings = random.uniform(-1 / size, 1 / size, (buckets, size))
    layer, bias = np.zeros((size, len(known))), np.zeros(len(known))
    steps = passes * len(fitted)
    for step in range(steps):
        if step % len(fitted) == 0:
            order = random.permutation(len(fitted))
        found, language = fitted[order[step % len(fitted)]]
        mean = embeddings[found].mean(axis=0)
        error = _softmax(mean @ layer + bias)
        error[language] -= 1
        pace = rate * (1 - step / steps)
        change = pace / len(found) * (layer @ error)
        layer -= pace * np.outer(mean, error)
        bias -= pace * error
        np.subtract.at(embeddings, found, change)
    model = LanguageModel(known, (embeddings @ layer).astype(np.float32), bias)
    return _calibrated(model, held or fitted, wanted_precision)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def _calibrated(model: LanguageModel, held: list[tuple[np.ndarray, int]], wanted_precision: float) -> LanguageModel:
    """Choose the temperature that makes the held texts likeliest, then the lowest threshold at
    which the accepted predictions are right as often as wanted."""
    if not held:
        return model
    logits = np.array([model.scores[found].mean(axis=0) + model.bias for found, _ in held])
    truth = np.array([language for _, language in held])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    chances = _softmax(logits / model.temperature)
    score, right = chances.max(axis=1), chances.argmax(axis=1) == truth
    order = np.argsort(-score)
    precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(precision >= wanted_precision)
    model.threshold = float(score[order[enough[-1]]]) if len(enough) else 1.0
    return model


def fit(docs: DataFrame, texts_per_language: int = 400, excerpts_per_text: int = 100, text_col: str = "text",
        language_col: str = "lang") -> LanguageModel:
    """Train on about ``texts_per_language`` different texts of each language, chosen by a hash of the
    text; copies count once. Of longer texts, ``excerpts_per_text`` are learnt from. Rows without text
    or language are passed over, and without any rows every text is undetermined."""

    @F.pandas_udf("string")
    def shortened(texts: pd.Series) -> pd.Series:
        return pd.Series([thinned(text, EXCERPT_WORDS, excerpts_per_text) for text in texts])

    rows = docs.select(docs[text_col].alias("text"), docs[language_col].alias("language")).where(
        "text is not null and language is not null")
    counts = rows.select("language", F.xxhash64("text")).distinct().groupBy("language").count().collect()
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["language"], min(1.0, texts_per_language / r["count"]))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20)
    sample = sorted(map(tuple, rows.where(chosen).select(shortened("text"), "language").distinct().collect()))
    order = np.random.default_rng(0).permutation(len(sample))
    return train([sample[i][0] for i in order], [sample[i][1] for i in order])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct (``lang``, ``score``, ``accepted``) for each whole text. ``lang`` is one that the
    model has learnt, or ``und`` with score 0 if the text is null or has no letter. Equal texts get equal results."""

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return predicted(text.cast("string"))
