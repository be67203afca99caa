"""URL filtering by host and path rules, with character language models for the rest.

Rules decide the URLs they fit. Those URLs also show what accepted and rejected URLs look
like: two Markov models over bytes are counted from all of them, one per verdict, and each
other URL goes to the side under whose model it is likelier. The models mix contexts of 0 to
``LONGEST_CONTEXT`` bytes, long ones counting for more the oftener they were seen. The
difference of the log-likelihoods is divided by the URL's length, and the threshold on it is
calibrated on a tenth of the decided URLs, scored by models counted from the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import saved

LONGEST_CONTEXT = 5
#: Columns for the bytes of a context and the one after it.
BYTES = [*(f"before_{n}" for n in range(LONGEST_CONTEXT, 0, -1)), "byte"]
#: Trial models are counted without the URLs that calibrate the threshold.
MODELS = ["trial_allow", "trial_block", "final_allow", "final_block"]
#: How much the estimate from the next shorter context weighs, in occurrences.
SMOOTHING = 2.0


@dataclass(frozen=True)
class UrlRule:
    """Fits URLs on ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower
    case; empty for null and for URLs without ``://``."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: list[UrlRule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    decided = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        decided = F.when(fits, F.lit(value(rule))).otherwise(decided)
    return decided


def grams(url: Column) -> Column:
    """Each byte of the URL, and its end, after the ``LONGEST_CONTEXT`` bytes before it."""
    data = F.concat(F.lit(b"\2" * LONGEST_CONTEXT), url.cast("binary"), F.lit(b"\3"))
    return F.transform(F.sequence(F.lit(1), F.octet_length(url) + 1), lambda at: F.substring(data, at, F.lit(LONGEST_CONTEXT + 1)))


def _mixed(counts: DataFrame, lengths: range) -> DataFrame:
    """Carry each model's ``chance_`` column on to contexts of ``lengths``."""
    for length in lengths:
        after = Window.partitionBy(*BYTES[LONGEST_CONTEXT - length:])
        alone = Window.partitionBy(*BYTES[LONGEST_CONTEXT - length:-1])
        counts = counts.withColumns({
            f"chance_{m}": (F.sum(m).over(after) + SMOOTHING * F.col(f"chance_{m}")) / (F.sum(m).over(alone) + SMOOTHING)
            for m in MODELS})
    return counts


def log_ratios(seen: DataFrame) -> DataFrame:
    """For each ``gram`` of ``seen``, which counts it for each of ``MODELS``, the logarithms of
    how much likelier its last byte is in accepted URLs: ``trial`` and ``final``."""
    split = seen.select("gram", *MODELS, *[F.substring("gram", i + 1, 1).alias(name) for i, name in enumerate(BYTES)])
    # At most one row per pair of bytes, however many URLs there are.
    pairs = split.groupBy(*BYTES[-2:]).agg(*[F.sum(m).alias(m) for m in MODELS])
    pairs = _mixed(pairs.withColumns({f"chance_{m}": F.lit(1 / 256) for m in MODELS}), range(2))
    short = F.broadcast(pairs.select(*BYTES[-2:], *[f"chance_{m}" for m in MODELS]))
    # All longer contexts of a byte lie in the partition of the two bytes before it.
    chances = _mixed(split.join(short, BYTES[-2:]).repartition(*BYTES[-3:-1]), range(2, LONGEST_CONTEXT + 1))
    # Decimals add up to the same score in any order.
    ratio = lambda name: F.log(F.col(f"chance_{name}_allow") / F.col(f"chance_{name}_block")).cast("decimal(18,12)").alias(name)
    return chances.select("gram", ratio("trial"), ratio("final"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Score the distinct URLs among ``urls`` (``url``, and ``allow``, which is null where no rule
    decided): ``score`` is the log-likelihood ratio per byte, positive if the URL looks accepted.

    Undecided URLs are scored by models counted from all decided rows, and a tenth of the decided
    ones by models counted from the others. Returns these with ``n``, their number of rows.
    """
    texts = saved(urls.groupBy("url", "allow").agg(F.count("*").alias("n")).withColumns({
        "number": F.monotonically_increasing_id(), "held": F.pmod(F.xxhash64("url"), F.lit(10)) == 0}))
    places = texts.select("number", "allow", "held", "n", F.explode(grams(F.col("url"))).alias("gram"))
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    allow, held = F.col("allow"), F.col("held")
    seen = saved(places.groupBy("gram").agg(
        count(allow & ~held).alias("trial_allow"), count(~allow & ~held).alias("trial_block"),
        count(allow).alias("final_allow"), count(~allow).alias("final_block")))
    asked = places.where("allow is null or held").join(log_ratios(seen), "gram")
    found = asked.groupBy("number").agg(F.avg(F.when(allow.isNull(), F.col("final")).otherwise(F.col("trial"))).cast("double").alias("score"))
    return saved(texts.join(found, "number").select("url", "allow", "n", "score"))


def best_threshold(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs; 0 without URLs of both verdicts."""
    steps = scored.where("allow is not null").groupBy(F.round("score", 2).alias("score")).agg(
        F.sum(F.col("n") * F.col("allow").cast("int")).alias("good"), F.sum("n").alias("all")).toPandas().sort_values("score")
    good, bad = steps["good"].to_numpy(dtype=float), (steps["all"] - steps["good"]).to_numpy(dtype=float)
    if not good.sum() or not bad.sum():
        return 0.0
    # The share of accepted URLs lost below each score plus that of rejected ones let through.
    errors = np.concatenate([[0], np.cumsum(good)]) / good.sum() + 1 - np.concatenate([[0], np.cumsum(bad)]) / bad.sum()
    best = np.flatnonzero(errors == errors.min())
    score = np.pad(steps["score"].to_numpy(), 1, mode="edge") + np.array([-0.01, *[0] * len(steps), 0.01])
    limits = (score[1:] + score[:-1]) / 2
    return float(min(limits[best], key=abs))


def filter_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: its ``host``, ``path``, the longest fitting ``rule`` (host and path, or
    null) and ``verdict``, ``allow`` or ``block``; ``score`` is the models' ratio where they
    decided.

    A null URL has empty host and path and is judged as an empty text. Rows are judged one by
    one, so repeated rows get equal verdicts; an empty table gives no rows; other columns are
    not read.
    """
    url = pages[url_col].cast("string")
    rows = pages.select(pages[id_col].alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    decide = lambda value: deciding_rule(F.col("host"), F.col("path"), rules, value)
    rows = rows.withColumns({"text": F.coalesce("url", F.lit("")), "rule": decide(lambda r: r.name).cast("string")})
    scored = score_urls(rows.select(F.col("text").alias("url"), decide(lambda r: r.allow).cast("boolean").alias("allow")))
    threshold = best_threshold(scored)
    judged = rows.join(scored.where("allow is null").select(F.col("url").alias("text"), "score"), "text", "left")
    by_rule = decide(lambda r: "allow" if r.allow else "block")
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "score")
