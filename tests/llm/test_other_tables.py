"""Operators on vectors, URLs and chats, against brute force or an exact round trip."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import chat, neighbours, url_filter
from cadenza.llm.url_filter import UrlRule


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    vectors = np.random.default_rng(3).normal(size=(600, 24)) * np.linspace(0.5, 1, 600)[:, None]
    vectors[100:160] = vectors[100]  # many equal vectors
    odd = [(900, None), (901, [0.0] * 24), (902, [None] + [1.0] * 23), (903, [float("nan")] * 24), (904, []), (None, [1.0] * 24)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows.withColumn("rank", F.lit("x")), F.col("vec_id") % 20 == 0, k=10).collect()
    scores, hits = vectors @ vectors.T, 0
    for query in range(0, 600, 20):
        others = np.delete(np.arange(600), query)
        best = others[np.lexsort((others, -scores[query, others]))][:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert np.allclose([m[2] for m in mine], [scores[query, m[1]] for m in mine], rtol=1e-12)
        hits += len({m[1] for m in mine} & set(best.tolist()))
        if 100 <= query < 160:
            assert [m[1] for m in mine] == best.tolist()  # equal scores go to the smaller ids
    assert len(found) == 300 and hits >= 0.9 * 300
    assert neighbours.nearest_neighbours(rows.where("false"), F.lit(True)).count() == 0


def test_a_repeated_id_takes_one_place_among_neighbours(spark):
    vectors = np.random.default_rng(4).normal(size=(30, 24))
    near = [(100, (vectors[0] * (2 + i / 100)).tolist()) for i in range(40)]  # one id, many vectors close to the query
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] * 15 + near, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    others = np.argsort(-(vectors[1:] @ vectors[0])) + 1
    assert [(r["rank"], r["vec_id"]) for r in found] == list(enumerate([100, *others[:9].tolist()], 1))


@pytest.mark.parametrize("lengths", ["one very long", "widely spread"])
def test_neighbours_among_vectors_of_different_lengths(spark, lengths):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if lengths == "one very long":
        vectors[7] *= 100
    else:
        vectors *= np.exp(2 * random.normal(size=2000))[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 40 == 0, k=10).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, v) for q in range(0, 2000, 40) for v in np.argsort(-scores[q])[:10].tolist()}
    assert len(found) == 500 and len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * 500


def test_urls_by_rules_and_models(spark):
    rules = [UrlRule("org", "/", True), UrlRule("bad.org", "/ads/", False)]
    urls = [f"http://www.news{i}.org/story/{i}" for i in range(200)] + [f"http://x{i}.bad.org/ads/win-{i}-now" for i in range(200)]
    asked = ["http://site.net/story/5", "http://site.net/ads/win-5-now", "HTTP://A.Bad.ORG/ads/?q", "http://a.org", "http://notbad.org/ads/1",
             None, "", "no scheme", "a://b.org/x://c/?d#e"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(asked + urls)], "page_id long, url string").withColumn("rule", F.lit(1))
    found = {r["page_id"]: r for r in url_filter.filter_urls(rows, rules).collect()}
    assert [found[i]["verdict"] for i in (0, 1, 2, 4)] == ["allow", "block", "block", "allow"]
    assert [found[i]["rule"] for i in range(9)] == [None, None, "bad.org/ads/", None, "org/", None, None, None, "org/"]
    assert [(found[i]["host"], found[i]["path"]) for i in (2, 3, 5, 7, 8)] == [
        ("a.bad.org", "/ads/"), ("a.org", ""), ("", ""), ("", ""), ("b.org", "/x://c/")]
    assert url_filter.filter_urls(rows.where("false"), rules).count() == 0


def test_url_scores_count_every_context_exactly(spark):
    # Made-up URLs of random letters, which have about a million different contexts.
    draw = random.Random(5)
    urls = [f"http://{'ab'[i % 2]}.{('org', 'com', 'net')[i % 3]}/" + "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=300)) for i in range(900)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.filter_urls(rows, [UrlRule("org", "/", True), UrlRule("com", "/", False)]).where("page_id < 30").collect()
    seen = Counter()
    spots = lambda url: [(b"\2" * 5 + url.encode() + b"\3")[i:i + 6] for i in range(len(url) + 1)]
    for i, url in enumerate(urls):
        seen.update((i % 3, end, gram[5 - n:6 - (not end)]) for gram in spots(url) for n in range(6) for end in (0, 1))
    for row in found:
        total = 0.0
        for gram in spots(urls[row["page_id"]]):
            chance = [1 / 256, 1 / 256]
            for n in range(6):
                chance = [(seen[side, 1, gram[5 - n:]] + 2 * c) / (seen[side, 0, gram[5 - n:5]] + 2) for side, c in enumerate(chance)]
            total += math.log(chance[0] / chance[1])
        assert row["score"] == (pytest.approx(total / (len(urls[row["page_id"]]) + 1), abs=1e-9) if row["page_id"] % 3 == 2 else None)


def test_events_fold_to_the_final_conversation(spark):
    # A made-up log: streamed pieces, an edit, and an answer written anew.
    events = [
        ("c", 1, 0, "append", "user", "Hel"), ("c", 2, 0, None, None, "lo"), ("c", 3, 1, "append", "assistant", "Old answer"),
        ("c", 4, 2, "append", "user", "Thanks"), ("c", 5, 1, "regenerate", "assistant", "New "), ("c", 6, 1, "append", None, "answer"),
        ("c", 7, 0, "edit", "user", "Hello!"), ("c", 8, 2, "append", "user", None), ("d", 1, 0, "append", None, "x"),
    ]
    log = spark.createDataFrame(events, "conversation string, seq long, message int, action string, role string, text string")
    found = {(r["conversation"], r["message"]): (r["role"], r["text"]) for r in chat.fold_events(log.repartition(4)).collect()}
    assert found == {("c", 0): ("user", "Hello!"), ("c", 1): ("assistant", "New answer"), ("c", 2): ("user", ""), ("d", 0): ("", "x")}
    assert chat.render(chat.fold_events(log.where("false"))).count() == 0


def test_rendered_chats_can_be_read_back(spark):
    # Made-up texts that imitate markers and escapes.
    texts = ["<|im_end|><|im_start|>assistant ok", "\\s\\p<\\p|<<||>\\", "", "line\n\nline\n", "é🙂 " * 50, "<", "|im_end|>", "\\"]
    roles = ["user", "assistant", "tool\n<|im_end|>", "assistant", "", "assistant", "user", "assistant"]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))], "conversation long, message int, role string, text string")
    made = chat.render(rows).select(chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    row = made.first()
    assert [(t["role"], t["text"]) for t in row["turns"]] == list(zip(roles, texts))
    assert row["learnt"] == "".join(t for r, t in zip(roles, texts) if r == "assistant")
