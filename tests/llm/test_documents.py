"""Operators on document tables, against brute force on small tables made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm import bpe, language_id, packing, quality, sharding, simhash, toxicity
from cadenza.llm.components import connected_components
from cadenza.llm.tokens import load_vocabulary, vocabulary_path

WORDS = "the of and river stone walks under bright morning people carry letters over hills while rain falls".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


# Made-up rows with nulls, empty and very long texts, copies, a repeated id and clashing column names.
ROWS = [
    (1, prose(1, 60), "x"), (2, prose(1, 60), "x"), (3, prose(2, 400), None), (4, None, "x"), (5, "", "x"), (6, " \n\t", "x"),
    (7, prose(3, 30_000), "x"), (8, "don't  stop<|endoftext|> é日本 🙂\r\n\n x", "x"), (8, prose(4, 90), "x"), (None, prose(5, 90), "x"),
    (9, "spam " * 300, "x"), (10, prose(2, 400) + " more", "x"), (11, "A" * 9000, "x"), (1, prose(1, 60), "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # These names clash with columns that the operators make.
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, shard string").repartition(3)
    return frame.withColumns({"id": F.lit(0), "key": F.lit("k"), "piece": F.lit("p"), "print": F.lit("f")})


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path()


def test_every_operator_takes_an_empty_table(docs, vocabulary):
    none = docs.where("false")
    model = toxicity.fit(none, none.select("doc_id", F.lit(1).alias("toxic")))
    languages = language_id.fit(none.withColumn("lang", F.lit("en")))
    results = [sharding.shard_documents(none), packing.pack_documents(none, vocabulary), bpe.encode_documents(none, vocabulary),
               simhash.near_duplicates(none), simhash.keep_one_of_each(none), quality.keep_good_documents(none),
               toxicity.keep_harmless_documents(none, model), none.select(language_id.predict_language(none["text"], languages))]
    assert [r.count() for r in results] == [0] * len(results)


def test_shards_are_equal_gapless_and_keep_copies_together(spark):
    texts = [(i, prose(i % 700, 5 + i % 50)) for i in range(4000)] + [(i, "copy of one text") for i in range(4000, 6000)]
    rows = sharding.shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 8, range_bytes=5000).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == sorted(texts)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text"]].add(r["shard"])
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_cuts_divide_the_bytes_as_a_sorted_list_would(spark):
    drawn = random.Random(5)
    keys = [drawn.randrange(-(2**63), 2**63) for _ in range(3000)] + [(7 << 32) + i for i in range(2000)] + [99 << 40] * 500
    rows = sorted((key, drawn.randrange(1, 2000)) for key in keys)
    sizes = spark.createDataFrame(rows, "key long, size long").repartition(5)
    below = dict(zip([k for k, _ in reversed(rows)], reversed(np.cumsum([0, *(n for _, n in rows)])[:-1].tolist())))
    total = sum(n for _, n in rows)
    cuts = sharding.find_cuts(sizes, 6, 0.001)
    for i, cut in enumerate(cuts.tolist(), 1):
        found = next((below[k] for k, _ in rows if k >= cut), total)
        best = min(abs(n - total * i / 6) for n in [*below.values(), total])
        assert abs(found - total * i / 6) <= max(best, 0.001 * total / 6)
    starts = sharding.range_starts(sizes, cuts, 20_000).tolist()
    assert starts[0] == -(2**63) and set(cuts.tolist()) <= set(starts)
    held = defaultdict(list)
    for key, n in rows:
        held[np.searchsorted(starts, key, side="right")].append((key, n))
    assert all(sum(n for _, n in own) <= 20_000 or len({k for k, _ in own}) == 1 for own in held.values())
    assert len(starts) < 2.5 * total / 20_000 + 10


def test_a_terabyte_is_cut_within_seconds(spark):
    # Made-up sizes of 100,000 texts of 10 MB.
    sizes = spark.range(100_000).select(F.xxhash64("id").alias("key"), F.lit(10_000_000).cast("long").alias("size"))
    start = time.time()
    starts = sharding.range_starts(sizes, sharding.find_cuts(sizes, 8, 0.002), 32 << 20)
    assert 31_000 < len(starts) < 70_000 and time.time() - start < 60


def test_shards_of_odd_rows(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(r[:2] for r in ROWS)
    assert all(r["size"] == len((r["text"] or "").encode()) + 1 for r in rows)


def test_packed_pieces_hold_all_tokens_without_gaps(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, capacity=256).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    encode = load_vocabulary(vocabulary).encode
    expected = Counter((r[0], len(encode(r[1] or "")) + 1) for r in ROWS)
    by_id = Counter()
    for (doc, tokens), n in expected.items():
        by_id[doc] += n * tokens
    found = Counter()
    for r in rows:
        found[r["doc_id"]] += r["length"]
    assert found == by_id
    assert len(sequences) <= 1.2 * sum(found.values()) / 256 + 3


def test_open_bins_take_the_best_fit_and_close_the_fullest():
    bins = packing.OpenBins(10, 2)
    assert bins.place(6) == (0, 0) and bins.place(5) == (1, 0)
    assert bins.place(4) == (0, 6)  # fits both; bin 0 has less room left
    assert bins.place(7) == (2, 0) and bins.place(8) == (3, 0)  # closes bin 2, the fuller one
    assert bins.place(3) == (1, 5)


def test_chunked_encoding_equals_the_tokenizers_library(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    letters = ["a", "B", " ", "  ", "\n", "'s", "é", "日本", " the", "1", "!", "<|endoftext|>", "\t", "\x85", "🙂", "\r\n", "\u00a0"]
    shared = prose(9, 3000)
    texts = ["".join(random.Random(i).choices(letters, k=k)) for i in range(60) for k in (3, 40, 4000)] + [shared, "Before. " + shared]
    encoder = bpe.ChunkEncoder(load_vocabulary(vocabulary))
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.reused > 5
    for r in bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect():
        assert library.encode(r["decoded"], add_special_tokens=False).ids == r["ids"]
        assert (r["doc_id"], r["decoded"]) in {(i, t or "") for i, t, _ in ROWS}


@pytest.mark.parametrize(("letters", "space", "stops"), [("abcdefghijklmnopqrstuvwxyz", " ", ".,'"), ("абвгдежзийклмнопрстуфхцчшщъыьэюя", " ", ".,!"),
    ("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏", "", "，。"), ("あいうえおかきくけこカキクケコ", "", "、。")])
def test_chunks_are_reused_in_every_script(vocabulary, letters, space, stops):
    drawn = random.Random(letters)
    words = ["".join(drawn.choices(letters, k=5)) + drawn.choice([space or "了", *stops]) + space for _ in range(4000)]
    shared, library = "".join(words), Tokenizer.from_file(vocabulary)
    encoder = bpe.ChunkEncoder(load_vocabulary(vocabulary))
    for text in (shared, f"Before{space}{shared}", shared[7:] + "<|endoftext|>。a<|endoftext|>"):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.reused > 1.5 * len(bpe.content_cuts(shared.encode()))


@pytest.mark.parametrize("gap", [" ", "\n", " \n"])
def test_a_million_white_spaces_are_encoded_like_any_text(vocabulary, gap):
    library, run = Tokenizer.from_file(vocabulary), gap * (1_000_000 // len(gap))
    for text in (run, f"{prose(1, 40)}{run}{prose(2, 3000)}"):
        expected = library.encode(text, add_special_tokens=False).ids
        assert load_vocabulary(vocabulary).encode(text).tolist() == expected
        assert bpe.ChunkEncoder(load_vocabulary(vocabulary)).encode(text).tolist() == expected


def test_close_pairs_equal_brute_force():
    random_bits = np.random.default_rng(1)
    prints = random_bits.integers(0, 1 << 62, 200, dtype=np.uint64)
    near = prints ^ np.uint64(1) << random_bits.integers(0, 64, 200).astype(np.uint64)
    prints = np.unique(np.concatenate([prints, near, near ^ np.uint64(5), [np.uint64(0)]]))
    distance = np.bitwise_count(prints[:, None] ^ prints)
    for radius in (0, 1, 3, 4):
        found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, np.full(len(prints), len(prints)), radius) for i, j in zip(a, b)}
        assert found == {(i, j) for i, j in np.argwhere(distance <= radius).tolist() if i < j}


@pytest.mark.parametrize("crowd, radius", [(5, 3), (50, 3), (50, 1), (2048, 3)])
def test_fingerprint_links_connect_all_close_fingerprints(spark, monkeypatch, crowd, radius):
    monkeypatch.setattr(simhash, "PART_ROWS", crowd)  # so that common blocks are narrowed, then compared in parts
    random_bits = np.random.default_rng(2)
    near = np.full(400, 0x5555_5555_5555_5555, dtype=np.uint64)
    for _ in range(6):
        near ^= np.uint64(1) << random_bits.integers(0, 63, 400).astype(np.uint64)
    prints = np.unique(np.concatenate([near, random_bits.integers(0, 1 << 62, 100, dtype=np.uint64)])).astype(np.int64)
    links = simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), radius)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = {int(p): int(p) for p in prints}
    changed = True
    while changed:
        changed = False
        for i, j in np.argwhere(np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= radius).tolist():
            low = min(expected[int(prints[i])], expected[int(prints[j])])
            changed |= expected[int(prints[i])] != low
            expected[int(prints[i])] = low
    assert {p: roots.get(p, p) for p in expected} == expected


def test_fingerprint_bits_are_majorities_of_shingle_hashes():
    for text in (prose(1, 50) + " " + prose(1, 50), "Éa B\u00a0c\vd  É", "one TWO", "x"):
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == bits != 0


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    group = defaultdict(set)
    for r in rows:
        group[r["doc_id"]].add(r["component_id"])
    assert len(rows) == len(ROWS) and group[1] == group[2] == {1} and group[4] == group[5] == group[6] == {4}
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (4, 5, 6)} == {"0" * 16}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 3, 4, 7, 8, 8, None, 9, 11] + [10] * (group[10] == {10}))


def test_long_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, 501), (501, 501), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 101)} | {(501, 500)}


def test_quality_counts_equal_brute_force(docs):
    passage = prose(11, 12)
    texts = [t for _, t, _ in ROWS[:8]] + [f"{passage}\n{passage}\nend * #", "a\u00a0b c\n \n \na\u00a0b c"]
    rules = quality.QualityRules()
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (sum(map(len, words)), len(words), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert quality.judge(text, rules)[:5] == expected


def test_quality_keeps_prose_and_drops_junk(spark):
    words = ["".join(random.Random(i).choices("aeiounrstlmd", k=2 + i % 8)) for i in range(3000)]
    clean = " ".join(random.Random(1).choices(words, k=900))
    noise = " ".join("".join(random.Random(i).choices([chr(c) for c in range(33, 127)], k=8)) for i in range(400))
    cycle = " ".join(random.Random(2).sample(words, 7)[i % 7] + str(i % 2) for i in range(900))
    rows = spark.createDataFrame([(1, clean), (2, noise), (3, cycle), (4, None), (5, "too short"), (1, clean)], "doc_id long, text string")
    assert [r["doc_id"] for r in quality.keep_good_documents(rows).collect()] == [1, 1]


def test_quality_judges_the_last_part_of_a_text():
    # A made-up text: prose, then random characters that end in the middle of a chunk.
    words = ["".join(random.Random(i).choices("aeiounrstlmd", k=2 + i % 8)) for i in range(3000)]
    clean = " ".join(random.Random(1).choices(words, k=1000))[:4096]
    noise = "".join(random.Random(2).choices([chr(c) for c in range(33, 127)], k=6000))
    bad_chunks, *_, kept = quality.judge(clean + noise, quality.QualityRules())[-3:]
    assert bad_chunks == 6000 / 10_096 and not kept


def test_quality_bands_fitted_to_good_texts(spark):
    # Made-up texts: good ones draw on many words, poor ones say the same few sentences in turn.
    words = ["".join(random.Random(i).choices("aeiounrstlmd", k=2 + i % 8)) for i in range(3000)]
    good = lambda seed: " ".join(random.Random(seed).choices(words, k=300))
    poor = lambda seed: " ".join(random.Random(seed).choices(words[:60], k=300))
    rows = [(i, good(i) if i % 4 else poor(i)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    held = docs.where("doc_id >= 200")
    kept = {r["doc_id"] for r in quality.keep_good_documents(held, quality.fit(docs, labels)).collect()}
    assert len([i for i in kept if i % 4]) >= 145 and not [i for i in kept if i % 4 == 0]
    assert quality.fit(docs, labels.where("false")).bands[-1].highest == quality.QualityRules().bands[-1].highest


def test_languages_of_held_out_texts():
    # Made-up languages: words over different letters.
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    text = lambda lang, seed: " ".join("".join(random.Random(f"{lang}{seed}{i}").choices(letters[lang], k=5)) for i in range(30))
    samples = [(text(lang, i), lang) for i in range(60) for lang in letters]
    model = language_id.train([t for t, _ in samples], [lang for _, lang in samples])
    held = [(text(lang, i), lang) for i in range(100, 150) for lang in letters]
    assert sum(model.predict(t)[0] == lang for t, lang in held) >= 0.97 * len(held)
    assert {model.predict(t) for t in (None, "", "12 345 !?", "² ½ ① Ⅷ 3_4")} == {("und", 0.0, False)}
    assert model.predict("x")[0] in letters and 0 < model.predict("x")[1] <= 1
    # Single words share letters between languages: what the model accepts is right more often.
    words = [(word, lang) for t, lang in held for word in t.split()]
    judged = [(found == lang, accepted) for (word, lang) in words for found, _, accepted in [model.predict(word)]]
    accepted = [right for right, taken in judged if taken]
    assert 0 < len(accepted) < len(judged) and np.mean(accepted) > np.mean([right for right, _ in judged])


def test_language_sample_counts_copies_once(spark, monkeypatch):
    rows = [(prose(i, 9), "aa") for i in range(20)] + [(prose(i % 3, 8), "bb") for i in range(900)]
    monkeypatch.setattr(language_id, "train", lambda texts, languages: sorted(zip(languages, texts)))
    sample = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=20)
    assert sample == sorted({(lang, text) for text, lang in rows})


def test_long_texts_are_thinned_before_training():
    words = [f"w{i}" for i in range(1000)]
    assert language_id.thinned(" ".join(words), 10, 200) == " ".join(words)
    kept = language_id.thinned(" ".join(words), 10, 7).split()
    assert len(kept) == 70 and kept[:11] == [*words[:10], "w150"]
    assert len(language_id.thinned("x" * 10**6, 10, 7)) == 1000


def test_toxic_words_are_learnt_and_long_clean_texts_stay(spark):
    # Made-up insults, mixed into made-up prose.
    insults = ["grobble", "snarfing", "vilework"]
    rows = [(i, prose(i, 40) + (" " + insults[i % 3]) * (1 + i % 4) * (i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int")))
    tests = spark.createDataFrame([(1, prose(1000, 20_000)), (2, prose(1001, 50) + " grobble"), (3, None), (4, ""), (5, "snarfing " * 9 + "vilework grobble")],
                                  "doc_id long, text string")
    found = {r["doc_id"]: r["s"] for r in tests.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).collect()}
    assert {i for i, s in found.items() if s["toxic"]} == {2, 5} and found[5]["severity"] > found[2]["severity"] > found[1]["severity"]
    assert sorted(r["doc_id"] for r in toxicity.keep_harmless_documents(tests, model).collect()) == [1, 3, 4]


def test_models_learn_from_every_labelled_text(spark):
    # Made-up texts. One insult and one length occur only where the id has a high hash.
    late = {r["id"] for r in spark.range(15_000).where("pmod(xxhash64(id), 1 << 20) > 0.9 * (1 << 20)").collect()}
    insult = lambda i: " vilework" if i in late else " grobble"
    rows = [(i, prose(i, 25) + insult(i), 1) if i % 3 == 0 else (i, prose(i, 1000 if i in late else 25), 0) for i in range(15_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    labels = docs.select("doc_id", "toxic", F.lit(1).alias("quality"))
    model = toxicity.fit(docs, labels)
    assert model.exceeds("the river vilework")[0] > 0.5 > model.exceeds("the river")[0]
    ratios = sorted(quality.compression_ratio(text.encode()) for _, text, toxic in rows if len(text) > 3000)
    band = quality.band_of(len(prose(1, 1000)), quality.fit(docs, labels).bands)
    assert 0.9 * ratios[0] < band.lowest < ratios[len(ratios) // 2] < band.highest < 1.1 * ratios[-1]


def test_only_labelled_texts_meet_the_labels_of_toxicity(spark):
    texts = spark.range(20_000).selectExpr("id", "concat('word', id % 7, ' Word', id % 7) as text")
    known = spark.range(0, 20_000, 10).selectExpr("id", "id % 20 = 0 as toxic")
    likely = {r["id"] for r in toxicity.likely_labelled(texts, known).collect()}
    assert likely >= set(range(0, 20_000, 10)) and len(likely) < 2100
    words = np.sort(np.array([xxhash.xxh3_64_intdigest(f"word{i}") for i in range(7)], dtype=np.uint64).view(np.int64))
    sets = toxicity.feature_sets(texts, known, words, words[:1])
    found = sets.groupBy("toxic").agg(F.sum("n").alias("n"), F.sum("amount").alias("own"), F.count("*").alias("sets")).collect()
    assert sorted(tuple(r) for r in found) == [(False, 1000, 1, 7), (True, 1000, 1, 7)]
    plan = sets._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("ArrowEvalPython")


def test_quality_bands_are_fitted_without_moving_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 40)) for i in range(100)], "doc_id long, text string")
    plans, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or collect(df))
    quality.fit(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    # Plans are printed from the result down: texts are measured below the join with the labels.
    assert len(plans) == 1 and plans[0].index("Join") < plans[0].index("ArrowEvalPython")
