"""Corpus operators against brute force on small tables made here.

The rows include NULLs, empty texts, repeated rows, ties and columns named like
those that operators add.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from clicklake.llm import (
    fingerprints,
    language,
    licenses,
    mixing,
    near_copies,
    packing,
    passages,
    top_matches,
    toxicity,
)
from clicklake.llm.components import connected_components
from clicklake.llm.texts import utf8

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, _language string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "ne") for b in ("ra", "su", "to", "vi", "")]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.choice((1, 2, 19, 20, 60, 300)))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=45))
    texts += [shared, f"one {shared}\ntwo", f"{shared} {shared}", texts[3], texts[4], None, "", " \t\n", "?!", "ha " * 90]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("xx", "yy", None)[i % 3], ("a", "b", None, "a")[i % 4], 1, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], rows[41]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(docs) -> list[tuple[int, str]]:
    return sorted((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_near_copies_link_like_all_pairs(docs, empty):
    found = near_copies.near_copies(docs).collect()
    prints = {r["doc_id"]: r["bits"] & (2**64 - 1) for r in found}
    groups = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if groups[b] < groups[a] and (prints[a] ^ prints[b]).bit_count() <= near_copies.DISTANCE:
                    groups[a], changed = groups[b], True
    assert len(found) == docs.count()
    assert all(r["component_id"] == groups[r["doc_id"]] for r in found)
    assert near_copies.near_copies(empty).count() == 0


def test_dense_fingerprints_stay_connected(spark):
    rng = random.Random(1)
    center = rng.getrandbits(62)
    chain = [center]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(62), 3)))
    prints = spark.createDataFrame([(b,) for b in set(chain)], "bits bigint")
    found = connected_components(near_copies.link_fingerprints(prints)).collect()
    assert {r["node"] for r in found} == set(chain)
    assert {r["component"] for r in found} == {min(chain)}


def test_simhash_bits_are_majorities():
    words = b"Ka LO mi ne ka lo mi".lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert near_copies.simhash(b"Ka LO mi\tne ka lo mi") & (2**64 - 1) == expected
    assert near_copies.simhash(b" \n") == 0


def test_repeated_windows_are_cut(docs, empty):
    seen: dict[tuple, tuple] = {}
    expected = Counter()
    for doc_id, text in _rows(docs):
        words = text.split()
        gone = [False] * len(words)
        for i in range(len(words) - passages.WINDOW + 1):
            place = (doc_id, i)
            if seen.setdefault(tuple(words[i : i + passages.WINDOW]), place) != place:
                gone[i : i + passages.WINDOW] = [True] * passages.WINDOW
        expected[doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)] += 1
    cut = passages.cut_repeats(docs)
    assert cut.columns == [*docs.columns, "_cut"]
    found = Counter((r["doc_id"], *r["_cut"], " ".join((r["text"] or "").split())) for r in cut.collect())
    assert found == expected
    assert passages.cut_repeats(empty).count() == 0


def test_a_line_in_many_documents_is_spread_and_cut(spark):
    rng = random.Random(9)
    line = " ".join(f"line{i}" for i in range(12))
    texts = []
    for _ in range(300):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((15, 40, 90)))]
        at = rng.randrange(len(words))
        texts.append(" ".join([*words[:at], *([line] if rng.random() < 0.4 else []), *words[at:]]))
    texts += [f"{texts[i]} end" for i in range(0, 60, 3)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string").repartition(9)
    assert passages._hot_cells(docs.select(utf8()), 1000)
    found = {r["doc_id"]: {w for a, b in r["spans"] for w in range(a, b)} for r in passages.repeated_spans(docs, 1000).collect()}
    seen: dict[tuple, tuple] = {}
    expected: dict[int, set] = {}
    for doc_id, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - passages.WINDOW + 1):
            if seen.setdefault(tuple(words[i : i + passages.WINDOW]), (doc_id, i)) != (doc_id, i):
                expected.setdefault(doc_id, set()).update(range(i, i + passages.WINDOW))
    assert found == expected


def test_cutting_keeps_columns_with_similar_names(spark):
    row = (1, "a " * 30, "x", 2, 3)
    docs = spark.createDataFrame([row, (2, *row[1:])], "doc_id bigint, text string, _spans string, _doc_id int, _cut int")
    cut = passages.cut_repeats(docs)
    assert cut.columns == [*docs.columns, "__cut"]
    assert {r[2:5] for r in cut.collect()} == {("x", 2, 3)}


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = docs.select("doc_id", F.concat("text", F.lit(" It's ~fine~, naïve…\r\n2024")).alias("text"))
    pieces = packing.token_pieces(odd, path, sequence=64)
    by_doc: dict[int, dict[int, bytes]] = {}
    for r in pieces.collect():
        by_doc.setdefault(r["doc_id"], {})[r["start"]] = bytes(r["ids"])
    for doc_id, text in _rows(odd):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert b"".join(p for _, p in sorted(by_doc[doc_id].items())) == np.array(ids, "<u4").tobytes()
    packed = packing.pack_pieces(pieces.drop("ids"), sequence=64).collect()
    assert len(packed) == pieces.count()
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert packing.packed_sequences(empty).count() == 0


def test_plain_words_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    words = {"".join(rng.choices(packing.LETTERS, k=rng.randint(1, 9))) + "".join(rng.choices(packing.MARKS, k=rng.randint(0, 3))) for _ in range(3000)}
    words |= {"It's", "~", "x~y", "<|endoftext|>", "end<|endoftext|>", "e\u0301a", "ΣΑΣ", "", "a1"}
    known = packing._WordIds(path)
    assert known.direct
    tokenizer = Tokenizer.from_file(path)
    assert all(known[w] == np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words)


def test_packed_sequences_hold_the_tokens(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Counter((r["doc_id"], r["start"], bytes(r["ids"])) for r in packing.token_pieces(docs, path).collect())
    found = corpus_pipeline.pack_sequences(docs.sparkSession, docs, "").collect()
    assert Counter((r["doc_id"], r["start"], bytes(r["ids"])) for r in found) == expected
    sequences: dict[int, bytes] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert len(sequences.get(r["sequence_id"], b"")) == 4 * r["offset"]
        sequences[r["sequence_id"]] = sequences.get(r["sequence_id"], b"") + bytes(r["ids"])


def test_packing_plan_uses_up_the_histogram():
    histogram = {3: 1000, 17: 400, 64: 5, 40: 333, 24: 300, 1: 7}
    plan = packing.packing_plan(histogram, 64)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 64
        used.update({length: times * n for length, n in Counter(lengths).items()})
    assert used == histogram


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(0)
    table, goal = rng.random((12, 30)), rng.random(12)
    x = packing.non_negative_least_squares(table, goal)
    gain = table.T @ (goal - table @ x)
    assert (x >= 0).all() and gain.max() < 1e-6 and abs(gain[x > 0]).max() < 1e-6


def test_mix_meets_targets(docs, empty):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "_mix"]
    rows = mixed.collect()
    assert len(rows) == docs.count()
    total = sum(len(t.split()) for _, t in _rows(docs))
    by_source: dict = {}
    for r in rows:
        assert r["_mix"]["size"] == len((r["text"] or "").split()) and 0 <= r["_mix"]["copies"] <= 2
        by_source.setdefault(r["source"], []).append(r["_mix"])
    assert sum(m[0]["target"] for m in by_source.values()) == pytest.approx(1.5 * total)
    for mix in by_source.values():
        taken = sum(m["copies"] * m["size"] for m in mix)
        assert abs(taken - mix[0]["target"]) <= max(m["size"] for m in mix) / 2
    assert mixing.mix_sources(empty).count() == 0


def test_fuzzy_notices(spark):
    # Notices made up for the test, some of them misspelt.
    texts = ["Under the MIT License.", "under teh MIT license", "under the BSD license", "Apache License, Version 3", "apache licence version 2", None]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    labels = {r["doc_id"]: [(s["label"], s["errors"] > 0) for s in r["spans"]] for r in found}
    assert labels == {0: [("mit", False)], 1: [("mit", True)], 2: [("bsd", False)], 3: [], 4: [("apache-2", True)], 5: []}


def test_notices_of_many_licenses(spark, tmp_path):
    # Notices made up for the test, some of them misspelt.
    texts = {
        "released under MIT license": "mit",
        "GNU General Public License v3": "gpl",
        "the Mozilla Pubic License": "mpl",
        "shared undr CC BY-NC 4.0": "cc-by-nc",
        "CC BY-SA": "cc-by-sa",
        "nothing of that kind": "",
    }
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(licenses.license_notices(spark, str(tmp_path)).collect())
    assert [r["labels"] for r in found] == list(texts.values())
    assert [r["n_base"] for r in found] == [0, 0, 0, 1, 0, 0]


def test_pipeline_drops_texts_filed_under_another_language(spark):
    # Texts made up for the test.
    texts = {"en": "the weather was cold and they stayed in the house with the dog", "de": "das wetter war kalt und sie blieben mit dem hund im haus"}
    rows = [(i, text, lang, "web", len(text)) for i, (lang, text) in enumerate([*texts.items()] * 5)]
    rows += [(10, texts["de"], "en", "web", 56), (11, texts["de"], None, "web", 56)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert kept == {i: ("en", "de")[i % 2] for i in range(10)} | {11: "de"}


def test_pipeline_keeps_clean_documents(spark):
    rng = random.Random(9)
    words = [a + b + c for a in "klmnprst" for b in "aeiou" for c in ("ra", "su", "to", "vi")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    ids = [None, None, 5, 5, -3, 10]
    rows = [(i, t, None, "a", len(t)) for i, t in zip(ids, texts, strict=True)]
    rows += [(11, texts[5], None, "a", 1), (None, texts[4], None, "a", 1), rows[2], (12, "?! 12", None, "a", 5), (13, None, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for stage in (corpus_pipeline.keep_languages, corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "").localCheckpoint()
    assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter(zip(ids, texts, strict=True))


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "ne", "su"], "bb": ["sch", "er", "ung", "pf", "ent"]}
    texts = [(lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(12))) for lang, s in syllables.items() for _ in range(20)]
    profiles = language.learned_profiles(spark.createDataFrame(texts[::2], "lang string, text string"))
    others = [*texts[1::2], *texts[1:3:2], ("und", None), ("und", ""), ("und", "?! 12")]
    docs = spark.createDataFrame(others, "_language string, text string").withColumn("expected", F.col("_language"))
    found = language.identify_language(docs, profiles).collect()
    assert len(found) == len(others)
    assert all(r["_language"]["lang_pred"] == r["expected"] for r in found)
    assert language.learned_profiles(empty) == {}


def test_toxicity_finds_marked_words(spark, empty):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["kalo", "mira", "suto", "neka"], k=20)) + (" grumblefoo" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(199, None)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored if 150 <= r["doc_id"] < 200)
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert toxicity.score_toxicity(empty, None).count() == 0


def test_fingerprints_estimate_similarity(docs):
    rows = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("print")).where("doc_id < 40").distinct()
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    near = fingerprints.likeness(F.col("a.print"), F.col("b.print"))
    errors = []
    for a, b, found in pairs.select("a.text", "b.text", near).collect():
        one, other = Counter(a.split()), Counter(b.split())
        errors.append(found - (one & other).total() / (one | other).total())
        assert a != b or found == 1
    assert np.sqrt(np.mean(np.square(errors))) < 0.12


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(90)} | {90: None, 91: [1], 92: []}
    frame = spark.createDataFrame([*vectors.items(), (3, vectors[3])], "vec_id bigint, vector array<bigint>")
    padded = {i: np.array((v + [0] * 6)[:6]) for i, v in vectors.items() if v is not None}
    expected = []
    for q in range(0, 90, 10):
        best = sorted((-int(v @ padded[q]), i) for i, v in padded.items() if i != q)[:4]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    found = top_matches.top_matches(frame, (F.col("vec_id") % 10 == 0) & (F.col("vec_id") < 90), 4)
    assert sorted(map(tuple, found.collect())) == expected
    assert top_matches.top_matches(frame.limit(0), F.lit(True)).count() == 0
