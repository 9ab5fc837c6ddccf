"""Drawing towards a target, against plain computations on small tables made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from clicklake.llm import target_draw

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text: str | None, longest: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_hashes_are_those_of_the_runs(longest):
    texts = ["Don't STOP-me, 42 naïve ÀÉ", "", "?!", "x" * 100_000 + " y", "a b c a b c", "one"]
    hashes, owners, words = target_draw.run_hashes([t.encode() for t in texts], longest)
    expected = Counter((i, crc32(r.encode())) for i, t in enumerate(texts) for r in _runs(t, longest))
    assert Counter(zip(owners.tolist(), hashes.tolist(), strict=True)) == expected
    assert words.tolist() == [len(_runs(t, 1)) for t in texts]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_computation(spark, longest):
    rng = random.Random(4)
    words = ["Red", "green", "blue", "zwölf", "7", "it's", "x-y"]
    texts = [" ".join(rng.choices(words, k=rng.choice((0, 5, 19, 20, 40)))) for _ in range(300)] + [None, "", "?!"]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[0], "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, weight string, rank int").repartition(5)
    target = spark.createDataFrame([(1, "green blue blue"), (2, None)], "item_id int, text string")
    buckets, percent = 50, 30

    source, aim = Counter(), Counter()
    for _, text, *_ in rows:
        source.update(crc32(r.encode()) % buckets for r in _runs(text, longest))
    aim.update(crc32(r.encode()) % buckets for r in _runs("green blue blue", longest))
    S, T = source.total(), aim.total()
    expected, able = Counter(), []
    for doc_id, text, *_ in rows:
        runs = _runs(text, longest)
        gains = [
            math.floor(1000 * math.log((aim[b] + 1) * (S + buckets) / ((source[b] + 1) * (T + buckets))))
            for b in (crc32(r.encode()) % buckets for r in runs)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[doc_id, len(runs), weight, score] += 1
        if doc_id is not None and len(_runs(text, 1)) >= 20:
            able.append((-score, doc_id))
    drawn = sorted(able)[: len(able) * percent // 100]

    found = target_draw.draw(target_draw.target_weights(docs, target, longest, buckets), percent).collect()
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in found) == expected
    ranked = sorted((r["rank"], -r["score"], r["doc_id"]) for r in found if r["rank"] is not None)
    assert ranked == [(i, *d) for i, d in enumerate(drawn, 1)]


def test_drawn_documents_resemble_the_target(spark):
    rows = [(i, ("sun moon " if i % 4 else "sea wave ") * 12, "x") for i in range(400)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, score string")
    kept = target_draw.resembling_documents(docs, spark.createDataFrame([("wave sea wave",)] * 40, "text string"))
    assert kept.columns == docs.columns
    texts = [r["text"].startswith("sea") for r in kept.collect()]
    assert len(texts) in (40, 41) and np.mean(texts) > 0.9


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id bigint, text string")
    assert target_draw.draw(target_draw.target_weights(docs.limit(0), docs)).count() == 0
    (row,) = target_draw.draw(target_draw.target_weights(docs, docs.limit(0))).collect()
    assert (row["n_words"], row["rank"]) == (3, None)
