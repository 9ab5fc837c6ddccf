"""Best-fit packing against placing piece by piece, and as an exact round trip, on texts made up here."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from clicklake.llm import best_fit


def _one_by_one(lengths: list[int], window: int) -> list[int]:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(window - length)
    return sorted(rooms)


def _rooms(plan: dict[int, np.ndarray], histogram: dict[int, int], opened: int, window: int) -> list[int]:
    """The room left in each sequence; checks that pieces lie side by side."""
    placed: dict[int, list[tuple[int, int]]] = {i: [] for i in range(opened)}
    for length, rows in plan.items():
        ends = [*rows[1:, 0].tolist(), histogram[length]]
        for (piece, first, each, offset), end in zip(rows.tolist(), ends, strict=True):
            for i in range(end - piece):
                placed[first + i // each].append((offset + i % each * length, length))
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
    return sorted(window - sum(length for _, length in pieces) for pieces in placed.values())


def test_plan_equals_placing_one_by_one():
    rng = random.Random(2)
    for window in (1, 7, 64, 100):
        for size in (0, 1, 30, 400):
            lengths = [min(window, 1 + int(rng.expovariate(5 / window))) for _ in range(size)]
            plan, opened = best_fit.best_fit_plan(Counter(lengths), window)
            assert _rooms(plan, Counter(lengths), opened, window) == _one_by_one(lengths, window)


def test_plan_stays_small():
    counts = {length: 10**12 // length + length % 7 for length in range(1, 1025)}
    plan, opened = best_fit.best_fit_plan(counts)
    assert sum(map(len, plan.values())) < 20_000
    assert opened * 1024 < 1.001 * sum(length * count for length, count in counts.items())


def test_ids_equal_the_plain_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(5)
    letters = [*map(chr, range(32, 127)), *"\n\t\r\x1c\x85\xa0 ßéñжд中文한🙂́ "]
    texts = ["".join(rng.choices(letters, k=50)) for _ in range(500)] + ["<|endoftext|>", "", " " * 300_000 + "x", "ab" * 50_000]
    tokens = best_fit._byte_tokens(path)
    assert all(tokens.ids(text) == plain.encode(text, add_special_tokens=False).ids for text in texts)


def test_sequences_hold_every_document_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["some", "Words", "it's", "\n", "naïve"], k=rng.choice((1, 5, 30, 31, 200)))) for _ in range(90)]
    rows = [(i, text, "x") for i, text in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", "x")], "doc_id bigint, text string, length string").repartition(4)
    found = best_fit.best_fit_sequences(docs, sequence=64).collect()

    expected = Counter()
    for doc_id, text, _ in docs.collect():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected.update((doc_id, i, a, b - a, np.array(ids[a:b], "<u4").tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in found) == expected
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert sorted(64 - f for f in filled.values()) == _one_by_one([r["length"] for r in found], 64)
    assert best_fit.best_fit_sequences(docs.limit(0)).count() == 0
