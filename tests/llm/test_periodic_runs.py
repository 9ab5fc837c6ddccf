"""Periodic runs against brute force on random words from tiny vocabularies, made up here."""

from __future__ import annotations

import random

import pytest

from clicklake.llm.periodic_runs import collapse_runs, periodic_runs


def _plain_runs(words: list, times: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    found, held = [], set()
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, times * period) and (start, length) not in held:
                held.add((start, length))
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_runs_equal_brute_force(kinds):
    rng = random.Random(kinds)
    for _ in range(600):
        words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(40))]
        unit = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(1, 9))]
        words[rng.randrange(len(words) + 1) :] = unit * rng.randrange(6) + unit[: rng.randrange(9)]
        assert periodic_runs(words) == _plain_runs(words)
        assert periodic_runs(words, times=2, shortest=2) == _plain_runs(words, times=2, shortest=2)


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs([b"ha"] * 200_000) == [(0, 200_000, 1)]


def test_documents_keep_one_period(spark):
    schema = "doc_id bigint, text string, _runs string, _found int"
    texts = ["so\n" + "ha \t" * 9 + "it ends", None, "", " \n", "a b " * 3 + "a b", "a b " * 3 + "a", "x y " * 8]
    rows = [(i, text, "mine", None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, *rows[0][1:])], schema)
    done = collapse_runs(docs)
    assert done.columns == ["doc_id", "text", "_runs", "_found", "__runs"]
    found = {}
    for row in done.collect():
        assert row["_runs"] == "mine"
        found.setdefault(row["doc_id"], set()).add((row["text"], tuple(tuple(r) for r in row["__runs"])))
    whole = ("so\nha \tit ends", ((1, 9, 1),))
    assert found == {
        None: {whole},
        0: {whole},
        1: {(None, ())},
        2: {("", ())},
        3: {(" \n", ())},
        4: {("a b ", ((0, 8, 2),))},
        5: {("a b " * 3 + "a", ())},
        6: {("x y ", ((0, 8, 1),))},
    }
    assert collapse_runs(docs.limit(0)).count() == 0
