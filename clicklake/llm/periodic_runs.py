"""Periodic runs: stretches of a text that repeat the same few words again and again.

Two places of a text whose next words agree are joined into one class, those that agree
longest first. A class is an ordered set of places. Places that become neighbours when
two classes merge agree for exactly that many words; if they lie closer together than
that, the words between them repeat, and a run begins at the first of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.texts import cut_words, free_name, small_batches

#: How often a run repeats its period at least, and its fewest words.
TIMES = 4
SHORTEST = 6


def _window_ranks(codes: np.ndarray, least: int) -> list[np.ndarray]:
    """Ranks of the windows of 1, 2, 4, ... words at each place, until all differ.

    Windows are cut at the end of the text, and each array ends with a -1 for the place after
    it. The list is empty if all windows of fewer than ``least`` words differ already.
    """
    count = len(codes)
    ranks = [np.append(codes, -1)]
    width = 1
    while True:
        last = ranks[-1]
        ahead = np.full(count, -1)
        ahead[: max(count - width, 0)] = last[width:count]
        kinds, rank = np.unique(last[:count] * (count + 1) + ahead + 1, return_inverse=True)
        ranks.append(np.append(rank, -1))
        width *= 2
        if len(kinds) == count:
            return ranks if width >= least else []


def periodic_runs(words: list[bytes], times: int = TIMES, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """First word, length and period of every run, by first word and period.

    A run is a longest stretch whose words equal those one period later; the period is the
    smallest with that property and fits into it ``times`` times (2 or more).
    """
    least = min(max((times - 1) * period, shortest - period) for period in range(1, shortest + 1))
    if len(words) <= least:
        return []
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    ranks = _window_ranks(codes, least)
    if not ranks:
        return []
    order = np.argsort(ranks[-1][:-1])
    one, other = order[:-1], order[1:]
    alike = np.zeros(len(one), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        alike += (ranks[level][one + alike] == ranks[level][other + alike]).astype(np.int64) << level

    leader: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def find(place: int) -> int:
        if place not in leader:
            leader[place], places[place] = place, [place]
        while leader[place] != place:
            leader[place] = place = leader[leader[place]]
        return place

    runs = []
    joins = np.flatnonzero(alike >= least)
    joins = joins[np.argsort(-alike[joins], kind="stable")]
    for a, b, agree in zip(one[joins].tolist(), other[joins].tolist(), alike[joins].tolist(), strict=True):
        large, small = find(a), find(b)
        if len(places[large]) < len(places[small]):
            large, small = small, large
        into, added = places[large], places.pop(small)
        leader[small] = large
        for before, place, after in zip([-1, *added], added, [*added[1:], len(codes)]):
            at = bisect_left(into, place)
            beside = [(near, place) for near in into[max(at - 1, 0) : at] if near > before]
            beside += [(place, near) for near in into[at : at + 1] if near < after]
            for first, second in beside:
                period = second - first
                if period * (times - 1) <= agree >= shortest - period and (not first or codes[first - 1] != codes[second - 1]):
                    runs.append((first, period + agree, period))
        if len(added) == 1:
            insort(into, added[0])
        else:
            into += added
            into.sort()
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, times: int = TIMES, shortest: int = SHORTEST) -> DataFrame:
    """Documents in which every periodic run keeps only its first period.

    All columns of ``docs`` are kept. ``text`` loses the later words of each run, each with the
    white space after it, and is otherwise unchanged; ``_runs`` is added (with more
    underscores if the name is taken), the runs found as an array of ``start``, ``length`` and
    ``period`` in words. NULL, empty and unrepetitive texts stay as they are and have an
    empty array; repeated rows are treated alike. Every text is searched whole, on its own,
    and nothing is shuffled.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("text binary, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            runs = periodic_runs((text or b"").split(), times, shortest)
            spans = np.array([(start + period, start + length) for start, length, period in runs], np.int64)
            rows.append((cut_words(text, spans)[0] if runs else text, [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs]))
        return pd.DataFrame(rows, columns=["text", "runs"])

    found = free_name(docs, "_found")
    done = docs.withColumn(found, collapse(F.col("text").cast("binary")))
    kept = [F.col(f"{found}.text").cast("string").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return done.select(*kept, F.col(f"{found}.runs").alias(free_name(docs, "_runs")))
