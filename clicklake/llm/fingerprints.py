"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each of 64 samples picks
one word and a step of its weight, by random numbers that depend on the word
alone: two gamma variates and a uniform one. The share of samples on which two texts
agree estimates their generalised Jaccard similarity, the summed smaller weights
over the summed larger ones.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLES = 64
#: Weighted words whose samples a task keeps at a time.
KEPT = 196_608


class _Samples:
    """For weighted words and each sample: the value that decides it, with what it shows in the last 16 bits.

    The least value of a text's words thus brings along what the sample shows.
    """

    def __init__(self) -> None:
        self.rows: dict[tuple[bytes, int], int] = {}
        self.values = np.empty((KEPT, SAMPLES))

    def _draw(self, words: list[tuple[bytes, int]]) -> None:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w, _ in words), np.uint64, len(words))[:, None]
        weights = np.log(np.fromiter((n for _, n in words), np.float32, len(words)))[:, None]
        random = (hashes + np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        random ^= random >> np.uint64(29)
        random *= np.uint64(0x94D049BB133111EB)
        random ^= random >> np.uint64(32)
        # Minus the logarithm of two uniform variates' product is a gamma variate of shape 2.
        uniform = (random.view(np.uint16).reshape(len(words), SAMPLES, 4) + np.float32(0.5)) / np.float32(1 << 16)
        rate, gamma = -np.log(uniform[..., 0] * uniform[..., 1]), -np.log(uniform[..., 2] * uniform[..., 3])
        random *= np.uint64(0xD6E8FEB86659FD93)
        random ^= random >> np.uint64(32)
        shift = (random >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        step = np.floor(weights / rate + shift)
        at = slice(len(self.rows), len(self.rows) + len(words))
        # A single-precision value leaves the last 29 bits of a double free.
        self.values[at] = np.log(gamma) - rate * (step - shift + 1)
        shown = random + step.astype(np.int64).astype(np.uint64) * np.uint64(40503)
        self.values[at].view(np.uint64)[...] |= shown & np.uint64(0xFFFF)
        self.rows.update(zip(words, range(at.start, at.stop), strict=True))

    def fingerprint(self, text: bytes) -> bytes:
        words = list(Counter(text.lower().split()).items())
        least = np.full(SAMPLES, np.inf)
        for start in range(0, len(words), 8192):
            some = words[start : start + 8192]
            if len(self.rows) + len(some) > KEPT:
                self.rows.clear()
            new = [w for w in some if w not in self.rows]
            if new:
                self._draw(new)
            rows = np.fromiter(map(self.rows.__getitem__, some), np.int64, len(some))
            least = np.minimum(least, self.values.take(rows, axis=0).min(axis=0))
        return (least.view(np.uint64) & np.uint64(0xFFFF)).astype(">u2").tobytes()


@cache
def _samples() -> _Samples:
    return _Samples()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, 128 bytes.

    Equal texts have equal fingerprints; letters A to Z count as lower-case. NULL,
    empty and blank texts share one of zeros.
    """
    return fingerprints(text)[0]


def fingerprints(*texts: str | Column) -> Column:
    """The fingerprints of several texts of a row, in an array.

    A text that the row before had too is not computed again, so comparing each text with
    the one that follows costs little more than the fingerprints themselves.
    """

    @F.pandas_udf("array<binary>")
    def of_rows(*columns: pd.Series) -> pd.Series:
        found, before = [], {}
        for row in zip(*columns, strict=True):
            before = {t: before.get(t) or _samples().fingerprint(t) for t in row}
            found.append([before[t] for t in row])
        return pd.Series(found, dtype=object)

    return of_rows(*(F.coalesce(t, F.lit("")).cast("binary") for t in texts))


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity of two texts, 0 to 1, from their fingerprints."""

    def agree(count: Column, i: Column) -> Column:
        return count + F.when(F.substring(one, i, F.lit(2)) == F.substring(other, i, F.lit(2)), 1).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * SAMPLES - 1), F.lit(2)), F.lit(0), agree) / SAMPLES
