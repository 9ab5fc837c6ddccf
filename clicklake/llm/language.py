"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the product of their vectors, each rotated by its place.
A text is the sum of its three-letter vectors, a language the sum over its
texts, and a text gets the language whose vector has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.texts import fold, map_rows, small_batches
from clicklake.sources.tables import read_table

#: Components of a vector.
DIMENSIONS = 1024
#: Three-letter vectors a task keeps at a time.
KEPT_GRAMS = 32_768
UNKNOWN = "und"
_SHIFT = np.uint64(21)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def _letter(code: int) -> np.ndarray:
    """The vector of a letter, the same in every process; 0 stands for what parts words."""
    return np.random.default_rng([17, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-letter codes of a text and how often each occurs."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.uint64)
    if not codes.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    return np.unique((codes[:-2] << (_SHIFT + _SHIFT)) | (codes[1:-1] << _SHIFT) | codes[2:], return_counts=True)


class _Vectors:
    """Adds up three-letter vectors, keeping those made lately."""

    def __init__(self) -> None:
        self.rows: dict[int, int] = {}
        self.made = np.empty((KEPT_GRAMS, DIMENSIONS), np.int8)

    def sum(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(DIMENSIONS)
        for at in range(0, len(grams), 4096):
            part = grams[at : at + 4096].tolist()
            if len(self.rows) + len(part) > KEPT_GRAMS:
                self.rows.clear()
            for gram in part:
                if gram not in self.rows:
                    a, b, c = gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF
                    self.made[len(self.rows)] = np.roll(_letter(a), 2) * np.roll(_letter(b), 1) * _letter(c)
                    self.rows[gram] = len(self.rows)
            chosen = self.made[[self.rows[g] for g in part]].astype(np.float32)
            total += counts[at : at + 4096].astype(np.float32) @ chosen
        return total


@cache
def _vectors() -> _Vectors:
    return _Vectors()


def language_profiles(docs: DataFrame) -> DataFrame:
    """One vector per value of ``lang``, learned from ``text``.

    Returns ``lang`` and ``profile`` (array of double). Rows without language or
    without a letter teach nothing; an empty table gives no profile. Each task
    sends one vector per language, however many rows a language has.
    """

    def add(rows: Iterable[tuple]) -> Iterator[tuple]:
        sums: dict[str, np.ndarray] = {}
        for some in batched(rows, 200):
            texts: dict[str, list] = {}
            for lang, text in some:
                texts.setdefault(lang, []).append(_grams(text))
            for lang, found in texts.items():
                grams, counts = (np.concatenate(x) for x in zip(*found, strict=True))
                if len(grams):
                    grams, where = np.unique(grams, return_inverse=True)
                    sums[lang] = sums.get(lang, 0) + _vectors().sum(grams, np.bincount(where, counts))
        for lang, total in sums.items():
            yield lang, total.tolist()

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    parts = map_rows(known, add, "lang string, part array<double>").select("lang", F.posexplode("part"))
    summed = parts.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "total")))
    return summed.groupBy("lang").agg(ordered["total"].alias("profile"))


def identify_language(docs: DataFrame, profiles: dict[str, list[float]]) -> DataFrame:
    """The language of each text, by cosine with ``profiles``.

    All rows and columns of ``docs`` are kept, and ``_language`` is added: a struct of
    ``lang_pred`` and ``score``, the cosine (0 when negative). A text that is NULL or has no
    letter is ``und`` with score 0, and so is every text when there are no profiles.
    Equal cosines go to the language first in order. ``profiles`` holds one vector per
    language.
    """
    small_batches(docs.sparkSession)
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names]).reshape(len(names), DIMENSIONS)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    def compare(text: str | None) -> tuple[str, float]:
        grams, counts = _grams(text)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        vector = _vectors().sum(grams, counts)
        cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-12)
        best = int(np.argmax(cosines))
        return names[best], float(min(max(cosines[best], 0.0), 1.0))

    @F.pandas_udf("lang_pred string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(compare, texts), columns=["lang_pred", "score"])

    return docs.withColumn("_language", languages("text"))


def learned_profiles(docs: DataFrame) -> dict[str, list[float]]:
    """Profiles on the driver: one vector of fixed length per language."""
    return {r["lang"]: r["profile"] for r in language_profiles(docs).collect()}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify_language(docs.select("doc_id", "text"), learned_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "_language.lang_pred", "_language.score")
