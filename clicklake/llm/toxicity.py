"""Toxicity scores from character n-grams.

A text is the set of its byte n-grams, hashed to a fixed number of features.
Each feature is scaled by its naive Bayes log-count ratio (how much more often
it occurs in toxic than in other texts), and a logistic regression on the
scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.texts import fold, map_rows, utf8
from clicklake.session import materialize
from clicklake.sources.tables import read_table

#: Lengths of the n-grams, in bytes of the lower-cased text.
SIZES = (4, 6)
FEATURES = 1 << 18
#: A feature counts if its log-count ratio is that many standard errors from 0.
CERTAIN = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of all features (naive Bayes ratio times coefficient) and the intercept."""

    weights: np.ndarray
    intercept: float


def _features(text: bytes) -> np.ndarray:
    """The distinct features of a text, ascending; white space counts as one blank."""
    letters = np.frombuffer(b" %s " % b" ".join(text.lower().split()), np.uint8).astype(np.uint64)
    found = []
    for size in SIZES:
        count = max(len(letters) - size + 1, 0)
        code = np.zeros(count, np.uint64)
        for i in range(size):
            code = (code << np.uint64(8)) | letters[i : i + count]
        found.append(((code + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46))
    return np.unique(np.concatenate(found).astype(np.int32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> ToxicityModel | None:
    """Learns from at most ``max_rows`` toxic and three times as many other texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL teaches nothing). Rows are
    chosen by a hash of their id, so a rerun takes the same ones. Returns None
    when either kind is missing, as in an empty table, or nothing tells them apart.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(max_rows)
    chosen = chosen.union(known.where("toxic = 0").orderBy(order, "doc_id").limit(3 * max_rows))

    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for toxic, text in rows:
            yield float(toxic), squeeze(np.diff(_features(text), prepend=0).astype("<i4").tobytes())

    def decode(rows: Iterable[tuple]) -> Iterator[tuple[float, np.ndarray]]:
        expand = zstandard.ZstdDecompressor().decompress
        return ((label, np.cumsum(np.frombuffer(expand(packed), "<i4"))) for label, packed in rows)

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        texts, seen = np.zeros(2, np.int64), np.zeros((2, FEATURES), np.int64)
        for label, ids in decode(rows):
            texts[int(label)] += 1
            seen[int(label), ids] += 1
        yield texts.tobytes(), seen.tobytes()

    # The chosen ids are at most four times max_rows, so they may be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", utf8())
    encoded = materialize(map_rows(rows, encode, "label double, packed binary"))
    counted = map_rows(encoded.coalesce(4), count, "texts binary, seen binary").collect()
    texts = sum((np.frombuffer(r["texts"], np.int64) for r in counted), np.zeros(2, np.int64))
    if not texts.all():
        return None
    seen = 1 + sum(np.frombuffer(r["seen"], np.int64).reshape(2, -1) for r in counted)
    ratio = np.log(seen[1] / (texts[1] + 2)) - np.log(seen[0] / (texts[0] + 2))
    kept = np.flatnonzero(np.abs(ratio) > CERTAIN * np.sqrt((1 / seen).sum(axis=0)))
    if not len(kept):
        return None

    def choose(rows: Iterable[tuple]) -> Iterator[tuple]:
        for label, ids in decode(rows):
            yield label, np.flatnonzero(np.isin(kept, ids, assume_unique=True)).tolist()

    def scale(places: list[int]) -> SparseVector:
        return Vectors.sparse(len(kept), places, ratio[kept[places]])

    small = materialize(map_rows(encoded.coalesce(8), choose, "label double, places array<int>"))
    learner = LogisticRegression(maxIter=100, regParam=1e-4, standardization=False)
    fitted = learner.fit(small.select("label", F.udf(scale, VectorUDT())("places").alias("features")))
    weights = np.zeros(FEATURES, np.float32)
    weights[kept] = fitted.coefficients.toArray() * ratio[kept]
    return ToxicityModel(weights, fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The probability that a text is toxic.

    Returns one row per row of ``docs``: ``doc_id`` and ``score`` (0 to 1). A NULL text
    counts as empty, equal texts get equal scores, and without a model every
    score is 0.
    """

    def score(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            if model is None:
                yield doc_id, 0.0
                continue
            total = model.intercept + float(model.weights[_features(text)].sum(dtype=np.float64))
            yield doc_id, float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", utf8()), score, f"doc_id {id_type}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
