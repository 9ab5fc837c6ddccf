"""Exact search for the vectors with the highest inner products.

A score is the sum of the scores on four slices of the components, and the search
treats slices as lists to be combined under a uniform threshold:

1. On every slice, the best rows for a query form a list. The k-th best whole score
   among the listed rows is a cutoff that no final result can fall below.
2. A row that reaches the cutoff must reach a quarter of it on some slice; rows
   that do are collected.
3. Their remaining slices are added, and whole scores below the cutoff go.

Queries meet all rows in blocks, never as single pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.session import materialize
from clicklake.sources.tables import read_table

SLICES = 4
#: Rows and queries in a block.
ROWS, QUERIES = 8192, 1024
#: Queries scored at a time.
SCORED = 128


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return matrix


def _scored(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Positions of some queries, and the scores of all rows for them on each slice."""
    width = max(max((len(v) for v in t["vector"]), default=0) for t in (queries, rows))
    asked, given = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    if float(np.abs(asked).max(initial=0)) * float(np.abs(given).max(initial=0)) * width < 2**53:
        asked, given = asked.astype(float), given.astype(float)  # exact, and faster
    own = np.asarray(queries["vec_id"])[:, None] == np.asarray(rows["vec_id"])
    for at in range(0, len(asked), SCORED):
        some = np.arange(at, min(at + SCORED, len(asked)))
        yield own[some], some, [a @ b.T for a, b in zip(np.array_split(asked[some], SLICES, 1), np.array_split(given, SLICES, 1), strict=True)]


def _result(queries: pa.Table, rows: pa.Table, parts: list[tuple]) -> pa.Table:
    query, row, score = (np.concatenate(p) for p in zip(*parts, strict=True)) if parts else np.zeros((3, 0), np.int64)
    return pa.table(
        {
            "query_id": np.asarray(queries["vec_id"])[query.astype(np.int64)],
            "vec_id": np.asarray(rows["vec_id"])[row.astype(np.int64)],
            "score": score.astype(np.int64),
        }
    )


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query.

    ``vectors`` has ``vec_id`` (bigint) and ``vector`` (array of bigint without NULLs);
    ``is_query`` chooses queries among its rows. All rows but the query's own are
    candidates. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties in order
    of ``vec_id``; queries with fewer candidates have fewer rows. NULL vectors take no
    part, missing components of shorter ones count as 0, and of rows with the same
    ``vec_id`` the smallest vector counts.
    """
    rows = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = materialize(rows.withColumn("asked", F.coalesce(is_query, F.lit(False))))
    count, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    row_blocks, query_blocks = -(-count // ROWS) or 1, -(-asked // QUERIES) or 1

    def blocks(own: str, number: int, other: str, others: int) -> list[Column]:
        every = F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))
        return [F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(own), F.explode(every).alias(other)]

    def search(queries: DataFrame, function, schema: str) -> DataFrame:
        left = queries.select("*", *blocks("query_block", query_blocks, "row_block", row_blocks)).groupBy("query_block", "row_block")
        right = rows.select("vec_id", "vector", *blocks("row_block", row_blocks, "query_block", query_blocks))
        return left.cogroup(right.groupBy("query_block", "row_block")).applyInArrow(function, schema)

    def list_best(queries: pa.Table, given: pa.Table) -> pa.Table:
        parts = []
        for own, some, slices in _scored(queries, given) if len(queries) and len(given) else ():
            whole, most = sum(slices), min(k + 1, len(given))
            for scores in slices:
                best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                at = np.repeat(np.arange(len(some)), most), best.ravel()
                keep = ~own[at]
                parts.append((some[at[0]][keep], at[1][keep], whole[at][keep]))
        return _result(queries, given, parts)

    def resolve(queries: pa.Table, given: pa.Table) -> pa.Table:
        parts = []
        for own, some, slices in _scored(queries, given) if len(queries) and len(given) else ():
            cutoff = queries["cutoff"].to_numpy()[some][:, None]
            collected = np.logical_or.reduce([SLICES * s >= cutoff for s in slices]) & ~own
            at = np.nonzero(collected)
            whole = sum(s[at] for s in slices)
            keep = whole >= cutoff[at[0], 0]
            parts.append((some[at[0]][keep], at[1][keep], whole[keep]))
        return _result(queries, given, parts)

    queries, schema = rows.where("asked").select("vec_id", "vector"), "query_id bigint, vec_id bigint, score bigint"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = search(queries, list_best, schema).distinct().withColumn("rank", F.row_number().over(order))
    cutoffs = listed.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    # Without k candidates there is no cutoff, and every row is a result.
    lowest = F.lit(-(2**63)).cast("bigint")
    asked_with = materialize(queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)))
    found = search(asked_with, resolve, schema).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components in steps of 1/256.

    Embeddings that are NULL or hold a component that is NULL or not finite are left out.
    """
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return top_matches(rows.where(finite).select("vec_id", vector.alias("vector")), F.col("vec_id") % 50 == 0)
