"""What the text operators share: reading texts as bytes and deterministic folds."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows that a Python worker holds as objects at a time.
SLICE = 500
#: Rows in an Arrow batch, which the JVM and the worker hold whole.
BATCH = 1000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds - 1``: CRC-32 of its id written in decimal."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def utf8(text_col: str = "text") -> Column:
    """The text as UTF-8 bytes, empty for NULL, under the column's own name."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias(text_col)


def free_name(rows: DataFrame, wish: str) -> str:
    """``wish``, with underscores before it until ``rows`` has no column of that name."""
    taken = {c.lower() for c in rows.columns}
    while wish.lower() in taken:
        wish = "_" + wish
    return wish


def batches_by_size(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Rows in lists that end once their last columns together have ``size`` bytes or characters."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += len(row[-1] or "")
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some


def cut_words(text: bytes | None, spans: np.ndarray | None) -> tuple[bytes | None, int, int]:
    """The text without the words in the spans, its number of words, and how many went.

    ``spans`` holds first words and ends in turn, counted from 0, the ends exclusive. A word goes
    with the white space after it; the rest is unchanged.
    """
    count = len((text or b"").split())
    if spans is None or not len(spans) or not count:
        return text, count, 0
    gone = np.zeros(count + 1, bool)
    for start, end in spans.reshape(-1, 2).tolist():
        gone[start:end] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8))).tolist()
    begins = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] + [len(text)]
    marks = [0, *(begins[e] for e in edges), len(text)]
    return b"".join(text[a:b] for a, b in zip(marks[::2], marks[1::2], strict=True)), count, int(gone[:count].sum())


def small_batches(spark: SparkSession) -> None:
    """Lets the session pass at most BATCH rows to Python at a time, since texts may be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH:
        spark.conf.set(setting, BATCH)


def map_rows(rows: DataFrame, function: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Applies ``function`` to the rows of each task.

    For each task it gets one iterator over the task's rows as tuples and yields
    tuples that fit ``schema``; only a slice of rows is held as objects at a time.
    Rows are neither shuffled nor reordered on the way.
    """
    small_batches(rows.sparkSession)
    made = to_arrow_schema(T.StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE))
        tuples = (row for part in slices for row in zip(*(c.to_pylist() for c in part.columns), strict=True))
        for some in batched(function(tuples), SLICE):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, made, strict=True)], schema=made)

    return rows.mapInArrow(apply, schema)
