"""Packing whole documents into few training sequences, best fit decreasing.

Taken from the longest to the shortest, each document goes to the open sequence with
the least room that still holds it; a segment tree over the rooms finds it. Only lengths
matter for this, so documents of equal length are placed together: the plan is
drawn up from the number of documents of each length, and its size depends on the length
of a sequence, not on the corpus. Each document then looks up its own place.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklake.llm.texts import map_rows
from clicklake.session import new_run_dir
from clicklake.sources.tables import read_table

#: Tokens in a sequence, and the id that ends a document.
SEQUENCE = 1024
END_ID = 2
#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _ByteTokens:
    """Token ids of a byte-level BPE vocabulary, stored as ``<name>.json`` and as ranks in ``<name>.tiktoken``.

    The ranks give the same ids faster. White space of many thousand characters overflows their pattern's stack,
    so texts that hold it go to the other library.
    """

    LONG_WHITE = re.compile(r"\s{5000}")

    def __init__(self, path: str) -> None:
        with open(path.removesuffix(".json") + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True

    def ids(self, text: str) -> list[int]:
        if len(text) >= 5000 and self.LONG_WHITE.search(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@cache
def _byte_tokens(path: str) -> _ByteTokens:
    return _ByteTokens(path)


class OpenSequences:
    """Groups of sequences by the room left in them, and a segment tree that counts them."""

    def __init__(self, largest: int) -> None:
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(largest + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node //= 2

    def add(self, room: int, first: int, number: int) -> None:
        """Opens ``number`` sequences from ``first`` on, with this much room each."""
        self.groups[room].append((first, number))
        self._change(room, number)

    def take(self, room: int) -> tuple[int, int]:
        """Removes and returns one group of sequences with exactly this room."""
        first, number = self.groups[room].pop()
        self._change(room, -number)
        return first, number

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that any sequence has."""
        node = length + self.leaves
        while not self.count[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        return node - self.leaves


def best_fit_plan(histogram: dict[int, int], sequence: int = SEQUENCE) -> tuple[dict[int, np.ndarray], int]:
    """Where best fit decreasing puts the pieces of each length, and how many sequences it needs.

    For each length there are rows of: first piece (pieces of a length are numbered from 0), first
    sequence, pieces in each sequence, offset in it. A row holds until the next one's first piece.
    """
    rooms, opened, plan = OpenSequences(sequence), 0, {}
    for length in sorted(histogram, reverse=True):
        rows, done, count = [], 0, histogram[length]
        while done < count:
            room = rooms.tightest(length)
            if room is None:
                room, first = sequence, opened
                number = -(-(count - done) // (sequence // length))
                opened += number
            else:
                first, number = rooms.take(room)
            # Having taken a piece, a sequence is the tightest one for the next until it is full.
            each = room // length
            full = min(number, (count - done) // each)
            rest = count - done - full * each if full < number else 0
            if full:
                rows.append((done, first, each, sequence - room))
                rooms.add(room - each * length, first, full)
            if rest:
                rows.append((done + full * each, first + full, rest, sequence - room))
                rooms.add(room - rest * length, first + full, 1)
            if unused := number - full - bool(rest):
                rooms.add(room, first + number - unused, unused)
            done += full * each + rest
        plan[length] = np.array(rows, np.int64).reshape(-1, 4)
    return plan, opened


def numbered_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Token ids of each text and one end id, whole or, if too long for a sequence, in pieces.

    All pieces but a document's first have ``sequence`` ids. ``tokenizer`` is the path of a byte-level BPE file
    of ``tokenizers``, with its ranks beside it, readable on the executors. Returns
    ``doc_id``, ``piece`` and ``start`` (pieces and ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), and ``_task`` and ``_number``: each task numbers its pieces of equal
    length from 0. NULL and empty texts give the end id alone; repeated rows give pieces each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        tokens, task = _byte_tokens(tokenizer), TaskContext.get().partitionId()
        made: Counter[int] = Counter()
        for doc_id, text in rows:
            ids = np.array([*tokens.ids(text or ""), end_id], "<u4")
            cuts = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                length = end - start
                yield doc_id, piece, start, length, ids[start:end].tobytes(), task, made[length]
                made[length] += 1

    columns = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary, _task int, _number bigint"
    return map_rows(docs.select("doc_id", "text"), encode, columns)


def best_fit_sequences(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The training sequences, as pieces of documents with their token ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` as :func:`numbered_pieces`, and ``sequence_id`` (from
    0) and ``offset``; the pieces of a sequence lie side by side from offset 0. The pieces are stored once, in
    a run folder, and only joined with small tables then. The tokenizer defaults to ``byte_bpe_50k.json`` in
    the folder TOKENIZER_DIR names. No documents give no sequences.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "best_fit")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    numbered_pieces(docs, tokenizer, sequence, end_id).write.parquet(f"{folder}/pieces", compression="zstd")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Written, the table has a known size, by which Spark chooses how to join it.
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "_task").agg(F.count("*").alias("_count"))
    counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    plan, _ = best_fit_plan({r["length"]: r["all"] for r in counts.groupBy("length").agg(F.sum("_count").alias("all")).collect()}, sequence)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        found = np.empty((len(lengths), 2), np.int64)
        for length in lengths.unique():
            own = (lengths == length).to_numpy()
            rows, number = plan[length], numbers[own].to_numpy()
            first_piece, first, each, offset = rows[np.searchsorted(rows[:, 0], number, side="right") - 1].T
            found[own, 0] = first + (number - first_piece) // each
            found[own, 1] = offset + (number - first_piece) % each * length
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    placed = pieces.join(counts.drop("_count"), ["length", "_task"]).withColumn("_place", place("length", F.col("_before") + F.col("_number")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "_place.sequence_id", "_place.offset")


def documents_in_few_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with the CRC-32 of its token ids."""
    packed = best_fit_sequences(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
