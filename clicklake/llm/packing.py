"""Packing tokenized documents into training sequences of fixed length.

Documents are cut into pieces of at most a window. How many pieces there are of
each length (in steps of 8 tokens) is a small histogram. Combinations of up to
three lengths that fill a window are repeated as often as a non-negative least
squares fit to the histogram says, rounded down; what is left is packed greedily,
longest pieces first. The resulting plan says, for the n-th piece of a length,
which sequence it joins, so pieces find their places without meeting in one task.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from clicklake.llm.texts import map_rows
from clicklake.session import materialize, new_run_dir
from clicklake.sources.tables import read_table

#: Tokens in a sequence, and the step in which lengths are counted.
SEQUENCE = 2048
STEP = 8
END_ID = 1
#: Letters, and marks that may follow them, of words that need no more than their letters' forms before merging.
LETTERS = string.ascii_letters + "".join(chr(c) for c in (*range(0xC0, 0x100), *range(0x410, 0x450)) if chr(c).isalpha())
MARKS = string.punctuation.replace("'", "")
PLAIN = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")


class _WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers.

    When there are too many, they are set aside, and those that are met again are taken back;
    what is still aside the next time is forgotten. So frequent words are tokenized once.

    Normalizing and splitting take most of a tokenizer's time. Words of LETTERS and MARKS go straight to its
    merges, if it ignores case, writes each letter in its own way wherever it stands and parts letters from marks.
    """

    MOST = 250_000

    def __init__(self, path: str) -> None:
        self.aside: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        model = {k: v for k, v in json.loads(self.tokenizer.to_str())["model"].items() if v is not None}
        self.direct = model.pop("type") == "BPE"
        if not self.direct:
            return
        # Without a cache of its own, since each word comes once.
        self.model = models.BPE(**model | {"merges": list(map(tuple, model["merges"]))}, cache_capacity=0)
        self.packed = {i: i.to_bytes(4, "little") for i in model["vocab"].values()}
        self.forms = {ord(c): "".join(self._parts(c)) for c in LETTERS + MARKS}
        parts = [LETTERS.translate(self.forms), MARKS.translate(self.forms)]
        self.direct = self._parts(LETTERS + MARKS) == parts and LETTERS.lower().translate(self.forms) == parts[0]

    def _parts(self, text: str) -> list[str]:
        """What the tokenizer merges within, for a text without special tokens."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _merged(self, part: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.model.tokenize(part.translate(self.forms))])

    def __missing__(self, word: str) -> bytes:
        ids = self.aside.pop(word, None)
        if ids is None:
            plain = self.direct and PLAIN.fullmatch(word)
            if plain:
                letters, marks = plain.groups()
                letters = letters.lower()
                ids = self._merged(word) if letters == word else self[letters] + self[marks]
            else:
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def make_room(self) -> None:
        if len(self) > self.MOST:
            self.aside = dict(self)
            self.clear()

    def forget(self) -> None:
        self.clear()
        self.aside.clear()


@cache
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Token ids of each text and one end id, cut after every ``sequence`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file whose tokens never span a blank or
    line feed, readable on the executors; so each word is tokenized once per task.
    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers). A NULL or empty
    text gives one piece that holds the end id; repeated rows give pieces each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        known = _word_ids(tokenizer)
        try:
            for some in batched(rows, 100):
                known.make_room()
                for doc_id, text in some:
                    ids = b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                    for at in range(0, len(ids), 4 * sequence):
                        piece = ids[at : at + 4 * sequence]
                        yield doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece
        finally:
            # The worker process goes on to other tasks, which need the memory.
            known.forget()

    return map_rows(
        docs.select("doc_id", "text"), encode, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )


def _combinations(full: int) -> np.ndarray:
    """One column per way to fill ``full`` steps with one to three lengths; rows count lengths."""
    ways = [(full,)] + [(a, full - a) for a in range(1, full // 2 + 1)]
    ways += [(a, b, full - a - b) for a in range(1, full // 3 + 1) for b in range(a, (full - a) // 2 + 1)]
    table = np.zeros((full + 1, len(ways)))
    for i, way in enumerate(ways):
        for length in way:
            table[length, i] += 1
    return table


def non_negative_least_squares(table: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |table @ x - goal|, by the active-set method."""
    x = np.zeros(table.shape[1])
    active = np.zeros(len(x), bool)
    for _ in range(3 * len(goal)):
        gain = table.T @ (goal - table @ x)
        gain[active] = 0
        if gain.max() <= 1e-9 * max(goal.max(), 1):
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(table[:, active], goal, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                x = trial
                break
            x += np.min(x[low] / (x[low] - trial[low])) * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def packing_plan(histogram: dict[int, int], full: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths (in steps, at most ``full`` together) and their repeats.

    Together they use up the histogram exactly. Its size depends on ``full`` alone.
    """
    left = np.zeros(full + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((full,), int(left[full]))] if left[full] else []
    left[full] = 0
    table = _combinations(full)
    repeats = non_negative_least_squares(table[:, 1:], left.astype(float)) if left.any() else np.zeros(0)
    for i in np.argsort(-repeats):
        need = table[:, i + 1].astype(np.int64)
        times = min(int(repeats[i]), int((left[need > 0] // need[need > 0]).min()))
        if times > 0:
            plan.append((tuple(np.repeat(np.arange(full + 1), need).tolist()), times))
            left -= times * need
    while left.any():
        chosen: list[int] = []
        free, rest = full, left.copy()
        while (fitting := np.flatnonzero(rest[: free + 1])).size:
            length = int(fitting[-1])
            chosen.append(length)
            rest[length] -= 1
            free -= length
        times = min(int(left[length]) // count for length, count in Counter(chosen).items())
        plan.append((tuple(chosen), times))
        for length in chosen:
            left[length] -= times
    return plan


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``sequence`` tokens.

    ``pieces`` needs ``doc_id``, ``start`` and ``length``. All its columns are stored once, in a
    run folder; only the three named ones take part in planning, and the others, such as
    the token ids, join their places afterwards. The pieces of a sequence lie side by
    side from offset 0. No piece of an empty table gives no sequence.
    """
    spark = pieces.sparkSession
    folder = new_run_dir(spark, "pack_pieces")
    # Stored with the pieces, the number tells repeated rows apart.
    pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    stored = spark.read.parquet(folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.ceil(F.col("length") / step).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int")
    pieces = stored.select("_piece", "doc_id", "start", "length", steps.alias("_steps"), part.alias("_part"))

    counted = materialize(pieces.groupBy("_steps", "_part").agg(F.count("*").alias("count")))
    histogram = {r["_steps"]: r["count"] for r in counted.groupBy("_steps").agg(F.sum("count").alias("count")).collect()}
    # For each length, where each share of its pieces begins and which sequences it fills.
    shares: dict[int, list[tuple[int, int]]] = {}
    used: Counter[int] = Counter()
    sequences = 0
    for lengths, times in packing_plan(histogram, sequence // step):
        for length in lengths:
            shares.setdefault(length, []).append((used[length], sequences))
            used[length] += times
        sequences += times
    found = {length: np.array(some).T for length, some in shares.items()}

    @F.pandas_udf("bigint")
    def sequence_of(steps: pd.Series, place: pd.Series) -> pd.Series:
        where = np.empty(len(steps), np.int64)
        for length in steps.unique():
            own = (steps == length).to_numpy()
            begins, firsts = found[length]
            share = np.searchsorted(begins, place[own], side="right") - 1
            where[own] = firsts[share] + place[own] - begins[share]
        return pd.Series(where)

    earlier = Window.partitionBy("_steps").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counted.withColumn("_begin", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    own = F.row_number().over(Window.partitionBy("_steps", "_part").orderBy("doc_id", "start", "_piece")) - 1
    placed = pieces.withColumn("_own", own).join(begins, ["_steps", "_part"])
    placed = placed.withColumn("sequence_id", sequence_of("_steps", F.col("_begin") + F.col("_own")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return stored.join(placed.select("_piece", "sequence_id", "offset"), "_piece").drop("_piece")


def packed_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The training sequences, as pieces of documents with their token ids.

    Returns the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``; the ``ids`` of a
    sequence's pieces in order of ``offset`` are its tokens. The tokenizer defaults to
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    return pack_pieces(token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with the CRC-32 of its token ids."""
    packed = packed_sequences(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
