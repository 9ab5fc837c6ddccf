"""Repeated passages: every window of words that already stands earlier is cut.

A window of 20 words is filed under its minimiser, the smallest hash among its
three-word sequences. Neighbouring windows mostly share it, so they travel as one
packed run of words to the minimiser's bucket. Equal windows meet there, sorting
brings them together, and all but the earliest are marked.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.texts import batches_by_size, cut_words, free_name, map_rows, utf8
from clicklake.sources.tables import read_table

#: Words in a window.
WINDOW = 20
#: Words in the sequences among which the minimiser is chosen.
SEQUENCE = 3
#: Cells in which the runs of all minimisers are counted, to find hot ones.
CELLS = 1 << 16
#: Bytes of text whose words are hashed together.
HASHED_BYTES = 1 << 19
#: Bytes of text that a task packs at a time.
PACKED_BYTES = 8 << 20


#: White space, by byte, and an odd number whose powers weigh the bytes of a text.
_BLANK = re.compile(rb"[ \t-\r]")
_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WEIGHT = 0x9E3779B97F4A7C15


@lru_cache(8)
def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64."""
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def _word_hashes(text: bytes, weight: int = _WEIGHT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word of the text, and the bytes at which words start and end.

    A word's bytes are summed up, weighed by powers that grow along the text, as a difference of two running
    sums; multiplying by the inverse power then makes the sum independent of the word's place.
    """
    parts, at = [], 0
    while at < len(text) or not parts:
        # Long texts are hashed in parts that end between words.
        blank = _BLANK.search(text, at + HASHED_BYTES)
        data = np.frombuffer(text, np.uint8, (blank.end() if blank else len(text)) - at, at)
        edges = np.flatnonzero(np.diff(_WHITE[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        size = 1 << len(data).bit_length()
        running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _powers(weight, size)[: len(data)], out=running[1:])
        hashes = (running[ends] - running[starts]) * _powers(pow(weight, -1, 1 << 64), size)[starts]
        hashes ^= hashes >> np.uint64(32)
        parts.append((hashes * np.uint64(0xD6E8FEB86659FD93), starts + at, ends + at))
        at += len(data)
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows that share a minimiser: its text's place in the list, the minimiser, first window and end."""
    coded, starts, _ = _word_hashes(b"\n".join(texts))
    if len(coded) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = reduce(lambda code, i: code * np.uint64(_WEIGHT) + coded[i : len(coded) - SEQUENCE + 1 + i], range(SEQUENCE), np.uint64(0))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    least = _sliding_min(mixed, WINDOW - SEQUENCE + 1)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    owner = np.searchsorted(begins, starts, side="right") - 1
    windows = np.flatnonzero(owner[: len(least)] == owner[WINDOW - 1 :])
    fresh = np.diff(least[windows], prepend=np.uint64(0)) != 0
    fresh |= np.diff(windows, prepend=-2) != 1
    first = windows[fresh]
    last = windows[np.append(np.flatnonzero(fresh)[1:], len(windows)) - 1] if len(windows) else windows
    word = np.searchsorted(starts, begins[owner[first]])
    return owner[first], least[first], first - word, last + 1 - word


def _cells(minimisers: np.ndarray) -> np.ndarray:
    """The cell, one of CELLS, in which a minimiser is counted."""
    return (minimisers * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64)


def _hot_cells(docs: DataFrame, buckets: int) -> set[int]:
    """Cells of minimisers with more runs than four buckets hold on average, so fewer than ``buckets`` of them."""

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        total = np.zeros(CELLS, np.int64)
        for some in batches_by_size(rows, HASHED_BYTES):
            total += np.bincount(_cells(_runs([text for (text,) in some])[1]), minlength=CELLS)
        used = np.flatnonzero(total)
        yield from zip(used.tolist(), total[used].tolist(), strict=True)

    counted = map_rows(docs.select("text"), count, "cell int, runs bigint").groupBy("cell").agg(F.sum("runs").alias("runs")).collect()
    limit = 4 * sum(r["runs"] for r in counted) / buckets
    return {r["cell"] for r in counted if r["runs"] > limit}


def _pieces(docs: list[tuple], hot: set[int]) -> Iterator[tuple]:
    """Document, words, and minimiser, first window and end of each run; a hot run comes window by window, without minimiser."""
    for some in batches_by_size(docs, HASHED_BYTES):
        owners, minimisers, starts, ends = _runs([text for _, text in some])
        apart = np.isin(_cells(minimisers), list(hot)).tolist()
        runs = zip(owners.tolist(), apart, minimisers.tolist(), starts.tolist(), ends.tolist(), strict=True)
        for owner, own in groupby(runs, key=itemgetter(0)):
            doc_id, text = some[owner]
            words = text.split()
            for _, split, minimiser, start, end in own:
                if split:
                    yield from ((doc_id, words, None, at, at + 1) for at in range(start, end))
                else:
                    yield doc_id, words, minimiser, start, end


def _pack(docs: list[tuple], buckets: int, hot: set[int]) -> Iterator[tuple]:
    """Packed runs by bucket, and the spans of runs that stand earlier among ``docs``.

    Runs with a hot minimiser are taken apart, and each window goes to the bucket of its own hash.
    """
    seen: dict[bytes, tuple] = {}
    filed: dict[int, list] = {}
    known: dict[object, list[list[int]]] = {}
    for doc_id, words, minimiser, start, end in _pieces(sorted(docs), hot):
        packed = b" ".join(words[start : end + WINDOW - 1])
        first = seen.setdefault(packed, (doc_id, start))
        if first != (doc_id, start):
            spans = known.setdefault(doc_id, [])
            if spans and spans[-1][0] <= start <= spans[-1][1]:
                spans[-1][1] = end + WINDOW - 1
            else:
                spans.append([start, end + WINDOW - 1])
        else:
            key = xxhash.xxh64_intdigest(packed) if minimiser is None else minimiser
            filed.setdefault(key % buckets, []).append((doc_id, start, packed))
    for doc_id, spans in known.items():
        for start, end in spans:
            yield hash(doc_id) % buckets, None, doc_id, start, end
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for bucket, runs in filed.items():
        yield bucket, squeeze(pickle.dumps(tuple(zip(*runs, strict=True)))), None, None, None


def _window_codes(code: np.ndarray, multiplier: int) -> np.ndarray:
    """For each window, the sum of its words' codes times descending powers of the multiplier, from sums over 1, 2, 4, ... words."""
    total, done, part, span = code[:0], 0, code, 1
    while span <= WINDOW:
        power = np.uint64(pow(multiplier, span, 1 << 64))
        if WINDOW & span:
            count = len(code) - done - span + 1
            total = total[:count] * power + part[done : done + count] if done else part
            done += span
        if 2 * span <= WINDOW:
            part = part[:-span] * power + part[span:]
        span *= 2
    return total


def _repeats(runs: list[tuple]) -> Iterator[tuple]:
    """Document, first word and end of the windows that equal an earlier one."""
    runs.sort(key=itemgetter(0, 1))
    text = b" ".join(map(itemgetter(2), runs))
    lengths = np.fromiter((p.count(b" ") + 1 for _, _, p in runs), np.int64, len(runs))
    ends = np.cumsum(lengths)
    whole = np.ones(ends[-1], bool)
    whole[(ends[:, None] - np.arange(1, WINDOW)).ravel()] = False
    places = np.flatnonzero(whole)
    run = np.repeat(np.arange(len(runs)), lengths - WINDOW + 1)
    for weight in range(_WEIGHT, 1 << 64, 2):
        coded, begin, end = _word_hashes(text, weight)
        keys = _window_codes(coded, weight)[places]
        order = np.argsort(keys, kind="stable")
        fresh = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
        leader = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        later, leader = order[~fresh], leader[~fresh]
        # Equal codes must mean equal words; otherwise another weight is taken.
        spans = (x[places[w] + more].tolist() for w in (later, leader) for x, more in ((begin, 0), (end, WINDOW - 1)))
        if all(text[a:b] == text[c:d] for a, b, c, d in zip(*spans, strict=True)):
            break
    start = np.fromiter(map(itemgetter(1), runs), np.int64, len(runs))[run] + places - (ends - lengths)[run]
    # Repeated rows of one document have windows at the same place; none is earlier.
    same = np.fromiter((runs[a][0] == runs[b][0] for a, b in zip(run[later], run[leader], strict=True)), bool, len(later))
    later = np.sort(later[~(same & (start[later] == start[leader]))])
    if len(later):
        breaks = np.flatnonzero((np.diff(later) != 1) | (np.diff(run[later]) != 0)) + 1
        firsts, lasts = later[np.concatenate([[0], breaks])], later[np.concatenate([breaks, [len(later)]]) - 1]
        for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True):
            yield runs[run[first]][0], int(start[first]), int(start[last]) + WINDOW


def repeated_spans(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Words covered by windows that stand earlier, in a smaller ``doc_id`` or before in the same text.

    Returns ``doc_id`` and ``spans``, an array of ``start`` and ``end`` (word positions from
    0, end exclusive, in no order, possibly overlapping), for documents that have
    any. ``buckets``, 16 per shuffle partition by default, bound what a task
    holds in memory; copies within a task are settled before they travel. The runs of all
    minimisers are counted first: where one line stands in a large share of the documents, the windows around
    it are filed one by one, each under its own hash, and so spread over all buckets.
    """
    count = buckets or 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.where("doc_id is not null").select("doc_id", utf8())
    hot = _hot_cells(docs, count)

    def pack(rows: Iterable[tuple]) -> Iterator[tuple]:
        some, size = [], 0
        for row in rows:
            some.append(row)
            size += len(row[1])
            if size >= PACKED_BYTES:
                yield from _pack(some, count, hot)
                some, size = [], 0
        yield from _pack(some, count, hot)

    def unpack(rows: Iterable[tuple]) -> Iterator[tuple]:
        expand = zstandard.ZstdDecompressor().decompress
        for _, bucket in groupby(rows, key=itemgetter(0)):
            runs: list[tuple] = []
            for _, packed, *span in bucket:
                if packed is None:
                    yield tuple(span)
                else:
                    runs += zip(*pickle.loads(expand(packed)), strict=True)
            if runs:
                yield from _repeats(runs)

    packed = map_rows(docs, pack, f"bucket bigint, packed binary, doc_id {id_type}, start bigint, end bigint")
    spans = map_rows(packed.repartition("bucket").sortWithinPartitions("bucket"), unpack, f"doc_id {id_type}, start bigint, end bigint")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the passages that stand earlier, see :func:`repeated_spans`.

    All columns of ``docs`` are kept. ``text`` loses the repeated words, each with the
    white space after it, and is otherwise unchanged; ``_cut`` is added (with more underscores if the name is taken), a struct of
    ``n_words`` (before) and ``n_removed``. NULL texts stay NULL and count no words.
    Repeated rows of a document are no earlier than each other, so all keep the
    same words. Rows without ``doc_id`` stay as they are.
    """

    @F.pandas_udf("text binary, n_words bigint, n_removed bigint")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(cut_words, texts, spans), columns=["text", "n_words", "n_removed"])

    own, found, done, cut_name = (free_name(docs, name) for name in ("_doc_id", "_spans", "_done", "_cut"))
    flat = F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"])))
    spans = repeated_spans(docs).select(F.col("doc_id").alias(own), flat.alias(found))
    joined = docs.join(spans, F.col("doc_id") == F.col(own), "left").withColumn(done, cut(F.col("text").cast("binary"), found))
    kept = [F.col(f"{done}.text").cast("string").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*kept, F.struct(f"{done}.n_words", f"{done}.n_removed").alias(cut_name))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses, and a digest of those that stay."""
    done = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "_cut.n_words", "_cut.n_removed", F.sha2(plain, 256).alias("kept_sha256"))
