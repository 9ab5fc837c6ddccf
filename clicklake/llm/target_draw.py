"""Drawing documents so that the sample resembles a target collection.

Runs of words are counted in hashed buckets, over all documents and over the target.
A document's weight is the mean log ratio of the two over its buckets; a draw
without replacement takes the highest weights after adding Gumbel noise.

A bucket is the CRC-32 of a run's bytes. Each text is scanned once, with the running
CRC kept before and after every word. The CRC of any run follows from two of them: the
earlier one, carried over the run's length by multiplication in GF(2), cancels out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, repeat
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.texts import batches_by_size, map_rows, utf8
from clicklake.session import materialize
from clicklake.sources.tables import read_table

#: Words in the longest run that is counted, and buckets for the runs.
LONGEST = 1
BUCKETS = 10_000
#: Percent of the documents to draw, and words that a document needs for that.
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
#: Bytes of text that a task looks at together.
SCANNED_BYTES = 1 << 20

#: Lower-cases A-Z; turns all other ASCII characters but a-z and 0-9 into blanks.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _shifts() -> np.ndarray:
    """What 1, 2, 4, ... zero bytes make of a CRC-32 register, for each value of each of its bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0xEDB88320), byte >> 1)
    values = np.arange(256, dtype=np.uint32)
    one = np.stack([byte, *(values << 8 * (place - 1) for place in (1, 2, 3))]).astype(np.uint32)
    return np.stack(list(accumulate(range(31), lambda shift, _: _shifted(shift, shift), initial=one)))


def _shifted(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return shift[0][crc & 255] ^ shift[1][crc >> 8 & 255] ^ shift[2][crc >> 16 & 255] ^ shift[3][crc >> 24]


_SHIFTS = _shifts()


def run_hashes(texts: list[bytes], longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` words, its text's place in the list, and the texts' numbers of words."""
    split = [text.translate(_PLAIN).split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = list(chain.from_iterable(split))
    running = accumulate(chain.from_iterable(zip(repeat(b" "), words)), lambda crc, part: crc32(part, crc), initial=0)
    crcs = np.fromiter(running, np.uint32, 2 * len(words) + 1)
    begins, ends = crcs[1::2], crcs[2::2]
    reach = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes, owners = [], []
    for more in range(min(longest, len(words))):
        same = np.flatnonzero(owner[: len(words) - more] == owner[more:])
        length = reach[same + more + 1] - reach[same] - 1
        before = begins[same]
        for bit in range(int(length.max(initial=0)).bit_length()):
            some = np.flatnonzero(length >> bit & 1)
            before[some] = _shifted(_SHIFTS[bit], before[some])
        hashes.append(before ^ ends[same + more])
        owners.append(owner[same])
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), counts
    return np.concatenate(hashes), np.concatenate(owners), counts


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words all texts have in each bucket; each task adds up its own first."""

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        total = np.zeros(buckets, np.int64)
        for some in batches_by_size(rows, SCANNED_BYTES):
            hashes, _, _ = run_hashes([text for (text,) in some], longest)
            total += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield from zip(used.tolist(), total[used].tolist(), strict=True)

    counts = np.zeros(buckets, np.int64)
    for row in map_rows(docs.select(utf8()), count, "bucket int, runs bigint").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row["bucket"]] = row["runs"]
    return counts


def log_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over that in the source, rounded down.

    One is added to every count, so empty buckets and an empty target have defined gains.
    """
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    shares = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in shares], np.int64)


def target_weights(docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """How much each document resembles the target collection: ``doc_id``, ``n_words``, ``n_features`` and ``weight``.

    ``n_features`` counts the runs of words, repeats included. The weight is their mean gain, see
    :func:`log_gains`, rounded down, and 0 for a text without words (as a NULL text). Both
    tables are counted whole. Repeated rows count and are returned as often as they stand.
    """
    gains = log_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def weigh(rows: Iterable[tuple]) -> Iterator[tuple]:
        for some in batches_by_size(rows, SCANNED_BYTES):
            hashes, owners, words = run_hashes([text for _, text in some], longest)
            runs = np.bincount(owners, minlength=len(some))
            # Sums of whole numbers, exact as doubles.
            total = np.bincount(owners, gains[hashes % np.uint32(buckets)], len(some)).astype(np.int64)
            weights = total // np.maximum(runs, 1)
            yield from zip((doc_id for doc_id, _ in some), words.tolist(), runs.tolist(), weights.tolist(), strict=True)

    return map_rows(docs.select("doc_id", utf8()), weigh, f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint")


def draw(weighted: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Adds ``score`` and, to those drawn, ``rank``.

    ``weighted`` comes from :func:`target_weights`. The score is the weight plus Gumbel noise that
    depends on ``seed`` and ``doc_id`` alone. Of the documents with ``least_words`` words, the
    highest scores are drawn, ties to smaller ids, and ranked from 1. Rows without ``doc_id``
    have no score and are never drawn; repeated rows take a rank each.

    Scores are whole numbers from a narrow range, so their counts, which tell where each score's
    ranks begin, stay small however many documents there are.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 2**32)))
    scored = materialize(weighted.withColumn("score", F.col("weight") + gumbel))
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    counts = materialize(scored.where(able).groupBy("score").agg(F.count("*").alias("_docs")))
    wanted = (counts.agg(F.sum("_docs")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("score", F.coalesce(F.sum("_docs").over(higher), F.lit(0)).alias("_higher")).where(F.col("_higher") < wanted)
    own = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(able).join(begins, "score", "left").withColumn("rank", own + F.col("_higher"))
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("bigint").alias("rank")
    columns = [*weighted.columns, "score"]
    return ranked.select(*columns, rank).union(scored.where(~able).select(*columns, F.lit(None).cast("bigint")))


def resembling_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The drawn documents themselves, with all their columns unchanged; a repeated row stays with its document."""
    drawn = draw(target_weights(docs, target), percent).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight, score and rank in a draw of a tenth of ``documents`` that resembles ``benchmark``."""
    weighted = target_weights(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return draw(weighted).select("doc_id", "n_features", "weight", "score", "rank")
