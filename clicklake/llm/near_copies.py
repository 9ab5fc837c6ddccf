"""Near copies of documents, by SimHash fingerprints of 64 bits.

Two fingerprints that differ in at most three bits agree in at least five of
their eight bytes. An inverted index on the bytes and their positions finds such
pairs: since any three damaged positions leave one of fourteen fixed sets of four
positions whole, the index is kept per set, where chance agreements are rare.
Within an index entry the agreeing bytes of each pair are tallied, and pairs
with enough of them are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.components import connected_components
from clicklake.llm.texts import map_rows, utf8
from clicklake.session import materialize
from clicklake.sources.tables import read_table

#: Words in a shingle, and most bits in which linked fingerprints differ.
SHINGLE = 3
DISTANCE = 3
SEED = 42
#: Sets of four byte positions whose numbers cancel out under exclusive or. Three
#: positions determine the fourth, so each three lie in exactly one set, and the
#: other four positions form a set as well.
POSITIONS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    parts = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        some = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _links(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ties each fingerprint to the smallest that it reaches within ``prints``, which ascend.

    A fingerprint that is reached leaves the rest at once, so a dense group costs
    few comparisons, and there are fewer links than fingerprints.
    """
    rest = prints
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        reached = [root]
        while reached and len(rest):
            differing = rest ^ np.int64(reached.pop())
            agreeing = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (agreeing >= 8 - DISTANCE) & (np.bitwise_count(differing.view(np.uint64)) <= DISTANCE)
            if near.any():
                found = rest[near].tolist()
                rest = rest[~near]
                reached += found
                yield from ((f, root) for f in found)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within DISTANCE bits.

    ``prints`` has distinct numbers in ``bits``. Not every close pair is listed, but
    any two are connected through the links.
    """
    masks = [sum(0xFF << (8 * p) for p in s) for s in POSITIONS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = F.array(*(F.struct(F.lit(i).alias("set"), F.col("bits").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)))
    index = prints.select(F.explode(entries).alias("entry"), "bits").select("entry.set", "entry.bytes", "bits")

    def search(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, entry in groupby(rows, key=itemgetter(0, 1)):
            yield from _links(np.fromiter((bits for _, _, bits in entry), np.int64))

    grouped = index.repartition("set", "bytes").sortWithinPartitions("set", "bytes", "bits")
    return map_rows(grouped, search, "a bigint, b bigint").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of near copies.

    Returns one row per row of ``docs``: ``doc_id``, ``bits`` (the fingerprint) and
    ``component_id``, the smallest ``doc_id`` that links lead to, the document's own
    included. Texts without words, NULL ones too, have fingerprint 0 and are linked
    like any other; repeated rows are in one group. An empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(rows: Iterable[tuple]) -> Iterator[tuple]:
        return ((doc_id, simhash(text)) for doc_id, text in rows)

    prints = materialize(map_rows(docs.select("doc_id", utf8()), encode, f"doc_id {id_type}, bits bigint"))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct.select("bits")))
    labelled = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(firsts, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document."""
    found = near_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
