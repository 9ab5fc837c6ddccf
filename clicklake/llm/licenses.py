"""License notices in texts, also misspelt ones.

A notice of n characters may hold up to n // 10 typing errors. Cut into one
more piece than that, at least one piece must stand in the text unharmed, so
the places of the pieces lead to every candidate; the ``regex`` library then
matches the whole notice there within the error bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.texts import map_rows, utf8
from clicklake.sources.tables import read_table

#: Label, notice as lower-case words, and the word that no error may touch:
#: it tells one license from another.
BASE_NOTICES = (
    ("mit", "under the mit license", "mit"),
    ("apache-2", "apache license version 2", "2"),
    ("cc-by-nc", "cc by nc", "nc"),
)
#: The short Creative Commons notices allow no error; their longer wordings do.
NOTICES = (
    *BASE_NOTICES,
    ("mit", "under mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission"),
    ("apache-2", "apache license 2 0", "2"),
    ("apache-2", "apache 2 0 license", "2"),
    ("bsd", "under the bsd license", "bsd"),
    ("bsd", "under bsd license", "bsd"),
    ("bsd", "bsd 2 clause", "bsd"),
    ("bsd", "bsd 3 clause", "bsd"),
    ("gpl", "gnu general public license", "general"),
    ("gpl", "under the gpl", "gpl"),
    ("lgpl", "gnu lesser general public license", "lesser"),
    ("agpl", "gnu affero general public license", "affero"),
    ("mpl", "mozilla public license", "mozilla"),
    ("cc-by-nc", "under cc by nc", "nc"),
    ("cc-by-nc", "cc by nc license", "nc"),
    ("cc-by-nc", "creative commons attribution noncommercial", "noncommercial"),
    ("cc-by-nc", "creative commons attribution non commercial", "commercial"),
    ("cc-by-sa", "cc by sa", "sa"),
    ("cc-by-sa", "under cc by sa", "sa"),
    ("cc-by-sa", "cc by sa license", "sa"),
    ("cc-by-sa", "creative commons attribution sharealike", "sharealike"),
    ("cc-by-sa", "creative commons attribution share alike", "alike"),
)

#: ASCII letters lower-cased; every other ASCII character but digits ends a word.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256)
)


class _Notice:
    def __init__(self, label: str, phrase: str, key: str) -> None:
        self.label, self.phrase, self.key = label, phrase.encode(), f" {key} ".encode()
        self.errors = len(self.phrase) // 10
        step = -(-len(self.phrase) // (self.errors + 1))
        self.seeds = [(i, self.phrase[i : i + step]) for i in range(0, len(self.phrase), step)]
        self.pattern = regex.compile(
            rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.phrase, literal_spaces=True), self.errors)
        )

    def places(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Start -> errors and matched bytes; ``text`` has one space around each word."""
        found: dict[int, tuple[int, bytes]] = {}
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if start not in found:
                    end = start + len(self.phrase)
                    if start > 0 and text[start - 1 : end + 1] == b" %s " % self.phrase:
                        found[start] = (0, self.phrase)
                    elif self.errors:
                        low = max(0, start - self.errors - 1)
                        match = self.pattern.search(text, low, min(len(text), end + self.errors + 1))
                        if match and self.key in b" %s " % match[0]:
                            found.setdefault(match.start(), (sum(match.fuzzy_counts), match[0]))
                at = text.find(seed, at + 1)
        return found


def find_notices(docs: DataFrame, notices: Iterable[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Every place in a text where a notice stands, exactly or with few errors.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` and ``spans``, an
    array of ``label``, ``first_word`` (position of its first word, from 0),
    ``errors`` (edits), ``similarity`` (1 less the share of edited characters)
    and ``text`` (as matched, normalised), ordered by position. A NULL or empty
    text has no words and no spans; repeated rows are searched each for itself.
    """
    chosen = list(notices)

    def search(rows: Iterable[tuple]) -> Iterator[tuple]:
        searched = [_Notice(*n) for n in chosen]
        for doc_id, text in rows:
            words = text.translate(_WORD_BYTES).split()
            plain = b" %s " % b" ".join(words)
            spans = [
                {
                    "label": n.label,
                    "first_word": plain.count(b" ", 0, start) - 1,
                    "errors": errors,
                    "similarity": 1 - errors / len(n.phrase),
                    "text": matched.decode("utf-8", "replace"),
                }
                for n in searched
                for start, (errors, matched) in n.places(plain).items()
            ]
            yield doc_id, len(words), sorted(spans, key=lambda s: (s["first_word"], s["label"]))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        docs.select("doc_id", utf8()),
        search,
        f"doc_id {id_type}, n_words bigint, "
        "spans array<struct<label: string, first_word: bigint, errors: int, similarity: double, text: string>>",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with where exact notices stand.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of exact
    BASE_NOTICES; ``labels`` and ``score`` (the best similarity) of all notices, also
    misspelt ones.
    """
    found = find_notices(read_table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: (s["errors"] == 0) & s["text"].isin([phrase for _, phrase, _ in BASE_NOTICES]))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("bigint").alias("n_base"),
        F.array_min(F.col("exact")["first_word"]).alias("first_word"),
        F.array_max(F.col("exact")["first_word"]).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["similarity"]), F.lit(0.0)).alias("score"),
        "spans",
    )
