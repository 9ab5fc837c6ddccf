"""Upserts of event batches into a table, as DataFrame joins.

A merge returns the merged rows; the caller writes them to a new location,
never over the table being read. Matching follows SQL ``=``: a NULL key part
never matches, so such rows pass through (target) or are inserted (source)
without entering a join, where they would all hash to one task.

The batch is normally small next to the table. The joins are written so
that the table is only ever scanned and probed against the batch (broadcast
by adaptive execution when its measured size allows) and never shuffled for
a small batch: matched keys are found with a semi join of the table against
the batch keys, and inserts are the batch rows whose key was not matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.operators.clean import dedup_events
from clicklake.session import materialize


class AmbiguousMergeError(RuntimeError):
    """A target row matches two or more rows of the batch."""


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def matched_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct batch keys that some target row holds, computed once.

    This is the one probe of the large table against the batch keys (a
    semi join; the batch side is broadcast when small). The result has at
    most as many rows as the batch has keys, and is materialized so the
    ambiguity check and the inserts both reuse it.
    """
    keys = list(keys)
    present = keys_present(keys)
    batch_keys = source.where(present).select(*keys).distinct()
    hits = target.where(present).select(*keys).join(batch_keys, keys, "left_semi").distinct()
    return materialize(hits)


def ambiguous_keys(source: DataFrame, hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch keys held by several batch rows and by at least one target row."""
    keys = list(keys)
    repeated = (
        source.where(keys_present(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(hits, keys, "left_semi")


def check_unambiguous(source: DataFrame, hits: DataFrame, keys: Sequence[str]) -> None:
    """Raises :class:`AmbiguousMergeError` when a target row has several matches.

    ``hits`` are the batch keys some target row holds (:func:`matched_keys`).
    """
    sample = ambiguous_keys(source, hits, keys).limit(5).collect()
    if sample:
        shown = "; ".join(", ".join(f"{k}={row[k]}" for k in keys) for row in sample)
        raise AmbiguousMergeError(f"target rows match several batch rows: {shown}")


def _match_condition(keys: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & (F.col(k) == F.col(f"{prefix}{i}"))
    return cond


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("user_session", "event_time"),
    check: bool = True,
) -> DataFrame:
    """Merges ``source`` into ``target`` on ``keys``.

    Each matched target row takes every value of its source row, NULLs
    included; duplicate target rows are all updated. Unmatched source rows
    are inserted, repeats included, and unmatched target rows stay. Source
    columns unknown to the target (such as a batch id) are dropped. With
    ``check``, a target row matching several source rows raises
    :class:`AmbiguousMergeError` before anything is computed.
    """
    keys = list(keys)
    cols = target.columns
    src = source.select(*cols)
    hits = matched_keys(target, src, keys)
    if check:
        check_unambiguous(src, hits, keys)

    present = keys_present(keys)
    passthrough = target.where(~present)
    candidates = target.where(present)

    probe = src.where(present).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.struct(*cols).alias("_src"),
    )
    joined = candidates.join(probe, _match_condition(keys, "_k"), "left")
    merged = joined.select(
        *[F.when(F.col("_src").isNotNull(), F.col(f"_src.{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    )

    inserted = src.join(hits, keys, "left_anti")
    return passthrough.unionByName(merged).unionByName(inserted)


def upsert_deduped(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("user_id", "event_time"),
) -> DataFrame:
    """Dedups the batch on ``keys`` (NULLs equal), then upserts it on them.

    After the dedup no target row can match two batch rows, so the ambiguity
    check is skipped.
    """
    src = dedup_events(source.select(*target.columns), keys)
    return upsert(target, src, keys, check=False)
