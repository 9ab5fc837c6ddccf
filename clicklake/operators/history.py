"""Row history of a table that receives upserts (a type-2 history).

The history holds every version of every row with ``valid_from`` and
``valid_to`` version numbers; ``valid_to`` is NULL while a row is current.
Earlier states are then plain filters, and the load log joins to counts.

Applying a series of batches does not need one pass over the table per
batch. Whether a row is replaced, and by what, depends only on the rows that
share its key, so :func:`apply_batches_with_history` computes the whole
history at once: the batches are grouped by key, a window over each key's
few batches finds the next batch (where the row is closed again) and how
many open copies the key has, and the table itself is touched by two joins
against the distinct corrected keys.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicklake.operators.merge import AmbiguousMergeError, check_unambiguous, keys_present, matched_keys
from clicklake.session import materialize

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def start_history(table: DataFrame, version: int = 0) -> DataFrame:
    """Every row open from ``version`` on."""
    return table.withColumns(
        {VALID_FROM: F.lit(version).cast("long"), VALID_TO: F.lit(None).cast("long")}
    )


def upsert_with_history(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: int,
) -> DataFrame:
    """One upsert applied to a history: matched open rows close at ``version``.

    Each closed row is replaced by a row with the source values opening at
    ``version``; unmatched source rows open at ``version``. The open rows of
    the result equal :func:`clicklake.operators.merge.upsert` of the open rows.
    """
    keys = list(keys)
    cols = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    src = source.select(*cols)
    open_rows = history.where(F.col(VALID_TO).isNull())
    hits = matched_keys(open_rows.select(*cols), src, keys)
    check_unambiguous(src, hits, keys)

    present = keys_present(keys)
    closed_before = history.where(F.col(VALID_TO).isNotNull())
    probe = src.where(present).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.struct(*cols).alias("_src")
    )
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & (F.col(k) == F.col(f"_k{i}"))
    joined = open_rows.where(present).join(probe, cond, "left")
    matched = F.col("_src").isNotNull()
    v = F.lit(version).cast("long")
    kept_or_closed = joined.select(
        *cols, F.col(VALID_FROM), F.when(matched, v).otherwise(F.col(VALID_TO)).alias(VALID_TO)
    )
    reopened = joined.where(matched).select(
        *[F.col(f"_src.{c}").alias(c) for c in cols], v.alias(VALID_FROM), F.lit(None).cast("long").alias(VALID_TO)
    )
    inserted = start_history(src.join(hits, keys, "left_anti"), version)
    return (
        closed_before.unionByName(open_rows.where(~present))
        .unionByName(kept_or_closed)
        .unionByName(reopened)
        .unionByName(inserted)
    )


def apply_batches_with_history(
    table: DataFrame,
    batches: DataFrame,
    keys: Sequence[str] = ("user_session", "event_time"),
    batch_col: str = "batch_id",
) -> DataFrame:
    """History of ``table`` after upserting each batch in ``batch_col`` order.

    Version 0 is ``table``; batch ``b`` becomes version ``b``. Per key, with
    ``n0`` table rows and the key's batches ``b1 < b2 < ...``:

    * the ``n0`` table rows close at ``b1``;
    * at ``b1``, if ``n0 > 0`` the single batch row opens ``n0`` times, else
      every batch row of the key opens once (repeats are inserted);
    * at each later batch the open copies close and the batch row opens as
      many times; the last opened rows stay open.

    A batch with several rows for a key that has open rows is ambiguous and
    raises :class:`AmbiguousMergeError`. Rows with a NULL key part never
    match: table rows stay open, batch rows open at their batch.
    """
    keys = list(keys)
    cols = table.columns
    present = keys_present(keys)
    src = batches.select(*cols, F.col(batch_col).cast("long").alias("_batch"))
    src_keyed = src.where(present)

    per_batch = src_keyed.groupBy(*keys, "_batch").agg(F.count(F.lit(1)).alias("_c"))
    touched = per_batch.select(*keys).distinct()
    table_keyed = table.where(present)
    n0 = (
        table_keyed.select(*keys)
        .join(touched, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n0"))
    )

    by_key = Window.partitionBy(*keys).orderBy("_batch")
    info = (
        per_batch.join(n0, keys, "left")
        .withColumn("_n0", F.coalesce(F.col("_n0"), F.lit(0)))
        .withColumn("_i", F.row_number().over(by_key))
        .withColumn("_next", F.lead("_batch").over(by_key))
    )
    # One row per corrected key and batch: small, and used three times below,
    # so it is computed once (one scan of the table for the key counts).
    info = materialize(info)
    open_before = (F.col("_n0") > 0) | (F.col("_i") > 1)
    ambiguous = open_before & (F.col("_c") > 1)
    if info.where(ambiguous).limit(1).count():
        sample = info.where(ambiguous).select(*keys, "_batch", "_c").limit(5).collect()
        shown = "; ".join(
            f"batch {r['_batch']}: " + ", ".join(f"{k}={r[k]}" for k in keys) + f" ({r['_c']} rows)" for r in sample
        )
        raise AmbiguousMergeError(f"open rows match several batch rows: {shown}")

    # One left join gives every keyed table row its closing batch (NULL when no
    # batch touches its key), so the table is read once here.
    first_close = info.where(F.col("_i") == 1).select(*keys, F.col("_batch").alias(VALID_TO))
    base = start_history(table.where(~present)).unionByName(
        table_keyed.join(first_close, keys, "left").select(
            *cols, F.lit(0).cast("long").alias(VALID_FROM), F.col(VALID_TO).cast("long")
        )
    )

    # The rows that first open a key, from the table or from its first batch, are
    # closed and opened again by each later batch. Joining them to those batches
    # makes the copies where the rows lie, so a hot key is split like in any join.
    fresh = (F.col("_n0") == 0) & (F.col("_i") == 1)
    rows = src_keyed.join(info.select(*keys, "_batch", "_next", fresh.alias("_fresh")), [*keys, "_batch"])
    inserted = rows.where("_fresh").select(*cols, "_batch", "_next")
    holders = table_keyed.select(*keys).unionByName(inserted.select(*keys))
    reopened = holders.join(rows.where("not _fresh"), keys).select(*cols, "_batch", "_next")
    opened = inserted.unionByName(reopened).select(
        *cols, F.col("_batch").alias(VALID_FROM), F.col("_next").cast("long").alias(VALID_TO)
    )
    unkeyed = src.where(~present).select(
        *cols, F.col("_batch").alias(VALID_FROM), F.lit(None).cast("long").alias(VALID_TO)
    )
    return base.unionByName(opened).unionByName(unkeyed)


def as_of_version(history: DataFrame, version: int) -> DataFrame:
    """The rows as they stood at ``version``, without the validity columns."""
    cols = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    live = (F.col(VALID_FROM) <= F.lit(version)) & (
        F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.lit(version))
    )
    return history.where(live).select(*cols)


def current_rows(history: DataFrame) -> DataFrame:
    """The open rows: the table as it stands now."""
    cols = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    return history.where(F.col(VALID_TO).isNull()).select(*cols)


def version_at(loads: DataFrame, ts: _dt.datetime | str) -> int:
    """The last version loaded at or before ``ts``.

    ``loads`` is the small load log ``(batch_id, loaded_at, ...)``. A time
    before the first load has no version and raises ``ValueError``.
    """
    row = (
        loads.where(F.col("loaded_at") <= F.lit(ts).cast("timestamp"))
        .agg(F.max("batch_id").alias("v"))
        .collect()[0]
    )
    if row["v"] is None:
        raise ValueError(f"no version of the table was loaded at or before {ts}")
    return int(row["v"])


def load_history(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load, newest first: time, operation, rows inserted and updated.

    One pass over the history: each row reports the version that opened it
    and, when closed, the version that closed it.
    """
    events = history.select(
        F.explode(
            F.array(
                F.struct(F.col(VALID_FROM).alias("version"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(F.col(VALID_TO).alias("version"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ).alias("e")
    ).where(F.col("e.version").isNotNull())
    counts = events.groupBy(F.col("e.version").alias("version")).agg(
        F.sum("e.opened").cast("long").alias("_opened"), F.sum("e.closed").cast("long").alias("_closed")
    )
    report = loads.select(
        F.col("batch_id").cast("long").alias("version"), "loaded_at", "operation"
    ).join(counts, "version", "left")
    updated = F.coalesce(F.col("_closed"), F.lit(0)).cast("long")
    inserted = (F.coalesce(F.col("_opened"), F.lit(0)) - updated).cast("long")
    return report.select(
        "version", "loaded_at", "operation", inserted.alias("rows_inserted"), updated.alias("rows_updated")
    ).orderBy(F.col("version").desc())


def version_row_counts(history: DataFrame, earlier: int) -> DataFrame:
    """One row: the current size and the size at version ``earlier``."""
    live_then = (F.col(VALID_FROM) <= F.lit(earlier)) & (
        F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.lit(earlier))
    )
    return history.agg(
        F.count_if(F.col(VALID_TO).isNull()).alias("current_rows"),
        F.count_if(live_then).alias("earlier_rows"),
    )


def changes_between(
    history: DataFrame,
    first: int,
    last: int,
    keys: Sequence[str] = ("user_session", "event_time"),
) -> DataFrame:
    """Row changes of versions ``first < v <= last``.

    Rows closed at ``v`` are ``update_preimage``; rows opened at ``v`` whose
    (non-NULL) key equals that of a row closed at ``v`` are
    ``update_postimage``; other rows opened at ``v`` are ``insert``.
    """
    keys = list(keys)
    cols = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]

    def in_range(c: str):
        return (F.col(c) > F.lit(first)) & (F.col(c) <= F.lit(last))

    closed = history.where(in_range(VALID_TO))
    pre = closed.select(*cols, F.col(VALID_TO).alias("version"), F.lit("update_preimage").alias("change_type"))
    closed_keys = (
        closed.where(keys_present(keys))
        .select(*keys, F.col(VALID_TO).alias("version"))
        .distinct()
        .withColumn("_updated", F.lit(True))
    )
    opened = history.where(in_range(VALID_FROM)).withColumn("version", F.col(VALID_FROM))
    post_or_insert = opened.join(closed_keys, [*keys, "version"], "left").select(
        *cols,
        "version",
        F.when(F.col("_updated"), F.lit("update_postimage")).otherwise(F.lit("insert")).alias("change_type"),
    )
    return pre.unionByName(post_or_insert)
