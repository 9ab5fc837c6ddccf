"""Row filters, ingestion stamps and key-based dedup."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.functions.columns import utc_date, valid_event


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps the named columns; the scan then reads only those."""
    return df.select(*cols)


def price_above(df: DataFrame, threshold: float | int = 100) -> DataFrame:
    """Rows priced strictly above ``threshold``; NULL prices drop out."""
    return df.where(F.col("price") > F.lit(threshold))


def valid_events(df: DataFrame) -> DataFrame:
    """Rows with a known user and a positive price (no dedup)."""
    return df.where(valid_event())


def dated_events(df: DataFrame) -> DataFrame:
    """Valid events plus ``event_date``, the UTC calendar date of ``event_time``."""
    return valid_events(df).withColumn("event_date", utc_date("event_time"))


def lookup_events(df: DataFrame, event_type: str, date: str | _dt.date | None = None) -> DataFrame:
    """Rows of one exact event type and, optionally, one ``event_date``.

    On a table laid out by date and type the two equalities become partition
    filters, so only the matching folder is listed and read.
    """
    cond = F.col("event_type") == F.lit(event_type)
    if date is not None:
        cond = cond & (F.col("event_date") == F.lit(date).cast("date"))
    return df.where(cond)


def stamp_ingestion(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Adds ``ingestion_ts``: one value for the whole load.

    ``current_timestamp()`` is evaluated once per query, so every row of the
    load shares it; ``at`` pins the value (tests, replays).
    """
    value: Column = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingestion_ts", value)


def dedup_events(
    df: DataFrame,
    keys: Sequence[str] = ("user_session", "event_time"),
    prefer: Sequence[str] = ("received_at",),
) -> DataFrame:
    """One row per key; NULL key parts compare equal.

    The surviving row is the smallest by ``prefer`` and then by the remaining
    columns, so the choice is repeatable and the row is kept whole. This is a
    grouped ``min`` over a struct of the row: Spark combines it map-side
    before the shuffle, so a key held by a third of the rows (a bot, a NULL
    session) is reduced to one row per task before it moves.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordered = [c for c in prefer if c in others] + [c for c in others if c not in prefer]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*ordered)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def take_batch(df: DataFrame, order_by: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
