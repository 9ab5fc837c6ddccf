"""Erasing users from tables, with the rows that only their session gives away."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clicklake.session import materialize
from clicklake.sources.feed import parse_long


def _user(rows: DataFrame) -> Column:
    """The user of a row; a text that is no 64-bit number counts as missing."""
    return parse_long(F.col("user_id")) if rows.schema["user_id"].dataType.typeName() == "string" else F.col("user_id")


def users_in(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every user id that occurs in any of the tables, once."""
    found = None
    for rows in tables.values():
        ids = rows.select(_user(rows).alias("user_id")).where("user_id IS NOT NULL").distinct()
        found = ids if found is None else found.unionByName(ids)
    return found.distinct()


def sessions_of(tables: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """The sessions in which any of the users acts, in any table; NULL and empty ones are none."""
    found = users.sparkSession.createDataFrame([], "user_session string")
    for rows in tables.values():
        if "user_session" in rows.columns:
            known = rows.where("user_session <> ''").select(_user(rows).alias("user_id"), "user_session").distinct()
            found = found.unionByName(known.join(users, "user_id", "left_semi").select("user_session"))
    return found.distinct()


def _marked(rows: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Adds ``_gone``. Rows with a user and rows without one are told apart first, so missing users never meet in a join."""
    rows = rows.withColumn("_user", _user(rows))
    chosen = users.select(F.col("user_id").alias("_user"), F.lit(True).alias("_gone"))
    known = rows.where("_user IS NOT NULL").join(chosen, "_user", "left")
    missing = rows.where("_user IS NULL")
    if "user_session" in rows.columns:
        named = F.coalesce(F.col("user_session") != "", F.lit(False))
        given_away = sessions.select(F.col("user_session").alias("_session"), F.lit(True).alias("_gone"))
        by_session = missing.where(named).join(given_away, F.col("user_session") == F.col("_session"), "left").drop("_session")
        missing = missing.where(~named).withColumn("_gone", F.lit(False)).unionByName(by_session)
    else:
        missing = missing.withColumn("_gone", F.lit(False))
    return known.unionByName(missing).withColumn("_gone", F.coalesce("_gone", F.lit(False)))


def erase_users(tables: Mapping[str, DataFrame], users: DataFrame, folder: str) -> list[tuple[str, int, int, int]]:
    """Writes each table to ``<folder>/<name>.parquet`` without the rows of ``users`` (``user_id``).

    A row goes if its user is chosen, or if it has no user and its session is one in which a chosen user acts
    in any of the tables. All other rows stay as they are, also those of other users in such a session. Returns each
    table's name, its rows before, those erased, and those left as read back. Raises ``RuntimeError`` if they don't
    add up, for instance because a table changed meanwhile; the source tables are never touched.
    """
    spark = users.sparkSession
    users = materialize(users.select("user_id").where("user_id IS NOT NULL").distinct())
    sessions = materialize(sessions_of(tables, users))
    report = []
    for name, rows in tables.items():
        path, seen = f"{folder}/{name}.parquet", Observation()
        marked = _marked(rows, users, sessions).observe(seen, F.count_if("_gone").alias("erased"))
        marked.where("NOT _gone").select(*rows.columns).write.parquet(path)
        before, erased, left = rows.count(), seen.get["erased"], spark.read.schema(rows.schema).parquet(path).count()
        if erased + left != before:
            raise RuntimeError(f"{name}: {erased} rows erased and {left} left of {before}")
        report.append((name, before, erased, left))
    return report
