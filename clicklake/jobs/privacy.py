"""Requests of users about their own data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.jobs.common import APRIL, CORRECTIONS, FEED, JUNE, MARCH, REVIEWS
from clicklake.operators import erase
from clicklake.session import new_run_dir
from clicklake.sources.tables import read_table

TABLES = (MARCH, APRIL, JUNE, CORRECTIONS, FEED, REVIEWS)


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Writes every source table anew without ``users`` (``user_id``) and reports what went where.

    Without a list of users, those whose id is divisible by 10 go. The new tables lie in ``folder``, by default a
    fresh one, under their old names, so every job can read it in place of ``data_dir``.
    """
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    if users is None:
        users = erase.users_in(tables).where("user_id % 10 = 0")
    report = erase.erase_users(tables, users, folder or new_run_dir(spark, "erase_users"))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_left long")


_USERS = "SELECT '{0}' AS table_name, user_id, {1} AS user_session FROM {0}"
_FEED_USERS = f"""SELECT '{FEED}', CASE WHEN regexp_full_match(trim(user_id), '-?[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END,
                  user_session FROM {FEED}"""

ERASE_USERS_SQL = f"""
WITH r AS ({" UNION ALL ".join(_USERS.format(t, "user_session") for t in (MARCH, APRIL, JUNE, CORRECTIONS))}
           UNION ALL {_FEED_USERS} UNION ALL {_USERS.format(REVIEWS, "NULL")}),
s AS (SELECT DISTINCT user_session FROM r WHERE user_id % 10 = 0 AND user_session <> ''),
g AS (SELECT table_name, coalesce(r.user_id % 10 = 0, s.user_session IS NOT NULL) AS gone FROM r LEFT JOIN s USING (user_session))
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_erased, count(*) FILTER (WHERE NOT gone) AS rows_left
FROM g GROUP BY 1
"""
