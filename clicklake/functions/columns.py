"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_leaf(code: str | Column = "category_code") -> Column:
    """Product name from a dotted category path: the text after the last dot.

    A code without dots is returned whole, one ending with a dot gives ``''``
    and a missing code gives ``'Other'``. Case and spaces are kept.
    """
    c = _col(code)
    return F.coalesce(F.substring_index(c, ".", -1), F.lit("Other"))


def utc_date(ts: str | Column = "event_time") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column = "event_time") -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def day_of_week(ts: str | Column = "event_time") -> Column:
    """1 for Sunday to 7 for Saturday, on the UTC date."""
    return F.dayofweek(utc_date(ts))


def is_weekend(ts: str | Column = "event_time") -> Column:
    """1 on Saturday and Sunday (UTC), else 0; also 0 for a missing time."""
    return F.when(day_of_week(ts).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def calendar_features(df, ts: str = "event_time"):
    """Adds ``hour_of_day``, ``day_of_week`` and ``is_weekend``."""
    return df.withColumns(
        {
            "hour_of_day": utc_hour(ts),
            "day_of_week": day_of_week(ts),
            "is_weekend": is_weekend(ts),
        }
    )


def activity_bucket(n: str | Column, edges: Sequence[int] = (5, 20)) -> Column:
    """``'low'`` below the first edge, ``'medium'`` below the second, else ``'high'``."""
    low, high = edges
    c = _col(n)
    return F.when(c < low, "low").when(c < high, "medium").otherwise("high")


def percent_rate(num: str | Column, den: str | Column) -> Column:
    """``num * 100 / den`` rounded half-up to two places, as a double.

    Both sides are non-negative counts, so the rounding is done exactly in
    integers: ``(20000 * num + den) div (2 * den)`` hundredths. NULL when
    either side is NULL or the denominator is 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    hundredths = F.try_divide(n * 20000 + d, d * 2).cast("long")
    return F.when(d != 0, hundredths.cast("double") / F.lit(100.0))


def is_type(value: str, event_type: str | Column = "event_type") -> Column:
    """True when the event type equals ``value`` exactly (no case folding)."""
    return _col(event_type) == F.lit(value)


def valid_event() -> Column:
    """A known user and a positive price; rows with a NULL price drop out."""
    return F.col("user_id").isNotNull() & (F.col("price") > 0)


def exact_avg(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double, from the exact decimal sum."""
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def split_flag(key: str | Column, seed: int = 42, test_percent: int = 20) -> Column:
    """Repeatable test-set flag from an MD5 hash of ``'<seed>:<key>'``.

    The first eight hex digits of the digest, read as an unsigned integer,
    modulo 100, are compared with ``test_percent``. The flag depends on the
    key only, so reruns and repartitioning never move a row.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return bucket < test_percent
