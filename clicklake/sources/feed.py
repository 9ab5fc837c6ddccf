"""Parsing the raw event feed: one text row per CSV line into typed events.

Validation is plain column expressions (trim, regular expressions and
``try_`` conversions), so a malformed line never raises and every line is
judged inside the scan task. Each line lands in exactly one of two outputs:
the typed rows, or the quarantine with the reasons it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.schema import PARSED_FEED_SCHEMA

# Accepted text forms, anchored on the whole trimmed field.
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})( UTC)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _missing(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == F.lit(""))


def _text(name: str) -> Column:
    c = F.col(name)
    return F.when(~_missing(c), c)


def parse_time(c: Column) -> Column:
    """UTC timestamp of ``yyyy-MM-dd HH:mm:ss[ UTC]``; NULL for anything else.

    The parts are checked by pattern and assembled in UTC, so an impossible
    date (the 32nd, February 29th of a common year) or a 60th second gives
    NULL, and the session time zone plays no part.
    """
    t = F.trim(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIME_PATTERN, i).cast("int")

    ok = t.rlike(TIME_PATTERN) & (part(6) < 60)
    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC"))
    return F.when(ok, ts)


def parse_long(c: Column) -> Column:
    """64-bit integer of a trimmed base-10 field; NULL when not one or too big."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_price(c: Column) -> Column:
    """decimal(12,2) of a plain trimmed decimal with at most two places."""
    t = F.trim(c)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast("decimal(12,2)"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Adds the typed fields and ``reasons`` (an empty array for a valid line)."""
    event_time = parse_time(F.col("event_time"))
    product_id = parse_long(F.col("product_id"))
    price = parse_price(F.col("price"))
    user_id = parse_long(F.col("user_id"))
    checks = [
        (F.when(_missing(F.col("event_time")), F.lit("event_time missing"))
         .when(event_time.isNull(), F.lit("event_time invalid"))),
        (F.when(_missing(F.col("product_id")), F.lit("product_id missing"))
         .when(product_id.isNull(), F.lit("product_id invalid"))),
        F.when(~_missing(F.col("price")) & price.isNull(), F.lit("price invalid")),
        F.when(~_missing(F.col("user_id")) & user_id.isNull(), F.lit("user_id invalid")),
    ]
    return lines.select(
        "source_file",
        "line_number",
        event_time.alias("_event_time"),
        _text("event_type").alias("_event_type"),
        product_id.alias("_product_id"),
        _text("category_code").alias("_category_code"),
        _text("brand").alias("_brand"),
        F.when(~_missing(F.col("price")), price).alias("_price"),
        F.when(~_missing(F.col("user_id")), user_id).alias("_user_id"),
        _text("user_session").alias("_user_session"),
        F.filter(F.array(*checks), lambda r: r.isNotNull()).alias("reasons"),
        F.struct(*[F.col(c) for c in lines.columns]).alias("line"),
    )


def valid_lines(judged: DataFrame) -> DataFrame:
    """The typed events of lines that passed every check."""
    ok = judged.where(F.size("reasons") == 0)
    return ok.select(
        *[
            F.col(f"_{f.name}").cast(f.dataType).alias(f.name) if f.name not in ("source_file", "line_number")
            else F.col(f.name)
            for f in PARSED_FEED_SCHEMA.fields
        ]
    )


def quarantined_lines(judged: DataFrame) -> DataFrame:
    """The raw lines that failed, with ``reason`` (the failed checks, joined)."""
    bad = judged.where(F.size("reasons") > 0)
    return bad.select("line.*", F.array_join("reasons", "; ").alias("reason"))


def parse_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits feed lines into ``(valid typed rows, quarantined lines)``."""
    judged = judge_lines(lines)
    return valid_lines(judged), quarantined_lines(judged)
