"""Approximate aggregates with stated error bounds.

Both sketches merge partial states, so a hot group is summarised inside
every scan task and only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.columns import utc_date


def approx_distinct_users(df: DataFrame, by: str = "event_type", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL users per group (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    estimates well inside a 5% error. A group without users gives 0.
    """
    return df.groupBy(by).agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_median_price(df: DataFrame, by: str = "category_code", accuracy: int = 1_000) -> DataFrame:
    """Approximate median positive price per non-NULL group, and the exact count.

    ``percentile_approx`` returns one of the group's prices whose rank is
    within ``n / accuracy`` of the median rank.
    """
    rows = df.where((F.col("price") > 0) & F.col(by).isNotNull())
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median_price"),
    )


#: Log2 of the entries in a set sketch: with 16384 the standard error is under 1%, and up to that many users are counted exactly.
SKETCH_SIZE = 14


def daily_user_sketches(events: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``event_date`` and ``users``: a sketch of the users with an event on that UTC date.

    A sketch has at most about ``2 ** size`` entries of 8 bytes, however many users there are.
    """
    known = events.where("user_id IS NOT NULL")
    return known.groupBy(utc_date("event_time").alias("event_date")).agg(F.theta_sketch_agg("user_id", size).alias("users"))


def active_users(sketches: DataFrame, ranges: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Approximate active and returning users for each range of dates, from the daily sketches alone.

    ``ranges`` has ``last_date`` and ``days``, the range's length. Returning users were also active in the equally long
    range just before. Dates without a sketch add nobody.
    """
    ranges = ranges.select("last_date", F.col("days").cast("int").alias("days")).distinct()
    day = F.explode(F.sequence(F.expr("date_sub(last_date, 2 * days - 1)"), F.col("last_date"))).alias("event_date")
    spans = ranges.select("last_date", "days", day).join(sketches, "event_date", "left")
    now = F.col("event_date") > F.expr("date_sub(last_date, days)")
    sets = spans.groupBy("last_date", "days").agg(
        F.theta_union_agg(F.when(now, F.col("users")), size).alias("_now"),
        F.theta_union_agg(F.when(~now, F.col("users")), size).alias("_before"),
    )
    counted = {"active_users": F.col("_now"), "returning_users": F.theta_intersection("_now", "_before")}
    return sets.select("last_date", "days", *(F.coalesce(F.theta_sketch_estimate(c), F.lit(0)).alias(n) for n, c in counted.items()))
