"""Running totals per user in time order.

A plain ``Window.partitionBy("user_id")`` sends every row of a user to one
task. Anonymous rows (NULL user) all form one user, and an automated user can
hold a large share of the table, so that task would hold a third of the data.

Instead the running total is computed in three levels:

1. The rows of a user at one time share one value, so they are totalled first, before
   they are shuffled.
2. Each user's timeline is cut into time buckets (an hour by default). A window per
   ``(user, bucket)`` gives the running total inside the bucket.
3. The totals of whole buckets (one row per user and active hour) are summed by a second
   window, giving per bucket the total of all earlier ones.

The sum of both equals the single-window answer exactly and is joined back to the rows. However
busy an hour is, its window holds at most one row per instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Default width of the time buckets that split a user's timeline (seconds).
#: Narrower buckets spread a very busy user over more tasks at the price of a
#: larger table of bucket totals.
HOUR = 3600

#: The time, in microseconds, given to rows without one.
_BEFORE_ALL = -(1 << 62)


def _running(
    df: DataFrame,
    value: Column,
    out: str,
    agg,
    user: str,
    ts: str,
    out_type: str,
    bucket_seconds: int,
) -> DataFrame:
    # The user key is split into a value with NULL replaced and a NULL flag, so that
    # the join has plain keys. Rows without a time come before all others.
    user_keys = ["_ukey", "_unull"]
    keyed = df.withColumns(
        {
            "_ukey": F.coalesce(F.col(user), F.lit(0).cast(df.schema[user].dataType)),
            "_unull": F.col(user).isNull(),
            "_at": F.coalesce(F.unix_micros(F.col(ts).cast("timestamp")), F.lit(_BEFORE_ALL)),
        }
    )
    instants = keyed.groupBy(*user_keys, "_at").agg(agg(value).alias("_v"))
    instants = instants.withColumn("_bucket", F.floor(F.col("_at") / F.lit(bucket_seconds * 1_000_000)))
    inside = Window.partitionBy(*user_keys, "_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    local = instants.withColumn("_local", F.sum("_v").over(inside))

    per_bucket = instants.groupBy(*user_keys, "_bucket").agg(F.sum("_v").alias("_bucket_total"))
    earlier = Window.partitionBy(*user_keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*user_keys, "_bucket", F.sum("_bucket_total").over(earlier).alias("_offset"))

    both_null = F.col("_offset").isNull() & F.col("_local").isNull()
    total = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    totals = local.join(offsets, [*user_keys, "_bucket"]).select(*user_keys, "_at", F.when(~both_null, total).cast(out_type).alias(out))
    return keyed.join(totals, [*user_keys, "_at"]).select(*df.columns, out)


def running_event_count(
    df: DataFrame,
    user: str = "user_id",
    ts: str = "event_time",
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Adds ``cumulative_events``: rows of the same user at or before this time."""
    return _running(df, F.lit(1), "cumulative_events", F.count, user, ts, "long", bucket_seconds)


def running_spend(
    df: DataFrame,
    user: str = "user_id",
    ts: str = "event_time",
    event_types: list[str] | None = None,
    bucket_seconds: int = HOUR,
) -> DataFrame:
    """Adds ``running_total_spend``: the user's price sum up to this time.

    Every event type counts unless ``event_types`` narrows it; NULL prices
    are skipped, and the value is NULL while all of them are NULL.
    """
    value = F.col("price")
    if event_types is not None:
        value = F.when(F.col("event_type").isin(event_types), value)
    return _running(df, value, "running_total_spend", F.sum, user, ts, "decimal(22,2)", bucket_seconds)
