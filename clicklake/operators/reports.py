"""Aggregate reports over event tables.

Every report is a grouped aggregate that Spark computes in two phases: a
partial aggregate inside each scan task, then a final one after the shuffle.
A hot product or an automated user therefore costs one partial row per task,
not a skewed partition. Top-k reports sort and cut in one step
(``TakeOrderedAndProject``) instead of sorting the whole result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicklake.functions.columns import (
    category_leaf,
    exact_avg,
    is_type,
    is_weekend,
    percent_rate,
    utc_date,
)
from clicklake.schema import MONEY_SUM
from clicklake.session import materialize

FUNNEL_TYPES = ("view", "cart", "remove_from_cart", "purchase")
FUNNEL_STAGES = ("view", "cart", "purchase")


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_price_above(df: DataFrame, threshold: float | int = 100) -> DataFrame:
    """One row, ``n``: rows priced strictly above ``threshold``."""
    return df.agg(F.count_if(F.col("price") > F.lit(threshold)).alias("n"))


def count_by_event_type(df: DataFrame) -> DataFrame:
    """``(event_type, count)``; variants and NULL are groups of their own."""
    return df.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def top_brands(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` brands with the most rows; NULL brand competes as one group."""
    counts = df.groupBy("brand").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("brand").asc_nulls_last()).limit(k)


def category_event_pivot(df: DataFrame, types: Sequence[str] = FUNNEL_TYPES) -> DataFrame:
    """Per non-NULL category, one count column per event type.

    A count is NULL when the category has no row of that type. The values are
    given, so this is a single conditional aggregate with no extra job to
    discover pivot values.
    """
    return (
        df.where(F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(*[F.nullif(F.count_if(is_type(t)), F.lit(0)).alias(t) for t in types])
    )


def category_conversion(pivot: DataFrame) -> DataFrame:
    """Adds ``conversion_rate`` (purchases per 100 views) to the pivot, best first."""
    return pivot.withColumn("conversion_rate", percent_rate("purchase", "view")).orderBy(
        F.col("conversion_rate").desc_nulls_last(), F.col("category_code").asc_nulls_last()
    )


def top_converting_categories(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the highest conversion rate."""
    return category_conversion(category_event_pivot(df)).limit(k)


def brand_revenue(df: DataFrame, event_types: Sequence[str] | None = None) -> DataFrame:
    """``(brand, total_revenue)``: price summed over every event type, best first.

    ``event_types`` restricts the sum to some types; by default views, carts
    and removals count as revenue too.
    """
    if event_types is not None:
        df = df.where(F.col("event_type").isin(list(event_types)))
    return (
        df.groupBy("brand")
        .agg(F.sum("price").cast(MONEY_SUM).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("brand").asc_nulls_last())
    )


def product_revenue(df: DataFrame, event_types: Sequence[str] | None = None) -> DataFrame:
    """``(product_id, product_name, total_revenue)`` over every event type."""
    if event_types is not None:
        df = df.where(F.col("event_type").isin(list(event_types)))
    return df.groupBy("product_id", "product_name").agg(F.sum("price").cast(MONEY_SUM).alias("total_revenue"))


def top_purchased_products(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest purchase revenue.

    Only rows typed exactly ``purchase`` count; the name is the last segment
    of the category path. Ties go to the lower product id, then name.
    """
    revenue = (
        df.where(is_type("purchase"))
        .groupBy("product_id", category_leaf("category_code").alias("product_name"))
        .agg(F.sum("price").cast(MONEY_SUM).alias("revenue"))
    )
    return revenue.orderBy(
        F.col("revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ).limit(k)


def middle_values(df: DataFrame, column: str, buckets: int = 1024) -> tuple | None:
    """The two middle non-NULL values in ascending order, the same one twice for an odd count.

    No task ever holds all values: the rows are first reduced to one count
    per distinct value (combined map-side), the values are cut into about
    ``buckets`` ranges at approximate quantiles, and only the per-range
    totals (at most ``buckets`` rows) come to the driver. They tell which
    range holds the middle rank; a window over that range's values alone
    finds the value at that rank. ``df`` is read once.
    """
    values = materialize(
        df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({float(q) for q in values.approxQuantile("v", probs, 1.0 / (4 * buckets)) if q is not None})
    if not cuts:
        return None
    bucketizer = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_vd", outputCol="b")
    values = bucketizer.transform(values.withColumn("_vd", F.col("v").cast("double"))).drop("_vd")
    values = values.withColumn("b", F.col("b").cast("int"))
    totals = sorted((r["b"], r["n"]) for r in values.groupBy("b").agg(F.sum("n").alias("n")).collect())
    total = sum(n for _, n in totals)
    if total == 0:
        return None
    middle = sorted({(total + 1) // 2, total // 2 + 1})
    wanted, before, seen = {}, {}, 0
    for b, n in totals:
        for rank in middle:
            if seen < rank <= seen + n:
                wanted[rank] = b
        before[b] = seen
        seen += n
    chosen = sorted(set(wanted.values()))
    offsets = F.create_map(*[x for b in chosen for x in (F.lit(b), F.lit(before[b]))])
    in_bucket = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.where(F.col("b").isin(chosen)).withColumn(
        "upto", F.sum("n").over(in_bucket) + F.element_at(offsets, F.col("b"))
    )
    hits = []
    for rank in middle:
        row = ranked.where((F.col("upto") - F.col("n") < rank) & (F.col("upto") >= rank)).select("v").collect()
        hits.append(row[0]["v"])
    return hits[0], hits[-1]


def exact_median(df: DataFrame, column: str, buckets: int = 1024) -> float | None:
    """Exact median of the non-NULL values (mean of the two middle ones for an even count)."""
    middle = middle_values(df, column, buckets)
    return float((middle[0] + middle[1]) / 2) if middle else None


def profile_events(df: DataFrame) -> DataFrame:
    """One-row profile: counts, distinct brands and products, price statistics.

    The median is exact and interpolated; see :func:`exact_median`, which
    finds it without gathering the prices in one task.
    """
    median = exact_median(df, "price")
    return df.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("brand").alias("distinct_brands"),
        F.count_distinct("product_id").alias("distinct_products"),
        exact_avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.lit(median).cast("double").alias("median_price"),
    )


def event_type_stats(df: DataFrame) -> DataFrame:
    """``(event_type, event_count, avg_price)``, most frequent first."""
    return (
        df.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), exact_avg("price").alias("avg_price"))
        .orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last())
    )


def weekend_price_gap(df: DataFrame) -> DataFrame:
    """Weekday and weekend mean price and the weekend's percent difference.

    One scan: both means are conditional aggregates of the same pass.
    """
    weekend = is_weekend("event_time") == 1
    means = df.agg(
        exact_avg(F.when(~weekend, F.col("price"))).alias("weekday_avg"),
        exact_avg(F.when(weekend, F.col("price"))).alias("weekend_avg"),
    )
    diff = F.try_divide(F.col("weekend_avg") - F.col("weekday_avg"), F.col("weekday_avg")) * F.lit(100.0)
    return means.withColumn("percent_diff", F.when(F.col("weekday_avg") != 0, diff))


def product_stats(df: DataFrame) -> DataFrame:
    """``(product_id, event_count, avg_price)`` over every row of a product."""
    return df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("event_count"), exact_avg("price").alias("avg_price")
    )


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation over complete pairs; NULL when it is undefined."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def popularity_price_corr(stats: DataFrame) -> DataFrame:
    """One row, ``corr``: correlation of ``event_count`` and ``avg_price``."""
    pairs = stats.where(F.col("event_count").isNotNull() & F.col("avg_price").isNotNull())
    pairs = pairs.select(F.col("event_count").cast("double").alias("x"), F.col("avg_price").alias("y"))
    return pairs.agg(pearson("x", "y").alias("corr"))


def stage_rank(step: str = "step", stages: Sequence[str] = FUNNEL_STAGES) -> F.Column:
    """Position of a funnel step; other steps get NULL and sort first."""
    expr = F.when(F.lit(False), F.lit(None))
    for i, stage in enumerate(stages, start=1):
        expr = expr.when(F.col(step) == F.lit(stage), F.lit(i))
    return expr


def order_by_stage(df: DataFrame, step: str = "step", stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Sorts funnel steps: unknown steps first, then the stages in order."""
    return df.orderBy(stage_rank(step, stages).asc_nulls_first(), F.col(step).asc_nulls_first())


def funnel(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """``(step, value, conversion_rate)``: distinct users per event type.

    The rate sits on the ``purchase`` row only: buyers per hundred viewers,
    ignoring the order of actions. The distinct count is planned as two
    aggregates (first on type and user, then on type), so no task holds all
    users of a step. The rate divides two values of the few result rows,
    read with a window over that tiny result.
    """
    counts = events.groupBy(F.col("event_type").alias("step")).agg(
        F.count_distinct("user_id").alias("value")
    )
    viewers = F.max(F.when(F.col("step") == F.lit(stages[0]), F.col("value"))).over(Window.partitionBy())
    rate = F.when(F.col("step") == F.lit(stages[-1]), percent_rate(F.col("value"), viewers))
    return order_by_stage(counts.withColumn("conversion_rate", rate), "step", stages)


def daily_trend(daily: DataFrame) -> DataFrame:
    """Re-sums daily metric rows per ``event_date``, with a conversion rate.

    Missing sums become 0, and so does the rate of a day without views.
    """
    totals = daily.groupBy("event_date").agg(
        F.coalesce(F.sum("daily_revenue"), F.lit(0)).cast("decimal(32,2)").alias("total_revenue"),
        F.coalesce(F.sum("daily_purchases"), F.lit(0)).cast("long").alias("total_purchases"),
        F.coalesce(F.sum("daily_views"), F.lit(0)).cast("long").alias("total_views"),
    )
    rate = F.coalesce(percent_rate("total_purchases", "total_views"), F.lit(0.0))
    return totals.withColumn("conversion_rate", rate).orderBy("event_date")


def top_products_combined(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Across periods, per ``(product_id, brand)``: summed revenue, mean rate.

    The mean is unweighted over the periods with a rate.
    """
    combined = metrics.groupBy("product_id", "brand").agg(
        F.sum("revenue").cast("decimal(32,2)").alias("total_revenue"),
        F.avg("conversion_rate").alias("avg_conversion_rate"),
    )
    return combined.orderBy(
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("brand").asc_nulls_last(),
    ).limit(k)


#: Lateness bands of :func:`late_arrivals`: (column, upper bound in seconds).
LATENESS_BANDS = (
    ("under_1m", 60),
    ("under_1h", 3_600),
    ("under_6h", 21_600),
    ("under_48h", 172_800),
)


def late_arrivals(df: DataFrame) -> DataFrame:
    """Per UTC event date and event type: events by how late they were received.

    Lateness is ``received_at - event_time``. Each row counts in exactly one
    band (under a minute, an hour, six hours, 48 hours, or later), so the
    bands add up to ``events``. The six-hour and 48-hour bands are the
    watermark delays of the streaming jobs: ``over_48h`` is what the
    streaming dedup may drop.
    """
    lateness = F.unix_micros("received_at") - F.unix_micros("event_time")
    bands = []
    lower = None
    for name, upper in LATENESS_BANDS:
        cond = lateness < F.lit(upper * 1_000_000)
        if lower is not None:
            cond = cond & (lateness >= F.lit(lower * 1_000_000))
        bands.append(F.count_if(cond).alias(name))
        lower = upper
    bands.append(F.count_if(lateness >= F.lit(lower * 1_000_000)).alias("over_48h"))
    return df.groupBy(utc_date("event_time").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), *bands
    )


def weekly_retention(df: DataFrame) -> DataFrame:
    """Per week of first activity and number of weeks after it: active users and their share.

    Weeks begin on Monday in UTC. Rows without a user don't count. A user costs one
    row per active week, however many events there are.
    """
    week = F.trunc(utc_date(), "week").alias("week")
    active = df.where("user_id is not null").select("user_id", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.withColumn("cohort_week", cohort).groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count("*").alias("active_users")
    )
    # A cohort has one row per week, and everyone is active in the first.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("retention_rate", F.col("active_users") * 100.0 / size)


def abandoned_carts(df: DataFrame) -> DataFrame:
    """Products that were neither removed nor bought at or after the last time they went into the cart.

    One row per session and product; the price is the highest at that time.
    """
    carted = F.col("event_type") == "cart"
    found = df.where(F.col("user_session").isNotNull() & F.col("event_type").isin("cart", "remove_from_cart", "purchase"))
    found = found.groupBy("user_session", "product_id").agg(
        F.min(F.when(carted, F.col("user_id"))).alias("user_id"),
        F.max(F.when(carted, F.struct("event_time", "price"))).alias("last"),
        F.max(F.when(~carted, F.col("event_time"))).alias("left_at"),
    )
    open_ = F.col("last").isNotNull() & (F.col("left_at").isNull() | (F.col("left_at") < F.col("last.event_time")))
    return found.where(open_).select(
        "user_session", "product_id", "user_id", F.col("last.event_time").alias("carted_at"), F.col("last.price").alias("price")
    )
