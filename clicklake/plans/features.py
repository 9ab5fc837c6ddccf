"""Feature tables for learning: per event and per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.columns import activity_bucket, calendar_features, is_type, split_flag
from clicklake.operators.joins import with_brand_counts, with_product_stats

EVENT_FEATURE_COLUMNS = [
    "product_id",
    "event_type",
    "price",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "brand_event_count",
    "product_event_count",
    "product_avg_price",
    "user_activity_bucket",
]


def event_features(df: DataFrame) -> DataFrame:
    """Ten-column training table, one row per event with a brand.

    The order matters: rows without a brand are dropped before the product
    statistics are computed, so those describe branded rows only. The
    activity bucket is built from the brand's event count.
    """
    branded = df.where(F.col("brand").isNotNull())
    enriched = with_product_stats(with_brand_counts(calendar_features(branded)), branded)
    return enriched.withColumn("user_activity_bucket", activity_bucket("brand_event_count")).select(
        *EVENT_FEATURE_COLUMNS
    )


def product_ml_features(events: DataFrame, views_only: bool = False) -> DataFrame:
    """Per product: ``views``, ``cart_adds`` and ``purchases``.

    ``views`` counts every row with a non-NULL event type, purchases
    included, unless ``views_only`` restricts it to rows typed ``view``.
    ``cart_adds`` and ``purchases`` are NULL for a product whose rows all
    lack a type.
    """
    views = F.count_if(is_type("view")) if views_only else F.count("event_type")
    return events.groupBy("product_id").agg(
        views.alias("views"),
        F.sum(F.col("event_type").eqNullSafe(F.lit("cart")).cast("long")).alias("_cart"),
        F.sum(F.col("event_type").eqNullSafe(F.lit("purchase")).cast("long")).alias("_purchase"),
        F.count("event_type").alias("_typed"),
    ).select(
        "product_id",
        "views",
        F.when(F.col("_typed") > 0, F.col("_cart")).cast("long").alias("cart_adds"),
        F.when(F.col("_typed") > 0, F.col("_purchase")).cast("long").alias("purchases"),
    )


def split_train_test(df: DataFrame, key: str = "product_id", test_percent: int = 20, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: a repeatable hash split on ``key`` (about 20% test)."""
    return df.withColumn("is_test", split_flag(key, seed, test_percent))
