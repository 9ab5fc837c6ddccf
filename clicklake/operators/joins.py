"""Joins of events to dimensions derived from events, and join-back enrichment.

No join here forces a broadcast: the dimensions grow with the catalogue and
the user base, so adaptive execution decides from measured sizes whether a
side is small enough to broadcast, and splits the partitions of hot products
and users when it keeps a sort-merge join. Rows whose join key is NULL can
never match, so they bypass the join instead of piling into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.columns import exact_avg


def distinct_products(df: DataFrame) -> DataFrame:
    """Distinct ``(product_id, category_code, brand)``; NULLs compare equal."""
    return df.select("product_id", "category_code", "brand").distinct()


def distinct_users(df: DataFrame) -> DataFrame:
    """Distinct ``user_id``, with one NULL row when any user is missing."""
    return df.select("user_id").distinct()


def _dim_products(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        F.col("category_code").alias("dim_category_code"),
        F.col("brand").alias("dim_brand"),
    )


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join to a product dimension on ``product_id``.

    The dimension has no unique key, so an event appears once per dimension
    row of its product. The dimension's columns come back as
    ``dim_category_code`` and ``dim_brand``.
    """
    dim = _dim_products(products)
    joined = df.where(F.col("product_id").isNotNull()).join(dim, "product_id", "inner")
    return joined.select(*df.columns, "dim_category_code", "dim_brand")


def join_products_full(df: DataFrame, products: DataFrame) -> DataFrame:
    """Full outer join to a product dimension with one merged ``product_id``.

    Written as a left join (events with their matches, or NULLs) plus the
    dimension rows of products without events. A full outer sort-merge join
    cannot split a hot product's partition; a left join can, and the second
    part only needs the distinct product ids of the events.
    """
    dim = _dim_products(products)
    event_cols = [c for c in df.columns if c != "product_id"]
    left = df.join(dim, "product_id", "left")
    seen = df.select("product_id").distinct()
    unmatched = dim.join(seen, "product_id", "left_anti")
    unmatched = unmatched.select(
        "product_id",
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in event_cols],
        "dim_category_code",
        "dim_brand",
    )
    return left.select("product_id", *event_cols, "dim_category_code", "dim_brand").unionByName(unmatched)


def join_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left join to a user dimension, adding ``returning_user``.

    Every event row is kept exactly once; ``returning_user`` is true when its
    user occurs in ``users``. A NULL user never matches and is marked false
    without entering the join.
    """
    dim = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    dim = dim.withColumn("_seen", F.lit(True))
    known = df.where(F.col("user_id").isNotNull()).join(dim, "user_id", "left")
    known = known.select(*df.columns, F.coalesce(F.col("_seen"), F.lit(False)).alias("returning_user"))
    anonymous = df.where(F.col("user_id").isNull()).withColumn("returning_user", F.lit(False))
    return known.unionByName(anonymous)


def with_brand_counts(df: DataFrame) -> DataFrame:
    """Adds ``brand_event_count``; rows without a brand are dropped.

    The counts are a partial (map-side) aggregate joined back, which keeps a
    hot brand's rows spread over many tasks, unlike a window over the brand.
    """
    counts = df.groupBy("brand").agg(F.count(F.lit(1)).alias("brand_event_count"))
    kept = df.where(F.col("brand").isNotNull())
    return kept.join(counts, "brand", "inner").select(*df.columns, "brand_event_count")


def with_product_stats(df: DataFrame, described: DataFrame | None = None) -> DataFrame:
    """Adds ``product_event_count`` and ``product_avg_price`` (non-NULL prices).

    They describe the rows of ``described``, by default ``df`` itself. If ``df`` comes from joins that keep
    every row once, passing what it was joined from saves doing those joins twice.
    """
    stats = (df if described is None else described).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_event_count"),
        exact_avg("price").alias("product_avg_price"),
    )
    return df.join(stats, "product_id", "inner").select(*df.columns, "product_event_count", "product_avg_price")
