"""One agreed row per product, from events that disagree about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _agreed(field: str) -> Column:
    """The most frequent name of a field, the alphabetically first of several."""
    return F.min(F.when((F.col("field") == field) & F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))["name"]


def product_master(events: DataFrame) -> DataFrame:
    """One row per product: ``brand``, ``category_code``, ``price``, ``first_seen`` and ``last_seen``.

    Brand and category are the most frequent ones, each for itself, in lower case without outer spaces; missing
    and blank ones don't compete. The price is the latest above 0, the highest if several share that time. Rows that
    differ in ``received_at`` alone are one event sent again and count once.

    The events are reduced to one row per product, brand and category before anything is chosen, so
    the product with the most events costs no more than others.
    """

    def name(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit("")).alias(column)

    priced = F.when(F.col("price") > 0, F.struct("event_time", "price"))
    variants = (
        events.drop("received_at")
        .distinct()
        .groupBy("product_id", name("brand"), name("category_code"))
        .agg(F.count("*").alias("n"), F.max(priced).alias("latest"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    fields = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in ("brand", "category_code")))
    names = variants.select("product_id", "n", "latest", "first", "last", F.inline(fields)).groupBy("product_id", "field", "name")
    names = names.agg(F.sum("n").alias("n"), F.max("latest").alias("latest"), F.min("first").alias("first"), F.max("last").alias("last"))
    return names.groupBy("product_id").agg(
        _agreed("brand").alias("brand"),
        _agreed("category_code").alias("category_code"),
        F.max("latest")["price"].alias("price"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
