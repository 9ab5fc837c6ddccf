"""Gold metric tables: purchase revenue and conversion per product, category and day.

All three are one grouped aggregate over dated silver rows (valid events):
conditional sums and counts of the rows typed exactly ``purchase`` or
``view``. Variants such as ``View`` count for neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.columns import is_type, percent_rate
from clicklake.schema import MONEY_SUM


def purchase_metrics(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: ``revenue`` (0 without purchases) and ``conversion_rate``.

    The rate is purchases per hundred views, NULL without views.
    """
    purchase = is_type("purchase")
    grouped = silver.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.count_if(purchase).alias("_purchases"),
        F.count_if(is_type("view")).alias("_views"),
    )
    return grouped.select(
        *keys, "revenue", percent_rate("_purchases", F.nullif(F.col("_views"), F.lit(0))).alias("conversion_rate")
    )


def product_metrics(silver: DataFrame) -> DataFrame:
    """Per ``(product_id, brand)``; a NULL brand is a group of its own."""
    return purchase_metrics(silver, ["product_id", "brand"])


def category_metrics(silver: DataFrame) -> DataFrame:
    """Per ``category_code``; a NULL category is a group of its own."""
    return purchase_metrics(silver, ["category_code"])


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Per ``event_date``: purchase revenue, purchases and views."""
    purchase = is_type("purchase")
    return silver.groupBy("event_date").agg(
        F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0)).cast(MONEY_SUM).alias("daily_revenue"),
        F.count_if(purchase).alias("daily_purchases"),
        F.count_if(is_type("view")).alias("daily_views"),
    )
