"""The price a product had at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds in a slice of a product's timeline.
SLICE = 3600


def repair_prices(events: DataFrame, slice_seconds: int = SLICE) -> DataFrame:
    """Adds ``known_price`` and ``priced_at``: the price, or the product's last valid one up to then.

    A price above 0 is valid and stands for itself. Other rows take the valid price of the same product
    with the latest ``event_time`` not after their own, the highest if several share it; both columns are NULL if
    there is none.

    Rows with a valid price are not moved. For the others, each product's timeline is cut into slices: the
    prices of a slice are only gathered if it has a row to repair, and a slice's last price is
    handed on to later ones. So the tasks of a product with a tenth of all events stay small.
    """
    valid = F.coalesce(F.col("price") > 0, F.lit(False))
    slice_of = F.floor(F.unix_seconds("event_time") / slice_seconds).alias("_slice")
    point = F.struct(F.col("event_time").alias("at"), F.col("price").alias("price"))
    missing = events.where(~valid).withColumn("_slice", slice_of)
    prices = events.where(valid).select("product_id", "event_time", "price", slice_of)

    wanted = missing.select("product_id", "_slice").distinct()
    lasts = prices.groupBy("product_id", "_slice").agg(F.max(point).alias("_last"))
    earlier = Window.partitionBy("product_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = lasts.join(wanted.withColumn("_wanted", F.lit(True)), ["product_id", "_slice"], "full")
    handed_on = slices.withColumn("_before", F.max("_last").over(earlier)).where("_wanted").select("product_id", "_slice", "_before")

    # One price per product and time is enough; it joins the rows to repair on a common timeline.
    near = prices.join(wanted, ["product_id", "_slice"], "left_semi").groupBy("product_id", "_slice", "event_time")
    near = near.agg(F.max("price").alias("_price"))
    upto = Window.partitionBy("product_id", "_slice").orderBy("event_time").rangeBetween(Window.unboundedPreceding, 0)
    seen = F.max(F.when(F.col("_price").isNotNull(), F.struct(F.col("event_time").alias("at"), F.col("_price").alias("price")))).over(upto)
    line = missing.withColumn("_row", F.lit(True)).unionByName(near, allowMissingColumns=True).withColumn("_seen", seen).where("_row")
    found = line.join(handed_on, ["product_id", "_slice"], "left").withColumn("_found", F.coalesce("_seen", "_before"))

    repaired = found.select(*events.columns, F.col("_found.price").alias("known_price"), F.col("_found.at").alias("priced_at"))
    return events.where(valid).withColumns({"known_price": F.col("price"), "priced_at": F.col("event_time")}).unionByName(repaired)
