"""Gold metrics kept current load by load.

A load is all rows received on one UTC date. For each day, category and product that a load
touches, the new totals are stored under the load's date; the others stay as they are. They
follow from the load's own rows and the totals stored before, so older events are never
read again. The newest row of a key is its current state, and the rows together are the
history of its revisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.functions.columns import is_type, percent_rate, utc_date
from clicklake.operators.clean import dated_events
from clicklake.schema import MONEY_SUM
from clicklake.session import materialize
from clicklake.sources.sinks import path_exists

#: What each stored table has totals for.
KEYS = {"daily": ["event_date"], "category": ["category_code"], "product": ["product_id", "brand"]}
KEY_TYPES = {"event_date": "date", "category_code": "string", "product_id": "bigint", "brand": "string"}
TOTALS = ["revenue", "purchases", "views"]


def _runs(spark: SparkSession, root: str) -> list[tuple[dt.date, str]]:
    """Last load and folder of each finished run, of which there is one a day at most."""
    if not path_exists(spark, f"{root}/runs"):
        return []
    return sorted(tuple(r) for r in spark.read.schema("last_load date, folder string").parquet(f"{root}/runs").collect())


def revisions(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored rows of ``daily``, ``category`` or ``product``: totals of each key after each load that touched it."""
    schema = ", ".join(["load_date date", *(f"{k} {KEY_TYPES[k]}" for k in KEYS[table]), "new_rows bigint"])
    schema += ", revenue decimal(22,2), purchases bigint, views bigint"
    folders = [f"{folder}/{table}" for _, folder in _runs(spark, root)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*TOTALS), "load_date").alias("_latest"))
    return latest.select(*keys, "_latest.*")


def current_metrics(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The metrics after the last load, with the columns of the gold table that a full rebuild gives."""
    newest = _newest(revisions(spark, root, table), KEYS[table])
    if table == "daily":
        return newest.toDF("event_date", "daily_revenue", "daily_purchases", "daily_views")
    rate = percent_rate("purchases", F.nullif(F.col("views"), F.lit(0))).alias("conversion_rate")
    return newest.select(*KEYS[table], "revenue", rate)


def apply_loads(events: DataFrame, root: str, until: dt.date | None = None) -> None:
    """Brings the tables below ``root`` up to date with the loads they lack, up to the one of ``until``.

    Every load should be complete when it is applied. All pending loads are worked out in one pass and stored in a new
    folder; only then is the run noted. A stopped run leaves no note, so its loads are taken
    again, and a finished one is never repeated.
    """
    spark = events.sparkSession
    runs = _runs(spark, root)
    pending = events
    if runs:
        following = dt.datetime.combine(runs[-1][0] + dt.timedelta(1), dt.time(), dt.timezone.utc)
        pending = pending.where(F.col("received_at") >= F.lit(following))
    if until is not None:
        end = dt.datetime.combine(until + dt.timedelta(1), dt.time(), dt.timezone.utc)
        pending = pending.where(F.col("received_at") < F.lit(end))
    purchase = is_type("purchase")
    # One row per combination of all keys: the three tables are summed up from it.
    dated = dated_events(pending).withColumn("load_date", utc_date("received_at"))
    cells = materialize(
        dated.groupBy("load_date", *KEY_TYPES).agg(
            F.count("*").alias("new_rows"),
            F.coalesce(F.sum(F.when(purchase, F.col("price"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.count_if(purchase).alias("purchases"),
            F.count_if(is_type("view")).alias("views"),
        )
    )
    last = cells.agg(F.max("load_date")).first()[0]
    if last is None:
        return
    folder = f"{root}/loads_to_{last}_{len(runs)}"
    for table, keys in KEYS.items():
        added = cells.groupBy("load_date", *keys).agg(*(F.sum(c).alias(c) for c in ["new_rows", *TOTALS]))
        stored = _newest(revisions(spark, root, table), keys).withColumns({"load_date": F.lit(None).cast("date"), "new_rows": F.lit(None).cast("bigint")})
        so_far = Window.partitionBy(*keys).orderBy(F.col("load_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        line = added.unionByName(stored).withColumns({c: F.sum(c).over(so_far) for c in TOTALS}).where("load_date IS NOT NULL")
        line = line.select("load_date", *keys, "new_rows", F.col("revenue").cast(MONEY_SUM).alias("revenue"), "purchases", "views")
        line.write.mode("overwrite").parquet(f"{folder}/{table}")
    spark.createDataFrame([(last, folder)], "last_load date, folder string").coalesce(1).write.mode("append").parquet(f"{root}/runs")
