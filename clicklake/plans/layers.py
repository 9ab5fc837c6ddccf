"""The medallion layers: bronze (raw), silver (clean) and gold (aggregated).

Each layer is a ``DataFrame -> DataFrame`` function plus a step that stores
it. Stored layers are read back before the next layer is built, so each
layer starts from files, not from the lineage of the one before.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.functions.columns import category_leaf
from clicklake.operators.clean import dated_events, dedup_events, price_above, stamp_ingestion, valid_events
from clicklake.operators.reports import brand_revenue, product_revenue
from clicklake.plans.gold import category_metrics, daily_metrics, product_metrics
from clicklake.sources.sinks import ensure_schema, overwrite_path, overwrite_table, path_exists

SILVER_KEYS = ("user_session", "event_time")


class LayerError(RuntimeError):
    """An unknown layer, or a layer whose input table is missing."""


def bronze(raw: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Raw rows, unchanged, with one ``ingestion_ts`` for the load."""
    return stamp_ingestion(raw, at)


def silver(bronze_rows: DataFrame) -> DataFrame:
    """Positive prices first, then one row per session and time, then ``product_name``.

    NULL users stay. The dedup is a map-side-combined aggregate (see
    :func:`clicklake.operators.clean.dedup_events`).
    """
    positive = price_above(bronze_rows, 0)
    return dedup_events(positive, SILVER_KEYS).withColumn("product_name", category_leaf("category_code"))


def gold_product_revenue(silver_rows: DataFrame) -> DataFrame:
    """Revenue per product and product name over every event type."""
    return product_revenue(silver_rows)


def write_bronze(spark: SparkSession, raw: DataFrame, table: str = "bronze_events") -> DataFrame:
    """Replaces the bronze table with the stamped raw rows."""
    return overwrite_table(bronze(raw), table)


def write_silver(spark: SparkSession, source: str = "bronze_events", table: str = "silver_events") -> DataFrame:
    """Builds the silver table from the bronze table."""
    return overwrite_table(silver(_require(spark, source)), table)


def write_gold(spark: SparkSession, source: str = "silver_events", table: str = "gold_product_revenue") -> DataFrame:
    """Builds the gold revenue table from the silver table."""
    return overwrite_table(gold_product_revenue(_require(spark, source)), table)


def _require(spark: SparkSession, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise LayerError(f"input table {name} is missing")
    return spark.table(name)


LAYER_STATUS = {"bronze": "Bronze Success", "silver": "Silver Success", "gold": "Gold Success"}


def run_layer(spark: SparkSession, layer: str, raw: DataFrame | None = None) -> tuple[str, str, int]:
    """Runs one layer and returns ``(layer, status, rows_written)``.

    ``bronze`` needs the raw rows; ``silver`` reads ``bronze_events`` and
    ``gold`` reads ``silver_events``. Each replaces only its own table, so a
    rerun gives the same table. An unknown layer, or a missing input table,
    raises :class:`LayerError` before anything is written.
    """
    if layer == "bronze":
        if raw is None:
            raise LayerError("the bronze layer needs a source file")
        written = write_bronze(spark, raw)
    elif layer == "silver":
        written = write_silver(spark)
    elif layer == "gold":
        written = write_gold(spark)
    else:
        raise LayerError(f"unknown layer {layer!r}; expected bronze, silver or gold")
    return layer, LAYER_STATUS[layer], written.count()


def brand_pipeline(raw: DataFrame, root: str) -> DataFrame:
    """Path-based layers: raw copy, valid events, then revenue by brand.

    Each layer is written to its own folder under ``root`` (replacing it)
    and read back before the next one is built.
    """
    spark = raw.sparkSession
    schema = raw.schema
    overwrite_path(raw, f"{root}/bronze")
    bronze_rows = spark.read.schema(schema).parquet(f"{root}/bronze")
    overwrite_path(valid_events(bronze_rows), f"{root}/silver")
    silver_rows = spark.read.schema(schema).parquet(f"{root}/silver")
    totals = brand_revenue(silver_rows)
    overwrite_path(totals, f"{root}/gold")
    gold_schema = T.StructType(
        [T.StructField("brand", T.StringType()), T.StructField("total_revenue", T.DecimalType(22, 2))]
    )
    return brand_revenue_order(spark.read.schema(gold_schema).parquet(f"{root}/gold"))


def brand_revenue_order(totals: DataFrame) -> DataFrame:
    return totals.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("brand").asc_nulls_last())


def publish_layers(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Publishes the layer tables and reports ``(layer, table_name, row_count)``.

    Creates schemas ``bronze``, ``silver`` and ``gold`` when missing and
    replaces five tables: the stamped raw rows, the dated valid events, and
    product, category and daily metrics over them. Counts are taken from the
    tables as read back.
    """
    for db in ("bronze", "silver", "gold"):
        ensure_schema(spark, f"{db}.x")
    bronze_rows = overwrite_table(bronze(raw), "bronze.events")
    silver_rows = overwrite_table(dated_events(bronze_rows.drop("ingestion_ts")), "silver.events_clean")
    overwrite_table(product_metrics(silver_rows), "gold.product_metrics")
    overwrite_table(category_metrics(silver_rows), "gold.category_metrics")
    overwrite_table(daily_metrics(silver_rows), "gold.daily_metrics")
    published = [
        ("bronze", "bronze.events"),
        ("silver", "silver.events_clean"),
        ("gold", "gold.product_metrics"),
        ("gold", "gold.category_metrics"),
        ("gold", "gold.daily_metrics"),
    ]
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in published
    ]
    return reduce(DataFrame.unionByName, counts)


def rows_silver_lacks(new_rows: DataFrame, silver_rows: DataFrame | None) -> DataFrame:
    """One of the new rows per session and time, without those whose session and time silver has.

    Two hashes stand for a key, NULL parts included. So one shuffle of the new rows serves both steps, and
    of silver only hashes are shuffled.
    """
    hashes = {f"_key_{i}": F.xxhash64(F.lit(i), F.col("user_session").isNull(), *SILVER_KEYS) for i in range(2)}
    fresh = dedup_events(new_rows.withColumns(hashes), list(hashes))
    if silver_rows is not None:
        fresh = fresh.join(silver_rows.select(*(h.alias(name) for name, h in hashes.items())), list(hashes), "left_anti")
    return fresh.select(*new_rows.columns)


def incremental_silver_run(
    spark: SparkSession,
    new_rows: DataFrame,
    silver_path: str,
) -> _dt.datetime | None:
    """Adds one run's new bronze rows to the silver folder at ``silver_path``.

    The run's rows with a positive price are reduced to one per session and
    time; keys that silver already holds are dropped; the rest get a
    ``product_name`` and are appended. Because existing keys are skipped, a
    run repeated after a stop adds nothing twice. Silver is only scanned
    from the run's earliest event time on, which Parquet statistics turn
    into skipped row groups. Returns the last ``received_at`` among the
    run's rows (the new high-water mark), or None when it had none.
    """
    bounds = new_rows.agg(
        F.max("received_at").alias("last"),
        F.min(F.when(F.col("price") > 0, F.col("event_time"))).alias("lo"),
    ).collect()[0]
    if bounds["lo"] is not None:
        existing = None
        if path_exists(spark, silver_path):
            existing = spark.read.parquet(silver_path).where(F.col("event_time") >= F.lit(bounds["lo"]))
        fresh = rows_silver_lacks(price_above(new_rows, 0), existing)
        fresh.withColumn("product_name", category_leaf("category_code")).write.mode("append").parquet(silver_path)
    return _utc(bounds["last"])


def _utc(ts: _dt.datetime | None) -> _dt.datetime | None:
    """A collected timestamp (naive, in the local zone) as an aware UTC time."""
    if ts is None:
        return None
    return ts.astimezone(_dt.timezone.utc)


def read_watermark(spark: SparkSession, path: str) -> _dt.datetime | None:
    """The stored high-water mark of ``received_at``, or None before the first run."""
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max("received_at").alias("hwm")).collect()[0]
    return _utc(row["hwm"])


def write_watermark(spark: SparkSession, path: str, hwm: _dt.datetime) -> None:
    """Records a new high-water mark (one small row appended to a log)."""
    spark.createDataFrame([(hwm,)], "received_at timestamp").write.mode("append").parquet(path)


def incremental_silver_refresh(
    spark: SparkSession,
    bronze_rows: DataFrame,
    root: str,
    run_ends: Sequence[_dt.datetime],
) -> DataFrame:
    """Runs incremental silver refreshes, one per entry of ``run_ends``.

    A run takes the bronze rows received after the stored mark and up to its
    end. The mark is the last ``received_at`` processed; it lives in
    ``<root>/_watermark`` and moves only after the run's rows are appended
    to ``<root>/silver``: a stop in between repeats the run, whose
    already-present keys are then skipped, and rows processed before a stop
    are not taken again. Returns silver read back.
    """
    mark_path = f"{root}/_watermark"
    silver_path = f"{root}/silver"
    hwm = read_watermark(spark, mark_path)
    for run_until in sorted(run_ends):
        if hwm is not None and run_until <= hwm:
            continue
        batch = bronze_rows.where(F.col("received_at") <= F.lit(run_until))
        if hwm is not None:
            batch = batch.where(F.col("received_at") > F.lit(hwm))
        last = incremental_silver_run(spark, batch, silver_path)
        if last is not None:
            write_watermark(spark, mark_path, last)
            hwm = last
    return spark.read.parquet(silver_path)
