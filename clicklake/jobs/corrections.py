"""Upsert and row-history jobs over the April table and its correction batches.

Merged tables and histories are written to a fresh folder of the run,
never over a table that is being read, and returned read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.jobs.common import APRIL, CORRECTIONS, LOADS, events
from clicklake.operators import history, merge
from clicklake.operators.clean import valid_events
from clicklake.plans import gold
from clicklake.schema import CORRECTION_SCHEMA, EVENT_SCHEMA
from clicklake.session import new_run_dir
from clicklake.sources.tables import read_table

HISTORY_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("valid_from", T.LongType()), T.StructField("valid_to", T.LongType())]
)
SESSION_KEYS = ["user_session", "event_time"]
USER_KEYS = ["user_id", "event_time"]


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORRECTIONS).select(*CORRECTION_SCHEMA.names)


def _store(df: DataFrame, job: str, schema: T.StructType) -> DataFrame:
    path = new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def merge_event_batch(spark: SparkSession, data_dir: str, batch_id: int = 1) -> DataFrame:
    """Upserts one correction batch into the April table on session and time."""
    batch = corrections(spark, data_dir).where(F.col("batch_id") == F.lit(batch_id))
    merged = merge.upsert(events(spark, data_dir, APRIL), batch, SESSION_KEYS)
    return _store(merged, "merge_event_batch", EVENT_SCHEMA)


def dedup_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedups every correction row on user and time, then upserts them on those keys."""
    merged = merge.upsert_deduped(events(spark, data_dir, APRIL), corrections(spark, data_dir), USER_KEYS)
    return _store(merged, "dedup_merge_events", EVENT_SCHEMA)


HISTORY_TABLE = "shop_events_apr_history"


def _history_source(spark: SparkSession, data_dir: str) -> str:
    """Names the folder and the state of the two tables' files: path, size and time of change."""
    files = [
        read_table(spark, data_dir, t).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        for t in (APRIL, CORRECTIONS)
    ]
    state = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
    return f"row history of {data_dir.rstrip('/')}, files {files[0].union(files[1]).distinct().agg(state).first()[0]}"


def merge_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the twelve correction batches in order, keeping every row version.

    The history is written to a new folder and registered as the catalog
    table ``shop_events_apr_history``, whose description names the data
    folder and the state of the files it was built from.
    """
    hist = history.apply_batches_with_history(
        events(spark, data_dir, APRIL), corrections(spark, data_dir), SESSION_KEYS, "batch_id"
    )
    path = new_run_dir(spark, "merge_with_history")
    hist.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(HISTORY_TABLE):
        # The entry is external: dropping it forgets the old folder, keeping its files.
        spark.sql(f"DROP TABLE {HISTORY_TABLE}")
    spark.catalog.createTable(
        HISTORY_TABLE, path=path, source="parquet", schema=HISTORY_SCHEMA, description=_history_source(spark, data_dir)
    )
    return spark.table(HISTORY_TABLE)


def corrected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history written by :func:`merge_with_history` for ``data_dir``.

    Reuses the registered table while the files it was built from are
    unchanged, and builds it anew otherwise.
    """
    if spark.catalog.tableExists(HISTORY_TABLE):
        if spark.catalog.getTable(HISTORY_TABLE).description == _history_source(spark, data_dir):
            return spark.table(HISTORY_TABLE)
    return merge_with_history(spark, data_dir)


def events_as_of_version(spark: SparkSession, data_dir: str, version: int = 6) -> DataFrame:
    """The corrected April table as it stood at ``version``."""
    return history.as_of_version(corrected_history(spark, data_dir), version)


AS_OF_TIME = dt.datetime(2025, 5, 14, tzinfo=dt.timezone.utc)


def events_as_of_time(spark: SparkSession, data_dir: str, ts: dt.datetime = AS_OF_TIME) -> DataFrame:
    """The corrected April table as it stood at time ``ts``, by the load log."""
    loads = read_table(spark, data_dir, LOADS)
    version = history.version_at(loads, ts)
    return history.as_of_version(corrected_history(spark, data_dir), version)


def load_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, newest first: time, operation, rows inserted and updated."""
    return history.load_history(corrected_history(spark, data_dir), read_table(spark, data_dir, LOADS))


def version_row_counts(spark: SparkSession, data_dir: str, earlier: int = 0) -> DataFrame:
    """Current size of the corrected table against its size at ``earlier``."""
    return history.version_row_counts(corrected_history(spark, data_dir), earlier)


def changes_between_versions(spark: SparkSession, data_dir: str, first: int = 3, last: int = 9) -> DataFrame:
    """Row changes between two versions: inserts and update images."""
    return history.changes_between(corrected_history(spark, data_dir), first, last, SESSION_KEYS)


def corrected_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """April product metrics recomputed on the table after all corrections."""
    current = history.current_rows(corrected_history(spark, data_dir))
    return gold.product_metrics(valid_events(current))
