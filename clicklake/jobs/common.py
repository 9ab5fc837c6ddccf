"""Inputs shared by the jobs: the monthly event tables and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators.clean import dated_events
from clicklake.schema import EVENT_COLUMNS
from clicklake.sources.tables import read_table

MARCH = "shop_events_mar"
APRIL = "shop_events_apr"
JUNE = "shop_events_jun"
CORRECTIONS = "event_corrections"
LOADS = "load_batches"
FEED = "feed_lines"
REVIEWS = "product_reviews"


def events(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A monthly event table with its nine declared columns, in order."""
    return read_table(spark, data_dir, table).select(*EVENT_COLUMNS)


def both_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """March and April stacked by column name, every row kept."""
    return events(spark, data_dir, MARCH).unionByName(events(spark, data_dir, APRIL))


def dated_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Valid events of one month (known user, positive price) with ``event_date``."""
    return dated_events(events(spark, data_dir, table))
