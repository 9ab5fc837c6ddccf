"""Readers for the shop's tables: stored Parquet, catalog tables and CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicklake.schema import EVENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads a stored table of a data folder.

    The scan is lazy: Catalyst prunes it to the columns a query uses and
    pushes its filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(data_dir, name))


def read_events(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = EVENT_SCHEMA,
    fmt: str = "parquet",
) -> DataFrame:
    """Reads event files with the declared event schema.

    ``fmt`` is ``parquet`` or ``csv``. CSV files have a header line and times
    such as ``2025-04-03 14:22:01 UTC``; with ``schema=None`` the types are
    inferred from a pass over the data, which is slow and only for one-off
    exploration.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option(
            "timestampFormat", "yyyy-MM-dd HH:mm:ss[ z][XXX]"
        )
        if schema is None:
            reader = reader.option("inferSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(paths)
