"""Lookups that choose files by the range of values each one holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.operators.layout import FOLDERS, decode_folders


def write_file_ranges(spark: SparkSession, folder: str, columns: Sequence[str], to: str) -> None:
    """Stores, for every data file below ``folder``, the smallest and largest value of each column.

    The table has one row per file. ``folder`` itself is only read.
    """
    bounds = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    files = spark.read.parquet(folder).groupBy(F.col("_metadata.file_path").alias("file"))
    files.agg(*bounds).coalesce(1).write.parquet(to)


def rows_with_value(
    spark: SparkSession, folder: str, ranges: str, schema: T.StructType, column: str, value: object, by: Sequence[str] = FOLDERS
) -> DataFrame:
    """Rows of a stored layout whose ``column`` equals ``value``, read only from files that can hold it.

    ``ranges`` is the table of :func:`write_file_ranges`. Adds ``files_read`` and ``files_present``. The condition on the
    file's path is settled before the scan, so other files are not opened. No row matches a NULL.
    """
    files = spark.read.parquet(ranges)
    holds = F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}"))
    chosen = [r["file"] for r in files.where(holds).select("file").collect()]
    rows = spark.read.schema(schema).parquet(folder).where(F.col("_metadata.file_path").isin(chosen))
    found = decode_folders(rows, schema, by).where(F.col(column) == F.lit(value))
    counts = {"files_read": F.lit(len(chosen)).cast("bigint"), "files_present": F.lit(files.count()).cast("bigint")}
    return found.withColumns(counts)
