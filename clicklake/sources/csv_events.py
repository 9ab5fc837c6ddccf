"""Event files in CSV, with text fields that may hold commas, quotes and line breaks.

A damaged record, with too few or too many fields or a value that does not fit its
column, is kept aside as text instead of passing as an event full of NULLs. Files are
parsed once and stored as Parquet; the events and the damaged records are read from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.schema import EVENT_SCHEMA

#: Column that holds the text of a damaged record; it is NULL for a whole one.
DAMAGED = "_damaged"
FILE_NAME = "_file_name"

#: Quotes are doubled within quoted fields, and a record may span lines. Blanks around text belong to it.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][ z][XXX]",
}


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**CSV_OPTIONS)


def parse_csv(spark: SparkSession, path: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Records of the CSV files at ``path`` with the declared types, in the declared order.

    The header says which column is where, so files may order them differently; columns that
    ``schema`` lacks are checked as text and dropped, missing ones are NULL. All files at one path share a header.
    An empty field is NULL. A record may span lines, so one task reads a whole file: very large exports
    should come in several files. Adds the file's name and, for damaged records, their text.
    """
    types = {f.name.lower(): f for f in schema}
    names = _reader(spark).csv(path).columns
    found = T.StructType([types.get(name.strip().lower(), T.StructField(name, T.StringType())) for name in names])
    # Without all columns the parser would not notice that a record has too few.
    reader = _reader(spark).options(mode="PERMISSIVE", columnNameOfCorruptRecord=DAMAGED, columnPruning=False)
    rows = reader.schema(found.add(DAMAGED, T.StringType())).csv(path)
    columns = [F.col(f.name) if f.name in found.names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return rows.select(*columns, F.col("_metadata.file_name").alias(FILE_NAME), DAMAGED)


def load_csv_events(
    spark: SparkSession, paths: Sequence[str], folder: str, view: str = "raw_events", schema: T.StructType = EVENT_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Loads CSV files below ``folder`` and shows their events to SQL as the temporary view ``view``.

    Files are stacked by column name, repeated records kept. Returns the view's rows and the damaged
    records as ``file_name`` and ``record``; every record is in exactly one of the two. ``folder``
    must be new.
    """
    parsed = reduce(DataFrame.unionByName, (parse_csv(spark, path, schema) for path in paths))
    parsed.write.parquet(folder)
    stored = spark.read.schema(parsed.schema).parquet(folder)
    damaged = stored.where(F.col(DAMAGED).isNotNull()).select(F.col(FILE_NAME).alias("file_name"), F.col(DAMAGED).alias("record"))
    stored.where(F.col(DAMAGED).isNull()).select(*schema.names).createOrReplaceTempView(view)
    return spark.table(view), damaged
