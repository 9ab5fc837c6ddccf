"""Writers: folders, catalog tables, views, and schema-checked appends.

Every writer returns what it wrote, read back from storage, so a caller never
reuses the lineage of the write and later steps start from the stored files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



class SchemaMismatchError(ValueError):
    """A batch whose columns do not fit the target table."""

    def __init__(self, columns: Sequence[str], detail: str):
        self.columns = list(columns)
        super().__init__(f"batch rejected, columns {', '.join(self.columns)}: {detail}")


class TableExistsError(RuntimeError):
    """Creating a table that is already there, without asking to replace it."""


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def overwrite_path(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replaces the Parquet data at ``path`` and reads it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return _spark(df).read.schema(df.schema).parquet(path)


def ensure_schema(spark: SparkSession, name: str) -> None:
    """Creates the database part of ``schema.table`` when it is missing."""
    if "." in name:
        db = name.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def table_location(spark: SparkSession, name: str) -> str:
    """Where table ``name`` keeps its files: a folder of its database."""
    db, table = name.split(".", 1) if "." in name else ("default", name)
    root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    return f"{root}/{table}"


def overwrite_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replaces the catalog table ``name`` and reads it back.

    The rows are written as Parquet to the table's folder in its database,
    and the catalog entry is then created (or refreshed) over that folder.
    A folder left by an earlier session whose catalog is gone is replaced
    too, so a rerun in a new session still gives one copy of the rows.
    """
    spark = _spark(df)
    ensure_schema(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if spark.catalog.tableExists(name) and not _is_external(spark, name):
        # Spark replaces the files and the columns of a table that it manages.
        writer.format("parquet").saveAsTable(name)
        return spark.table(name)
    path = table_location(spark, name)
    writer.parquet(path)
    # The entry may point elsewhere or have other columns. Dropping an external
    # table forgets the entry and keeps all files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _is_external(spark: SparkSession, name: str) -> bool:
    db, table = name.split(".", 1) if "." in name else ("default", name)
    return spark.catalog.getTable(f"{db}.{table}").tableType == "EXTERNAL"


def create_table_as(df: DataFrame, name: str, replace: bool = False) -> DataFrame:
    """Stores a query result as a new table.

    Fails with :class:`TableExistsError` when the table exists, unless
    ``replace`` is set, in which case the table is replaced.
    """
    spark = _spark(df)
    if spark.catalog.tableExists(name) and not replace:
        raise TableExistsError(f"table {name} already exists")
    return overwrite_table(df, name)


def _field_map(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name.lower(): f.dataType for f in schema.fields}


def check_append_schema(batch: T.StructType, target: T.StructType) -> None:
    """Raises :class:`SchemaMismatchError` when ``batch`` does not fit ``target``.

    Columns are matched by name, ignoring case. A column unknown to the target
    or one of a different type rejects the batch; missing columns are allowed.
    """
    target_types = _field_map(target)
    unknown = [f.name for f in batch.fields if f.name.lower() not in target_types]
    conflicting = [
        f.name
        for f in batch.fields
        if f.name.lower() in target_types and f.dataType != target_types[f.name.lower()]
    ]
    if unknown or conflicting:
        parts = []
        if unknown:
            parts.append(f"unknown to the target: {', '.join(unknown)}")
        if conflicting:
            parts.append(
                "type differs: "
                + ", ".join(
                    f"{c} ({_field_map(batch)[c.lower()].simpleString()} vs "
                    f"{target_types[c.lower()].simpleString()})"
                    for c in conflicting
                )
            )
        raise SchemaMismatchError(unknown + conflicting, "; ".join(parts))


def conform_to(batch: DataFrame, target: T.StructType) -> DataFrame:
    """Puts the batch's columns in the target's order, NULL for missing ones."""
    present = {c.lower(): c for c in batch.columns}
    return batch.select(
        [
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in target.fields
        ]
    )


def append_checked(batch: DataFrame, path: str, target_schema: T.StructType | None = None) -> DataFrame:
    """Appends ``batch`` to the Parquet table at ``path`` only if it fits.

    The schemas are compared before anything is written, so a rejected batch
    leaves the target unchanged. Returns the target read back.
    """
    spark = _spark(batch)
    target_schema = target_schema or spark.read.parquet(path).schema
    check_append_schema(batch.schema, target_schema)
    conform_to(batch, target_schema).write.mode("append").parquet(path)
    return spark.read.schema(target_schema).parquet(path)


BATCH_COLUMN = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Stores a micro-batch in a folder of its own; a replay replaces that folder alone."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def newest_rows_view(spark: SparkSession, name: str, path: str, schema: T.StructType, key: str) -> None:
    """Defines view ``name``: per ``key``, the row of the latest batch below ``path``."""
    if name in {t.name for t in spark.catalog.listTables() if t.tableType == "EXTERNAL"}:
        spark.sql(f"DROP TABLE {name}")
    latest = [f"max_by({f.name}, {BATCH_COLUMN}) AS {f.name}" for f in schema.fields if f.name != key]
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join([key, *latest])} FROM parquet.`{path}` GROUP BY {key}")
