"""Table layout: folders per partition value, and files clustered on two columns.

Both writers keep every row and value; they only decide which rows share a
file. Lookups then skip data by folder (partition filters) and by the
min/max statistics Parquet keeps per file and row group.

Rows are spread with Spark's ``REBALANCE``: hash partitioning on the
partition columns, after which adaptive execution splits a partition that
holds a large share of the rows (the views of a busy day) over several
tasks and merges small ones. No extra pass over the data is needed to size
the write, and ``maxRecordsPerFile`` caps each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ROWS_PER_FILE = 1_000_000

#: The columns whose values name the folders of the event layouts.
FOLDERS = ("event_date", "event_type")


def _rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *[F.col(c) for c in by])


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = FOLDERS,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Writes ``df`` to ``path`` with one folder per value combination of ``by``.

    Each task writes the folders hashed to it, usually one file per folder;
    values, NULLs and padded strings included, come back unchanged because
    the folder is read with the original schema.
    """
    by = list(by)
    ordered = _rebalanced(df, by)
    if by:
        ordered = ordered.sortWithinPartitions(*by)
    _write(ordered, path, by, rows_per_file)
    return read_layout(df.sparkSession, path, df.schema, by)


def _write(df: DataFrame, path: str, by: list[str], rows_per_file: int) -> None:
    marked = df.select(*(F.concat(F.lit("_"), c).alias(c) if c in by and t == "string" else F.col(c) for c, t in df.dtypes))
    writer = marked.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)


def read_layout(spark, path: str, schema: T.StructType, by: Sequence[str] = FOLDERS) -> DataFrame:
    """Reads a partitioned folder with a known schema (no type guessing).

    Text in folder names follows an underscore, since Spark would read an empty
    name as NULL. Filters on it still choose folders.
    """
    return decode_folders(spark.read.schema(schema).parquet(path), schema, by)


def decode_folders(rows: DataFrame, schema: T.StructType, by: Sequence[str] = FOLDERS) -> DataFrame:
    """The columns of ``schema``, those taken from folder names without the underscore."""
    return rows.select(
        *(F.substring(f.name, 2, 1 << 30).alias(f.name) if f.name in by and f.dataType == T.StringType() else F.col(f.name) for f in schema)
    )


def quantile_buckets(df: DataFrame, columns: Sequence[str], bits: int, rel_error: float = 0.001) -> list[list[float]]:
    """Per column, split points cutting it into ``2**bits`` equal-count buckets.

    One pass computes every column's quantile sketch; only the
    ``2**bits - 1`` cut points per column come back to the driver.
    """
    n = 1 << bits
    probs = [i / n for i in range(1, n)]
    per_column = df.approxQuantile(list(columns), probs, rel_error)
    return [[-float("inf"), *sorted({float(q) for q in qs if q is not None}), float("inf")] for qs in per_column]


def _bucket(df: DataFrame, column: str, splits: list[float], out: str) -> DataFrame:
    if len(splits) < 3:  # no value to cut at
        return df.withColumn(out, F.when(F.col(column).isNotNull(), 0.0))
    tmp = f"{out}_in"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(column).cast("double"))
    )
    return bucketed.drop(tmp)


def interleave_bits(a: Column, b: Column, bits: int) -> Column:
    """Morton (Z-order) code of two ``bits``-wide integers: a's bits on odd places."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(F.lit(1)), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(F.lit(1)), 2 * i))
    return z


def with_z_order(df: DataFrame, cols: Sequence[str] = ("user_id", "product_id"), bits: int = 8) -> DataFrame:
    """Adds ``_z``: the interleaved quantile buckets of two columns.

    Bucketing by quantile first keeps one wide-ranged column from dominating
    the code. NULLs take bucket ``2**bits`` (past the last real bucket).
    """
    a, b = cols
    splits_a, splits_b = quantile_buckets(df, [a, b], bits)
    out = df
    for c, splits, name in ((a, splits_a, "_za"), (b, splits_b, "_zb")):
        out = _bucket(out, c, splits, name)
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(float(1 << bits))).cast("long"))
    return out.withColumn("_z", interleave_bits(F.col("_za"), F.col("_zb"), bits + 1)).drop("_za", "_zb")


def write_zordered(
    df: DataFrame,
    path: str,
    cols: Sequence[str] = ("user_id", "product_id"),
    by: Sequence[str] = FOLDERS,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    bits: int = 8,
) -> DataFrame:
    """Rewrites a partitioned table into fewer, larger files clustered on ``cols``.

    Rows get a Z-order code of their two columns and are range-partitioned
    on the partition columns and the code, so every task holds one
    contiguous slice of (folder, code) — a large folder is cut along the code,
    not at random. The number of ranges comes from
    ``spark.sql.shuffle.partitions`` and adaptive execution merges small
    ones. Each task sorts its slice by the code and cuts a new file every
    ``rows_per_file`` rows: every file covers a narrow range of the code,
    which bounds both columns. The partition layout, rows and values are
    unchanged.
    """
    by = list(by)
    coded = with_z_order(df, cols, bits)
    ranges = [F.col(c).asc_nulls_first() for c in by] + [F.col("_z")]
    ordered = coded.repartitionByRange(*ranges).sortWithinPartitions(*by, "_z").drop("_z")
    _write(ordered, path, by, rows_per_file)
    return read_layout(df.sparkSession, path, df.schema, by)
