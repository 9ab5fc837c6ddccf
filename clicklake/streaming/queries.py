"""Structured Streaming jobs over event files arriving in a folder.

Every job reads files with a declared schema, keeps its progress (and any
state) in a checkpoint folder, and writes through a sink that makes each
micro-batch take effect once: the Parquet file sink (which logs committed
files) or ``foreachBatch`` writing one folder per batch id, which a
replayed batch simply overwrites. A stopped job restarted from the same
checkpoint therefore neither loses nor repeats rows.

The functions start the query, run it with the ``availableNow`` trigger
(every file present at the start, in micro-batches, then stop) and return
the output read back. Long-running deployments pass ``available_now=False``
to get the running :class:`StreamingQuery` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklake.functions.columns import is_type, valid_event
from clicklake.schema import EVENT_SCHEMA, FEED_SCHEMA, PARSED_FEED_SCHEMA
from clicklake.sources import feed
from clicklake.sources.sinks import newest_rows_view, write_batch

DEFAULT_FILES_PER_TRIGGER = 4


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType = EVENT_SCHEMA,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Parquet files of ``source_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(source_dir)
    )


def _start(writer) -> StreamingQuery:
    """Starts a stream whose state has one part for each core, or fewer if the session has fewer shuffle partitions.

    Every micro-batch opens and stores all parts, however few rows it has, and adaptive execution does not
    merge them. A stream that goes on from its checkpoint keeps the number it began with.
    """
    spark, setting = SparkSession.active(), "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = _start(writer)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def ingest_bronze(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Event files into a bronze folder, stamped with ``ingestion_ts``.

    ``current_timestamp()`` is fixed per micro-batch, so each batch's rows
    share one stamp taken when the batch starts. No dedup: repeated input
    rows stay repeated.
    """
    stamped = file_stream(spark, source_dir).withColumn("ingestion_ts", F.current_timestamp())
    query = _run(stamped.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint,
                 available_now)
    if not available_now:
        return query
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("ingestion_ts", T.TimestampType())])
    return _read_back(spark, output, schema)


def ingest_feed(
    spark: SparkSession,
    source_dir: str,
    valid_output: str,
    quarantine_output: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Feed-line files validated as they arrive: typed rows and quarantined lines.

    Each micro-batch is judged once and written to ``batch_id=<n>`` folders
    of both outputs (overwritten if the batch is replayed after a failure).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = feed.judge_lines(batch).persist()
        try:
            feed.valid_lines(judged).write.mode("overwrite").parquet(f"{valid_output}/batch_id={batch_id}")
            feed.quarantined_lines(judged).write.mode("overwrite").parquet(
                f"{quarantine_output}/batch_id={batch_id}"
            )
        finally:
            judged.unpersist()

    lines = file_stream(spark, source_dir, FEED_SCHEMA)
    query = _run(lines.writeStream.foreachBatch(write), checkpoint, available_now)
    if not available_now:
        return query
    return _read_back(spark, valid_output, PARSED_FEED_SCHEMA)


def dedup_events(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    delay: str = "48 hours",
    keys: tuple[str, ...] = ("user_session", "event_time"),
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """At most one row per session and event time, state bounded by a watermark.

    The watermark trails the largest event time seen by ``delay``. A key's
    state is dropped once the watermark passes its event time, and rows
    behind the watermark are dropped as late, so a key can never be emitted
    a second time.
    """
    stream = file_stream(spark, source_dir).withWatermark("event_time", delay).dropDuplicates(list(keys))
    query = _run(stream.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint,
                 available_now)
    if not available_now:
        return query
    return _read_back(spark, output, EVENT_SCHEMA)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def _hourly(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(F.window("event_time", "1 hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_type",
            "count",
        )
    )


def hourly_event_counts(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    delay: str = "6 hours",
    available_now: bool = True,
    end_of_input: bool = False,
) -> DataFrame | StreamingQuery:
    """Events per UTC hour and event type, each hour written once after it closes.

    In append mode a window is emitted when the watermark (largest event
    time minus ``delay``) passes its end; later rows for it are dropped.
    A drained stream never moves the watermark past its last ``delay`` of
    event time, so those windows stay open. ``end_of_input`` declares the
    input complete: after draining, the open windows are closed once by
    :func:`close_open_windows` and returned with the rest.
    """
    counts = _hourly(file_stream(spark, source_dir).withWatermark("event_time", delay))
    query = _run(counts.writeStream.format("parquet").outputMode("append").option("path", output), checkpoint,
                 available_now)
    if not available_now:
        return query
    emitted = _read_back(spark, output, HOURLY_SCHEMA)
    if not end_of_input:
        return emitted
    return emitted.unionByName(close_open_windows(spark, source_dir, f"{output}_closed_at_end", delay))


def close_open_windows(spark: SparkSession, source_dir: str, output: str, delay: str = "6 hours") -> DataFrame:
    """The hourly windows a finished stream left open, counted from the complete input.

    The final watermark is the largest event time minus ``delay``. Spark
    drops a late row only when its window's end is at or behind the
    watermark, and the watermark only rises, so a window ending after the
    final watermark has lost no row: its count is the count of all its
    input rows. Only rows of the last ``delay`` plus one hour are read (the
    filter reaches the Parquet scan). The result replaces ``output``, so
    closing twice gives the same rows.
    """
    rows = spark.read.schema(EVENT_SCHEMA).parquet(source_dir)
    latest = rows.agg(F.max("event_time").alias("t")).collect()[0]["t"]
    if latest is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    final_watermark = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {delay}")
    recent = rows.where(F.col("event_time") > final_watermark - F.expr("INTERVAL 1 HOUR"))
    still_open = _hourly(recent).where(F.col("window_end") > final_watermark)
    still_open.write.mode("overwrite").parquet(output)
    return _read_back(spark, output, HOURLY_SCHEMA)


FUNNEL_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("value", T.LongType())])


def funnel_counts(
    spark: SparkSession,
    source_dir: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Running distinct users per event type over valid events (no watermark).

    The state holds each (event type, user) pair once; the counts per type
    are re-aggregated from that state and written whole every micro-batch.
    """
    pairs = (
        file_stream(spark, source_dir)
        .where(valid_event())
        .select(F.col("event_type").alias("step"), "user_id")
        .dropDuplicates(["step", "user_id"])
    )
    counts = pairs.groupBy("step").agg(F.count(F.lit(1)).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("step", F.col("value").cast("long")).write.mode("overwrite").parquet(output)

    query = _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)
    if not available_now:
        return query
    return _read_back(spark, output, FUNNEL_SCHEMA)


REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("revenue", T.DecimalType(22, 2)),
    ]
)


def product_revenue_live(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    table: str = "product_revenue_live",
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """A per-product table of valid events and purchase revenue, upserted every micro-batch.

    The running totals live in the streaming state; update mode emits the
    new totals of the products a batch touched. Each batch is stored whole in
    its own folder below ``<root>/table``, and the view ``table`` shows every
    product's row of its latest batch. The totals are absolute and a replayed
    batch replaces its own folder, so a stop at any point loses and repeats
    nothing.
    """
    totals = (
        file_stream(spark, source_dir)
        .where(valid_event())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum(F.when(is_type("purchase"), F.col("price"))), F.lit(0)).cast("decimal(22,2)").alias(
                "revenue"
            ),
        )
    )
    path, shown = f"{root}/table", []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*REVENUE_SCHEMA.names), path, batch_id)
        # The view reads whatever the folder holds, so one definition serves all later batches.
        if not shown:
            newest_rows_view(spark, table, path, REVENUE_SCHEMA, "product_id")
            shown.append(table)

    query = _run(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)
    if not available_now:
        return query
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], REVENUE_SCHEMA)
    return spark.table(table).select(*REVENUE_SCHEMA.names)
