"""Declared schemas of the shop's tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: One row per user action, as in the monthly event files.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

#: Correction batches: the event columns plus the batch they belong to.
CORRECTION_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

#: The load log of the corrected table.
LOAD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

#: Raw feed: one row per CSV line, every field still text.
FEED_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]
FEED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
)

#: Parsed feed rows: the line's identity plus the typed event fields.
PARSED_FEED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
    + [f for f in EVENT_SCHEMA.fields if f.name in FEED_FIELDS]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
    ]
)

#: Money sums keep two decimals; Spark widens decimal(12,2) sums to this.
MONEY_SUM = T.DecimalType(22, 2)
