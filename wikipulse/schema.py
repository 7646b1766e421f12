"""The edit-event data model: field types, absent-key defaults and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of an edit event, in their canonical order, with their Spark types.
EVENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("title", T.StringType()),
    ("wiki", T.StringType()),
    ("user", T.StringType()),
    ("bot", T.BooleanType()),
    ("type", T.StringType()),
    ("namespace", T.IntegerType()),
    ("timestamp", T.LongType()),
    ("server_name", T.StringType()),
)
EVENT_NAMES: tuple[str, ...] = tuple(name for name, _ in EVENT_FIELDS)

# Value a field takes when its key is absent from a feed payload (an explicit null stays null).
FIELD_DEFAULTS: dict[str, object] = {
    "title": "",
    "wiki": "",
    "user": "",
    "bot": False,
    "type": "",
    "namespace": -1,
    "timestamp": 0,
    "server_name": "",
}

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

PARTITION_FIELDS: tuple[str, ...] = ("year", "month", "day")
ARCHIVE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(n, T.IntegerType(), True) for n in PARTITION_FIELDS]
)
ARCHIVE_NAMES: tuple[str, ...] = EVENT_NAMES + PARTITION_FIELDS

RECORD_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType(), True),
    T.StructField("shard_id", T.StringType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("data", T.BinaryType(), True),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("conn_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

BLOB_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType(), True),
    T.StructField("object_key", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("day", T.IntegerType(), True),
    T.StructField("hour", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("wiki", T.StringType(), True),
    T.StructField("edit_count", T.LongType(), True),
])

# Routing key used when an event has no usable wiki.
UNKNOWN_KEY = "unknown"
