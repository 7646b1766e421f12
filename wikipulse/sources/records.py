"""The keyed record stream: decode payload bytes, quarantine bad records, encode events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.json_fields import decode_events, event_struct_json, is_json_object
from wikipulse.schema import EVENT_NAMES, RECORD_SCHEMA, UNKNOWN_KEY


def payload_text(data_col: str = "data") -> F.Column:
    """Record bytes as UTF-8 text (text columns pass through)."""
    return F.col(data_col).cast("string")


def decode_payload(records: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ("seq_no",)) -> DataFrame:
    """Typed event columns from record payloads, one row per record.

    Absent or null keys and wrongly typed values give NULL; a payload that is not a JSON
    object (truncated, empty, an array) gives NULL in all eight fields.
    """
    return decode_events(records, payload_text(data_col), keep)


def record_quarantine(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Records whose payload is not a JSON object, kept aside with their text."""
    text = payload_text(data_col)
    return (records.where(~is_json_object(text))
                   .select("seq_no", "shard_id", "arrived_at", text.alias("payload")))


def routing_key(wiki: F.Column | str = "wiki") -> F.Column:
    """The stream's partition key: the wiki, or 'unknown' when it is NULL or ''."""
    col = F.col(wiki) if isinstance(wiki, str) else wiki
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(UNKNOWN_KEY))


def keyed_encode(events: DataFrame) -> DataFrame:
    """Events as (key, value) records for the stream: value is the eight fields as JSON,
    NULL written as JSON null; key routes by wiki."""
    return events.select(routing_key("wiki").alias("key"), event_struct_json(list(EVENT_NAMES)).alias("value"))


def stream_glob(path: str) -> str:
    """A path Spark's file stream source accepts: folders pass through, a single file is
    watched through a one-file glob."""
    if path.endswith(".parquet") and not path.endswith("]"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def from_kafka(rows: DataFrame) -> DataFrame:
    """Kafka's columns as those of the record stream: the offset numbers the records of a
    partition, which is the shard, and the broker's time is the arrival time."""
    return rows.select(F.col("offset").alias("seq_no"), F.col("partition").cast("string").alias("shard_id"),
                       F.col("key").cast("string").alias("partition_key"), F.col("timestamp").alias("arrived_at"),
                       F.col("value").alias("data"))


def stream_source(spark: SparkSession, path: str, fmt: str = "parquet", schema=RECORD_SCHEMA,
                  options: dict[str, str] | None = None):
    """The record stream as an unbounded DataFrame.

    File formats watch ``path`` (each landed file is read once, and a restarted query
    resumes from its checkpointed offsets). ``kafka`` takes its ``options``, needs its
    connector on the classpath and gives the same columns; other formats keep their own.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc", "csv", "text"):
        reader = reader.schema(schema)
        return reader.load(stream_glob(path))
    return from_kafka(reader.load()) if fmt == "kafka" else reader.load()


def with_payload(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Record metadata with the payload as UTF-8 text."""
    return records.select("seq_no", "shard_id", "partition_key", "arrived_at",
                          payload_text(data_col).alias("payload"))
