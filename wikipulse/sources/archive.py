"""The day-partitioned JSON archive: plain and concatenated-object scans, and rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.json_fields import decode_events, event_struct_json
from wikipulse.schema import ARCHIVE_SCHEMA, EVENT_NAMES, PARTITION_FIELDS
from wikipulse.session import path_has_data

# One complete JSON object at any depth. Outside strings, a closing brace inside an object is
# followed by a comma or another closing sign; a nested object opens only after a colon, a comma
# or a bracket. Whole string literals are skipped, so braces in them don't count. Possessive quantifiers keep the scan linear on multi-megabyte bodies.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
OBJECT_PATTERN = (r'\{(?:[^"{}:,\[]++|' + _STRING + r'|[:,\[]\s*+\{?|\}(?=\s*+[,}\]]))*+\}')


def _with_partitions(decoded: DataFrame) -> DataFrame:
    """Event fields first, then the delivery partition as ints."""
    return decoded.select(*EVENT_NAMES, *[F.col(p).cast("int").alias(p) for p in PARTITION_FIELDS])


def json_scan(blobs: DataFrame) -> DataFrame:
    """Archive bodies read as plain JSON lines with the fixed event schema.

    Each non-empty line becomes one row; as with Spark's line-based JSON reader only the
    first object on a line is read, so objects concatenated behind it are not seen. Absent,
    null and wrongly typed values read as NULL.
    """
    lines = blobs.select(F.explode(F.split(F.col("body"), "\r\n|\r|\n")).alias("line"), *PARTITION_FIELDS)
    lines = lines.where(F.length(F.trim(F.col("line"))) > 0)
    first = F.regexp_extract(F.col("line"), r"^\s*(" + OBJECT_PATTERN + ")", 1)
    return _with_partitions(decode_events(lines, F.nullif(first, F.lit("")), PARTITION_FIELDS))


def concatenated_json_scan(blobs: DataFrame) -> DataFrame:
    """Every complete top-level object of every archive body, one row each.

    Bodies may hold objects one per line or run together as ``{...}{...}``; the split is a
    JVM regex over the text, so no record is lost to the line reader.
    """
    objects = blobs.select(F.explode(F.regexp_extract_all(F.col("body"), F.lit(OBJECT_PATTERN), 0)).alias("obj_text"),
                           *PARTITION_FIELDS)
    decoded = decode_events(objects, F.col("obj_text"), PARTITION_FIELDS, object_flag="_is_obj")
    return _with_partitions(decoded.where("_is_obj"))


def archive_lines(events: DataFrame) -> DataFrame:
    """Events as JSON-lines text plus their partition columns, ready for ``write.text``."""
    return events.select(event_struct_json(list(EVENT_NAMES)).alias("value"), *PARTITION_FIELDS)


def write_archive(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write events as JSON lines under ``year=/month=/day=``.

    ``mode="append"`` adds new files beside delivered ones; ``"overwrite"`` with dynamic
    partition overwrite replaces only the days present in ``events``. Rows are clustered
    by day first (a rebalance hint), so each day gets few files and a heavy day is split
    over several tasks.
    """
    lines = archive_lines(events).hint("rebalance", *PARTITION_FIELDS)
    writer = lines.write.partitionBy(*PARTITION_FIELDS).mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines archive back with the fixed schema (no inference pass); an
    archive without records reads as an empty frame of that schema."""
    if not path_has_data(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    text = spark.read.text(path)
    return _with_partitions(decode_events(text, F.col("value"), PARTITION_FIELDS))


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive with Spark's JSON reader and the fixed schema, as batch jobs do."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(path)


def compact_archive(events: DataFrame, path: str) -> None:
    """Write archive events as Parquet under ``year=/month=/day=``, each day's files sorted
    by event time, replacing only the days present in ``events``.

    Columnar files let batch jobs read only the columns they use, and time-sorted row
    groups let range filters on ``timestamp`` (trends, velocity, reconciliation) skip most
    of a day. The rebalance hint lets adaptive execution split a heavy day over several
    files instead of one task.
    """
    (events.hint("rebalance", *PARTITION_FIELDS)
           .sortWithinPartitions(*PARTITION_FIELDS, "timestamp")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*PARTITION_FIELDS).parquet(path))


def read_compacted_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a compacted archive with the fixed schema; empty when it holds no records."""
    if not path_has_data(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_SCHEMA.names)
