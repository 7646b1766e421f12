"""Ingest jobs: the captured feed, the keyed record stream and the raw archive objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.operators import audit, board_accuracy, coverage
from wikipulse.sources import archive, feed, records, tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.feed_lines(spark, root)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return tables.records(spark, root)


def _blobs(spark: SparkSession, root: str) -> DataFrame:
    return tables.archive_blobs(spark, root)


def sse_extract(spark: SparkSession, root: str) -> DataFrame:
    """Payload lines of the captured feed, prefix stripped."""
    return feed.sse_extract(tables.feed_lines(spark, root))


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed payloads parsed into the eight-field event with absent-key defaults."""
    return feed.normalize_events(feed.sse_extract(_lines(spark, root)))


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Feed payloads that cannot become an event."""
    return feed.reject_malformed(feed.sse_extract(_lines(spark, root)))


def feed_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per connection, accepted and rejected payload lines."""
    return audit.feed_reject_summary(_lines(spark, root))


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Record payload bytes decoded into typed event columns."""
    return records.decode_payload(_records(spark, root))


def record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records whose payload is not a JSON object."""
    return records.record_quarantine(_records(spark, root))


def shard_load(spark: SparkSession, root: str) -> DataFrame:
    """Records per shard and the hottest routing key on each."""
    return audit.shard_load(tables.records(spark, root))


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Archive objects read as plain JSON lines."""
    return archive.json_scan(_blobs(spark, root))


def concatenated_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the archive objects, including concatenated ones."""
    return archive.concatenated_json_scan(_blobs(spark, root))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken stretches of feed offsets, what is missing between them and what came twice."""
    return coverage.feed_coverage(_lines(spark, root))


def live_board_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, what the live trending board missed because events had not arrived yet."""
    return board_accuracy.live_board_accuracy(records.decode_payload(_records(spark, root), keep=("arrived_at",)))
