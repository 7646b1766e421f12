"""Read the system's stored tables from a dataset folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.session import pin_utc

ARCHIVE = "edit_archive"
RECORDS = "edit_records"
FEED = "feed_lines"
BLOBS = "archive_blobs"
SNAPSHOTS = "speed_snapshots"
PAGE_LOG = "page_log"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table; Parquet scans prune columns and push filters to row groups.

    Jobs reading through here work in UTC, so the session zone is pinned to UTC.
    """
    return pin_utc(spark).read.parquet(table_path(root, name))


def archive(spark: SparkSession, root: str) -> DataFrame:
    """The master dataset: one row per delivered edit record, with its delivery date."""
    return read_table(spark, root, ARCHIVE)


def records(spark: SparkSession, root: str) -> DataFrame:
    """The keyed record stream as captured: seq_no, shard_id, partition_key, arrived_at, data."""
    return read_table(spark, root, RECORDS)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Captured server-sent-event lines: line_id, conn_id, received_at, value."""
    return read_table(spark, root, FEED)


def archive_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Raw archive objects as the delivery service wrote them."""
    return read_table(spark, root, BLOBS)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Epoch snapshots of the speed layer's sliding-window counts."""
    return read_table(spark, root, SNAPSHOTS)


def page_log(spark: SparkSession, root: str) -> DataFrame:
    """Log entries with their details: moves, deletions, protections, uploads, patrols."""
    return read_table(spark, root, PAGE_LOG)
