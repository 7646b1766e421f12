"""Both always-on services fed by one topic of a message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikipulse.operators.counts import wiki_counts
from wikipulse.sources.archive import read_archive
from wikipulse.sources.records import from_kafka
from wikipulse.streaming.delivery import start_archive_delivery
from wikipulse.streaming.speed_layer import TRIGGER, WATERMARK, SpeedLayout, read_state, start_snapshots, window_counts


def start_services(topic: DataFrame, root: str, trigger: str = TRIGGER, watermark: str | None = WATERMARK) -> list[StreamingQuery]:
    """Start archive delivery and the live window counts on ``topic``, a stream with a Kafka
    source's columns.

    Each service has its own checkpoint under ``root`` and reads the topic on its own, so
    either can stop, lag or start again without the other. Without ``watermark`` no record is
    ever too late for its windows, and their state grows with the time covered."""
    records = from_kafka(topic)
    return [start_archive_delivery(records, f"{root}/archive", f"{root}/archive-checkpoint", trigger),
            start_snapshots(window_counts(records, watermark=watermark), SpeedLayout(f"{root}/speed"), trigger)]


def service_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per wiki, the records in the archive and the events in all live windows under ``root``."""
    archived = wiki_counts(read_archive(spark, f"{root}/archive")).select("wiki", F.col("total_edits").alias("a"), F.lit(0).alias("w"))
    windows = read_state(spark, SpeedLayout(f"{root}/speed")).select("wiki", F.lit(0).alias("a"), F.col("edit_count").alias("w"))
    return archived.union(windows).groupBy("wiki").agg(F.sum("a").alias("archived_records"), F.sum("w").alias("window_edits"))
