"""The whole chain in one job: captured feed lines -> keyed records -> archive and speed
layer -> batch views -> serving page.

Every stage is the production stage: feed ingest with quarantine, the record stream read
by the archive-delivery stream and by the speed layer (both run to completion with
``availableNow``), the one-scan batch-view refresh over the delivered archive, and the
dashboard panels over the stored per-wiki view and the newest snapshot epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators import serving
from wikipulse.plans.refresh_jobs import VIEW_FOLDERS, ingest_feed, refresh_views
from wikipulse.schema import SNAPSHOT_SCHEMA
from wikipulse.session import fresh_dir, path_has_data
from wikipulse.sources import tables
from wikipulse.sources.archive import read_archive
from wikipulse.sources.records import stream_source
from wikipulse.sources.snapshots import read_snapshots
from wikipulse.streaming.delivery import start_archive_delivery
from wikipulse.streaming.speed_layer import SpeedLayout, start_speed_layer

SHARDS = 2


def publish_records(published: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Land ingested records as the keyed record stream: one sequence number per line,
    a shard chosen by hashing the routing key, the JSON value as payload bytes."""
    shard = F.concat(F.lit("shard-"), F.pmod(F.hash("key"), F.lit(shards)).cast("string"))
    (published.select(F.col("line_id").alias("seq_no"), shard.alias("shard_id"),
                      F.col("key").alias("partition_key"), F.col("received_at").alias("arrived_at"),
                      F.col("value").cast("binary").alias("data"))
              .write.mode("overwrite").parquet(path))


def run_chain(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    published = ingest_feed(spark, lines, f"{root}/ingest")
    publish_records(published, f"{root}/records")

    archived = start_archive_delivery(stream_source(spark, f"{root}/records"), f"{root}/archive",
                                      f"{root}/archive-checkpoint", trigger="availableNow")
    layout = SpeedLayout(f"{root}/speed")
    speed = start_speed_layer(stream_source(spark, f"{root}/records"), layout, trigger="availableNow")
    archived.awaitTermination()
    speed.awaitTermination()

    refresh_views(spark, read_archive(spark, f"{root}/archive"), f"{root}/views")
    history = spark.read.parquet(f"{root}/views/{VIEW_FOLDERS['wiki']}")
    snaps = (read_snapshots(spark, layout.snapshots) if path_has_data(spark, layout.snapshots)
             else spark.createDataFrame([], SNAPSHOT_SCHEMA))
    live = serving.snapshot_sum(snaps)
    return serving.dashboard_panels(history, live)


def feed_to_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The serving page computed from captured feed lines alone, through every layer."""
    return run_chain(spark, tables.feed_lines(spark, root), fresh_dir(spark, "chain"))
