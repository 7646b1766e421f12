"""Jobs that write: batch views, the rebuilt archive, snapshots, ingested feed records.

Each writes to the folder ``path``, replacing what an earlier run stored there, and returns
what it reads back. Without ``path`` it takes a fresh folder under the shared root.
"""

from __future__ import annotations

import logging
import zlib
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.json_fields import event_struct_json
from wikipulse.operators import counts
from wikipulse.session import fresh_dir, shared_root
from wikipulse.sources import archive as archive_io
from wikipulse.sources import catalog, feed, records, snapshots, tables, views
from wikipulse.sources.daily_view import DailyView
from wikipulse.schema import EVENT_NAMES, PARTITION_FIELDS

log = logging.getLogger(__name__)

VIEW_FOLDERS = {"wiki": "domain-counts", "type": "type-counts", "bot": "bot-counts", "wiki_type": "wiki-type-counts"}


def refresh_views(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Recompute the four count views from one scan of ``events`` and replace them.

    The archive is aggregated once by (wiki, type, bot); that small frame is checkpointed
    to the shared folder (cutting lineage, surviving executor loss) and every view is
    derived from it. Returns the stored views stacked, read back.
    """
    fine = counts.fine_counts(events).checkpoint(eager=True)
    total = fine.agg(F.coalesce(F.sum("total_edits"), F.lit(0))).first()[0]
    log.info("batch views: %s archived records", total)
    stacked = counts.views_from_fine(fine)
    for view, folder in VIEW_FOLDERS.items():
        keys = counts.VIEW_KEYS[view]
        views.view_write(stacked.where(F.col("view") == view).select(*keys, "total_edits"), f"{path}/{folder}")
    parts = []
    for view, folder in VIEW_FOLDERS.items():
        stored = spark.read.parquet(f"{path}/{folder}")
        cols = [F.lit(view).alias("view")]
        for key, dtype in (("wiki", "string"), ("type", "string"), ("bot", "boolean")):
            cols.append(F.col(key) if key in counts.VIEW_KEYS[view] else F.lit(None).cast(dtype).alias(key))
        parts.append(stored.select(*cols, "total_edits"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def batch_views_refresh(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The batch layer's refresh: four count views over the whole archive, stored."""
    return refresh_views(spark, tables.archive(spark, root), path or fresh_dir(spark, "batch-views"))


VIEW_COLUMNS = {"wiki": "wiki STRING", "type": "type STRING", "bot": "bot BOOLEAN", "wiki_type": "wiki STRING, type STRING"}


def declare_views(spark: SparkSession, path: str, database: str, views: tuple[str, ...] = tuple(VIEW_FOLDERS)) -> None:
    """Declare the views that :func:`refresh_views` stores under ``path`` as tables of
    ``database``. A table shows the newest refresh."""
    catalog.declare_tables(spark, database, {
        VIEW_FOLDERS[v].replace("-", "_"): (f"{VIEW_COLUMNS[v]}, total_edits BIGINT", f"{path}/{VIEW_FOLDERS[v]}", None) for v in views})


def refresh_catalog(spark: SparkSession, events: DataFrame, epochs: DataFrame, path: str, database: str) -> None:
    """Replace the count views and epochs stored under ``path`` and show them as the tables
    ``domain_counts``, ``type_counts``, ``bot_counts`` and ``speed_counts`` of ``database``."""
    refresh_views(spark, events, path)
    snapshots.snapshot_write(epochs, f"{path}/speed-counts")
    declare_views(spark, path, database, ("wiki", "type", "bot"))
    columns = "window_start TIMESTAMP, window_end TIMESTAMP, wiki STRING, edit_count BIGINT, epoch BIGINT"
    catalog.declare_tables(spark, database, {"speed_counts": (columns, f"{path}/speed-counts", "epoch")})


def catalog_register(spark: SparkSession, root: str, path: str | None = None, database: str | None = None) -> DataFrame:
    """Rows and totals of the tables declared over the stored views and epochs, after a refresh.

    Without ``path`` and ``database``, a dataset keeps one folder under the shared root and one
    database, both named after ``root``: later refreshes replace and show the same tables."""
    own = f"serving_{zlib.crc32(root.rstrip('/').encode()):08x}"
    path, database = path or f"{shared_root(spark)}/{own}", database or own
    refresh_catalog(spark, tables.archive(spark, root), tables.snapshots(spark, root), path, database)
    parts = [spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("stored_rows"), F.coalesce(F.sum(value), F.lit(0)).alias("total"))
             .select(F.lit(name).alias("table_name"), "stored_rows", "total")
             for name, value in (("domain_counts", "total_edits"), ("type_counts", "total_edits"), ("bot_counts", "total_edits"), ("speed_counts", "edit_count"))]
    return reduce(DataFrame.union, parts)


def daily_view_update(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The stored all-time counts per wiki extended by each delivery day of the archive in turn."""
    view = DailyView(spark, path or fresh_dir(spark, "daily-view"))
    archive = tables.archive(spark, root)
    for day in sorted(tuple(r) for r in archive.select(*PARTITION_FIELDS).distinct().collect()):
        view.update(archive, day)
    return view.history()


def view_write(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The per-wiki view, written over its folder."""
    path = path or fresh_dir(spark, "view")
    views.view_write(counts.wiki_counts(tables.archive(spark, root)), path)
    return views.read_view(spark, path)


def archive_rebuild(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Raw archive objects split into records and rewritten as a clean JSON-lines
    archive; only the rebuilt days are replaced."""
    path = path or fresh_dir(spark, "archive")
    rebuilt = archive_io.concatenated_json_scan(tables.archive_blobs(spark, root))
    archive_io.write_archive(rebuilt, path, mode="overwrite")
    return archive_io.read_archive(spark, path)


def archive_compaction(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Raw archive objects split into records and compacted into a day-partitioned
    Parquet archive sorted by event time, read back."""
    path = path or fresh_dir(spark, "compacted-archive")
    archive_io.compact_archive(archive_io.concatenated_json_scan(tables.archive_blobs(spark, root)),
                               path)
    return archive_io.read_compacted_archive(spark, path)


def snapshot_write(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stored micro-batch outputs written as epoch folders, read back."""
    path = path or fresh_dir(spark, "snapshots")
    snapshots.snapshot_write(tables.snapshots(spark, root), path)
    return snapshots.read_snapshots(spark, path)


def ingest_feed(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Turn feed lines into keyed records: accepted payloads are published under
    ``records/`` clustered by key, rejected ones are quarantined under ``quarantine/``
    with their line ids, and the published count is observed as the job runs.

    Clustering uses a rebalance hint, so adaptive execution splits a hot key (one wiki
    can hold a large share of the feed) over several files rather than one task.
    """
    payloads = feed.sse_extract(lines, keep=("received_at",)).persist()
    try:
        feed.reject_malformed(payloads).write.mode("overwrite").parquet(f"{path}/quarantine")
        events = feed.normalize_events(payloads)
        published = events.select("line_id", records.routing_key("wiki").alias("key"),
                                  event_struct_json(list(EVENT_NAMES)).alias("value"), "received_at")
        observed = Observation("published")
        (published.observe(observed, F.count(F.lit(1)).alias("records"))
                  .hint("rebalance", "key").sortWithinPartitions("line_id")
                  .write.mode("overwrite").parquet(f"{path}/records"))
        log.info("feed ingest: published %s records", observed.get.get("records"))
    finally:
        payloads.unpersist()
    return spark.read.parquet(f"{path}/records")


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Captured feed lines normalised into keyed records, malformed payloads quarantined."""
    published = ingest_feed(spark, tables.feed_lines(spark, root), fresh_dir(spark, "feed-ingest"))
    return published.select("line_id", "key", "value")


# Wikis whose busiest live window in one epoch reached a number of events, beside their
# all-time total: a burst on a small wiki stands out.
BUSY_WIKIS_SQL = """
WITH live AS (SELECT wiki, MAX(edit_count) AS busiest_window FROM speed_counts WHERE epoch = :epoch GROUP BY wiki)
SELECT live.wiki, busiest_window, total_edits
FROM live LEFT JOIN domain_counts ON live.wiki IS NOT DISTINCT FROM domain_counts.wiki
WHERE busiest_window >= :at_least
"""


def sql_query(spark: SparkSession, root: str, sql: str = BUSY_WIKIS_SQL, args: dict | None = None) -> DataFrame:
    """Caller SQL with bound parameters over the registered views: ``edit_archive``,
    ``speed_counts`` (snapshots) and ``domain_counts`` (per-wiki history). By default the
    wikis that are busy in the newest epoch."""
    archive = tables.archive(spark, root)
    snaps = tables.snapshots(spark, root)
    catalog.register_views(spark, {"edit_archive": archive, "speed_counts": snaps,
                                   "domain_counts": counts.wiki_counts(archive)})
    if args is None:
        newest = snaps.agg(F.coalesce(F.max("epoch"), F.lit(0))).first()[0]
        args = {"epoch": int(newest), "at_least": 3}
    return catalog.sql_query(spark, sql, args)
