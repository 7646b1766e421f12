"""Serving-layer jobs: live figures from epoch snapshots, merged with batch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators import audit, counts, serving
from wikipulse.sources import tables
from wikipulse.sources.snapshots import snapshot_scan as _snapshot_scan


def _snaps(spark: SparkSession, root: str) -> DataFrame:
    return tables.snapshots(spark, root)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return counts.wiki_counts(tables.archive(spark, root))


def _live(spark: SparkSession, root: str) -> DataFrame:
    return serving.snapshot_sum(_snaps(spark, root))


def latest_epoch(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot epoch, 0 when none exists."""
    return serving.latest_epoch(_snaps(spark, root))


def health_status(spark: SparkSession, root: str) -> DataFrame:
    """Fixed status and the newest epoch."""
    return serving.health_status(_snaps(spark, root))


def snapshot_scan(spark: SparkSession, root: str, epoch: int | None = None) -> DataFrame:
    """Rows of exactly one epoch (default the newest)."""
    return _snapshot_scan(_snaps(spark, root), epoch)


def snapshot_sum(spark: SparkSession, root: str, epoch: int | None = None) -> DataFrame:
    """Every window row of one epoch summed per wiki."""
    return serving.snapshot_sum(_snaps(spark, root), epoch)


def live_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """True last-five-minutes count per wiki across epochs."""
    return serving.live_counts(_snaps(spark, root), as_of)


def snapshot_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current count of every (window, wiki) from delta snapshots."""
    return serving.snapshot_current_state(_snaps(spark, root))


def epoch_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stored epochs with size, gaps and retried writes."""
    return audit.epoch_inventory(_snaps(spark, root))


def window_top(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Per epoch, the ``k`` largest changed window rows."""
    return serving.window_top(_snaps(spark, root), k)


def live_top(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` wikis with the largest live figure in the newest epoch."""
    return serving.live_top(_live(spark, root), k)


def kpi_hottest(spark: SparkSession, root: str) -> DataFrame:
    """The live leader and its figure."""
    return serving.kpi_hottest(_live(spark, root))


def kpi_active(spark: SparkSession, root: str, cap: int | None = 15) -> DataFrame:
    """Wikis active in the newest epoch, counted after the page's cap."""
    return serving.kpi_active(_live(spark, root), cap)


def lambda_merge(spark: SparkSession, root: str) -> DataFrame:
    """History and live per-wiki figures stacked and tagged by layer."""
    return serving.lambda_merge(_history(spark, root), _live(spark, root))


def merged_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` largest rows of the stacked history and live figures."""
    return serving.merged_top(serving.lambda_merge(_history(spark, root), _live(spark, root)), k)


def live_leaderboard_true(spark: SparkSession, root: str) -> DataFrame:
    """Live top 15 by true five-minute counts with rank and percent of leader."""
    return serving.live_leaderboard_true(_snaps(spark, root))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The serving page: history, live and merged panels with rank and percent."""
    return serving.dashboard_panels(_history(spark, root), _live(spark, root))


def speed_api(spark: SparkSession, root: str) -> DataFrame:
    """Live leaderboard as the JSON API serves it."""
    return serving.api_board(_live(spark, root), "edit_count", serving.LIVE_K)


def batch_api(spark: SparkSession, root: str) -> DataFrame:
    """All-time leaderboard as the JSON API serves it."""
    return serving.api_board(_history(spark, root), "total_edits", serving.HISTORY_K)


def display_labels(spark: SparkSession, root: str, zone: str = "Europe/Dublin") -> DataFrame:
    """Distinct rows of the newest epoch with display labels."""
    rows = _snapshot_scan(_snaps(spark, root)).distinct()
    return serving.display_labels(rows, zone)


def lambda_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Live five-minute counts against the archive's counts for the same five minutes."""
    snaps = _snaps(spark, root)
    as_of = serving.default_as_of(snaps)
    live = serving.live_counts(snaps)
    ts = F.col("timestamp")
    end = F.unix_seconds(as_of)
    arch = tables.archive(spark, root).where((ts >= end - serving.WINDOW_SIZE) & (ts < end))
    archive_window = counts.group_counts(arch, "wiki", name="archive_edits")
    return serving.lambda_reconcile(live, archive_window)


def lambda_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time events per wiki: the archive up to a cut-over day, the record stream from then on."""
    return serving.lambda_totals(tables.archive(spark, root), tables.records(spark, root))
