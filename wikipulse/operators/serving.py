"""Serving figures read from epoch snapshots and batch views: live sums, true live counts,
leaderboards, KPIs, the lambda merge and display labels.

Leaderboards are top-k first (a per-partition top-k, no global sort); ranks and percentages
are then computed over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.json_fields import decode_events
from wikipulse.functions.labels import grouped_count, local_stamp, text_or_empty
from wikipulse.functions.ordering import (group_top_k, leader_order, top_k, with_percent_of_leader,
                                          with_position)
from wikipulse.sources.records import payload_text
from wikipulse.sources.snapshots import SNAPSHOT_COLUMNS, snapshot_scan

LIVE_K = 15
HISTORY_K = 15
MERGED_K = 20
WINDOW_SIZE = 300
SLIDE = 60


def latest_epoch(snapshots: DataFrame) -> DataFrame:
    """One row: the newest epoch compared as an integer, 0 when there are none."""
    return snapshots.agg(F.coalesce(F.max("epoch"), F.lit(0)).cast("long").alias("epoch"))


def health_status(snapshots: DataFrame) -> DataFrame:
    """One row: a fixed 'ok' status and the newest epoch."""
    return latest_epoch(snapshots).select(F.lit("ok").alias("status"), F.col("epoch").alias("latest_epoch"))


def snapshot_sum(snapshots: DataFrame, epoch: int | None = None) -> DataFrame:
    """The dashboard's live figure: per wiki, the sum of every window row of one epoch
    (default the newest). Overlapping windows all count; a retried write counts once."""
    rows = snapshot_scan(snapshots, epoch).distinct()
    return rows.groupBy("wiki").agg(F.sum("edit_count").cast("long").alias("edit_count"))


def default_as_of(snapshots: DataFrame) -> F.Column:
    """The end of the newest complete window: the largest window start plus one slide."""
    return snapshots.agg(F.max("window_start") + F.expr(f"INTERVAL {SLIDE} SECONDS")).scalar()


def live_counts(snapshots: DataFrame, as_of=None) -> DataFrame:
    """The true last-five-minutes count per wiki: for the one window ending at ``as_of``,
    each wiki's value in the newest epoch that holds it."""
    end = F.lit(as_of).cast("timestamp") if as_of is not None else default_as_of(snapshots)
    rows = snapshots.where(F.col("window_end") == end)
    return rows.groupBy("wiki").agg(F.max_by("edit_count", "epoch").cast("long").alias("edit_count"))


def snapshot_current_state(snapshots: DataFrame) -> DataFrame:
    """The current count of every (window, wiki): its row in the newest epoch holding it.

    ``max(struct(epoch, ...))`` is a mergeable aggregate, so each task pre-reduces its
    rows before the shuffle.
    """
    newest = snapshots.groupBy("window_start", "wiki").agg(
        F.max(F.struct("epoch", "edit_count", "window_end")).alias("s"))
    return newest.select("window_start", F.col("s.window_end").alias("window_end"), "wiki",
                         F.col("s.epoch").alias("epoch"), F.col("s.edit_count").alias("edit_count"))


def window_top(snapshots: DataFrame, k: int = LIVE_K) -> DataFrame:
    """Per epoch, the ``k`` largest changed window rows across all windows."""
    rows = snapshots.select(*SNAPSHOT_COLUMNS).distinct()
    top = group_top_k(rows, k, ["epoch"], "edit_count", "window_start", "wiki")
    return top.select("epoch", "rank", "window_start", "window_end", "wiki", "edit_count")


def live_top(live: DataFrame, k: int = LIVE_K, metric: str = "edit_count") -> DataFrame:
    return top_k(live, k, metric, "wiki").select("wiki", metric)


def kpi_hottest(live: DataFrame, metric: str = "edit_count") -> DataFrame:
    """The live leader and its figure; no row when there is no live data."""
    return top_k(live, 1, metric, "wiki").select("wiki", metric)


def kpi_active(live: DataFrame, cap: int | None = LIVE_K) -> DataFrame:
    """Live groups counted, at most ``cap`` (the page counts after its top-15 limit)."""
    n = F.count(F.lit(1))
    if cap is not None:
        n = F.least(n, F.lit(cap))
    return live.agg(n.cast("long").alias("active_wikis"))


def lambda_merge(history: DataFrame, live: DataFrame, live_metric: str = "edit_count") -> DataFrame:
    """History rows tagged 'batch' stacked with live rows tagged 'speed'; never added."""
    batch = history.select("wiki", F.col("total_edits").cast("long").alias("total_edits"),
                           F.lit("batch").alias("source"))
    speed = live.select("wiki", F.col(live_metric).cast("long").alias("total_edits"),
                        F.lit("speed").alias("source"))
    return batch.unionByName(speed)


def lambda_totals(archive: DataFrame, records: DataFrame) -> DataFrame:
    """All-time events per wiki without overlap: the archive up to the day on which ``records``
    begin, and the records from then on.

    The day of arrival decides the side, never the event time, so a late event counts once.
    Without records the whole archive counts."""
    cut = records.agg(F.to_date(F.min("arrived_at")).alias("cut")).scalar()
    delivered = F.make_date("year", "month", "day")
    old = archive.where(cut.isNull() | (delivered < cut)).groupBy("wiki").agg(F.count(F.lit(1)).alias("a"))
    events = decode_events(records, payload_text(), object_flag="is_object").where("is_object")
    new = events.groupBy("wiki").agg(F.count(F.lit(1)).alias("s"))
    sides = old.select("wiki", "a", F.lit(0).alias("s")).union(new.select("wiki", F.lit(0), "s"))
    return sides.groupBy("wiki").agg(F.sum("a").alias("archived_edits"), F.sum("s").alias("streamed_edits"),
                                     F.sum(F.col("a") + F.col("s")).alias("total_edits"))


def merged_top(merged: DataFrame, k: int = MERGED_K) -> DataFrame:
    """The ``k`` largest rows of the whole stacked union."""
    return top_k(merged, k, "total_edits", "wiki", "source").select("wiki", "total_edits", "source")


def ranked_board(top: DataFrame, metric: str, k: int | None = None) -> DataFrame:
    """A top-k with 1-based rank and percent of leader."""
    rows = top_k(top, k, metric, "wiki") if k is not None else top
    ranked = with_position(rows, "rank", leader_order(metric, "wiki"))
    return with_percent_of_leader(ranked, metric)


def live_leaderboard_true(snapshots: DataFrame, k: int = LIVE_K) -> DataFrame:
    """Live top ``k`` by true last-five-minutes counts, with rank and percent of leader."""
    board = ranked_board(live_counts(snapshots), "edit_count", k)
    return board.select("rank", "wiki", "edit_count", "pct").orderBy("rank")


def dashboard_panels(history: DataFrame, live: DataFrame, history_k: int = HISTORY_K,
                     live_k: int = LIVE_K, merged_k: int = MERGED_K) -> DataFrame:
    """The serving page as one frame: 'history', 'live' and 'merged' panels, each with
    rank, value, source and percent of its own leader."""
    def panel(name: str, rows: DataFrame, k: int, keys: tuple[str, ...]) -> DataFrame:
        top = top_k(rows, k, "value", *keys)
        ranked = with_position(top, "rank", leader_order("value", *keys))
        ranked = with_percent_of_leader(ranked, "value")
        return ranked.select(F.lit(name).alias("panel"), "rank", "wiki", "value", "source", "pct")

    hist = history.select("wiki", F.col("total_edits").cast("long").alias("value"), F.lit("batch").alias("source"))
    liv = live.select("wiki", F.col("edit_count").cast("long").alias("value"), F.lit("speed").alias("source"))
    return (panel("history", hist, history_k, ("wiki",))
            .unionByName(panel("live", liv, live_k, ("wiki",)))
            .unionByName(panel("merged", hist.unionByName(liv), merged_k, ("wiki", "source"))))


def api_board(rows: DataFrame, metric: str, k: int) -> DataFrame:
    """A leaderboard as the JSON API serves it: rank, wiki as text ('' for NULL), value as
    decimal text."""
    top = top_k(rows, k, metric, "wiki")
    ranked = with_position(top, "rank", leader_order(metric, "wiki"))
    return ranked.select("rank", text_or_empty("wiki").alias("wiki"),
                         F.col(metric).cast("string").alias(metric)).orderBy("rank")


def display_labels(rows: DataFrame, zone: str = "Europe/Dublin") -> DataFrame:
    """Live window rows with a grouped count, a 'live' layer label and the window end as a
    local time stamp in ``zone`` (daylight saving applied; the session zone is UTC)."""
    return rows.select("window_start", "wiki", "edit_count",
                       grouped_count("edit_count").alias("count_label"),
                       F.lit("live").alias("layer"),
                       local_stamp("window_end", zone).alias("end_label"))


def lambda_reconcile(live: DataFrame, archive_window: DataFrame) -> DataFrame:
    """Per wiki on either side, the live count beside the archive's count for the same
    window and their difference. A union and one aggregate; no join."""
    both = (live.select("wiki", F.col("edit_count").cast("long").alias("live_edits"),
                        F.lit(0).cast("long").alias("archive_edits"))
            .unionByName(archive_window.select("wiki", F.lit(0).cast("long").alias("live_edits"),
                                               F.col("archive_edits").cast("long"))))
    agg = both.groupBy("wiki").agg(F.sum("live_edits").cast("long").alias("live_edits"),
                                   F.sum("archive_edits").cast("long").alias("archive_edits"))
    return agg.withColumn("difference", F.col("live_edits") - F.col("archive_edits"))

