"""Trending pages and edit velocity: which titles are hot now, and how their recent rate
compares with their long-term rate.

``as_of`` is an exclusive, minute-aligned end time; by default the first minute boundary
strictly after the latest usable event, never the wall clock. Only ``timestamp > 0``
counts as a usable time. Bounds are scalar subqueries evaluated once per query, so no
cross join or driver round trip is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.joins import measured
from wikipulse.functions.ordering import top_k, with_position, leader_order
from wikipulse.functions.time import minute_floor, next_minute_after

SIZE = 300
K = 15
PAIR = ("wiki", "title")


def usable(events: DataFrame) -> DataFrame:
    return events.where(F.col("timestamp") > 0)


def default_as_of(events: DataFrame) -> Column:
    return usable(events).agg(next_minute_after(F.max("timestamp")).cast("long")).scalar()


def first_minute(events: DataFrame) -> Column:
    return usable(events).agg(minute_floor(F.min("timestamp")).cast("long")).scalar()


def time_bound(value, fallback: Column) -> Column:
    return F.lit(int(value)).cast("long") if value is not None else fallback


def recent_counts(events: DataFrame, as_of=None, size: int = SIZE) -> DataFrame:
    """Per (wiki, title), events in ``[as_of - size, as_of)``; the range filter reaches
    the Parquet scan. ``as_of`` may be seconds or a column."""
    end = as_of if isinstance(as_of, Column) else time_bound(as_of, default_as_of(events))
    ts = F.col("timestamp")
    recent = usable(events).where((ts >= end - size) & (ts < end))
    return recent.groupBy(*PAIR).agg(F.count(F.lit(1)).cast("long").alias("recent_edits"))


def trending_titles(events: DataFrame, as_of=None, size: int = SIZE, k: int = K) -> DataFrame:
    """The ``k`` (wiki, title) pairs with most events in the window before ``as_of``
    (seconds or a column)."""
    return top_k(recent_counts(events, as_of, size), k, "recent_edits", *PAIR).select(*PAIR, "recent_edits")


def trending_in_namespaces(events: DataFrame, namespaces: tuple[int, ...] = (0,), as_of=None,
                           size: int = SIZE, k: int = K) -> DataFrame:
    """Trending titles among pages of the given namespaces (0: articles).

    ``as_of`` still comes from all usable events, so the board shows the same five
    minutes as the unrestricted one; the namespace filter reaches the Parquet scan.
    """
    end = time_bound(as_of, default_as_of(events))
    pages = events.where(F.col("namespace").isin(*namespaces))
    return trending_titles(pages, end, size, k)


def velocity_ratio(recent: Column, history: Column, as_of: Column, lo: Column, size: int) -> Column:
    """(recent / size) / (history / (as_of - size - lo)) in one exact division; NULL when
    there is no history or no history span."""
    span = as_of - size - lo
    num = (recent * span).cast("double")
    den = (history * size).cast("double")
    return F.when((history > 0) & (span > 0), num / den)


def _pair_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality on (wiki, title): NULL matches NULL, and '' stays distinct."""
    return left["wiki"].eqNullSafe(right["r_wiki"]) & left["title"].eqNullSafe(right["r_title"])


def with_bounds(recent: DataFrame, start: Column, end: Column) -> tuple[DataFrame, Column, Column]:
    """``recent`` stored once together with the two time bounds, and the bounds read from it, so
    that later steps read neither the events nor their bounds again."""
    rows = measured(recent.withColumns({"first_time": start, "end_time": end}))
    return rows.drop("first_time", "end_time"), rows.agg(F.max("first_time")).scalar(), rows.agg(F.max("end_time")).scalar()


def history_counts(recent: DataFrame, archive_events: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Per pair of the stored table ``recent``, its archived events in ``[start, stop)``.

    The archive is first reduced to the recent pairs by a left-semi join. The recent side
    is one window of pairs; it is broadcast when its stored size in bytes is within
    the session's limit, so only archive rows of those pairs are aggregated and shuffled.
    Beyond the limit the join shuffles both sides on the pair.
    """
    keys = recent.select(F.col("wiki").alias("r_wiki"), F.col("title").alias("r_title"))
    ts = F.col("timestamp")
    window = usable(archive_events).where((ts >= start) & (ts < stop)).select(*PAIR, "timestamp")
    history = window.join(keys, _pair_match(window, keys), "left_semi")
    return history.groupBy(*PAIR).agg(F.count(F.lit(1)).cast("long").alias("history_edits"))


def _with_history(recent: DataFrame, history: DataFrame, end: Column, start: Column, size: int) -> DataFrame:
    h = history.select(F.col("wiki").alias("r_wiki"), F.col("title").alias("r_title"), "history_edits")
    joined = recent.join(h, _pair_match(recent, h), "left")
    hist = F.coalesce(F.col("history_edits"), F.lit(0)).cast("long")
    return joined.select(*PAIR, F.col("recent_edits").cast("long").alias("recent_edits"), hist.alias("history_edits"),
                         velocity_ratio(F.col("recent_edits"), hist, end, start, size).alias("velocity_ratio"))


def edit_velocity(events: DataFrame, as_of=None, size: int = SIZE, lo=None) -> DataFrame:
    """Every (wiki, title) with events in the last ``size`` seconds, its history count in
    ``[lo, as_of - size)`` and the ratio of the two rates.

    Recent pairs come from a range-filtered scan; history is counted only for those pairs
    (see :func:`history_counts`), so the work beyond one scan grows with recent activity, not
    with the number of pages ever edited.
    """
    end = time_bound(as_of, default_as_of(events))
    recent, start, end = with_bounds(recent_counts(events, end, size), time_bound(lo, first_minute(events)), end)
    return _with_history(recent, history_counts(recent, events, start, end - size), end, start, size)


def trending_report(events: DataFrame, as_of=None, size: int = SIZE, k: int = K) -> DataFrame:
    """The headline answer: the top ``k`` trending titles with their velocity and rank."""
    top = top_k(edit_velocity(events, as_of, size), k, "recent_edits", *PAIR)
    ranked = with_position(top, "rank", leader_order("recent_edits", *PAIR))
    return ranked.select("rank", *PAIR, "recent_edits", "history_edits", "velocity_ratio").orderBy("rank")


def velocity_against_history(recent: DataFrame, archive_events: DataFrame, as_of: Column,
                              size: int = SIZE) -> DataFrame:
    """Recent per-pair counts (wiki, title, recent_edits) for the window ending at
    ``as_of``, against each pair's history in the archive from its first minute ``lo`` to
    ``as_of - size``."""
    recent, start, end = with_bounds(recent, first_minute(archive_events), as_of)
    return _with_history(recent, history_counts(recent, archive_events, start, end - size), end, start, size)


def velocity_live_vs_archive(live_events: DataFrame, archive_events: DataFrame, size: int = SIZE) -> DataFrame:
    """Recent counts from decoded live events against history from the archive; ``as_of``
    comes from the live side, ``lo`` from the archive."""
    end = default_as_of(live_events)
    return velocity_against_history(recent_counts(live_events, None, size), archive_events, end, size)
