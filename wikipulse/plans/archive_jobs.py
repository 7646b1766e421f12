"""Batch-layer jobs over the master dataset (``edit_archive``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.functions.time import event_time as _event_time
from wikipulse.operators import alerts, audit, baseline, boards, counts, disputes, editors, related, renames, retention, sessions, sketches, trends, windows
from wikipulse.sources import tables
from wikipulse.sources.records import keyed_encode as _keyed_encode
from wikipulse.sources.views import json_export as _json_export


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return tables.archive(spark, root)


def total_count(spark: SparkSession, root: str) -> DataFrame:
    """Every archived record counted."""
    return counts.total_count(_archive(spark, root))


def wiki_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time events per wiki."""
    return counts.wiki_counts(_archive(spark, root))


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time events per event type."""
    return counts.type_counts(_archive(spark, root))


def bot_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time split between bot-flagged and other events."""
    return counts.bot_counts(_archive(spark, root))


def wiki_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time events per (wiki, type)."""
    return counts.wiki_type_counts(_archive(spark, root))


def server_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time events per wiki host name."""
    return counts.server_counts(_archive(spark, root))


def namespace_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time events per namespace number."""
    return counts.namespace_counts(_archive(spark, root))


def daily_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per delivery partition (year, month, day)."""
    return counts.daily_partition_counts(_archive(spark, root))


def history_sum(spark: SparkSession, root: str) -> DataFrame:
    """The per-wiki view re-summed so each wiki appears once."""
    return counts.history_sum(counts.wiki_counts(_archive(spark, root)))


def sorted_view(spark: SparkSession, root: str) -> DataFrame:
    """The per-wiki view in leaderboard order with positions."""
    return counts.sorted_view(counts.wiki_counts(_archive(spark, root)))


def history_top(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` wikis with the most archived events."""
    return counts.history_top(counts.wiki_counts(_archive(spark, root)), k)


def leaderboard_rank(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The all-time top ``k`` numbered for display."""
    return counts.leaderboard_rank(history_top(spark, root, k))


def percent_of_leader(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The all-time top ``k`` with each bar as a percentage of the leader."""
    return counts.percent_of_leader(history_top(spark, root, k)).select("wiki", "total_edits", "pct")


def kpi_history_total(spark: SparkSession, root: str, cap: int | None = 15) -> DataFrame:
    """Total history edits as the page shows it: the sum over the top ``cap`` wikis."""
    return counts.kpi_history_total(counts.wiki_counts(_archive(spark, root)), cap)


def bot_share_by_wiki(spark: SparkSession, root: str) -> DataFrame:
    """Per wiki, bot-flagged events and their share."""
    return counts.bot_share_by_wiki(_archive(spark, root))


def title_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time events per (wiki, title) with first and last event time."""
    return counts.title_counts(_archive(spark, root))


def hourly_wiki_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per wiki per UTC hour of event time."""
    return counts.hourly_wiki_counts(_archive(spark, root))


def distinct_editors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct editors per wiki."""
    return editors.distinct_editors(_archive(spark, root))


def distinct_editors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct editors per wiki."""
    return editors.distinct_editors_approx(_archive(spark, root))


def top_editors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most active editors of each wiki."""
    return editors.top_editors(_archive(spark, root), k)


def bot_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Editors whose events disagree on the bot flag."""
    return editors.bot_flag_conflicts(_archive(spark, root))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Archived records occurring more than once."""
    return audit.duplicate_records(_archive(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day, late and untimed records."""
    return audit.late_arrivals(_archive(spark, root))


def field_default_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULLs and absent-key defaults per event field."""
    return audit.field_default_audit(_archive(spark, root))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows with an event-time instant derived from epoch seconds."""
    events = _archive(spark, root)
    return events.withColumn("event_time", _event_time("timestamp"))


def keyed_encode(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows serialised as (key, JSON value) stream records."""
    return _keyed_encode(_archive(spark, root))


def json_export(spark: SparkSession, root: str) -> DataFrame:
    """Per-(wiki, type) counts exported as string-valued JSON objects."""
    return _json_export(counts.wiki_type_counts(_archive(spark, root)), ["wiki", "type", "total_edits"])


def sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-wiki counts in 5-minute windows sliding by 1 minute, in batch."""
    return windows.sliding_counts(_archive(spark, root))


def trending_titles(spark: SparkSession, root: str, as_of: int | None = None, k: int = 15) -> DataFrame:
    """The ``k`` pairs with most archived events in the five minutes before ``as_of``."""
    return trends.trending_titles(_archive(spark, root), as_of, k=k)


def edit_velocity(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Recent against historical edit rate for pages edited in the last five minutes."""
    return trends.edit_velocity(_archive(spark, root), as_of)


def trending_report(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The top 15 trending titles with their velocity: the headline question."""
    return trends.trending_report(_archive(spark, root), as_of)


def title_edit_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per wiki, sketched percentiles of edits per title."""
    return sketches.title_edit_quantiles_approx(_archive(spark, root))


def title_heavy_hitters_approx(spark: SparkSession, root: str, phi: float = 0.001) -> DataFrame:
    """Pages holding at least ``phi`` of all usable events."""
    return sketches.title_heavy_hitters(_archive(spark, root), phi)


def expected_rate_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Expected edits per hour by wiki, weekday and hour of day."""
    return baseline.expected_rate_baseline(spark, _archive(spark, root))


def rate_deviation(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Last day's hourly counts per wiki scored against the expected-rate baseline."""
    return baseline.recent_rate_deviation(spark, _archive(spark, root), hours)


def editor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per editor, activity sessions separated by 30 minutes without events."""
    return sessions.editor_sessions(_archive(spark, root))


def trending_articles(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` article pages (namespace 0) with most events in the last five minutes."""
    return trends.trending_in_namespaces(_archive(spark, root), (0,), k=k)


def velocity_alerts(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Pages whose five-minute counts stayed at least four times their historical rate
    for three or more consecutive windows in the last hour."""
    return alerts.velocity_alerts(_archive(spark, root), as_of)


def namespace_share_by_wiki(spark: SparkSession, root: str) -> DataFrame:
    """Per wiki, events on articles, talk, user and other pages, and the article share."""
    return counts.namespace_share_by_wiki(_archive(spark, root))


def trending_history(spark: SparkSession, root: str) -> DataFrame:
    """Per page that ever trended, for how many minutes, when, how high and how long at a stretch."""
    return boards.trending_history(_archive(spark, root))


def related_pages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each trending page, the ``k`` pages that share most editors with it."""
    return related.related_pages(_archive(spark, root), k=k)


def title_renames(spark: SparkSession, root: str) -> DataFrame:
    """Per page move, where the page is now, and the events of the old title and of the whole page."""
    return renames.title_renames(tables.page_log(spark, root), _archive(spark, root))


def edit_wars(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of a page's edits in which two editors keep following each other."""
    return disputes.edit_wars(_archive(spark, root))


def editor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per wiki and first day, how many newly seen editors were active on each later day."""
    return retention.editor_retention(_archive(spark, root))
