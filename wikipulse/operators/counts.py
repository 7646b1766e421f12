"""All-time count views over the archive and the leaderboards read from them.

Every count is ``count(*)`` over a group, so NULL is a group of its own (distinct from '')
and repeated rows count each time. Grouping is exact on the stored text. Spark aggregates
partially on the map side, so a hot wiki collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.time import event_time
from wikipulse.functions.ordering import (leader_order, top_k, with_percent_of_leader,
                                          with_position)

VIEW_KEYS = {"wiki": ("wiki",), "type": ("type",), "bot": ("bot",), "wiki_type": ("wiki", "type")}


def total_count(events: DataFrame) -> DataFrame:
    """One row: every record counted, 0 for empty input."""
    return events.agg(F.count(F.lit(1)).cast("long").alias("total_edits"))


def group_counts(events: DataFrame, *keys: str, name: str = "total_edits") -> DataFrame:
    return events.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(name))


def wiki_counts(events: DataFrame) -> DataFrame:
    return group_counts(events, "wiki")


def type_counts(events: DataFrame) -> DataFrame:
    return group_counts(events, "type")


def bot_counts(events: DataFrame) -> DataFrame:
    return group_counts(events, "bot")


def wiki_type_counts(events: DataFrame) -> DataFrame:
    return group_counts(events, "wiki", "type")


def server_counts(events: DataFrame) -> DataFrame:
    return group_counts(events, "server_name")


def namespace_counts(events: DataFrame) -> DataFrame:
    """Per namespace number; -1 (absent at source) and NULL (unreadable) stay separate."""
    return group_counts(events, "namespace")


def daily_partition_counts(events: DataFrame) -> DataFrame:
    """Records per delivery partition; the filter-free count reads only partition columns."""
    return group_counts(events, "year", "month", "day")


def fine_counts(events: DataFrame) -> DataFrame:
    """Counts per (wiki, type, bot): the one aggregate every count view derives from.

    Its size is bounded by wikis x types x 3, not by the archive, so the refresh scans the
    archive once and derives all views from this small frame.
    """
    return group_counts(events, "wiki", "type", "bot")


def views_from_fine(fine: DataFrame) -> DataFrame:
    """The four count views stacked: ``view`` names the view, its own key columns hold the
    group and the other key columns are NULL."""
    parts = []
    for view, keys in VIEW_KEYS.items():
        agg = fine.groupBy(*keys).agg(F.sum("total_edits").cast("long").alias("total_edits"))
        cols = [F.lit(view).alias("view")]
        for key, dtype in (("wiki", "string"), ("type", "string"), ("bot", "boolean")):
            cols.append(F.col(key) if key in keys else F.lit(None).cast(dtype).alias(key))
        parts.append(agg.select(*cols, "total_edits"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def history_sum(view: DataFrame) -> DataFrame:
    """Re-sum a stored per-wiki view so each wiki appears once, whatever its row layout."""
    return view.groupBy("wiki").agg(F.sum("total_edits").cast("long").alias("total_edits"))


def sorted_view(view: DataFrame) -> DataFrame:
    """The per-wiki view in leaderboard order with a 1-based position, ties on wiki.

    The view has one row per wiki, a set that does not grow with the archive, so the single
    ordered window is small.
    """
    ranked = with_position(view, "position", leader_order("total_edits", "wiki"))
    return ranked.select("position", "wiki", "total_edits").orderBy("position")


def history_top(view: DataFrame, k: int = 15) -> DataFrame:
    """All-time leaders: the ``k`` largest wikis, ties by wiki ascending, NULL last."""
    return top_k(view, k, "total_edits", "wiki").select("wiki", "total_edits")


def leaderboard_rank(top: DataFrame, metric: str = "total_edits", keys: tuple[str, ...] = ("wiki",),
                     name: str = "rank") -> DataFrame:
    """Number a top-k 1..k in leader order; ties get different ranks."""
    ranked = with_position(top, name, leader_order(metric, *keys))
    return ranked.select(name, *keys, metric).orderBy(name)


def percent_of_leader(top: DataFrame, metric: str = "total_edits") -> DataFrame:
    """Each leader's bar as a whole percentage of the first, at least 1."""
    return with_percent_of_leader(top, metric)


def kpi_history_total(view: DataFrame, cap: int | None = 15) -> DataFrame:
    """Sum of the ``cap`` largest per-wiki counts (all of them with no cap); 0 when empty."""
    rows = top_k(view, cap, "total_edits", "wiki") if cap is not None else view
    return rows.agg(F.coalesce(F.sum("total_edits"), F.lit(0)).cast("long").alias("total_edits"))


def bot_share_by_wiki(events: DataFrame) -> DataFrame:
    """Per wiki: all events, those flagged bot = true, and their share in [0, 1]."""
    agg = events.groupBy("wiki").agg(F.count(F.lit(1)).cast("long").alias("total_edits"),
                                     F.count_if(F.col("bot") == F.lit(True)).cast("long").alias("bot_edits"))
    return agg.withColumn("bot_share", F.col("bot_edits").cast("double") / F.col("total_edits").cast("double"))


def title_counts(events: DataFrame) -> DataFrame:
    """All-time events per (wiki, title) with first and last usable event time."""
    timed = F.when(F.col("timestamp") > 0, F.col("timestamp"))
    return events.groupBy("wiki", "title").agg(F.count(F.lit(1)).cast("long").alias("total_edits"),
                                               F.min(timed).alias("first_seen"),
                                               F.max(timed).alias("last_seen"))


def hourly_wiki_counts(events: DataFrame) -> DataFrame:
    """Events per wiki per UTC hour of event time, for rows with a usable time (> 0)."""
    hour = event_time(F.floor(F.col("timestamp") / 3600) * 3600).alias("hour_start")
    return (events.where(F.col("timestamp") > 0)
                  .groupBy(hour, "wiki").agg(F.count(F.lit(1)).cast("long").alias("total_edits")))


def namespace_share_by_wiki(events: DataFrame) -> DataFrame:
    """Per wiki: events on articles (namespace 0), talk pages (odd namespaces), user pages
    (2), other namespaces, and without a usable namespace (NULL or -1), with the article
    share. One conditional-count aggregate, combined map-side."""
    ns = F.col("namespace")
    unknown = ns.isNull() | (ns < 0)
    talk = ~unknown & (ns % 2 == 1)
    return events.groupBy("wiki").agg(
        F.count_if(ns == 0).cast("long").alias("articles"),
        F.count_if(talk).cast("long").alias("talk"),
        F.count_if(ns == 2).cast("long").alias("user_pages"),
        F.count_if(~unknown & (ns > 0) & (ns % 2 == 0) & (ns != 2)).cast("long").alias("other"),
        F.count_if(unknown).cast("long").alias("unknown"),
        F.count(F.lit(1)).cast("long").alias("total_edits"),
    ).withColumn("article_share", F.col("articles").cast("double") / F.col("total_edits").cast("double"))
