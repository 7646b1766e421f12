"""The topic behind a trend: pages that share editors with a trending page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.joins import measured
from wikipulse.functions.ordering import group_top_k
from wikipulse.operators.editors import known_user
from wikipulse.operators.trends import PAIR, trending_titles


def human_edits(events: DataFrame) -> DataFrame:
    """Which known editor edited which page, repeats included; events flagged as a bot's are left out."""
    return events.where(known_user().isNotNull() & ~F.coalesce("bot", F.lit(False))).select(*PAIR, "user")


def _same_page(left: DataFrame, right: DataFrame, prefix: str) -> F.Column:
    return left["wiki"].eqNullSafe(right[f"{prefix}_wiki"]) & left["title"].eqNullSafe(right[f"{prefix}_title"])


def related_pages(events: DataFrame, trending: DataFrame | None = None, k: int = 10) -> DataFrame:
    """For each page of ``trending`` (``wiki``, ``title``), the ``k`` pages that share most editors
    with it, by default for the pages that trend now.

    The search starts from the trending pages: their editors, then what else these edited. So
    a pair of pages is counted only if one of them trends, and each editor adds at most one
    row per trending page and page edited. All editors of a related page are counted for the
    chosen pages alone.
    """
    edits = human_edits(events)
    pages = measured((trending if trending is not None else trending_titles(events)).select(
        F.col("wiki").alias("t_wiki"), F.col("title").alias("t_title")))
    fans = measured(edits.join(pages, _same_page(edits, pages, "t")).groupBy(F.col("user").alias("fan"))
                    .agg(F.collect_set(F.struct("t_wiki", "t_title")).alias("trends")))
    edited = edits.join(fans.select("fan"), edits["user"] == fans["fan"], "left_semi").distinct()
    shared = (edited.join(fans, edited["user"] == fans["fan"]).select(*PAIR, F.explode("trends").alias("t"))
              .where(~(F.col("wiki").eqNullSafe(F.col("t.t_wiki")) & F.col("title").eqNullSafe(F.col("t.t_title"))))
              .groupBy("t", *PAIR).agg(F.count(F.lit(1)).alias("shared_editors")))
    top = measured(group_top_k(shared, k, ["t"], "shared_editors", *PAIR).select(
        F.col("t.t_wiki").alias("wiki"), F.col("t.t_title").alias("title"), "rank",
        F.col("wiki").alias("related_wiki"), F.col("title").alias("related_title"), "shared_editors"))
    chosen = top.select("related_wiki", "related_title").distinct()
    everyone = (edits.join(chosen, _same_page(edits, chosen, "related"), "left_semi").groupBy(*PAIR)
                .agg(F.count_distinct("user").alias("related_editors")))
    return top.join(everyone.select(F.col("wiki").alias("e_wiki"), F.col("title").alias("e_title"), "related_editors"),
                    F.col("related_wiki").eqNullSafe(F.col("e_wiki")) & F.col("related_title").eqNullSafe(F.col("e_title"))).drop("e_wiki", "e_title")
