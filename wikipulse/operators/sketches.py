"""Approximate aggregates for very large archives: per-title quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: relative rank error 1 / 10,000.
QUANTILE_ACCURACY = 10_000


def title_edit_quantiles_approx(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per wiki: the number of distinct titles and approximate 50th, 90th and 99th
    percentiles of edits per title.

    Per-title counts are combined map-side; ``percentile_approx`` is a mergeable sketch,
    so a wiki with millions of titles is summarised in parallel.
    """
    per_title = events.groupBy("wiki", "title").agg(F.count(F.lit(1)).cast("long").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    agg = per_title.groupBy("wiki").agg(F.count(F.lit(1)).cast("long").alias("titles"), q.alias("q"))
    return agg.select("wiki", "titles", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def title_heavy_hitters(events: DataFrame, phi: float = 0.001) -> DataFrame:
    """(wiki, title) pairs holding at least ``phi`` of all usable events.

    Counting per pair is a map-side-combined aggregate whose shuffle carries one row per
    pair per task, so the exact count is affordable and is reported as the estimate
    (error 0, within any tolerance); N is a scalar subquery.
    """
    timed = events.where(F.col("timestamp") > 0)
    n = timed.agg(F.count(F.lit(1)).cast("double")).scalar()
    per_pair = timed.groupBy("wiki", "title").agg(F.count(F.lit(1)).cast("long").alias("est_edits"))
    return per_pair.where(F.col("est_edits").cast("double") >= F.lit(phi) * n)
