"""Editor-level figures: distinct editors (exact and sketched) and most active editors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.ordering import group_top_k

# Relative standard deviation of the HyperLogLog++ sketch: 1%, so a 5% bound is 5 sigma.
SKETCH_RSD = 0.01


def known_user(col: str = "user") -> F.Column:
    """The editor name when it identifies someone (neither NULL nor ''), else NULL."""
    return F.when(F.col(col).isNotNull() & (F.col(col) != F.lit("")), F.col(col))


def distinct_editors(events: DataFrame) -> DataFrame:
    """Exact distinct editors per wiki (0 when none is known).

    Spark plans the distinct count by first grouping on (wiki, user), so a hot wiki's
    editors spread over many shuffle partitions.
    """
    return events.groupBy("wiki").agg(F.count_distinct(known_user()).cast("long").alias("editors"))


def distinct_editors_approx(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct editors per wiki; mergeable, so each task
    ships one sketch per wiki, and independent of row order and repeats."""
    est = F.approx_count_distinct(known_user(), rsd).cast("double")
    return events.groupBy("wiki").agg(est.alias("editors_estimate"))


def top_editors(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active editors of each wiki, ties by user ascending, NULL last."""
    per_user = events.groupBy("wiki", "user").agg(F.count(F.lit(1)).cast("long").alias("total_edits"))
    top = group_top_k(per_user, k, ["wiki"], "total_edits", "user")
    return top.select("wiki", "rank", "user", "total_edits")


def bot_flag_conflicts(events: DataFrame) -> DataFrame:
    """Known editors with at least one bot = true row and one bot = false row."""
    agg = (events.where(known_user().isNotNull())
                 .groupBy("user")
                 .agg(F.count_if(F.col("bot") == F.lit(True)).cast("long").alias("true_rows"),
                      F.count_if(F.col("bot") == F.lit(False)).cast("long").alias("false_rows"),
                      F.count_if(F.col("bot").isNull()).cast("long").alias("null_rows")))
    return agg.where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))
