"""Deterministic leaderboard ordering, top-k and display positions.

Ties are broken on the keys ascending with NULL last; Spark compares strings by UTF-8
bytes, which is code-point order. ``orderBy(...).limit(k)`` plans as a per-partition
top-k (``TakeOrderedAndProject``), so no global sort happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leader_order(metric: str, *keys: str) -> list[Column]:
    """Metric descending, then each key ascending with NULL last."""
    return [F.col(metric).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, k: int | None, metric: str, *keys: str) -> DataFrame:
    """The first ``k`` rows in leader order (all rows, sorted, when ``k`` is None)."""
    ordered = df.orderBy(*leader_order(metric, *keys))
    return ordered if k is None else ordered.limit(k)


def with_position(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Add a 1-based position over the whole frame; for small frames such as a top-k."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_percent_of_leader(df: DataFrame, metric: str, name: str = "pct") -> DataFrame:
    """Each value as a whole percentage of the largest, in exact integer arithmetic, at least 1.

    For small frames such as a top-k; integer division gives 29 for 290 of 1,000.
    """
    with_leader = df.withColumn("_leader", F.max(metric).over(Window.partitionBy()))
    pct = F.expr(f"greatest(`{metric}` * 100 div nullif(_leader, 0), 1)")
    return with_leader.withColumn(name, pct.cast("int")).drop("_leader")


def group_top_k(df: DataFrame, k: int, group: list[str], metric: str, *keys: str,
                rank_name: str = "rank") -> DataFrame:
    """Top ``k`` rows per group with a 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial per-partition group limit before the
    shuffle, so a hot group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*leader_order(metric, *keys))
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))
