"""Retention: how many newly seen editors come back on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.operators.editors import known_user
from wikipulse.operators.trends import usable


def editor_retention(events: DataFrame) -> DataFrame:
    """Per wiki, the editors first seen on ``first_day`` and how many of them were active on ``day``.

    Days count from 1970-01-01 UTC. Rows flagged as bots and rows without a user are left out.
    An editor has one row per wiki and day before anything is put in order.
    """
    people = usable(events).where(known_user().isNotNull() & ~F.coalesce("bot", F.lit(False)))
    active = people.select("wiki", "user", F.expr("timestamp div 86400").alias("day")).distinct()
    seen = active.withColumn("first_day", F.min("day").over(Window.partitionBy("wiki", "user")))
    counts = seen.groupBy("wiki", "first_day", "day").agg(F.count(F.lit(1)).alias("returned"))
    later = F.col("day") - F.col("first_day")
    newcomers = F.max(F.when(later == 0, F.col("returned"))).over(Window.partitionBy("wiki", "first_day"))
    return counts.select("wiki", "first_day", later.alias("days_later"), newcomers.alias("newcomers"), "returned")
