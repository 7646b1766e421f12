"""The trending board replayed for every minute: when, how long and how high pages trended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.ordering import group_top_k
from wikipulse.functions.time import MINUTE
from wikipulse.operators.trends import K, PAIR, SIZE, usable


#: Seconds of windows of one page that are added up in one place.
SPAN = 3600
#: The pages of such a span are dealt to so many places, each of which has its own first pages.
PARTS = 16


def _page_windows(events: DataFrame, size: int) -> DataFrame:
    """Events per page in every window of ``size`` seconds that starts on a minute (``start``).

    An event goes to the hours in which its windows start, mostly one. There the windows are
    added up in place, so their rows, several per event, are never shuffled; there are more
    tasks in turn."""
    minute = F.floor(F.col("timestamp") / MINUTE) * MINUTE
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")) * (size // MINUTE)
    place = ["span", "part"]
    spans = F.sequence(F.floor((F.col("minute") - size + MINUTE) / SPAN), F.floor(F.col("minute") / SPAN))
    part = F.pmod(F.xxhash64(*PAIR), F.lit(PARTS)).alias("part")
    placed = events.select(*PAIR, part, minute.alias("minute")).select("*", F.explode(spans).alias("span")).repartition(tasks, *place)
    per_minute = placed.groupBy(*place, *PAIR, "minute").agg(F.count(F.lit(1)).alias("n"))
    starts = F.explode(F.sequence(F.col("minute") - size + MINUTE, F.col("minute"), F.lit(MINUTE)))
    return (per_minute.select(*place, *PAIR, "n", starts.alias("start")).where(F.floor(F.col("start") / SPAN) == F.col("span"))
            .groupBy(*place, *PAIR, "start").agg(F.sum("n").cast("long").alias("recent_edits")))


def minute_boards(events: DataFrame, size: int = SIZE, k: int = K) -> DataFrame:
    """The top ``k`` pages of the ``size`` seconds before every minute (``as_of``) that has any event.

    Counts are taken per minute first and added up per window. Each task keeps its own first
    ``k`` pages of a minute before the boards are put together."""
    counts = _page_windows(usable(events), size)
    counts = counts.select((F.col("start") + size).alias("as_of"), *PAIR, "recent_edits")
    return group_top_k(counts, k, ["as_of"], "recent_edits", *PAIR)


def trending_history(events: DataFrame, size: int = SIZE, k: int = K) -> DataFrame:
    """Per page that was ever on a board: on how many, from when to when, its best rank, its most
    recent edits and its longest unbroken stay in minutes."""
    boards = minute_boards(events, size, k)
    place = F.row_number().over(Window.partitionBy(*PAIR).orderBy("as_of"))
    stays = boards.withColumn("stay", F.col("as_of") - place * MINUTE).groupBy(*PAIR, "stay").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("best_rank"), F.max("recent_edits").alias("peak_edits"),
        F.min("as_of").alias("first_at"), F.max("as_of").alias("last_at"))
    return stays.groupBy(*PAIR).agg(
        F.sum("n").alias("minutes"), F.min("best_rank").alias("best_rank"), F.max("peak_edits").alias("peak_edits"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.max("n").alias("longest_run"))
