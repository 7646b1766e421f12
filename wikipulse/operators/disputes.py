"""Disputes: pages on which two editors keep following each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.operators.editors import known_user
from wikipulse.operators.trends import PAIR, usable

DAY = 86400
TURNS = 4


def _turns(runs: DataFrame, within: list, gap: int) -> DataFrame:
    """Neighbouring runs of edits by one user joined, unless more than ``gap`` seconds lie between."""
    order = Window.partitionBy(*within).orderBy("started_at", "user")
    same = (F.lag("user").over(order) == F.col("user")) & (F.col("started_at") - F.lag("ended_at").over(order) <= gap) & ~F.col("cut")
    numbered = runs.withColumn("turn", F.sum(F.when(same, 0).otherwise(1)).over(order))
    return numbered.groupBy(*within, "turn", "user").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("edits").alias("edits"), F.max("cut").alias("cut")).drop("turn")


def _near_disputes(runs: DataFrame, within: list, turns: int) -> DataFrame:
    """``runs`` without turns that can't be one of ``turns`` taken by two users; ``cut`` marks those
    that follow a missing one. Turns near either end stay, since what lies beyond it may count."""
    order = Window.partitionBy(*within).orderBy("started_at", "user")
    ended = F.lit(True)
    for k in range(turns - 2):
        ended = ended & (F.lag("user", k).over(order) == F.lag("user", k + 2).over(order))
    edge = F.lag("started_at", turns).over(order).isNull() | F.lead("started_at", turns).over(order).isNull()
    marked = runs.withColumns({"ended": F.coalesce(ended, F.lit(False)), "edge": edge})
    marked = marked.withColumn("stays", F.col("edge") | F.max("ended").over(order.rowsBetween(0, turns - 1)))
    return marked.withColumn("cut", ~F.lag("stays", 1, True).over(order)).where("stays").drop("ended", "edge", "stays")


def edit_wars(events: DataFrame, turns: int = TURNS, gap: int = DAY) -> DataFrame:
    """Stretches of a page's edits by exactly two users who take at least ``turns`` turns.

    A stretch can't be extended at either end, and no two neighbouring edits lie more than
    ``gap`` seconds apart. Its last turn may open the next one. Repeated rows are one edit.

    Edits are joined to turns per page and day first, and turns amid many users are dropped
    there. So a busy page's days are spread over tasks, and only what may belong to a dispute
    is put in order as a whole.
    """
    named = known_user().isNotNull() & (F.col("wiki") != "") & (F.col("title") != "")
    edits = usable(events).where((F.col("type") == "edit") & named).select(*PAIR, "user", F.col("timestamp").alias("started_at"), F.expr(f"timestamp div {DAY}").alias("day"))
    # Each of these shares is sorted several times: they stay as many as the session allows.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = edits.repartition(tasks, *PAIR, "day").distinct()
    edits = edits.withColumns({"ended_at": F.col("started_at"), "edits": F.lit(1).cast("long"), "cut": F.lit(False)})
    daily = _near_disputes(_turns(edits, [*PAIR, "day"], gap), [*PAIR, "day"], turns).drop("day").repartition(tasks, *PAIR)
    page = Window.partitionBy(*PAIR).orderBy("started_at", "user").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    enough = daily.withColumn("n", F.count(F.lit(1)).over(page)).where(F.col("n") >= turns).drop("n")
    runs = _turns(enough, [*PAIR], gap)

    order = Window.partitionBy(*PAIR).orderBy("started_at", "user")
    follows = runs.withColumns({
        "follows": F.coalesce(F.col("started_at") - F.lag("ended_at").over(order) <= gap, F.lit(False)) & ~F.col("cut"),
        "before": F.lag(F.struct("started_at", "user", "edits")).over(order),
        "one_before": F.lag("user", 2).over(order)})
    # A turn goes on with the stretch if the same user had the turn before the last.
    goes_on = F.col("follows") & F.lag("follows").over(order) & (F.col("one_before") == F.col("user"))
    numbered = follows.withColumn("stretch", F.sum(F.when(goes_on, 0).otherwise(1)).over(order)).where("follows")
    stretches = numbered.groupBy(*PAIR, "stretch").agg(
        F.min(F.struct("started_at", "user", "before")).alias("second"), F.max("ended_at").alias("ended_at"),
        (F.count(F.lit(1)) + 1).alias("turns"), F.sum("edits").alias("edits"))
    return stretches.where(F.col("turns") >= turns).select(
        *PAIR, F.col("second.before.started_at").alias("started_at"), "ended_at", F.col("second.before.user").alias("first_user"),
        F.col("second.user").alias("second_user"), "turns", (F.col("edits") + F.col("second.before.edits")).alias("edits"))
