"""How far the live trending board could be trusted while events were still on their way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.joins import measured
from wikipulse.functions.ordering import group_top_k
from wikipulse.functions.time import MINUTE, minute_floor, next_minute_after
from wikipulse.operators.trends import K, PAIR, SIZE, usable


def live_board_accuracy(events: DataFrame, size: int = SIZE, k: int = K) -> DataFrame:
    """Per minute ``as_of``: the events of the ``size`` seconds before it, those that had
    arrived by then, the pages on the final board and those that the live board missed.

    ``events`` has the column ``arrived_at``. Events are first counted per page, minute and
    the number of boards they came too late for; boards are added up from these counts.
    """
    boards = size // MINUTE
    minute = minute_floor(F.col("timestamp"))
    # The first board whose time lies after the arrival, counted from the event's own minute.
    first = F.floor((next_minute_after(F.unix_seconds("arrived_at")) - minute) / MINUTE)
    late = F.least(F.greatest(first, F.lit(1)), F.lit(boards + 1))
    counts = usable(events).groupBy(*PAIR, minute.alias("minute"), late.alias("first")).agg(F.count(F.lit(1)).alias("n"))
    steps = counts.select("*", F.explode(F.sequence(F.lit(1), F.lit(boards))).alias("i"))
    pages = measured(steps.groupBy((F.col("minute") + F.col("i") * MINUTE).alias("as_of"), *PAIR).agg(
        F.sum("n").alias("edits"), F.sum(F.when(F.col("i") >= F.col("first"), F.col("n")).otherwise(0)).alias("seen_edits")))

    final = group_top_k(pages, k, ["as_of"], "edits", *PAIR).select("as_of", *PAIR, F.lit(1).alias("final"), F.lit(0).alias("live"))
    live = group_top_k(pages.where("seen_edits > 0"), k, ["as_of"], "seen_edits", *PAIR).select("as_of", *PAIR, F.lit(0), F.lit(1))
    listed = final.union(live).groupBy("as_of", *PAIR).agg(F.max("final").alias("final"), F.max("live").alias("live"))
    missed = listed.groupBy("as_of").agg(F.sum("final").cast("int").alias("pages"), F.sum(F.expr("final * (1 - live)")).cast("int").alias("missed_pages"))
    totals = pages.groupBy("as_of").agg(F.sum("edits").alias("edits"), F.sum("seen_edits").alias("seen_edits"))
    return totals.join(missed, "as_of").select("as_of", "edits", "seen_edits", "pages", "missed_pages")
