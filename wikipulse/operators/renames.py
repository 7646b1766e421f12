"""Pages followed through their renames, so that a page keeps the history of all its titles.

A move takes a page from one title to another. Titles are reused and swapped, so a title
alone doesn't name a page: what counts is the first move away from the title after a given
place in time. Places are (seconds, entry id) pairs, so moves within a second keep their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.joins import measured

DAY = 86400
#: The place in time before every log entry of a second.
_FIRST = -(1 << 63)


def page_moves(page_log: DataFrame) -> DataFrame:
    """Each move once: ``entry_id``, ``wiki``, ``old_title``, ``new_title``, ``moved_at``.

    An entry received again is the same move, under its smallest id. Moves without a usable
    time, wiki or title, and moves to the same title, are left out."""
    named = [F.col(c).isNotNull() & (F.col(c) != "") for c in ("wiki", "title", "target")]
    moves = page_log.where((F.col("log_type") == "move") & (F.col("timestamp") > 0) & (F.col("title") != F.col("target"))
                           & named[0] & named[1] & named[2])
    same = [c for c in ("wiki", "title", "user", "log_type", "log_action", "target", "timestamp")]
    return moves.groupBy(*same).agg(F.min("entry_id").alias("entry_id")).select(
        "entry_id", "wiki", F.col("title").alias("old_title"), F.col("target").alias("new_title"), F.col("timestamp").alias("moved_at"))


def first_move_away(places: DataFrame, moves: DataFrame) -> DataFrame:
    """``places`` (``wiki``, ``title``, ``seconds``, ``entry`` and others) with ``next_move``, the id
    of the first move away from the title from that place on, or NULL.

    Places and moves are ordered within a day of a title, and days by one row each, so a hot
    title is spread over as many tasks as it has days. Both orders run backwards in time, so each
    row takes over what the one before it knows, instead of looking through all later ones.
    """
    away = F.struct("seconds", "entry")
    marks = moves.select("wiki", F.col("old_title").alias("title"), F.col("moved_at").alias("seconds"), F.col("entry_id").alias("entry"))
    day = F.floor(F.col("seconds") / DAY).alias("day")
    title = ["wiki", "title"]
    later_days = Window.partitionBy(*title).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    rows = places.select("*", day, F.lit(None).cast("struct<seconds:bigint,entry:bigint>").alias("away")).unionByName(
        marks.select("*", day, away.alias("away")), allowMissingColumns=True)
    within = Window.partitionBy(*title, "day").orderBy(F.desc("seconds"), F.desc("entry"), F.col("away").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("same_day", F.last("away", ignorenulls=True).over(within)).where("away IS NULL")
    # Days with a place but no move take part, so that each finds the next day with a move.
    days = (places.select(*title, day, F.lit(None).cast("struct<seconds:bigint,entry:bigint>").alias("away"))
            .union(marks.select(*title, day, away)).groupBy(*title, "day").agg(F.min("away").alias("away")))
    days = days.select(*title, "day", F.last("away", ignorenulls=True).over(later_days).alias("later"))
    return rows.join(days, [*title, "day"]).select(*places.columns, F.coalesce("same_day", "later").getField("entry").alias("next_move"))


def current_titles(moves: DataFrame) -> DataFrame:
    """``moves`` with ``current_title``, the title at which the moved page ended up.

    Every move points to the next one of its page. Each pass follows all pointers at once and
    so doubles their reach: a page moved a thousand times takes ten passes.
    """
    arrivals = moves.select("entry_id", "wiki", F.col("new_title").alias("title"), F.col("moved_at").alias("seconds"), F.col("entry_id").alias("entry"))
    links = measured(first_move_away(arrivals, moves).select("entry_id", F.col("title").alias("current_title"), "next_move"))
    while not links.where("next_move IS NOT NULL").isEmpty():
        ahead = links.select(F.col("entry_id").alias("next_move"), F.col("current_title").alias("ahead_title"), F.col("next_move").alias("ahead_move"))
        links = measured(links.join(ahead, "next_move", "left").select(
            "entry_id", F.coalesce("ahead_title", "current_title").alias("current_title"), F.col("ahead_move").alias("next_move")))
    return moves.join(links.select("entry_id", "current_title"), "entry_id")


def title_renames(page_log: DataFrame, events: DataFrame) -> DataFrame:
    """Per move, where its page is now, the events that belong to the move and those of the page.

    An event belongs to the first move away from its title at or after its own time.
    ``page_edits`` are all events of the wiki that end at ``current_title``, under any title.
    Only events under a title that some page left or holds are looked at; they are counted per
    title and second before anything is ordered.
    """
    moves = measured(page_moves(page_log))
    moves = measured(current_titles(moves))
    titles = measured(moves.select("wiki", F.explode(F.array("old_title", "current_title")).alias("title")).distinct())
    seconds = (events.where(F.col("timestamp") > 0).join(titles, ["wiki", "title"], "left_semi")
               .groupBy("wiki", "title", F.col("timestamp").alias("seconds")).agg(F.count(F.lit(1)).alias("n")))
    placed = first_move_away(seconds.withColumn("entry", F.lit(_FIRST)), moves)
    counted = measured(placed.groupBy("wiki", "title", "next_move").agg(F.sum("n").alias("n")))
    ends = moves.select(F.col("entry_id").alias("next_move"), F.col("current_title").alias("end_title"))
    pages = (counted.join(ends, "next_move", "left").groupBy("wiki", F.coalesce("end_title", "title").alias("current_title"))
             .agg(F.sum("n").alias("page_edits")))
    own = counted.groupBy(F.col("next_move").alias("entry_id")).agg(F.sum("n").alias("edits"))
    return moves.join(own, "entry_id", "left").join(pages, ["wiki", "current_title"], "left").select(
        "entry_id", "wiki", "old_title", "new_title", "moved_at", "current_title",
        F.coalesce("edits", F.lit(0)).cast("long").alias("edits"), F.coalesce("page_edits", F.lit(0)).cast("long").alias("page_edits"))
