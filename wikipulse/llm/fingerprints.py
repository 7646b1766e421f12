"""Document fingerprints from closed syncmers, in DataFrame operations only.

A run of words is an anchor if the smallest hash among its inner word pairs belongs to its
first or last pair. This depends on the run alone, so an edit elsewhere in the text never
drops an anchor, and any three neighbouring runs hold one. A fingerprint is the list of all
anchors with their places, so every word of a text is part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_RUN = 5
#: Empty words before and after a text, so that the runs of a single word hold an anchor too.
_EDGE = _RUN - 2
_SPACE = r"[\x20\x09-\x0D]+"


def anchors(text: Column) -> Column:
    """All anchors of the text in their order: ``hash``, and ``at``, the place of the run's
    first word from 0. It is negative where the run begins before the text.

    A text without words, or null, has no anchors."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")
    edge = F.array_repeat(F.lit(""), _EDGE)

    def places(last: Column) -> Column:
        return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def of_pairs(pairs: Column) -> Column:
        def closed(i: Column) -> Column:
            return (F.least(F.get(pairs, i), F.get(pairs, i + _RUN - 2))
                    <= F.least(*[F.get(pairs, i + j) for j in range(1, _RUN - 2)]))
        return F.transform(F.filter(places(F.size(pairs) - _RUN + 1), closed), lambda i: F.struct(
            F.xxhash64(F.get(pairs, i), F.get(pairs, i + 2), F.get(pairs, i + _RUN - 2)).alias("hash"), (i - _EDGE).alias("at")))

    def of_words(words: Column) -> Column:
        return _with(F.transform(places(F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1))), of_pairs)

    return _with(_with(words, lambda w: F.when(F.size(w) > 0, F.concat(edge, w, edge)).otherwise(w)), of_words)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def as_text(found: Column) -> Column:
    """A fingerprint as a string: hash in hexadecimal:place, joined by spaces."""
    return F.concat_ws(" ", F.transform(found, lambda x: F.concat(F.lower(F.hex(x["hash"])), F.lit(":"), x["at"].cast("string"))))


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common, from 0 to 1.

    An anchor is common if both texts hold it with the same next anchor at the same offset, so
    a passage counts wherever it stands. Repetitions count once. Two texts without anchors are alike."""
    def placed(found: Column) -> Column:
        return F.transform(found, lambda x, i: F.xxhash64(
            x["hash"], F.get(found, i + 1)["hash"], F.get(found, i + 1)["at"] - x["at"]))

    def share(both: Column) -> Column:
        every = F.size(F.array_union(both["a"], both["b"]))
        return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(both["a"], both["b"])) / every)

    return _with(F.struct(placed(a).alias("a"), placed(b).alias("b")), share)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``text`` and ``next_text``, that of the next row in descending order
    of ``doc_id`` (null ids last). The last row is followed by the first. Rows that share an
    id are ordered by a hash of their text.

    Rows are dealt out by ranges of ids of about equal size, ordered within them, and joined
    at the ranges' ends, so no task sees all rows.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / (4 * partitions) for k in range(1, 4 * partitions)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] or []))
    part = F.coalesce(F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b <= F.col("doc_id"))), F.lit(-1)) if bounds else F.lit(0)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.xxhash64("text").alias("text_id"), F.when(F.col("doc_id").isNull(), -1).otherwise(part).alias("part"))
    top = rows.groupBy("part").agg(F.max_by("text", F.struct("doc_id", "text_id")).alias("text"))
    down = Window.orderBy(F.desc("part"))
    whole = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = top.select("part", F.coalesce(F.lead("text").over(down), F.first("text").over(whole)).alias("after"))
    inside = Window.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"), F.desc("text_id"))
    return (rows.select("*", F.lead("text").over(inside).alias("lead")).join(after, "part")
            .select("doc_id", "text", F.coalesce("lead", "after").alias("next_text")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how well they match.

    The edited copy ends, in place of its last half, with the start of the next row's text
    (see ``with_next_text``). Per row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the first fingerprint to the
    edited copy's (``near_edited``) and the next text's (``near_next``). A null text is empty.
    """
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    return (with_next_text(docs).withColumn("edited", edited)
            .select("doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    *[anchors(F.col(c)).alias(name) for c, name in (("text", "anchors"), ("next_text", "next_anchors"), ("edited", "edited_anchors"))])
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("anchors")).alias("fingerprint"),
                    as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
                    likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
                    likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next")))
