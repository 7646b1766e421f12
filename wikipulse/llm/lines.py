"""Removal of repeated and nearly repeated lines, in DataFrame operations only.

Two lines are nearly equal when one word inserted, deleted or replaced turns one into the
other. Every line emits a key for itself and one for each of its variants with a word
left out. Nearly equal lines share a key in one of two ways: both without the word at
the same place, or one of them whole. So the earliest line of a key serves for all
its lines, without pairing them, and the pair found is then verified word by word.

Lines that are nearly equal also agree in their first or their last half. Only lines that
share such a half with another emit variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wikipulse.llm.storage import stored

#: Shorter lines are removed only when they are repeated exactly: one word in five is the
#: most that nearly equal lines differ in.
NEAR_WORDS = 5
_WORD = r"[^\x20\x09-\x0D]"
_PLACE = ["row_id", "text_id", "line"]


def _lines(text: Column) -> Column:
    """Lines of a text, with a space for every other ASCII white space."""
    for c in "\t\v\f\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.split(text, "\n")


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def _half_keys(words: Column, count: Column) -> Column:
    """Keys of both halves, for partners of up to as many words and of up to one more."""
    keys = []
    for longer in (count, count + 1):
        half = F.floor(longer / 2).cast("int")
        keys += [F.xxhash64(F.lit("start"), longer, F.slice(words, F.lit(1), half)),
                 F.xxhash64(F.lit("end"), longer, F.slice(words, count - half + 1, half))]
    return F.array(*keys)


def _without_a_word(suspects: DataFrame) -> DataFrame:
    """Rows (``key``, ``role``, place): every line whole and without each of its words.

    The hash of a word sequence is the exclusive or of its words' hashes with their places.
    That of a variant follows from the words before the gap and the words after it, moved
    up by one, so a line costs time in proportion to its length.
    """
    line = Window.partitionBy(*_PLACE)
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    words = (suspects.select("first", *_PLACE, F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
             .withColumn("here", F.xxhash64("word", "i")).withColumn("moved", F.xxhash64("word", F.col("i") - 1)))
    words = (words.withColumn("start", F.coalesce(F.bit_xor(F.col("here").bitwiseXOR(F.col("moved"))).over(before), F.lit(0)))
             .withColumn("all_moved", F.bit_xor("moved").over(line)).withColumn("whole", F.bit_xor("here").over(line))
             .withColumn("rest", F.col("start").bitwiseXOR(F.col("all_moved")).bitwiseXOR(F.col("moved"))))
    keys = F.array(F.struct(F.xxhash64(F.lit("replaced"), "rest", "i", "n").alias("key"), F.lit("replaced").alias("role")),
                   F.struct(F.xxhash64("rest", F.col("n") - 1).alias("key"), F.lit("shortened").alias("role")),
                   F.struct(F.when(F.col("i") == 0, F.xxhash64("whole", "n")).alias("key"), F.lit("whole").alias("role")))
    return words.select("first", F.explode(keys).alias("k")).select("first", "k.*").where("key IS NOT NULL")


def _one_edit(a: str, b: str) -> Column:
    """Whether at most one inserted, deleted or replaced word tells the word arrays apart."""
    def agreeing(x: Column, y: Column) -> Column:
        stop = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(stop == 0, F.least(F.size(x), F.size(y))).otherwise(stop - 1)
    longer = F.greatest(F.size(a), F.size(b))
    return agreeing(F.col(a), F.col(b)) + agreeing(F.reverse(a), F.reverse(b)) >= longer - 1


def remove_repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """``docs`` with every line kept only where it, or a nearly equal one, occurs first.

    Lines are ordered by ``doc_id`` (null first), a hash of the text, and their place in it.
    A line goes if an earlier line of any document has the same words, or has one word
    inserted, deleted or replaced and both have at least ``near_words`` words; this is judged on the
    given lines. Words lie between ASCII white space. Blank lines stay. A document whose
    lines with words all go is dropped; documents without words, or with a null text, stay.
    Rows with both the same id and the same text count as one document and stay or go
    together. All columns pass through.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(_lines(F.col("text"))).alias("line", "value"))
             .select("doc_id", "text_id", "line", _words(F.col("value")).alias("words")).where(F.size("words") > 0))
    size = F.size("words")
    halves = F.when(size >= near_words, _half_keys(F.col("words"), size))
    firsts = (lines.select(F.xxhash64("words").alias("k"), F.xxhash64(F.lit(1), "words").alias("l"),
                           F.struct("doc_id", "text_id", "line").alias("first"), halves.alias("halves"))
              .groupBy("k", "l").agg(F.min("first").alias("first"), F.first("halves").alias("halves")).select("first", "halves"))
    firsts = stored(firsts, "first-lines")
    halved = firsts.select("first", F.explode("halves").alias("half"))
    shared = halved.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = halved.join(shared, "half", "left_semi").select("first").distinct()

    def by_document(places: DataFrame, name: str) -> DataFrame:
        return places.groupBy(F.xxhash64("first.doc_id").alias("row_id"), F.col("first.text_id").alias("text_id")).agg(F.collect_set("first.line").alias(name))

    ids = [F.xxhash64("doc_id").alias("row_id"), F.xxhash64("text").alias("text_id")]
    suspects = (docs.select("doc_id", "text", *ids).join(by_document(wanted, "wanted"), ["row_id", "text_id"])
                .select("doc_id", "row_id", "text_id", _lines(F.col("text")).alias("all"), F.explode("wanted").alias("line"))
                .select("row_id", "text_id", "line", F.struct("doc_id", "text_id", "line").alias("first"), _words(F.get("all", F.col("line"))).alias("words"))
                .dropDuplicates(_PLACE))
    suspects = stored(suspects, "suspect-lines")
    keys = _without_a_word(suspects.repartition(*_PLACE))
    earliest = keys.groupBy("key").agg(*[F.min(F.when(F.col("role") == r, F.col("first"))).alias(r) for r in ("replaced", "shortened", "whole")],
                                       F.count("*").alias("n")).where("n > 1").drop("n")
    partner = (F.when(F.col("role") == "replaced", F.col("replaced")).when(F.col("role") == "whole", F.col("shortened")).otherwise(F.col("whole")))
    pairs = keys.join(earliest, "key").select("first", partner.alias("other")).where("other < first").distinct()
    texts_of = suspects.select("first", "words")
    near = (pairs.join(texts_of, "first").join(texts_of.toDF("other", "other_words"), "other")
            .where(_one_edit("words", "other_words")).select("first").distinct())
    stay = by_document(firsts.select("first").join(near, "first", "left_anti"), "stay")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *ids)
    text = F.col("row.text")
    kept = F.concat_ws("\n", F.filter(F.transform(F.split(text, "\n"), lambda v, i: F.when(
        F.array_contains(F.coalesce("stay", F.array().cast("array<int>")), i) | ~v.rlike(_WORD), v)), lambda v: v.isNotNull()))
    wordless = F.coalesce(~text.rlike(_WORD), F.lit(True))
    return (rows.join(stay, ["row_id", "text_id"], "left").where(F.col("stay").isNotNull() | wordless)
            .select(*[F.when(wordless, text).otherwise(kept).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
