"""Benchmark decontamination by winnowing, in DataFrame operations only.

Of the short word runs in every window, the one with the smallest hash is its fingerprint.
Equal windows choose the same run, so a benchmark window that occurs in a document shares
a fingerprint with it. Each shared fingerprint is extended word by word on both sides, and
counts only where the extended match covers a whole window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from wikipulse.llm.storage import stored

WINDOW_WORDS = 10
_RUN = 5
_SLOTS = 1 << 16
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leak_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z as a-z; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _NO_WORD), "")


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _run_hashes(words: Column, length: int | Column) -> Column:
    return F.transform(_positions(F.size(words) - length + 1), lambda i: F.xxhash64(F.slice(words, i, length)))


def _windows_smallest(runs: Column, span: int) -> Column:
    """The hashes that the text's windows choose, each once."""
    return F.array_distinct(F.transform(_positions(F.size(runs) - span + 1), lambda i: F.array_min(F.slice(runs, i, span))))


def _places(runs: Column, prints: Column) -> Column:
    """Hash (``print``) and place (``at``, from 1) of every run whose hash is among ``prints``."""
    found = F.transform(runs, lambda h, i: F.when(F.array_contains(prints, h), F.struct(h.alias("print"), (i + 1).alias("at"))))
    return F.when(F.size(prints) > 0, F.filter(found, lambda p: p.isNotNull()))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _extent(doc: str, at: str, item: str, item_at: str, step: int, most: int) -> Column:
    """How many words next to two places agree, going by ``step``, up to ``most``."""
    same = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda d: F.coalesce(
        F.get(doc, F.col(at) + step * d) == F.get(item, F.col(item_at) + step * d), F.lit(False)))
    stop = F.array_position(same, False)
    return F.when(stop == 0, most).otherwise(stop - 1).cast("int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_id`` (a hash of the text), ``n_words``, ``n_hit``
    and ``item_ids``, the benchmark items found in it as sorted strings.

    A window is ``window`` consecutive words of an item; an item with fewer words is one
    window, and one without words never occurs. Document words inside an occurring window
    are hit, also by items without an id, which ``item_ids`` leaves out. Null texts have no
    words. Rows that share an id, and other columns of either table, change nothing. ``window`` is at least 5.
    """
    # Two hashes tell rows apart, also where ids are null or repeated.
    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("row_id"), F.xxhash64("text").alias("text_id"), "text")
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), leak_words(F.col("text")).alias("item"))
                   .where("size(item) > 0").distinct(), "items")
    words = rows.select("row_id", "text_id", leak_words(F.col("text")).alias("words"))
    key = ["row_id", "text_id"]
    lengths = [r[0] for r in items.where(F.size("item") < window).select(F.size("item")).distinct().collect()]
    side, span = window - _RUN, window - _RUN + 1
    chosen = _with(_run_hashes(F.col("item"), _RUN), lambda runs: _places(runs, _windows_smallest(runs, span)))
    whole = items.where(F.size("item") >= window).select("item_id", "item", F.explode(chosen).alias("p"), F.lit(_RUN).alias("length"))
    for length in lengths:
        whole = whole.union(items.where(F.size("item") == length).select("item_id", "item", F.struct(F.xxhash64("item"), F.lit(1)), F.lit(length)))
    whole = stored(whole.select("item_id", "item", "length", "p.print", F.col("p.at").alias("item_at")), "prints")
    # One byte for each possible end of a hash tells whether the benchmark has any such hash.
    table = bytearray(_SLOTS)
    for row in whole.select(F.col("print").bitwiseAND(_SLOTS - 1).alias("slot")).distinct().collect():
        table[row["slot"]] = 1

    def in_benchmark(h: Column) -> Column:
        return F.substring(F.lit(table), h.bitwiseAND(_SLOTS - 1).cast("int") + 1, F.lit(1)) == F.lit(bytearray(b"\1"))

    def excerpts(length: int, short: bool) -> DataFrame:
        """Each run of the documents that the benchmark may hold, with the words around it, so that
        no text is read again."""
        def excerpt(p: Column) -> Column:
            start = F.greatest(F.lit(1), p["at"] - side)
            return F.struct(p["print"].alias("print"), p["at"].alias("at"), start.alias("from"), F.slice("words", start, F.lit(window + side)).alias("near"))

        def places(runs: Column) -> Column:
            prints = F.array_distinct(runs) if short else _windows_smallest(runs, span)
            return _with(F.filter(prints, in_benchmark), lambda known: _places(runs, known))

        found = F.transform(_with(_run_hashes(F.col("words"), length), places), excerpt)
        # A plain explode would first filter by the size of ``found`` and so compute it again; the
        # row that this one gives for a text without any run joins with nothing.
        return words.select(*key, F.lit(length).alias("length"), F.explode_outer(found).alias("p")).select(*key, "length", "p.*")

    found = excerpts(_RUN, False)
    for length in lengths:
        found = found.union(excerpts(length, True))
    # The benchmark's side doesn't grow with the documents.
    places = found.join(whole, ["print", "length"])
    # Zero-based places of the shared run in the excerpt and in the item.
    places = (places.withColumn("p", F.col("at") - F.col("from")).withColumn("q", F.col("item_at") - 1)
              .withColumn("p0", F.col("p") - 1).withColumn("q0", F.col("q") - 1))
    places = (places.withColumn("left", _extent("near", "p0", "item", "q0", -1, side))
              .withColumn("right", _extent("near", "p", "item", "q", 1, window))
              .where(F.col("left") + F.col("right") >= F.least(F.lit(window), F.size("item")))
              .select(*key, "item_id", F.sequence(F.col("at") - F.col("left"), F.col("at") + F.col("right") - 1).alias("hit")))
    total = places.groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).alias("n_hit"))
    count = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), ""))
    return (rows.select("doc_id", *key, count.cast("long").alias("n_words")).join(total, key, "left")
            .select("doc_id", "text_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def whole_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The items of at least ``window`` words. Shorter ones, such as "yes", also occur in
    documents that have nothing to do with the benchmark."""
    return benchmark.where(F.size(leak_words(F.col("text"))) >= window)


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; all columns stay."""
    leaked = find_leaks(docs, benchmark, window).where("n_hit > 0").select(F.xxhash64("doc_id").alias("row_id"), "text_id").distinct()
    return docs.join(leaked, (F.xxhash64(docs["doc_id"]) == leaked["row_id"]) & (F.xxhash64(docs["text"]) == leaked["text_id"]), "left_anti")
