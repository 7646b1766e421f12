"""How the sources of each language differ in their words: an audit by count-level bitmaps.

For every source and every count, bits tell which terms occur that often. Terms are numbered and
kept in words of 64 bits. Joining two sources' bits with AND and counting what is left gives how many
terms have any two counts; each such cell adds its size times one divergence value. Terms that a
source lacks aren't stored: their cells follow from what the stored ones leave over.

All figures are integers. A share is 1 + floor(10**9 * (count + 2) / (N + 2 * V)), N being the
counts' sum and V the number of terms, and two shares p and q diverge by floor((p-q)**2 / (p+q)).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wikipulse.functions.ordering import group_top_k
from wikipulse.llm.storage import stored

DOCUMENTS = 10
TERMS = 10
_ENTRIES = 200_000
_PIECE = 1 << 20
_WORDS = 16
#: Letters and non-ASCII bytes stay, A-Z as a-z; every other byte ends a term.
_TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _pieces(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, about a megabyte at a time."""
    data = text.encode().translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: occurrences ``n`` and documents ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            rows = [(*group, term, n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.string()), *columns[3:]], names=["lang", "source", "term", "n", "docs"])

        counts, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for text, lang, source in zip(*batch.columns, strict=True):
                group, seen = (lang.as_py(), source.as_py()), set()
                for terms in _pieces(text.as_py()):
                    counts[group].update(terms)
                    seen.update(terms)
                documents[group].update(seen)
            if sum(map(len, counts.values())) >= _ENTRIES:
                yield table()
                counts.clear()
                documents.clear()
        if any(counts.values()):
            yield table()

    return (docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a count, in billionths."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(38,0)) * ({count} + 2)) div nullif({total} + 2 * {terms}, 0)")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _diverge(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shared_cells(levels: DataFrame) -> DataFrame:
    """Per two sources of a language, what their common terms add to the divergence that the
    sources would have if each lacked all terms of the other.

    ``levels`` has ``lang``, ``word``, ``source``, the share ``p`` of a count, that of an absent
    term (``none``) and the ``bits`` of the terms with that count."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by([("word", "ascending"), ("source", "ascending")])
        word, p, none = (table[c].to_numpy() for c in ("word", "p", "none"))
        bits = table["bits"].to_numpy().view(np.uint64)
        names = table["source"].combine_chunks().dictionary_encode()
        source = names.indices.to_numpy()
        sums = np.zeros((len(names.dictionary), len(names.dictionary)), np.int64)
        edges = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (source[1:] != source[:-1]), True])
        ends = np.searchsorted(word, word, "right")
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            # The levels of one source against those of all later ones in the same word of terms.
            rest = slice(b, ends[a])
            both = bits[a:b, None] & bits[None, rest]
            i, j = np.nonzero(both)
            x, y = i + a, j + b
            cell = _diverge(p[x], p[y]) - _diverge(p[x], none[y]) - _diverge(none[x], p[y]) + _diverge(none[x], none[y])
            np.add.at(sums, (source[x], source[y]), np.bitwise_count(both[i, j]).astype(np.int64) * cell)
        i, j = np.nonzero(sums)
        value = pa.array(np.concatenate([sums[i, j]] * 2))
        first, second = (names.dictionary.take(pa.array(np.concatenate(k))) for k in ((i, j), (j, i)))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()] * len(value), pa.string()), first, second, value], names=["lang", "source", "item", "shared"])

    block = F.floor(F.col("word") / _WORDS).alias("block")
    cells = levels.select("*", block).groupBy("lang", "block").applyInArrow(run, "lang string, source string, item string, shared long")
    return cells.groupBy("lang", "source", "item").agg(F.sum("shared").alias("shared"))


def audit_sources(docs: DataFrame, documents: int = DOCUMENTS, top: int = TERMS) -> DataFrame:
    """How far each source's words lie from those of the other sources of its language, and which
    words set it apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and non-ASCII characters with A-Z as a-z; those in at least
    ``documents`` documents of the language count. Part ``pair`` has every other source with the
    summed divergence of all terms, part ``term`` the ``top`` terms that are more frequent in the
    source than in its language. Null texts, languages and sources read as the empty string;
    repeated rows count each time, a source without any term is still compared, and other
    columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = stored(term_counts(texts), "terms")
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= documents)
    # Terms of like frequency share words of bits, so that a word has few levels.
    numbered = stored(terms.orderBy("lang", F.desc("lang_n"), "term").select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("number")), "kept-terms")
    counts = stored(counted.select("lang", "source", "term", "n").join(numbered, ["lang", "term"]), "kept-counts")
    langs = numbered.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("v"))
    groups = (texts.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "v"]).withColumn("none", share("0", "total", "v")))
    groups = stored(groups, "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "v"))
    bit = F.expr("shiftleft(1L, CAST(number & 63 AS INT))")
    levels = stored(shares.groupBy("lang", F.shiftright("number", 6).alias("word"), "source", "p", "none").agg(F.bit_or(bit).alias("bits")), "levels")
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    sizes = levels.groupBy("lang", "source", "p", "none").agg(F.sum(F.bit_count("bits")).alias("size"))
    alone = (sizes.join(others, "lang").where("source != item").groupBy("lang", "source", "item")
             .agg(F.sum(F.col("size") * (divergence("p", "other_none") - divergence("none", "other_none"))).alias("alone")))
    back = alone.select("lang", F.col("source").alias("item"), F.col("item").alias("source"), F.col("alone").alias("other_alone"))
    key = ["lang", "source", "item"]
    pairs = (groups.join(others, "lang").where("source != item").join(alone, key, "left").join(back, key, "left").join(shared_cells(levels), key, "left")
             .na.fill(0, ["alone", "other_alone", "shared"])
             .select(*key, (F.coalesce(F.col("v") * divergence("none", "other_none"), F.lit(0)) + F.col("alone") + F.col("other_alone") + F.col("shared")).alias("value")))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    apart = (shares.withColumn("q", share("lang_n", "lang_total", "v")).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), divergence("p", "q").alias("value")))
    apart = group_top_k(apart, top, ["lang", "source"], "value", "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(apart.withColumn("part", F.lit("term")).select(columns))
