"""Near copies by word-shingle Jaccard similarity, matched by equal parts of their sets.

Two sets that are similar enough differ in a limited number of shingles. Dealt by hash into
more parts than that, they agree in some whole parts. A part holds several shingles, so texts
that merely share words or a phrase have hardly any part in common, however large the corpus.

Equal sets form one class and are compared once. Within a part's list, classes are compared
with a hub, the class that has the most company in its lists. In a group of near copies that
is the text they derive from, so this already connects large groups.

What is still apart is told by how it differs from its hub. Two sets that link, one of which
doesn't link with the hub, share many of these differences. They are matched by a prefix of
them, what the hub lacks first and of that the rarest. So texts that merely hold the same passage
don't meet in it, however many they are, and no group is expanded into all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wikipulse.llm.components import components
from wikipulse.llm.storage import discard, stored
from wikipulse.llm.words import mix, ngram_hashes, split_words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
_MATCHES = 4
_SHARED_PARTS = 3
_ROWS = 1 << 17
#: Shingles that make up at least one in this many of all changes, so there are no more of them
#: than that. Their counts go to every task.
_FREQUENT = 1 << 20


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending. A shorter text is one shingle."""
    for chunk in split_words(texts, lower=True):
        hashes = ngram_hashes(chunk.hash, words)
        for a, b in zip(chunk.offset[:-1], chunk.offset[1:], strict=True):
            if b - a >= words:
                yield np.unique(hashes[a:b - words + 1])
            else:
                yield ngram_hashes(chunk.hash[a:b], b - a) if b > a else hashes[:0]


def _node(members: np.ndarray) -> int | None:
    """The number of a set's class."""
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "big", signed=True) if len(members) else None


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size and class of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(members), _node(members)) for members in _sets(batch.column(2), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([n for n, _ in found], pa.int64()), pa.array([node for _, node in found], pa.int64())],
                names=["doc_id", "text_id", "n_shingles", "node"])

    fields = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    id_type = fields.schema["doc_id"].dataType.simpleString()
    return fields.mapInArrow(run, f"doc_id {id_type}, text_id long, n_shingles long, node long")


@cache
def _parts(band: int, percent: int) -> tuple[int, int]:
    """Into how many parts the sets of a size band and the one below are dealt, and in how many
    of them two sets that link agree at least. No parts if only equal sets link."""
    ratio = 100 / (percent - 0.5)
    largest, smallest = int(ratio ** (band + 1)) + 1, ratio ** (band - 1)
    most = (100 - percent) * 2 * largest // (100 + percent)
    if not most:
        return 0, 0
    equal = _SHARED_PARTS
    for _ in range(2):  # leave room for parts that are empty in both
        empty = (most + equal) * math.exp(-smallest / (most + equal))
        equal = _SHARED_PARTS + int(empty + 3 * math.sqrt(empty))
    return most + equal, equal


def _part_keys(members: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of a set's parts, and how many of them any other set that links shares at least.

    Sets that may link are at most one size band apart, so each is dealt for its own band and
    the next. Empty parts have no hash; sets with too many of them share one instead."""
    band = int(math.log(len(members)) / math.log(100 / (percent - 0.5)))
    keys, asked = [], []
    for level in (band, band + 1):
        parts, equal = _parts(level, percent)
        if parts:
            total = np.zeros(parts + 1, np.uint64)
            np.add.at(total, (members % np.uint64(parts)).astype(np.int64), members)
            filled = np.flatnonzero(total)
            asked.append(max(1, equal - (parts - len(filled))))
            if parts - len(filled) >= equal:
                filled = np.append(filled, parts)
            keys.append(mix(total[filled] + mix((filled + (level << 32)).astype(np.uint64))))
    return (np.concatenate(keys), min(asked)) if keys else (members[:0], 0)


def _shared_parts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The parts that different classes have in common: ``part``, ``node`` and ``asked``."""
    rounds = -(-(100 - percent) // 10)  # parts grow with the differences allowed

    def keys(turn: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen, rows, n = set(), [], 0
                for members in _sets(batch.column(0), words):
                    node = _node(members)
                    if node is None or node in seen:
                        continue
                    seen.add(node)
                    found, asked = _part_keys(members, percent)
                    found = found[found % np.uint64(rounds) == turn]
                    rows.append((found.view(np.int64), np.full(len(found), node), np.full(len(found), asked, np.int32)))
                    n += len(found)
                    if n >= _ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=["part", "node", "asked"])
                        rows, n = [], 0
                if n:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=["part", "node", "asked"])

        one = Window.partitionBy("part")
        return (docs.select("text").mapInArrow(run, "part long, node long, asked int")
                .withColumn("x", F.min("node").over(one)).withColumn("y", F.max("node").over(one)).where("x != y")
                .select("part", "node", "asked").distinct())

    # One share of the parts at a time: their rows take room on disk while they are sorted.
    shares = [stored(keys(turn), "parts") for turn in range(rounds)]
    every = reduce(DataFrame.union, shares)
    enough = every.groupBy("node").agg(F.count("*").alias("n"), F.first("asked").alias("asked")).where("n >= asked").select("node")
    found = stored(every.select("part", "node").join(enough, "node"), "parts")
    discard(*shares)
    return found


def _stars(parts: DataFrame) -> DataFrame:
    """Each class ``b`` with the hubs ``a`` of its parts, and whether a third class is there."""
    company = parts.join(parts.groupBy("part").agg(F.count("*").alias("n")), "part").groupBy("node").agg(F.sum("n").alias("company"))
    hubs = (parts.join(company, "node").groupBy("part").agg(F.max(F.struct("company", "node")).alias("hub"), F.count("*").alias("n"))
            .select("part", F.col("hub.node").alias("a"), (F.col("n") > 2).alias("crowded")))
    return parts.join(hubs, "part").where("node != a").groupBy("a", F.col("node").alias("b")).agg(F.max("crowded").alias("crowded"))


def _with_texts(pairs: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs with a text of their classes ``a`` and ``b``. Texts take less room than their sets.

    ``a`` is joined last: a hub's text is shuffled once, not once per pair, and its pairs
    follow each other."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = signed.join(nodes, "node").groupBy("node").agg(_smallest_id()).select("node", "first.doc_id", "first.text_id")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    texts = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_id"] == wanted["text_id"]))
    # Rows that share id and text all stand for their class.
    texts = texts.select("node", "text").dropDuplicates(["node"])
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b", *[c for c in pairs.columns if c not in ("a", "b")]))


def _both_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sets of each row's two texts; that of ``a`` is made once for rows that follow each other."""
    a = batch.column(0).to_numpy()
    new = np.ones(len(a), bool)
    new[1:] = a[1:] != a[:-1]
    firsts = _sets(batch.column(2).filter(pa.array(new)), words)
    first = None
    for changed, second in zip(new, _sets(batch.column(3), words), strict=True):
        first = next(firsts) if changed else first
        yield first, second


def _verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in _both_sets(batch, words):
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return _with_texts(pairs, signed, docs).mapInArrow(compare, "a long, b long").distinct()


def _differences(stars: DataFrame, signed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per pair of a hub ``a`` and a class ``b``: whether they link, in how many shingles they
    differ, these ``changes``, and how many of the first ``reach`` a partner has to share.

    The ``n_own`` shingles that the hub lacks come first. ``reach`` is as far as any possible
    partner may need. It asks for more matches if the hub lacks enough shingles
    to fill it: those are rare among the hub's other classes and cost few candidates. There are no
    changes for pairs that aren't ``crowded``: no third class shares a part with both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for crowded, (hub, members) in zip(batch.column(4).to_pylist(), _both_sets(batch, words), strict=True):
                own = np.setdiff1d(members, hub, assume_unique=True)
                lost = np.setdiff1d(hub, members, assume_unique=True)
                size, differing = len(members), len(own) + len(lost)
                both = size - len(own)
                linked = 100 * both >= percent * (size + len(lost))
                if not crowded:
                    rows.append((linked, size, differing, 0, 0, 0, members[:0].view(np.int64)))
                    continue
                # The most shingles in which a partner, at most size * 100 / percent large, may differ.
                most = (100 - percent) * (size + 100 * size // percent) // (100 + percent)
                common = max(1, differing - most)
                if linked:  # then the partner doesn't link with the hub
                    common = max(common, -(-((100 + percent) * differing - (100 - percent) * (size - len(hub))) // (200 + 2 * percent)))
                matches = min(_MATCHES, max(1, len(own) - most // 2))
                rows.append((linked, size, differing, matches, max(0, differing - common + matches), len(own), np.concatenate([own, lost]).view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = (pa.bool_(), *[pa.int64()] * 5, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns, types)],
                                             names=["hub", "node", "linked", "size", "differing", "matches", "reach", "n_own", "changes"])

    return _with_texts(stars, signed, docs).mapInArrow(
        run, "hub long, node long, linked boolean, size long, differing long, matches long, reach long, n_own long, changes array<long>")


def _rarest_first(differences: DataFrame) -> DataFrame:
    """``differences`` with the ``prefix`` of each row's changes in place of them all.

    Of what the hub lacks, shingles that few classes have come first. A passage that many texts
    hold comes last, so these texts are candidates only if little else tells them apart."""
    own = differences.select(F.explode(F.expr("slice(changes, 1, CAST(n_own AS INT))")).alias("shingle"))
    total = differences.agg(F.coalesce(F.sum("n_own"), F.lit(0))).first()[0]
    frequent = own.groupBy("shingle").agg(F.count("*").alias("n")).where((F.col("n") > 1) & (F.col("n") * _FREQUENT > total)).orderBy("shingle").toArrow()
    shared = differences.sparkSession.sparkContext.broadcast((frequent["shingle"].to_numpy(), frequent["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = shared.value
        for batch in batches:
            for rows in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                prefixes = []
                for reach, n_own, changes in zip(rows["reach"].to_numpy(), rows["n_own"].to_numpy(), rows["changes"], strict=True):
                    changes = changes.values.to_numpy()
                    own = changes[:n_own]
                    if len(shingles) and n_own:
                        at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                        own = own[np.argsort(np.where(shingles[at] == own, counts[at], 1), kind="stable")]
                    prefixes.append(np.concatenate([own, changes[n_own:]])[:reach])
                yield pa.RecordBatch.from_arrays([*rows.columns[:6], pa.array(prefixes, pa.list_(pa.int64()))], names=[*rows.schema.names[:6], "prefix"])

    return differences.mapInArrow(run, "hub long, node long, linked boolean, size long, differing long, matches long, prefix array<long>")


def _sharing_changes(differences: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different groups that share enough of their differences from a hub."""
    rows = (differences.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .select("*", F.posexplode("prefix").alias("place", "shingle")).drop("prefix"))
    far = rows.where("not linked").select("hub", "shingle", *[F.col(c).alias(f"{c}_a") for c in rows.columns if c not in ("hub", "shingle")])
    apart = F.expr(f"({100 - percent} * (size + size_a)) div {100 + percent}")
    common = F.greatest(F.lit(1), F.expr("(differing + differing_a + 1 - apart) div 2"))
    return (far.join(rows, ["hub", "shingle"])
            .where("component != component_a and (linked or node_a < node)")
            .where(100 * F.least("size", "size_a") >= percent * F.greatest("size", "size_a"))
            .withColumn("apart", apart).withColumn("common", common).withColumn("asked", F.least("matches", "matches_a", "common"))
            .where("place < differing - common + asked and place_a < differing_a - common + asked")
            .groupBy("hub", F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b"))
            .agg(F.count("*").alias("n"), F.first("asked").alias("asked")).where("n >= asked").select("a", "b").distinct())


def _smallest_id() -> F.Column:
    """The row with the smallest ``doc_id``, one without an id only if no other has any."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to, and ``text_id``, a hash of the text.

    Words lie between ASCII white space and A-Z count as a-z. Two documents link when their
    sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` / 100.
    A text with fewer words is one shingle; one without words, or null, links with nothing.
    Repeated rows and ids stay separate rows. ``component_id`` is null if no row of the group
    has an id. Other columns are ignored.
    """
    return _grouped(docs, words, percent).drop("component")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_copy_groups`` with ``component``, which tells groups apart whatever their ids.

    It is null for texts without words."""
    signed = stored(_signatures(docs, words), "signatures")
    parts = _shared_parts(docs, words, percent)
    stars = stored(_stars(parts), "candidates")
    discard(parts)
    differences = stored(_differences(stars, signed, docs, words, percent), "differences")
    discard(stars)
    links = differences.where("linked").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    groups = components(links)
    prefixes = stored(_rarest_first(differences), "differences")
    crossing = stored(_sharing_changes(prefixes, groups, percent), "candidates")
    more = stored(_verified(crossing, signed, docs, words, percent), "links")
    discard(prefixes, crossing)
    if not more.isEmpty():
        groups = components(links.union(more))
    discard(differences, more)
    named = signed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "text_id", "component"))


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest ``doc_id`` stays.

    Texts without words are no copies of each other and stay; rows with both the same id and
    the same text count as one. Different texts under one id, or without any, are told apart.
    """
    wordless = F.when(F.col("component").isNull(), F.struct("doc_id", "text_id")).alias("wordless")
    first = _grouped(docs, words, percent).groupBy("component", wordless).agg(_smallest_id())
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64("doc_id").alias("row_id"), F.xxhash64("text").alias("text_id"))
    kept = first.select(F.xxhash64("first.doc_id").alias("row_id"), F.col("first.text_id").alias("text_id")).distinct()
    return rows.join(kept, ["row_id", "text_id"], "left_semi").dropDuplicates(["row_id", "text_id"]).select("row.*")
