"""Document log-likelihoods under a recurrent language model learned from the corpus itself.

Token counts cover every training document and stay in Spark. The recurrent model
(``gated_model``) has outputs for the most frequent tokens and one for all others; what a rare
token costs among those follows from its count, so the probabilities of all tokens sum to one.

The model is trained where the data lies: each task improves its own copy on its share of the
documents, and the copies are averaged. Every training document is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from wikipulse.llm import gated_model as model
from wikipulse.llm.storage import stored

#: Rounds of training, after each of which the tasks' copies are averaged. Each document is read
#: in one of them.
ROUNDS = 2
#: Tokens that make up at least one in this many, so there are no more of them than that. Their
#: counts go to every task; those of the others are joined.
FREQUENT = 1 << 22
#: Whole documents are read together up to about this many bytes. The longer such a stretch is, the
#: less a few long documents in it are read by themselves at its end.
_CHUNK = 32 << 20
_BLOCK = 1024
#: Stands for the end of a document; no word holds a line break.
_END = b"\n"


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs between ASCII white space with A-Z as a-z, of all texts in a row, and how many each text has."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, ends = found.flatten(), np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False), dtype=np.int64)
    # White space at either end of a text leaves an empty word there.
    real = pc.greater(pc.binary_length(words), 0)
    kept = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int32)]
    return words.filter(real).cast(pa.binary()), np.diff(kept[np.r_[0, ends]]).astype(np.int64)


def _words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words of many whole texts at a time, see ``_split``. A null text has none."""
    texts, first = texts.fill_null(""), 0
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _CHUNK, "right")))
        yield _split(texts.slice(first, last - first))
        first = last


def token_counts(docs: DataFrame) -> DataFrame:
    """Every ``token`` of the texts and how often it occurs (``c``): their words, and an end for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, lengths in _words(batch.column(0)):
                counts = words.value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["token", "c"])
                yield pa.RecordBatch.from_arrays([pa.array([_END]), pa.array([len(lengths)], pa.int64())], names=["token", "c"])

    return docs.select("text").mapInArrow(run, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))


def _streams(texts: pa.Array, frequent: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Token numbers of whole documents in a row, their lengths, and each one's unnumbered tokens.

    A token's number is its place in ``frequent``; all others share the next one, ``_other``."""
    other, end = _other(frequent), pc.index(frequent, _END).as_py()

    def number(found: tuple[pa.Array, np.ndarray]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        words, lengths = found
        numbers, ends = pc.index_in(words, frequent).fill_null(other).to_numpy(), np.cumsum(lengths)
        unknown = numbers == other
        rest, offsets = words.filter(pa.array(unknown)), np.r_[0, np.cumsum(unknown)][np.r_[0, ends]]
        if end < 0:
            # Each end is then one of the unnumbered tokens, the last of its text.
            places = np.insert(np.arange(len(rest)), offsets[1:], len(rest))
            rest, offsets = pa.concat_arrays([rest, pa.array([_END])]).take(pa.array(places)), offsets + np.arange(len(offsets))
        return np.insert(numbers, ends, end if end >= 0 else other), lengths + 1, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rest)

    # Holds no stretch's words while its numbers are in use.
    return map(number, _words(texts))


def _other(frequent: pa.Array) -> int:
    return max(len(frequent), model.VOCABULARY)


def train(docs: DataFrame, frequent: list[tuple[bytes, int]], total: int, rounds: int = ROUNDS, one_in: int = ROUNDS) -> np.ndarray:
    """Model parameters learned from ``docs``, as one vector of fixed size.

    Each round reads another one of ``one_in`` shares of the documents."""
    counts = np.array([c for _, c in frequent[:model.VOCABULARY]], float)
    vector = model.initial(counts, total - int(counts.sum()))
    numbered = docs.sparkSession.sparkContext.broadcast(pa.array([token for token, _ in frequent[:model.VOCABULARY]], pa.binary()))
    for k in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(vector)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen, weight = start.value.copy(), np.zeros(model.SIZE, np.float32), 0
            for batch in batches:
                for tokens, lengths, _ in _streams(batch.column(0), numbered.value):
                    weight += model.learn(own, seen, tokens, lengths)
            if weight:
                blocks = np.array_split(own * np.float32(weight), range(_BLOCK, model.SIZE, _BLOCK))
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([weight] * len(blocks), pa.int64()),
                                                  pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "weight", "part"])

        def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, weight = 0.0, 0
            for batch in batches:
                parts = parts + sum(np.frombuffer(p.as_buffer(), np.float32).astype(float) for p in batch.column("part"))
                weight += sum(batch.column("weight").to_pylist())
            mean = (parts / weight).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([mean.tobytes()], pa.binary())], names=["block", "part"])

        chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == k).select("text")
        # As many blocks as the model has, whatever the corpus.
        means = chosen.mapInArrow(run, "block int, weight long, part binary").groupBy("block").applyInArrow(add, "block int, part binary").collect()
        if means:
            vector = np.concatenate([np.frombuffer(r["part"], np.float32) for r in sorted(means, key=lambda r: r["block"])])
    return vector


def log_likelihoods(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``score`` is the base-10 log-probability of the whole text, its end included, under the
    recurrent model learned from the rows of ``training``. ``base_score`` is that under the token
    counts alone, with 0.1 added to each and one more token for all unseen ones. ``n_known``
    counts the tokens that occur in training texts, ``train_tokens`` all of these texts'.
    Null texts are empty. Without training rows every token is unseen. Repeated rows and ids
    stay separate rows; other columns are ignored.
    """
    counts = stored(token_counts(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = sorted(((bytes(r["token"]), r["c"]) for r in counts.where(F.col("c") * FREQUENT > total).collect()), key=lambda r: (-r[1], r[0]))
    vector = train(training, frequent, total)
    seen = np.array([c for _, c in frequent], float)
    rare = total - seen[:model.VOCABULARY].sum() + 0.1 * (max(0, distinct - model.VOCABULARY) + 1)
    # What each number adds to the base score, and to what the model says of it.
    alone, inside = np.zeros((2, max(len(seen), model.VOCABULARY) + 1))
    alone[:len(seen)] = np.log(seen + 0.1)
    inside[model.VOCABULARY:] = alone[model.VOCABULARY:] - log(rare)
    shared = docs.sparkSession.sparkContext.broadcast((pa.array([token for token, _ in frequent], pa.binary()), alone, inside, vector))
    everything = log(total + 0.1 * (distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, alone, inside, vector = shared.value
        for batch in batches:
            at = 0
            for tokens, lengths, rest in _streams(batch.column(2), numbered):
                starts = np.cumsum(lengths) - lengths
                scores = model.score(vector, np.minimum(tokens, model.VOCABULARY), lengths)
                scores += inside[tokens]
                sums = [np.add.reduceat(tokens < _other(numbered), starts, dtype=np.int64),
                        np.add.reduceat(alone[tokens], starts) - lengths * everything, np.add.reduceat(scores, starts)]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(at, len(lengths)) for k in (0, 1)), pa.array(lengths), *map(pa.array, sums),
                                                  rest], names=["row", "doc_id", "n", "known", "base", "model", "rest"])
                at += len(lengths)

    fields = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    id_type = fields.schema["doc_id"].dataType.simpleString()
    scored = stored(fields.mapInArrow(run, f"row long, doc_id {id_type}, n long, known long, base double, model double, rest array<binary>"), "scored")
    rest = (scored.select("row", F.explode("rest").alias("token")).join(counts, "token", "left").groupBy("row")
            .agg(F.count("c").alias("more"), F.sum(F.log(F.coalesce("c", F.lit(0)) + F.lit(0.1))).alias("weight")))
    weight = F.coalesce("weight", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        ((F.col("base") + weight) / log(10)).alias("base_score"), ((F.col("model") + weight) / log(10)).alias("score"))
