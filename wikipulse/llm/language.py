"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in the tasks and adds them up in Spark. The matrix
of log-probabilities has one row per language and ``SLOTS`` columns, so its size doesn't
depend on the corpus and it can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

SLOTS = 1 << 14
UNDETERMINED = "und"
#: Training texts wanted per language; the counts of common languages barely change beyond.
TRAINING_TEXTS = 20_000
#: How far a text's mean log-probability per n-gram may lie below that of its language's
#: training texts. Texts in learned languages stay within 1.2, random letters lie at 3.5 or more.
MARGIN = 1.5
_ORDERS = (1, 2, 3)
_PIECE = 1 << 18


@dataclass
class LanguageModel:
    """``usual`` and ``spread`` are the mean and the standard deviation of the log-probability
    of an n-gram in each language's training texts."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    spread: np.ndarray


def ngram_slots(text: str) -> np.ndarray:
    """Slots of all character n-grams of the lower-cased text, with a space at both ends."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    out = []
    for n in _ORDERS:
        h = np.full(max(0, len(points) - n + 1), n, np.uint32)
        for j in range(n):
            h = (h ^ points[j:j + len(h)]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        out.append(h & np.uint32(SLOTS - 1))
    return np.concatenate(out)


def train(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on ``labelled`` (``text``, ``lang``); rows without either teach nothing.

    Languages with more than ``texts_per_language`` texts contribute about that many,
    chosen by a hash of the text; rarer ones contribute all. None without any usable row.
    """
    usable = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not totals:
        return None
    languages = sorted(totals)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / totals[k]))])
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {k: np.zeros(SLOTS, np.int64) for k in languages}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                counts[lang.as_py()] += np.bincount(ngram_slots(text.as_py()), minlength=SLOTS)
        for lang, seen in counts.items():
            slots = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int32()),
                                              pa.array(seen[slots])], names=["lang", "slot", "n"])

    summed = chosen.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = summed.toPandas()
    counts = np.ones((len(languages), SLOTS))
    np.add.at(counts, (np.searchsorted(languages, found["lang"].to_numpy(str)), found["slot"].to_numpy()), found["n"].to_numpy())
    prior = np.array([totals[k] for k in languages], float)
    share = counts / counts.sum(1, keepdims=True)
    weights = np.log(share)
    usual = (share * weights).sum(1)
    return LanguageModel(languages, np.log(prior / prior.sum()), weights.T.astype(np.float32),
                         usual, np.sqrt((share * (weights - usual[:, None]) ** 2).sum(1)))


def log_scores(model: LanguageModel, slots: np.ndarray) -> np.ndarray:
    """Log-probability of a text's n-grams and each language, summed over pieces of them."""
    total = model.prior.copy()
    for k in range(0, len(slots), _PIECE):
        total += model.weights[slots[k:k + _PIECE]].sum(0, dtype=np.float64)
    return total


def is_familiar(model: LanguageModel, language: int, log_score: float, ngrams: int) -> bool:
    """Whether a text is about as likely under its best language as that one's training texts.

    The mean of a few n-grams varies more, so short texts get three standard errors on top."""
    mean = (log_score - model.prior[language]) / ngrams
    return mean >= model.usual[language] - MARGIN - 3 * model.spread[language] / np.sqrt(ngrams)


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the language's posterior probability, and ``familiar``.

    A null text, one without a letter, and any text under no model get ``und`` and 0. ``familiar``
    is false for these and for texts far less likely under their language than its training
    texts (see ``is_familiar``): those in a language that was never learned, and junk.
    Only ``text`` is used; other columns pass through and columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "familiar")
    columns = kept.columns
    at = columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            letters = pc.match_substring_regex(batch.column(at), r"\p{L}").fill_null(False).to_pylist()
            langs, scores, familiar = [], [], []
            for text, lettered in zip(batch.column(at), letters, strict=True):
                if not lettered or model is None:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    familiar.append(False)
                    continue
                slots = ngram_slots(text.as_py())
                odds = log_scores(model, slots)
                best = int(odds.argmax())
                familiar.append(bool(is_familiar(model, best, odds[best], len(slots))))
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(odds - odds[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.bool_())],
                                             names=[*columns, "lang_pred", "score", "familiar"])

    return kept.mapInArrow(run, T.StructType([*kept.schema]).add("lang_pred", "string").add("score", "double").add("familiar", "boolean"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, by a checksum of their id, kept from training."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))
