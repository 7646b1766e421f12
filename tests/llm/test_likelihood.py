"""The recurrent language model: exact derivatives, proper probabilities, and what it learns."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from wikipulse.llm import gated_model as model
from wikipulse.llm.likelihood import _words, log_likelihoods, train

SCHEMA = "doc_id long, text string, score string"


def _start():
    return model.initial(np.arange(50, 0, -1.0), 5)


def test_derivatives_equal_small_differences():
    rng = np.random.default_rng(1)
    tokens, lengths = rng.integers(0, 60, 90), np.array([40, 1, 30, 19])
    window, vector = list(model.windows(tokens, lengths, 3))[1], _start()
    model.views(vector)["to_class"][:] = rng.normal(0, 0.3, (model.HIDDEN, model.CLASSES + 1))
    slope, count = model.slopes_of(model.Reader(vector), window)

    def loss(at, step):
        moved = vector.astype(float)
        moved[at] += step
        reader = model.Reader(moved)
        used = window.place >= 0
        return -reader.log_shares(reader.states(window)[0][used].astype(float), window.token[used])[0].sum() / count

    for at in np.argsort(-abs(slope))[:400:25]:
        assert math.isclose((loss(at, 1e-3) - loss(at, -1e-3)) / 2e-3, slope[at], rel_tol=0.02, abs_tol=1e-4)


def test_state_is_carried_through_a_document_and_not_beyond():
    rng = np.random.default_rng(2)
    tokens, lengths, vector = rng.integers(0, 60, 200), np.array([150, 1, 49]), _start()
    model.learn(vector, np.zeros(model.SIZE, np.float32), tokens, lengths)
    together = model.score(vector, tokens, lengths)
    for start, size in ((0, 150), (150, 1), (151, 49)):
        # One step at a time, without lanes or windows.
        part, h, before = model.views(vector), np.zeros((1, model.HIDDEN)), model.VOCABULARY + 1
        for k in range(start, start + size):
            own, x = h @ part["recurrent"], part["gates"][before]
            update, reset = np.split(1 / (1 + np.exp(-(x + own)[:, :2 * model.HIDDEN])), 2, 1)
            h = (1 - update) * np.tanh(x[2 * model.HIDDEN:] + reset * own[:, 2 * model.HIDDEN:]) + update * h
            group, place = divmod(int(tokens[k]), model.CLASS_SIZE)
            odds, inner = (h @ part["to_class"] + part["class_bias"])[0], (h @ part["to_token"][group] + part["token_bias"][group])[0]
            want = odds[group] - np.log(np.exp(odds).sum()) + inner[place] - np.log(np.exp(inner).sum())
            assert math.isclose(together[k], want, abs_tol=1e-3)
            before = tokens[k]


def _texts(n):
    """Made up for the test: two languages that never mix, so what came before tells the next word's."""
    rng = random.Random(4)
    words = [[f"{a}{k}" for k in range(30)] for a in "xy"]
    return [(i, " ".join(rng.choices(words[i % 2], k=80)), None) for i in range(n)]


def test_scores_equal_counts_and_beat_them_on_new_documents(spark):
    odd = [(900, None, None), (901, "", None), (902, "x1 \t X1\nnever-seen \x1c", None), (902, "x1", None), (None, "y2 " * 5000, None)]
    learned, rows = _texts(1600), [*_texts(1640)[1600:], *odd]
    got = log_likelihoods(spark.createDataFrame(rows, SCHEMA).repartition(2), spark.createDataFrame(learned, SCHEMA).repartition(2)).collect()
    counts = collections.Counter(w for _, t, _ in learned for w in [*t.split(" "), "\n"])
    total = sum(counts.values())
    want = []
    for i, text, _ in rows:
        tokens = [*(text or "").lower().replace("\n", " ").replace("\t", " ").split(" "), "\n"]
        tokens = [t for t in tokens if t]
        want.append((i, len(tokens), sum(t in counts for t in tokens), total, round(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens), 6)))
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))) for r in got)
    new = [r for r in got if r.doc_id is not None and r.doc_id >= 1600]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) * 0.97
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


@pytest.mark.parametrize("docs", [0, 3])
def test_without_training_texts(spark, docs):
    rows = spark.createDataFrame([(i, "a b", None) for i in range(docs)], SCHEMA)
    found = log_likelihoods(rows, rows.limit(0)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in found] == [(3, 0, 0, 0.0)] * docs


def test_training_is_the_same_in_one_task_and_lost_ones(spark):
    """A task that runs again gives the same copy, since documents are chosen by a hash."""
    docs = spark.createDataFrame(_texts(300), SCHEMA).coalesce(1)
    frequent = [(f"{a}{k}".encode(), 400) for a in "xy" for k in range(30)]
    assert np.array_equal(train(docs, frequent, 24_000, one_in=4), train(docs, frequent, 24_000, one_in=4))


@pytest.mark.parametrize("k", range(3))
def test_every_document_is_learned_from(spark, k):
    docs = spark.createDataFrame([(k, "a b " * 200, None)], SCHEMA)
    frequent = [(b"a", 200), (b"b", 200), (b"\n", 1)]
    assert not np.array_equal(train(docs, frequent, 401), model.initial(np.array([200.0, 200, 1]), 0))


def test_steps_stay_full_beside_a_long_document(monkeypatch):
    """A step costs much the same however few tokens it has, so few of them may be nearly empty."""
    counts, slopes_of = [], model.slopes_of

    def counted(*args):
        found = slopes_of(*args)
        counts.append(found[1])
        return found

    monkeypatch.setattr(model, "slopes_of", counted)
    lengths = np.array([5000, *[100] * 1950])
    tokens = np.random.default_rng(3).integers(0, 60, lengths.sum())
    assert model.learn(_start(), np.zeros(model.SIZE, np.float32), tokens, lengths) == sum(counts) == len(tokens)
    assert np.mean(np.array(counts) < max(counts) / 2) < 0.1


def test_words_lie_between_ascii_white_space():
    texts = [" A\tb\x0bC\x0cd\r\n", None, "", " \n ", "\u00c9a\u00a0b\x1cc\x85d\u2003e F", "x"]
    (words, lengths), = _words(pa.array(["left out", *texts]).slice(1))
    want = [(t or "").encode().lower().split() for t in texts]
    assert words.to_pylist() == sum(want, []) and lengths.tolist() == list(map(len, want))
