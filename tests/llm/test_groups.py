"""Vector clusters and source audits against brute force, on rows made up for the test."""

import collections
import math
import re

import numpy as np
import pytest

from wikipulse.llm.centroids import cluster_vectors, nearest
from wikipulse.llm.divergence import audit_sources

VECTORS = "vec_id long, embedding array<float>, cluster string"


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    made = [(int(i), [float(x) for x in rng.normal(i % 5, 0.3, 4)], "other") for i in range(60)]
    odd = [(90, None, None), (91, [1.0, None, 1.0, 1.0], None), (92, [1.0, math.nan, 1.0, 1.0], None), (93, [1.0, math.inf, 1.0, 1.0], None), (94, [1.0], None), made[7], (None, [0.0] * 4, None)]
    rows = cluster_vectors(spark.createDataFrame(made + odd, VECTORS), clusters=5, rounds=3, dimensions=4).collect()
    assert collections.Counter(r.vec_id for r in rows) == collections.Counter([*range(60), 7, None])
    centroid = {r.cluster: r.centroid for r in rows}
    values = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in [*made, odd[-1]]}
    for r in rows:
        apart = {k: sum((x - y) ** 2 for x, y in zip(values[r.vec_id], c, strict=True)) for k, c in centroid.items()}
        assert r.distance == apart[r.cluster] == min(apart.values())
        assert r.cluster_inertia == sum(x.distance for x in rows if x.cluster == r.cluster)
        assert r.inertia == sum(x.distance for x in rows)


def test_ties_take_the_smaller_number_and_large_values_fail():
    best, distance = nearest(np.array([[0], [3]]), np.array([[1], [-1], [3]]))
    assert best.tolist() == [0, 2] and distance.tolist() == [1, 0]


@pytest.mark.parametrize("rows,count", [([], 0), ([(1, [0.5] * 64, None)], 1)])
def test_fewer_vectors_than_clusters(spark, rows, count):
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0)] * count


def _audit(docs, at_least):
    """The audit term by term, without bitmaps."""
    found = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in docs:
        words = [w.translate(lower) for w in found(text or "")]
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= at_least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count, kept=kept):
            return [1 + 10**9 * (count[t] + 2) // (sum(count[k] for k in kept) + 2 * len(kept)) for t in kept]

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum(groups.values(), collections.Counter()))
        for source, count in groups.items():
            p = shares(count)
            pairs = sorted((-sum(map(apart, p, shares(c))), s.encode(), s) for s, c in groups.items() if s != source)
            terms = sorted((-apart(x, y), t.encode(), t) for t, x, y in zip(kept, p, whole, strict=True) if count[t] and x > y)[:10]
            out |= {(lang, source, part, item, -v, rank) for part, rows in (("pair", pairs), ("term", terms)) for rank, (v, _, item) in enumerate(rows, 1)}
    return out


def test_audit_equals_comparison_term_by_term(spark):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("Été", "x", "Y", "日") for b in "abcdefghijklmnopqrstuvwxyz"]
    docs = [(" ".join(rng.choice(words, int(rng.integers(0, 80)), p=None)) + "-1 2", ["en", None][int(i % 7 == 0)], f"s{i % 4}") for i in range(120)]
    docs += [(None, "en", "silent"), ("", "en", None), ("q q q", "xx", "alone"), ("z", "xx", "too")] + docs[:9]
    got = audit_sources(spark.createDataFrame([(*d, "clash", 1) for d in docs], "text string, lang string, source string, term string, n int"), 3).collect()
    assert {tuple(r) for r in got} == _audit(docs, 3) and len(got) == len({tuple(r) for r in got})


def test_audit_of_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
