"""Near copies, repeated passages, repeated lines and benchmark leaks against brute force."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.texts import SCHEMA, ascii_words, corpus, passage
from wikipulse.llm import near_copies, passages
from wikipulse.llm.leaks import find_leaks, without_leaks
from wikipulse.llm.lines import remove_repeated_lines
from wikipulse.llm.near_copies import near_copy_groups, one_of_each_group
from wikipulse.llm.passages import remove_repeated_passages


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def _shingles(text, n):
    words = ascii_words(text, lower=True)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _groups(rows, words, percent):
    """Documents with the size of their set and the smallest id that links lead to, by comparing all pairs."""
    rows = [(doc, _shingles(text, words)) for doc, text in rows]
    up = list(range(len(rows)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                up[top(i)] = top(j)
    smallest = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        smallest[top(i)].append(doc)
    return Counter((doc, len(s), min((d for d in smallest[top(i)] if d is not None), default=None)) for i, (doc, s) in enumerate(rows))


def _found(groups):
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in groups.collect())


def test_near_copy_groups(docs):
    assert _found(near_copy_groups(docs, 3, 90)) == _groups([r[:2] for r in corpus()], 3, 90)


def test_texts_that_resemble_each_other_without_linking(spark):
    """Copies of one text with edits of their own, and copies of some of these copies in turn."""
    rng = random.Random(8)
    base, texts = passage(rng, 200).split(" "), []

    def edited(words, edits):
        words = list(words)
        for at in rng.sample(range(len(words)), edits):
            words[at] = f"w{rng.randrange(10**6)}"
        return words

    for _ in range(60):
        texts.append(edited(base, rng.choice([0, 2, 4, 6, 8])))
        if rng.random() < 0.4:
            texts += [edited(texts[-1], rng.choice([1, 3, 5])) for _ in range(3)]
    shared = passage(rng, 30).split(" ")
    texts += [edited(base, 7) + shared[:rng.randint(10, 30)] for _ in range(20)] + [passage(rng, 40).split(" ") + shared for _ in range(20)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    want = _groups(rows, 3, 90)
    assert 30 < len({c for _, _, c in want}) < len(rows) - 30
    assert _found(near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)) == want


def test_texts_that_only_share_passages_are_not_compared(spark, monkeypatch):
    """Such pairs grow faster than a corpus does."""
    compared, with_texts = [], near_copies._with_texts

    def counted(pairs, *args):
        compared.append(pairs.count())
        return with_texts(pairs, *args)

    monkeypatch.setattr(near_copies, "_with_texts", counted)
    edges = [{i, (i + step) % 40} for i in range(40) for step in (1, 7, 13)]
    rows = [(i, " ".join(f"w{k}x{n}" for k, edge in enumerate(edges) if i in edge for n in range(20))) for i in range(40)]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in found} == set(range(40))
    assert sum(compared) == 0


def test_a_passage_in_many_texts_makes_them_no_candidates(spark):
    """Pairs of such texts grow with the square of their number. Two that link are still found."""
    rows = []
    for node in range(1, 41):
        # All hold a passage that their hub lacks; its hashes come first. The last two share most of the rest as well.
        rest = [1000 * min(node, 39) + k for k in range(55)] + [1000 * node + 100 + k for k in range(5)]
        rows.append((0, node, False, 100, 90, 4, 41, 90, [*range(30), *rest]))
    differences = spark.createDataFrame(rows, "hub long, node long, linked boolean, size long, differing long, matches long, reach long, n_own long, changes array<long>")
    apart = spark.createDataFrame([], "node long, component long")
    found = near_copies._sharing_changes(near_copies._rarest_first(differences), apart, 80).collect()
    assert [(r.a, r.b) for r in found] == [(39, 40)]


def test_large_group_of_edited_copies_is_one_component(spark):
    words = passage(random.Random(3), 300).split(" ")
    rows = [(i, " ".join(words[:i] + [f"w{i}"] + words[i + 1:])) for i in range(60)]
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in found} == {0}


def test_one_of_each_group_keeps_columns_and_distinct_texts(docs):
    kept = one_of_each_group(docs)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len([t for t in texts if t]) == len({t for t in texts if t})
    assert {None, "", "one", "One two", "another text under an id in use"} <= set(texts)


def test_groups_of_texts_with_shared_or_missing_ids(spark):
    import random
    rng = random.Random(8)
    a, b, c, d, e = (passage(rng, 60) for _ in range(5))
    rows = [(1, a), (1, b), (None, c), (None, d), (None, e), (5, e), (6, e + " more"), (None, d + " more"), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_copy_groups(docs).collect() if r.n_shingles > 56 or r.doc_id in (5, 6)} == {5, None}
    kept = Counter((r.doc_id, r.text) for r in one_of_each_group(docs).collect())
    assert len(kept) == 5 and {(1, a), (1, b), (None, c), (5, e)} < set(kept)


def test_repeated_passages(docs):
    first = {}
    for doc, text in sorted((r[0], r[1]) for r in corpus() if r[0] is not None and r[1]):
        words = ascii_words(text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), doc)
    want = Counter()
    for doc, text, *_ in corpus():
        words = ascii_words(text)
        gone = {k for i in range(len(words) - 12) if doc is not None and first[tuple(words[i:i + 13])] < doc for k in range(i, i + 13)}
        want[doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs, 13).collect())) == want


def test_passages_in_split_buckets(docs, monkeypatch):
    whole = Counter(map(tuple, remove_repeated_passages(docs, 13).collect()))
    monkeypatch.setattr(passages, "_SAMPLE", 1)
    monkeypatch.setattr(passages, "_PART_WINDOWS", 300)
    parts = passages._parts(docs, 13, 8)
    assert parts.min() == 1 < parts.max()
    assert Counter(map(tuple, remove_repeated_passages(docs, 13).collect())) == whole


def test_a_task_packs_the_windows_of_a_bucket_once(spark):
    """The number of strings would grow with texts times buckets otherwise."""
    rng = random.Random(4)
    rows = [(i, i, " ".join(rng.choices(string.ascii_letters, k=4000))) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text_id long, text string").coalesce(1)
    packed = passages._packed(texts, 13, np.ones(50, np.int64), False)
    assert sorted(r.bucket for r in packed.select("bucket").collect()) == list(range(50))


def _near(a, b):
    """Whether one inserted, deleted or replaced word turns one line into the other."""
    if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 5:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines(spark):
    rows = [r for r in corpus(5) if r[0] is not None][:-2]
    docs = spark.createDataFrame(rows, SCHEMA)
    seen, want = [], {}
    for doc, text, *_ in rows:
        lines = [(ascii_words(v), v) for v in (text or "").split("\n")]
        stay = []
        fresh = 0
        for words, value in lines:
            if not words:
                stay.append(value)
            elif not any(words == s or _near(words, s) for s in seen):
                stay.append(value)
                fresh += 1
            if words:
                seen.append(words)
        if fresh or not any(w for w, _ in lines):
            want[doc] = "\n".join(stay) if fresh else text
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == want


def _leak_words(text):
    return re.findall("[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_benchmark_leaks(spark, docs):
    texts = [r[1] for r in corpus() if r[1]]
    items = [(1, " ".join(texts[0].split()[3:20])), (2, "ONE; two"), (3, None), (4, "..."), (5, "unheard of words here"),
             (6, " ".join(texts[5].split()[:12])), (6, "la la la la la la la la la la la"), (7, "日本語のテキスト")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = _leak_words(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(str(item))
    want = Counter()
    for doc, text, *_ in corpus():
        words, hit, found = _leak_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i:i + n])):
                    hit |= {*range(i, i + n)}
                    found |= names
        want[doc, len(words), len(hit), tuple(sorted(found))] += 1
    got = find_leaks(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == want
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for row, n in want.items() if not row[2])


def test_short_items_and_items_without_id(spark, monkeypatch):
    import corpus_pipeline
    leaked = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "yes it is"), (2, f"so {leaked} ends")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Yes"), (None, leaked)], "item_id int, text string")
    assert {(r.doc_id, r.n_hit, *r.item_ids) for r in find_leaks(docs, benchmark).collect()} == {(1, 1, "7"), (2, 11)}
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: benchmark)
    assert [r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, "").collect()] == [1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    for found in (near_copy_groups(docs), one_of_each_group(docs), remove_repeated_passages(docs), remove_repeated_lines(docs), find_leaks(docs, items)):
        assert found.count() == 0
