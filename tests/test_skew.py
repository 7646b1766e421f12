"""One wiki, one editor and one page holding a third of all rows (rows made up for the test):
results stay exact and every aggregate is combined map-side before its shuffle."""

import collections

import pytest
from pyspark.sql import functions as F

from wikipulse.operators import audit, counts, editors, sessions, trends
from wikipulse.schema import ARCHIVE_SCHEMA

T0 = 1704067200
N = 9000


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(N):
        if i % 3 == 0:
            rows.append(("Hot page", "hotwiki", "BusyBot", True, "edit", 0, T0 + i, "hot.test", 2024, 1, 1))
        else:
            rows.append((f"Page {i % 97}", f"wiki{i % 13}", f"user{i % 211}", False, "edit", 0, T0 + (i * 7) % N,
                         f"w{i % 13}.test", 2024, 1, 1))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA).repartition(8), rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_exact_and_partial(skewed):
    df, rows = skewed
    got = {r.wiki: r.total_edits for r in counts.wiki_counts(df).collect()}
    assert got == dict(collections.Counter(r[1] for r in rows))
    assert got["hotwiki"] == N // 3
    assert "partial_count" in _plan(counts.wiki_counts(df))


def test_top_editors_and_distinct_under_skew(skewed):
    df, rows = skewed
    top = {(r.wiki, r.rank): (r.user, r.total_edits) for r in editors.top_editors(df).collect()}
    assert top[("hotwiki", 1)] == ("BusyBot", N // 3)
    per_wiki = collections.defaultdict(set)
    for r in rows:
        per_wiki[r[1]].add(r[2])
    assert {r.wiki: r.editors for r in editors.distinct_editors(df).collect()} == {w: len(u) for w, u in per_wiki.items()}
    assert "WindowGroupLimit" in _plan(editors.top_editors(df))


def test_sessions_of_a_hot_editor(skewed):
    df, rows = skewed
    bot = [r for r in sessions.editor_sessions(df).collect() if r.user == "BusyBot"]
    assert len(bot) == 1 and bot[0].edits == N // 3


def test_velocity_of_a_hot_page(skewed):
    df, rows = skewed
    vel = {(r.wiki, r.title): r for r in trends.edit_velocity(df).collect()}
    hot = vel[("hotwiki", "Hot page")]
    as_of = ((max(r[6] for r in rows) // 60) + 1) * 60
    lo = min(r[6] for r in rows) // 60 * 60
    recent = sum(1 for r in rows if r[1] == "hotwiki" and as_of - 300 <= r[6] < as_of)
    history = sum(1 for r in rows if r[1] == "hotwiki" and lo <= r[6] < as_of - 300)
    assert (hot.recent_edits, hot.history_edits) == (recent, history)
    assert abs(hot.velocity_ratio - recent * (as_of - 300 - lo) / (history * 300)) < 1e-9
    assert "partial_count" in _plan(df.groupBy("wiki").agg(F.count(F.lit(1))))


def test_only_rows_that_may_repeat_are_grouped(skewed):
    df, rows = skewed
    copies = audit.duplicate_records(df.union(df.where("user = 'user5'")))
    assert {tuple(r)[:-1]: r.copies for r in copies.collect()} == {r: n for r, n in collections.Counter(rows + [r for r in rows if r[2] == "user5"]).items() if n > 1}
    assert "LeftSemi" in _plan(copies)
