"""Laws the jobs must keep on the stored test tables, including the odd copy."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import dataset
from wikipulse.operators import editors, sketches
from wikipulse.plans import archive_jobs, ingest_jobs, pipeline, refresh_jobs
from wikipulse.sources import tables

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("ds", DATASETS)
def test_views_sum_to_total(spark, ds):
    root = dataset(ds)
    total = archive_jobs.total_count(spark, root).first()[0]
    views = refresh_jobs.batch_views_refresh(spark, root)
    sums = {r.view: r.s for r in views.groupBy("view").agg(F.sum("total_edits").alias("s")).collect()}
    assert sums == {"wiki": total, "type": total, "bot": total, "wiki_type": total}
    assert views.where(F.col("total_edits") < 1).count() == 0


@pytest.mark.parametrize("ds", DATASETS)
def test_sliding_counts_hold_five_copies(spark, ds):
    root = dataset(ds)
    timed = tables.archive(spark, root).where(F.col("timestamp").isNotNull()).count()
    assert archive_jobs.sliding_counts(spark, root).agg(F.sum("edit_count")).first()[0] == 5 * timed


@pytest.mark.parametrize("ds", DATASETS)
def test_distinct_editor_sketch_within_five_percent(spark, ds):
    events = tables.archive(spark, dataset(ds))
    exact = {r.wiki: r.editors for r in editors.distinct_editors(events).collect()}
    approx = {r.wiki: r.editors_estimate for r in editors.distinct_editors_approx(events).collect()}
    assert exact.keys() == approx.keys()
    for wiki, n in exact.items():
        assert (approx[wiki] == 0) if n == 0 else abs(approx[wiki] - n) <= 0.05 * n


@pytest.mark.parametrize("ds", DATASETS)
def test_title_quantiles_within_one_percent_of_rank(spark, ds):
    events = tables.archive(spark, dataset(ds))
    per_wiki = collections.defaultdict(list)
    for r in events.groupBy("wiki", "title").count().collect():
        per_wiki[r.wiki].append(r["count"])
    for r in sketches.title_edit_quantiles_approx(events).collect():
        values = sorted(per_wiki[r.wiki])
        n = len(values)
        assert r.titles == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = q * n
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.wiki, q, got)


@pytest.mark.parametrize("ds", DATASETS)
def test_heavy_hitters_bounds(spark, ds):
    events = tables.archive(spark, dataset(ds))
    timed = events.where(F.col("timestamp") > 0)
    n = timed.count()
    exact = {(r.wiki, r.title): r["count"] for r in timed.groupBy("wiki", "title").count().collect()}
    got = {(r.wiki, r.title): r.est_edits for r in sketches.title_heavy_hitters(events).collect()}
    phi = 0.001
    assert {k for k, c in exact.items() if c >= phi * n} <= set(got)
    assert all(exact[k] >= phi * n / 2 and abs(v - exact[k]) <= phi * n / 2 for k, v in got.items())


@pytest.mark.parametrize("ds", DATASETS)
def test_payload_split_covers_every_line_once(spark, ds):
    root = dataset(ds)
    good = {r.line_id for r in ingest_jobs.normalize_events(spark, root).collect()}
    bad = {r.line_id for r in ingest_jobs.reject_malformed(spark, root).collect()}
    every = {r.line_id for r in ingest_jobs.sse_extract(spark, root).collect()}
    assert not good & bad and good | bad == every
    decoded = ingest_jobs.decode_payload(spark, root)
    quarantined = {r.seq_no for r in ingest_jobs.record_quarantine(spark, root).collect()}
    all_null = {r.seq_no for r in decoded.where(F.coalesce(*[F.col(c).isNotNull() for c in
                ("title", "wiki", "user", "bot", "type", "namespace", "timestamp", "server_name")]) == F.lit(False))
                .collect()}
    assert quarantined <= all_null


def test_rate_baseline_accounts_for_every_timed_row(spark):
    root = dataset("sf0.01")
    base = archive_jobs.expected_rate_baseline(spark, root)
    timed = tables.archive(spark, root).where(F.col("timestamp") > 0).count()
    assert base.agg(F.sum("total_edits")).first()[0] == timed
    for r in base.collect():
        assert math.isclose(r.expected_edits_per_hour * r.slot_hours, r.total_edits)


def test_feed_chain_history_matches_accepted_events(spark):
    root = dataset("sf0.01")
    panels = pipeline.feed_to_dashboard(spark, root)
    history = {(r.wiki, r.value) for r in panels.where(F.col("panel") == "history").collect()}
    accepted = ingest_jobs.normalize_events(spark, root).groupBy("wiki").count()
    top = accepted.orderBy(F.col("count").desc(), F.col("wiki").asc_nulls_last()).limit(15).collect()
    assert history == {(r.wiki, r["count"]) for r in top}
    assert panels.where(F.col("panel") == "live").count() > 0


def test_rate_deviation_scores_last_day_against_baseline(spark):
    root = dataset("sf0.01")
    scored = archive_jobs.rate_deviation(spark, root)
    rows = scored.collect()
    assert rows and all(r.expected_edits_per_hour is not None for r in rows)
    hours = {r.hour_start for r in rows}
    assert len(hours) <= 24
    for r in rows:
        assert math.isfinite(r.z_score)


def test_editor_sessions_match_session_windows(spark):
    events = tables.archive(spark, dataset("sf0.01"))
    from wikipulse.operators.sessions import editor_sessions
    got = {(r.user, r.session_start): (r.edits, r.duration_seconds) for r in editor_sessions(events).collect()}
    known = events.where((F.col("user") != "") & (F.col("timestamp") > 0))
    native = (known.groupBy("user", F.session_window(F.timestamp_seconds("timestamp"), "30 minutes"))
                   .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
                   .collect())
    assert {(r.user, r.session_window.start): (r.n, r.hi - r.lo) for r in native} == got
