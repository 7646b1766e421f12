"""Jobs without reference SQL, checked by exact round trips or plain-Python brute force."""

import collections
import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tests.conftest import dataset
from wikipulse.plans import archive_jobs, ingest_jobs, refresh_jobs
from wikipulse.sources import tables

FIELDS = ("title", "wiki", "user", "bot", "type", "namespace", "timestamp", "server_name")


def test_json_export_round_trip(spark):
    root = dataset("odd")
    exported = [json.loads(r.json) for r in archive_jobs.json_export(spark, root).collect()]
    counts = archive_jobs.wiki_type_counts(spark, root).collect()
    want = sorted((r.wiki or "", r.type or "", str(r.total_edits)) for r in counts)
    assert sorted((d["wiki"], d["type"], d["total_edits"]) for d in exported) == want
    assert all(set(d) == {"wiki", "type", "total_edits"} and all(isinstance(v, str) for v in d.values())
               for d in exported)


def test_feed_ingest_publishes_normalised_events(spark):
    root = dataset("odd")
    published = {r.line_id: r for r in refresh_jobs.feed_ingest(spark, root).collect()}
    events = {r.line_id: r for r in ingest_jobs.normalize_events(spark, root).collect()}
    assert published.keys() == events.keys()
    for line_id, rec in published.items():
        value = json.loads(rec.value)
        ev = events[line_id]
        assert value == {f: ev[f] for f in FIELDS}
        assert rec.key == (ev.wiki if ev.wiki not in (None, "") else "unknown")


def _brute_baseline(spark, root, recent=0):
    """Slots of all hours but the last ``recent`` ones, and the counts of every hour."""
    timed = tables.archive(spark, root).where(F.col("timestamp") > 0)
    hourly = collections.Counter()
    for r in timed.groupBy((F.floor(F.col("timestamp") / 3600)).alias("h"), "wiki").count().collect():
        hourly[(r.wiki, r.h)] += r["count"]
    lo = min(h for _, h in hourly)
    hi = max(h for _, h in hourly)
    wikis = {w for w, _ in hourly}
    cells = collections.defaultdict(list)
    for h in range(lo, hi + 1 - recent):
        t = dt.datetime.fromtimestamp(h * 3600, dt.timezone.utc)
        for w in wikis:
            cells[(w, t.isoweekday(), t.hour)].append(hourly.get((w, h), 0))
    out = {}
    for key, values in cells.items():
        if sum(values):
            mean = sum(values) / len(values)
            out[key] = (len(values), sum(values), mean, math.sqrt(sum(v * v for v in values) / len(values) - mean ** 2))
    return out, hourly


def test_rate_baseline_equals_brute_force(spark):
    root = dataset("sf0.01")
    want, _ = _brute_baseline(spark, root)
    got = {(r.wiki, r.weekday, r.hour_of_day): (r.slot_hours, r.total_edits, r.expected_edits_per_hour,
                                                 r.stddev_edits_per_hour)
           for r in archive_jobs.expected_rate_baseline(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (n, total, mean, sd) in want.items():
        g = got[key]
        assert (g[0], g[1]) == (n, total) and math.isclose(g[2], mean) and math.isclose(g[3], sd, abs_tol=1e-6)


def test_rate_deviation_equals_brute_force(spark):
    root = dataset("sf0.01")
    base, hourly = _brute_baseline(spark, root, recent=24)
    last = max(h for _, h in hourly)
    want = {}
    for (w, h), n in hourly.items():
        if h > last - 24:
            t = dt.datetime.fromtimestamp(h * 3600, dt.timezone.utc)
            _, _, mean, sd = base.get((w, t.isoweekday(), t.hour), (0, 0, 0, 0))
            want[(w, t.replace(tzinfo=None))] = (n, mean, (n - mean) / max(sd, math.sqrt(mean), 1))
    got = {(r.wiki, r.hour_start): (r.observed, r.expected_edits_per_hour, r.z_score)
           for r in archive_jobs.rate_deviation(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (n, mean, z) in want.items():
        g = got[key]
        assert g[0] == n and math.isclose(g[1], mean)
        assert math.isclose(g[2], z, rel_tol=1e-6, abs_tol=1e-9)
