"""Serving figures on small hand-built views and snapshots (values made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from wikipulse.functions.time import event_time
from wikipulse.operators import counts, serving
from wikipulse.schema import SNAPSHOT_SCHEMA
from wikipulse.sources.snapshots import snapshot_scan

T0 = 1704067200


def _ts(offset):
    return dt.datetime.fromtimestamp(T0 + offset, dt.timezone.utc).replace(tzinfo=None)


def _snapshots(spark):
    rows = [(0, _ts(s), _ts(s + 300), "a", 2) for s in (-240, -180, -120, -60, 0)]
    rows += [(0, _ts(s), _ts(s + 300), "b", 1) for s in (-180, -120, -60, 0, 60)]
    rows += [(1, _ts(s), _ts(s + 300), "a", 3) for s in (-180, -120, -60, 0)] + [(1, _ts(60), _ts(360), "a", 1)]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_live_sum_counts_every_window_row(spark):
    got = {r.wiki: r.edit_count for r in serving.snapshot_sum(_snapshots(spark)).collect()}
    assert got == {"a": 13}


def test_true_live_counts_read_across_epochs(spark):
    got = {r.wiki: r.edit_count for r in serving.live_counts(_snapshots(spark), _ts(120)).collect()}
    assert got == {"a": 3, "b": 1}


def test_epoch_equality_not_prefix(spark):
    rows = [(e, _ts(0), _ts(300), f"w{i}", 1) for e, n in ((7, 7), (71, 71), (17, 3)) for i in range(n)]
    snaps = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    assert snapshot_scan(snaps, 7).count() == 7
    assert snapshot_scan(snaps, 8).count() == 0
    assert serving.latest_epoch(snaps).first().epoch == 71
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    assert serving.latest_epoch(empty).first().epoch == 0
    assert serving.health_status(empty).first() == ("ok", 0)


def test_merge_stacks_and_ranks(spark):
    history = spark.createDataFrame([("a", 100), ("b", 2)], "wiki string, total_edits long")
    live = spark.createDataFrame([("a", 3), ("c", 2)], "wiki string, edit_count long")
    got = [tuple(r) for r in serving.merged_top(serving.lambda_merge(history, live)).collect()]
    assert got == [("a", 100, "batch"), ("a", 3, "speed"), ("b", 2, "batch"), ("c", 2, "speed")]


def test_percent_of_leader_is_exact_integer(spark):
    top = spark.createDataFrame([("a", 1000), ("b", 290), ("c", 1)], "wiki string, total_edits long")
    got = {r.wiki: r.pct for r in counts.percent_of_leader(top).collect()}
    assert got == {"a": 100, "b": 29, "c": 1}


def test_ties_break_on_wiki_with_null_last(spark):
    view = spark.createDataFrame([(None, 5), ("b", 5), ("a", 5), ("", 5)], "wiki string, total_edits long")
    assert [r.wiki for r in counts.sorted_view(view).collect()] == ["", "a", "b", None]
    assert [r.wiki for r in counts.history_top(view, 2).collect()] == ["", "a"]


def test_labels_and_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 7, 1, 11, 55), "a", 1234567, dt.datetime(2024, 7, 1, 12, 0))],
                                 "window_start timestamp, wiki string, edit_count long, window_end timestamp")
    r = serving.display_labels(rows, "Europe/Dublin").first()
    assert (r.count_label, r.layer, r.end_label) == ("1,234,567", "live", "01 Jul 2024 13:00")


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1729992600,), (0,), (None,)], "timestamp long")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(event_time("timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1729992600, 0, None]


def test_empty_inputs_give_empty_boards_and_zero_totals(spark):
    view = spark.createDataFrame([], "wiki string, total_edits long")
    live = spark.createDataFrame([], "wiki string, edit_count long")
    assert counts.kpi_history_total(view).first().total_edits == 0
    assert serving.kpi_active(live).first().active_wikis == 0
    assert serving.kpi_hottest(live).count() == 0
    assert serving.dashboard_panels(view, live).count() == 0
    events = spark.createDataFrame([], "wiki string, type string, bot boolean")
    assert counts.total_count(events).first().total_edits == 0


def test_kpi_caps(spark):
    live = spark.createDataFrame([(f"w{i}", i) for i in range(20)], "wiki string, edit_count long")
    assert serving.kpi_active(live).first().active_wikis == 15
    assert serving.kpi_active(live, cap=None).first().active_wikis == 20
    view = live.withColumnRenamed("edit_count", "total_edits")
    assert counts.kpi_history_total(view, cap=None).first().total_edits == sum(range(20))
    assert counts.kpi_history_total(view).first().total_edits == sum(range(5, 20))
