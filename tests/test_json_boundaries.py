"""Payloads and archive bodies at the edges of JSON: made-up texts with known answers."""

import datetime as dt

import pytest

from wikipulse.operators.alerts import velocity_alerts
from wikipulse.operators.baseline import recent_rate_deviation
from wikipulse.session import pin_utc
from wikipulse.sources.archive import concatenated_json_scan, json_scan
from wikipulse.sources.feed import normalize_events, reject_malformed
from wikipulse.streaming.delivery import archive_rows

REFUSED = ['{"wiki":"x"} trailing', '{"wiki":"x"}{"wiki":"y"}', '{"wiki":"x"}]', '{"wiki":"x"}}', '{"wiki":"x"},"a":{"b":1}', "[]", "", "7", '{"wiki":"x"', "{'wiki':'x'}"]
TAKEN = ['{"wiki":"x"}', ' {"wiki":"x"} ', '{"wiki":"x","title":{"a":1,"a":2}}', '{"wiki":"x","meta":{"a":[{"b":{"c":"}{"}}]}}', '{"wiki":"x",\n"timestamp":1704067200.0}']


def test_only_whole_objects_are_events(spark):
    payloads = pin_utc(spark).createDataFrame(list(enumerate(REFUSED + TAKEN)), "line_id long, payload string")
    events = normalize_events(payloads).collect()
    assert {r.line_id for r in events} == set(range(len(REFUSED), len(REFUSED + TAKEN)))
    assert {r.wiki for r in events} == {"x"} and all(r.title in (None, "") for r in events)
    assert {r.payload for r in reject_malformed(payloads).collect()} == set(REFUSED)


def test_delivery_keeps_the_accepted_text(spark):
    at = dt.datetime(2026, 1, 1)
    records = pin_utc(spark).createDataFrame([(t.encode(), at) for t in REFUSED + TAKEN], "data binary, arrived_at timestamp")
    assert sorted(r.value for r in archive_rows(records).collect()) == sorted(t.replace("\n", " ") for t in TAKEN)


@pytest.mark.parametrize("glue", ["", "\n"])
def test_bodies_split_at_any_depth(spark, glue):
    objects = ['{"wiki":"a","x":{"y":{"z":{"w":{"wiki":"no"}}}}}', '{"wiki":"b","l":[{"wiki":"no"},{"k":[{}]}]}', '{"wiki":"c","title":"}{ \\" {"}', '{"wiki":"d"}']
    blobs = pin_utc(spark).createDataFrame([(glue.join(objects) + '{"wiki":"cut', 2026, 1, 1)], "body string, year int, month int, day int")
    assert sorted(r.wiki for r in concatenated_json_scan(blobs).collect()) == ["a", "b", "c", "d"]
    first = [r.wiki for r in json_scan(blobs).collect()]
    assert first == ["a"] if not glue else first[:3] == ["a", "b", "c"]


@pytest.mark.parametrize("glue", ["", "\n", " ", "\n[1]\n", " junk "])
def test_objects_followed_by_other_text_are_kept(spark, glue):
    objects = ['{"wiki":"a"}', '{"wiki":"b","x":{"y":[{}]}}', '{"wiki":"c"}']
    blobs = pin_utc(spark).createDataFrame([(glue.join(objects) + glue, 2026, 1, 1)], "body string, year int, month int, day int")
    assert sorted(r.wiki for r in concatenated_json_scan(blobs).collect()) == ["a", "b", "c"]
    assert [r.wiki for r in json_scan(blobs).collect()][0] == "a"


def test_burst_on_a_new_page_raises_an_alert(spark):
    start = 1_772_409_600
    rows = [("w", "old", start + 600 * k) for k in range(60)] + [("w", "new", start + 34_000 + k) for k in range(1700)]
    alerts = velocity_alerts(spark.createDataFrame(rows, "wiki string, title string, timestamp long")).collect()
    assert [r.title for r in alerts] == ["new"]


def test_spike_scores_high_against_earlier_weeks(spark):
    start, hours = 1_772_409_600, 5 * 168
    rows = [("w", start + 3600 * h + m) for h in range(hours) for m in range(2 + h // 168 % 2)] + [("w", start + 3600 * (hours - 1) + 60)] * 1000
    scores = [r.z_score for r in recent_rate_deviation(spark, spark.createDataFrame(rows, "wiki string, timestamp long")).collect()]
    assert max(s for s in scores if s is not None) > 100


def test_burst_in_a_quiet_slot_stands_out_after_two_weeks(spark):
    start, hours = 1_772_409_600, 14 * 24
    rows = [("busy", start + 3600 * h + m) for h in range(hours) for m in range(5)] + [("quiet", start), *[("quiet", start + 3600 * (hours - 2) + m) for m in range(40)]]
    scored = recent_rate_deviation(spark, spark.createDataFrame(rows, "wiki string, timestamp long")).collect()
    assert {(r.expected_edits_per_hour, r.z_score) for r in scored if r.wiki == "busy"} == {(5.0, 0.0)}
    assert [(r.expected_edits_per_hour, r.z_score) for r in scored if r.wiki == "quiet"] == [(0.0, 40.0)]
