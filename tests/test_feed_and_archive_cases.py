"""Dirty feed lines, record payloads and archive bodies, built by hand.

All payloads, names and wikis below are made up for the test.
"""

import json

from pyspark.sql import functions as F

from wikipulse.schema import FEED_SCHEMA
from wikipulse.sources import archive, feed, records

T0 = 1704067200

LINES = [
    ":ok",
    "event: message",
    "",
    ' data: {"wiki":"cc"}',
    'data: {"wiki":"aa","title":"Tea","bot":true,"namespace":0,"timestamp":1704067210,"extra":{"x":1}}',
    'data:{"wiki":"bb"}',
    "data: {}",
    'data: {"wiki":null,"bot":null}',
    'data: {"wiki":"aa"',
    "data: [1]",
    'data: {"wiki":"ee","namespace":"x"}',
    "data: {'wiki':'dd'}",
    'data: {"title":"Caf\\u00e9 \\u00fcber","wiki":"ff","title2":"x","timestamp":"12"}',
    "data: 42",
    "data:",
]


def _lines(spark):
    import datetime as dt
    rows = [(i + 1, 1, dt.datetime(2024, 1, 1), v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_sse_extract_keeps_only_exact_prefix(spark):
    got = {r.line_id: r.payload for r in feed.sse_extract(_lines(spark)).collect()}
    assert 4 not in got and 1 not in got and 2 not in got and 3 not in got
    assert got[6] == '{"wiki":"bb"}'
    assert got[15] == ""


def test_normalize_events_defaults_nulls_and_types(spark):
    got = {r.line_id: r for r in feed.normalize_events(feed.sse_extract(_lines(spark))).collect()}
    assert (got[5].wiki, got[5].bot, got[5].namespace, got[5].timestamp) == ("aa", True, 0, 1704067210)
    assert (got[6].wiki, got[6].bot, got[6].namespace, got[6].timestamp, got[6].title) == ("bb", False, -1, 0, "")
    assert (got[7].wiki, got[7].bot, got[7].namespace, got[7].timestamp) == ("", False, -1, 0)
    assert (got[8].wiki, got[8].bot, got[8].namespace, got[8].timestamp) == (None, None, -1, 0)
    assert (got[11].wiki, got[11].namespace) == ("ee", None)
    assert got[13].title == "Café über" and got[13].timestamp is None
    assert set(got) == {5, 6, 7, 8, 11, 13}


def test_reject_malformed_complements_normalize(spark):
    payloads = feed.sse_extract(_lines(spark))
    bad = {r.line_id for r in feed.reject_malformed(payloads).collect()}
    good = {r.line_id for r in feed.normalize_events(payloads).collect()}
    assert bad == {9, 10, 12, 14, 15}
    assert not bad & good
    assert bad | good == {r.line_id for r in payloads.collect()}


def test_decode_payload_and_quarantine_partition_records(spark):
    import datetime as dt
    payloads = ['{"wiki":"a","namespace":"x","user":null}', '{"wiki":"b"', "", "[]", '{"title":12,"bot":"yes"}']
    rows = [(i, "s0", "k", dt.datetime(2024, 1, 1), p.encode()) for i, p in enumerate(payloads)]
    recs = spark.createDataFrame(rows, "seq_no long, shard_id string, partition_key string, arrived_at timestamp, data binary")
    dec = {r.seq_no: r for r in records.decode_payload(recs).collect()}
    assert (dec[0].wiki, dec[0].namespace, dec[0].user, dec[0].timestamp) == ("a", None, None, None)
    assert all(dec[i].wiki is None and dec[i].title is None for i in (1, 2, 3))
    assert dec[4].title is None and dec[4].bot is None
    quarantined = {r.seq_no: r.payload for r in records.record_quarantine(recs).collect()}
    assert quarantined == {1: '{"wiki":"b"', 2: "", 3: "[]"}


def test_keyed_encode_round_trip(spark):
    rows = [("T", "w", "u", True, "edit", 0, 5, "h"), (None, "", None, None, None, None, None, None),
            ("Ü {\"x\"}", None, "ip", False, "", -1, 0, "")]
    events = spark.createDataFrame(rows, "title string, wiki string, user string, bot boolean, type string, "
                                         "namespace int, timestamp bigint, server_name string")
    out = records.keyed_encode(events).collect()
    assert [r.key for r in out] == ["w", "unknown", "unknown"]
    names = ["title", "wiki", "user", "bot", "type", "namespace", "timestamp", "server_name"]
    for row, enc in zip(rows, out):
        assert json.loads(enc.value) == dict(zip(names, row))


def test_concatenated_bodies_split_on_top_level_objects(spark):
    body = '{"wiki":"1"}{"wiki":"x}{\\"y"}{"wiki":"3","title":"a {b} c"}{"meta":{"k":"}"},"wiki":"n"}'
    lines = '{"wiki":"4"}\n\n{"wiki":"5"}{"wiki":"6"}\r\n{"wiki":"7"'
    blobs = spark.createDataFrame([(1, "k1", 2024, 1, 2, 3, body), (2, "k2", 2024, 1, 3, 4, lines)],
                                  "blob_id long, object_key string, year int, month int, day int, hour int, body string")
    every = archive.concatenated_json_scan(blobs).collect()
    assert [r.wiki for r in every] == ["1", 'x}{"y', "3", "n", "4", "5", "6"]
    assert every[2].title == "a {b} c" and (every[0].year, every[0].day) == (2024, 2)
    plain = archive.json_scan(blobs).collect()
    assert [r.wiki for r in plain] == ["1", "4", "5", None]


def test_archive_rewrite_round_trip(spark, scratch_dir):
    rows = [("T", "w", "u", True, "edit", 0, T0, "h", 2024, 1, 1), ("T", "w", "u", True, "edit", 0, T0, "h", 2024, 1, 1),
            (None, "ü", None, None, None, None, None, None, 2024, 1, 2)]
    events = spark.createDataFrame(rows, "title string, wiki string, user string, bot boolean, type string, "
                                         "namespace int, timestamp bigint, server_name string, year int, month int, day int")
    path = f"{scratch_dir}/archive-round-trip"
    archive.write_archive(events, path, mode="overwrite")
    archive.write_archive(events.where(F.col("day") == 2), path, mode="overwrite")
    back = sorted(repr(tuple(r)) for r in archive.read_archive(spark, path).collect())
    assert back == sorted(repr(r) for r in rows), "rewriting one day must leave the other untouched"
