"""The speed layer on small hand-built streams (all events made up for the test).

Three files arrive one arrival minute apart, events given as (wiki, seconds after T0):
file 0 (a, 10), (a, 20), (b, 70); file 1 (a, 400); file 2 (a, 130), (b, 5). With a
30-second watermark, file 2 finds the watermark at T0 + 370, so (a, 130) counts only in
the window starting at T0 + 120 and (b, 5) in none.
"""

import datetime as dt
import json

import pytest

from wikipulse.schema import RECORD_SCHEMA
from wikipulse.sources.records import from_kafka, stream_source
from wikipulse.sources.snapshots import read_snapshots, write_epoch
from wikipulse.streaming import arrivals

T0 = 1704067200
FILES = [[("a", 10), ("a", 20), ("b", 70)], [("a", 400)], [("a", 130), ("b", 5)]]
EXPECTED = ({("a", s): 2 for s in (-240, -180, -120, -60, 0)} | {("b", s): 1 for s in (-180, -120, -60, 0, 60)}
            | {("a", 120): 2} | {("a", s): 1 for s in (180, 240, 300, 360)})


def _records(spark, k, events, seq0=0):
    arrived = dt.datetime.fromtimestamp(T0 + 600 + 60 * k, dt.timezone.utc).replace(tzinfo=None)
    rows = [(seq0 + i, "s0", w, arrived, json.dumps({"wiki": w, "timestamp": T0 + t}).encode())
            for i, (w, t) in enumerate(events)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _as_dict(df):
    return {(r.wiki, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - T0): r.edit_count
            for r in df.collect()}


def _run(spark, landing, layout, **options):
    stream = stream_source(spark, f"{landing}/*", options=options)
    query = arrivals.start_arrival_counts(stream, layout, "availableNow")
    query.awaitTermination()
    return arrivals.read_updates(spark, layout)


def test_unfinished_epochs_are_left_out(spark, scratch_dir):
    path = f"{scratch_dir}/unfinished"
    ts = dt.datetime(2024, 1, 1)
    row = "window_start timestamp, window_end timestamp, wiki string, edit_count long"
    spark.createDataFrame([(ts, ts, "half", 1)], row).write.parquet(f"{path}/epoch=1")
    assert read_snapshots(spark, path).count() == 0
    write_epoch(spark.createDataFrame([(ts, ts, "a", 1)], row), 0, path)
    assert [r.wiki for r in read_snapshots(spark, path).collect()] == ["a"]
    write_epoch(spark.createDataFrame([(ts, ts, "whole", 2)], row), 1, path)
    assert {r.wiki for r in read_snapshots(spark, path).collect()} == {"a", "whole"}


def test_kafka_rows_become_stream_records(spark):
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(b"enwiki", b'{"wiki":"enwiki"}', "edits", 3, 17, at, 0)],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records = from_kafka(rows)
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in RECORD_SCHEMA]
    assert tuple(records.first()) == (17, "3", "enwiki", at, b'{"wiki":"enwiki"}')
