"""Laws of the speed layer on its own output (stored test records)."""

import datetime as dt

from pyspark.sql import functions as F
from wikipulse.schema import SNAPSHOT_SCHEMA
from wikipulse.sources import tables
from wikipulse.sources.records import decode_payload
from wikipulse.sources.snapshots import read_snapshots, write_epoch


def _land_by_arrival_half(spark, root, landing):
    recs = tables.records(spark, root)
    cut = recs.agg(F.percentile_approx(F.unix_seconds("arrived_at"), 0.5)).first()[0]
    recs.where(F.unix_seconds("arrived_at") <= cut).write.parquet(f"{landing}/part-0")
    return recs.where(F.unix_seconds("arrived_at") > cut)


def test_retried_epoch_replaces_its_first_write(spark, scratch_dir):
    path = f"{scratch_dir}/retry-snapshots"
    ts = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(5, ts, ts, "a", 1), (5, ts, ts, "b", 1)], SNAPSHOT_SCHEMA).drop("epoch")
    retry = spark.createDataFrame([(5, ts, ts, "a", 2)], SNAPSHOT_SCHEMA).drop("epoch")
    other = spark.createDataFrame([(6, ts, ts, "c", 1)], SNAPSHOT_SCHEMA).drop("epoch")
    write_epoch(first, 5, path)
    write_epoch(other, 6, path)
    write_epoch(retry, 5, path)
    got = sorted((r.epoch, r.wiki, r.edit_count) for r in read_snapshots(spark, path).collect())
    assert got == [(5, "a", 2), (6, "c", 1)]
    write_epoch(spark.createDataFrame([], SNAPSHOT_SCHEMA).drop("epoch"), 7, path)
    assert read_snapshots(spark, path).where(F.col("epoch") == 7).count() == 0
