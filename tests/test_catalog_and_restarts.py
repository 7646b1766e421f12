"""External tables, parameterised SQL, and stream restarts (rows made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wikipulse.plans import refresh_jobs
from wikipulse.schema import ARCHIVE_SCHEMA, RECORD_SCHEMA, SNAPSHOT_SCHEMA
from wikipulse.sources.archive import read_archive
from wikipulse.sources.catalog import declare_tables, sql_query
from wikipulse.sources.records import stream_source, with_payload
from wikipulse.sources.snapshots import snapshot_write
from wikipulse.streaming.delivery import start_archive_delivery

T0 = 1704067200


def _ts(offset):
    return dt.datetime.fromtimestamp(T0 + offset, dt.timezone.utc).replace(tzinfo=None)


def test_external_snapshot_table_and_bound_parameters(spark, scratch_dir):
    path = f"{scratch_dir}/catalog-snapshots"
    rows = [(e, _ts(0), _ts(300), w, n) for e, w, n in ((7, "a", 1), (7, "b", 2), (71, "a", 5), (71, "a", 5))]
    snapshot_write(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), path)
    columns = "window_start TIMESTAMP, window_end TIMESTAMP, wiki STRING, edit_count BIGINT, epoch BIGINT"
    for _ in range(2):
        declare_tables(spark, "wikipulse_test", {"speed_counts": (columns, path, "epoch")})
    sql = ("SELECT wiki, CAST(SUM(edit_count) AS BIGINT) AS n FROM wikipulse_test.speed_counts "
           "WHERE epoch = :epoch GROUP BY wiki ORDER BY wiki")
    assert [tuple(r) for r in sql_query(spark, sql, {"epoch": 7}).collect()] == [("a", 1), ("b", 2)]
    assert [tuple(r) for r in sql_query(spark, sql, {"epoch": 71}).collect()] == [("a", 5)]
    assert sql_query(spark, sql, {"epoch": 17}).count() == 0


def _land(spark, path, k, n):
    arrived = _ts(86400 * k)
    rows = [(100 * k + i, "s0", "w", arrived, json.dumps({"wiki": f"w{i}", "timestamp": T0 + i}).encode())
            for i in range(n)]
    if k == 1:
        rows.append((999, "s1", "unknown", arrived, b"[]"))
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{path}/part-{k}")


def test_stream_source_reads_each_record_once_across_restarts(spark, scratch_dir):
    landing, out = f"{scratch_dir}/src-landing", f"{scratch_dir}/src-out"
    for k, n in ((0, 3), (1, 4)):
        _land(spark, landing, k, n)
        query = (with_payload(stream_source(spark, f"{landing}/*")).writeStream.format("parquet")
                 .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    seqs = sorted(r.seq_no for r in spark.read.parquet(f"{out}/rows").collect())
    assert seqs == [0, 1, 2, 100, 101, 102, 103, 999]


def test_archive_delivery_appends_without_loss_or_repeats(spark, scratch_dir):
    landing, out = f"{scratch_dir}/arch-landing", f"{scratch_dir}/arch-out"
    for k, n in ((0, 2), (1, 3)):
        _land(spark, landing, k, n)
        query = start_archive_delivery(stream_source(spark, f"{landing}/*"), f"{out}/archive",
                                       f"{out}/checkpoint", trigger="availableNow")
        query.awaitTermination()
    archived = read_archive(spark, f"{out}/archive")
    got = sorted((r.wiki, r.day) for r in archived.collect())
    assert got == [("w0", 1), ("w0", 2), ("w1", 1), ("w1", 2), ("w2", 2)]
    assert archived.where(F.col("year") != 2024).count() == 0


def test_second_refresh_replaces_the_stored_views(spark, scratch_dir):
    """Two archives, made up for the test, refreshed to one place and read through SQL."""
    views = f"{scratch_dir}/stored-views"
    for k, wikis in enumerate((["a", "a", "b"], ["c"])):
        root = f"{scratch_dir}/refresh-{k}"
        rows = [("t", w, "u", False, "edit", 0, 1704067200, "s", 2024, 1, 1) for w in wikis]
        spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(f"{root}/edit_archive.parquet")
        refresh_jobs.batch_views_refresh(spark, root, views)
        refresh_jobs.declare_views(spark, views, "stored_views")
        found = spark.sql("SELECT wiki, total_edits FROM stored_views.domain_counts").collect()
        assert {tuple(r) for r in found} == ({("a", 2), ("b", 1)} if k == 0 else {("c", 1)})
    for table in ("domain_counts", "type_counts", "bot_counts", "wiki_type_counts"):
        spark.sql(f"DROP TABLE stored_views.{table}")
    spark.sql("DROP DATABASE stored_views")
