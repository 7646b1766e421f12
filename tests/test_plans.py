"""Physical-plan properties: no Python in the hot path, pruned and filtered scans,
per-partition top-k, and a partial per-group limit before shuffles."""

from tests.conftest import dataset
from wikipulse.plans import archive_jobs, ingest_jobs, serving_jobs
from wikipulse.sources.snapshots import read_snapshots, snapshot_scan, snapshot_write
from wikipulse.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    root = dataset("sf0.001")
    for job in (archive_jobs.trending_report, archive_jobs.edit_velocity, ingest_jobs.normalize_events,
                ingest_jobs.decode_payload, ingest_jobs.concatenated_json_scan, serving_jobs.dashboard_refresh):
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(archive_jobs.wiki_counts(spark, dataset("sf0.001")))
    assert "ReadSchema: struct<wiki:string>" in plan


def test_time_filter_reaches_the_scan(spark):
    plan = _plan(archive_jobs.trending_titles(spark, dataset("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp,0)" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_shuffle(spark):
    plan = _plan(archive_jobs.top_editors(spark, dataset("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_epoch_filter_prunes_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/plan-snapshots"
    snapshot_write(tables.snapshots(spark, dataset("sf0.001")), path)
    plan = _plan(snapshot_scan(read_snapshots(spark, path), 7))
    assert "PartitionFilters: [isnotnull(epoch" in plan and "(epoch#" in plan


def test_recent_pages_are_broadcast_after_measuring(spark):
    plan = _plan(archive_jobs.edit_velocity(spark, dataset("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_join_side_is_broadcast_by_its_stored_size(spark):
    from wikipulse.functions.joins import measured
    side = measured(spark.range(1000).selectExpr("id", "repeat('x', 100) AS title"))
    joined = spark.range(10).join(side, "id")
    assert "BroadcastHashJoin" in _plan(joined)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "SortMergeJoin" in _plan(spark.range(1000).join(side, "id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_no_batch_job_evaluates_python(spark):
    import inspect
    from wikipulse.plans import archive_jobs, ingest_jobs, serving_jobs
    root = dataset("sf0.001")
    for module in (archive_jobs, serving_jobs, ingest_jobs):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ != module.__name__ or name.startswith("_"):
                continue
            plan = _plan(job(spark, root))
            assert "EvalPython" not in plan and "PythonUDF" not in plan, name
