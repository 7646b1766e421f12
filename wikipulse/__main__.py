"""Command line: run one job over a dataset folder, or start an always-on service.

    python -m wikipulse jobs
    python -m wikipulse run trending_report /data/wiki --show 15
    python -m wikipulse run batch_views_refresh /data/wiki --output /shared/views-report --format json
    python -m wikipulse speed-layer /landing/records /shared/speed --trigger "1 minute"
    python -m wikipulse archive-delivery /landing/records /shared/archive /shared/archive-checkpoint

With ``spark-submit`` the cluster's master and ``spark.checkpoint.dir`` come from the
submit configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wikipulse.plans import archive_jobs, ingest_jobs, pipeline, refresh_jobs, serving_jobs, stream_jobs
from wikipulse.session import build_session

MODULES = (archive_jobs, ingest_jobs, serving_jobs, stream_jobs, refresh_jobs, pipeline)


def job_table() -> dict:
    """Every job of the form ``job(spark, root)``, by name."""
    table = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                table[name] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wikipulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a dataset folder")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the stored tables")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    speed = sub.add_parser("speed-layer", help="start the speed layer on a record landing folder")
    speed.add_argument("source")
    speed.add_argument("root", help="shared folder for snapshots and checkpoint")
    speed.add_argument("--trigger", default="1 minute")
    speed.add_argument("--by-arrival", action="store_true", help="count by arrival minute, for the late rule per arrival minute")
    delivery = sub.add_parser("archive-delivery", help="start the archive delivery stream")
    delivery.add_argument("source")
    delivery.add_argument("archive")
    delivery.add_argument("checkpoint")
    delivery.add_argument("--trigger", default="60 seconds")
    args = parser.parse_args(argv)

    jobs = job_table()
    if args.command == "jobs":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session("wikipulse")
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'python -m wikipulse jobs'")
        result = jobs[args.job](spark, args.root)
        if args.output:
            result.write.mode("overwrite").format(args.format).save(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0

    from wikipulse.sources.records import stream_source
    if args.command == "speed-layer":
        from wikipulse.streaming.speed_layer import SpeedLayout, start_speed_layer
        from wikipulse.streaming.arrivals import start_arrival_counts
        start = start_arrival_counts if args.by_arrival else start_speed_layer
        query = start(stream_source(spark, args.source), SpeedLayout(args.root), trigger=args.trigger)
    else:
        from wikipulse.streaming.delivery import start_archive_delivery
        query = start_archive_delivery(stream_source(spark, args.source), args.archive, args.checkpoint,
                                       trigger=args.trigger)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
