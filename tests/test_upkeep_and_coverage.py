"""Stored views kept up to date, declared tables, feed offsets and cut-over totals, on rows made up for the test."""

import datetime as dt
import json

from wikipulse.operators.coverage import feed_coverage
from wikipulse.operators.serving import lambda_totals
from wikipulse.plans import refresh_jobs
from wikipulse.schema import ARCHIVE_SCHEMA, SNAPSHOT_SCHEMA
from wikipulse.sources.daily_view import DailyView

AT = dt.datetime(2026, 3, 2)


def _archive(spark, days):
    rows = [("t", w, "u", False, "edit", 0, 5, "s", *day) for day, wikis in days.items() for w in wikis]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_a_repeated_day_replaces_its_share(spark, scratch_dir):
    first, second, third = (2026, 2, 28), (2026, 3, 1), (2026, 3, 2)
    days = {first: ["a", "a", None], second: ["a", ""], third: ["b"]}
    view = DailyView(spark, f"{scratch_dir}/daily")
    for day in (first, second, third, second):
        view.update(_archive(spark, days), day)
    before = {tuple(r) for r in view.history().collect()}
    assert before == {(*first, "a", 2, 2), (*first, None, 1, 1), (*second, "a", 1, 3), (*second, "", 1, 1), (*third, "b", 1, 1)}
    view.update(_archive(spark, {first: ["a", "b"], second: ["never read"]}), first)
    assert {tuple(r) for r in view.history().collect()} == {
        (*first, "a", 1, 1), (*first, "b", 1, 1), (*second, "a", 1, 2), (*second, "", 1, 1), (*third, "b", 1, 2)}


def test_declared_tables_show_replaced_views_and_new_epochs(spark, scratch_dir):
    def shown():
        return {name: spark.sql(f"SELECT * FROM served.{name}").count() for name in ("domain_counts", "type_counts", "bot_counts", "speed_counts")}

    def epochs(*numbers):
        return spark.createDataFrame([(n, AT, AT, "a", 1) for n in numbers], SNAPSHOT_SCHEMA)

    path, day = f"{scratch_dir}/served", (2026, 3, 2)
    refresh_jobs.refresh_catalog(spark, _archive(spark, {day: ["a", "b", "b"]}), epochs(1, 1, 2), path, "served")
    assert shown() == {"domain_counts": 2, "type_counts": 1, "bot_counts": 1, "speed_counts": 2}
    refresh_jobs.refresh_catalog(spark, _archive(spark, {day: ["c"]}), epochs(7), path, "served")
    assert shown() == {"domain_counts": 1, "type_counts": 1, "bot_counts": 1, "speed_counts": 3}
    spark.sql("DROP DATABASE served CASCADE")


def _id_line(*positions):
    return "id: " + json.dumps([{"topic": t, "partition": p, "offset": o} for t, p, o in positions])


def test_stretches_go_on_across_range_ends(spark):
    offsets = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 13, 14, 14, 15, 16, 40, 41, 3]
    lines = [_id_line(("a", 0, o), ("b", 1, 5)) for o in offsets]
    lines += ["id: [", "id: {}", 'id:[{"topic":"a","partition":0,"offset":"11"},{"topic":"a","partition":0,"offset":-1}, 5, null]', "ID: []", " " + _id_line(("a", 0, 11)),
              'id:[{"topic":1,"partition":0,"offset":11},{"topic":"a","partition":0.5,"offset":11}]', _id_line(("a", 0, 12)) + " x"]
    df = spark.createDataFrame([(line, AT + dt.timedelta(seconds=i)) for i, line in enumerate(lines)], "value string, received_at timestamp")
    for width in (1, 4, 7, 1 << 20):
        got = sorted(tuple(r)[:7] for r in feed_coverage(df, width).collect())
        assert got == [("a", 0, 0, 10, 12, 1, None), ("a", 0, 13, 16, 5, 1, 2), ("a", 0, 40, 41, 2, 0, 23), ("b", 1, 5, 5, 19, 18, None)]
    first = next(r for r in feed_coverage(df, 4).collect() if r.first_offset == 0)
    assert (first.first_at, first.last_at) == (AT, AT + dt.timedelta(seconds=18))


def test_cut_over_counts_each_arrival_once(spark):
    archive = _archive(spark, {(2026, 3, 1): ["a", None], (2026, 3, 2): ["a", "lost to the stream"]})
    records = spark.createDataFrame([(b'{"wiki":"a"}', AT + dt.timedelta(hours=5)), (b"[]", AT + dt.timedelta(hours=6)), (b'{"wiki":""}', AT + dt.timedelta(days=1))],
                                    "data binary, arrived_at timestamp")
    assert {tuple(r) for r in lambda_totals(archive, records).collect()} == {("a", 1, 1, 2), (None, 1, 0, 1), ("", 0, 1, 1)}
    assert sum(r.total_edits for r in lambda_totals(archive, records.limit(0)).collect()) == 4
