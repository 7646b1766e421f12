"""Data-quality audits of the archive, the record stream, the feed and the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.joins import measured
from wikipulse.functions.json_fields import is_json_object
from wikipulse.functions.time import representable
from wikipulse.schema import ARCHIVE_NAMES, EVENT_FIELDS, FIELD_DEFAULTS
from wikipulse.sources.feed import payload_of


def duplicate_records(events: DataFrame) -> DataFrame:
    """Distinct archive rows occurring more than once, with their number of copies.

    Hashes of rows are counted first, so that whole rows are only grouped where a hash repeats.
    Grouping on all eleven columns treats NULL as equal to NULL; map-side partial counts
    collapse a hot replayed record before the shuffle.
    """
    row_hash = F.xxhash64(*ARCHIVE_NAMES)
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Nearly all hashes differ: they are dealt out before they are counted, not after.
    repeated = measured(events.select(row_hash.alias("row_hash")).repartition(tasks, "row_hash").groupBy("row_hash").count().where("count >= 2").select("row_hash"))
    copies = events.join(repeated, row_hash == F.col("row_hash"), "left_semi").groupBy(*ARCHIVE_NAMES).agg(F.count(F.lit(1)).cast("long").alias("copies"))
    return copies.where(F.col("copies") >= 2)


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per delivery day: rows, rows delivered after their UTC event day, rows without a
    usable event time, and the longest delay in days among the late ones."""
    timed = F.col("timestamp") > 0
    delivered = F.make_date("year", "month", "day")
    event_day = F.date_from_unix_date(F.when(timed, F.floor(representable("timestamp") / 86400)).cast("int"))
    late_days = F.when(timed & (event_day < delivered), F.datediff(delivered, event_day))
    return events.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).cast("long").alias("total_edits"),
        F.count(late_days).cast("long").alias("late_edits"),
        F.count_if(~F.coalesce(timed, F.lit(False))).cast("long").alias("untimed_edits"),
        F.max(late_days).cast("int").alias("max_late_days"),
    )


def field_default_audit(events: DataFrame) -> DataFrame:
    """For each event field, rows holding NULL and rows holding its absent-key default.

    One aggregate computes all sixteen counters in a single scan; the result is unpivoted
    into one row per field.
    """
    aggs = []
    for name, dtype in EVENT_FIELDS:
        default = F.lit(FIELD_DEFAULTS[name]).cast(dtype)
        aggs.append(F.count_if(F.col(name).isNull()).cast("long").alias(f"{name}__null"))
        aggs.append(F.count_if(F.col(name) == default).cast("long").alias(f"{name}__default"))
    wide = events.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"{name}__null").alias("null_rows"),
                 F.col(f"{name}__default").alias("default_rows"))
        for name, _ in EVENT_FIELDS]))
    return wide.select(stacked.alias("f")).select("f.field", "f.null_rows", "f.default_rows")


def shard_load(records: DataFrame) -> DataFrame:
    """Per shard: records, distinct routing keys, the hottest key (ties to the smallest)
    with its records, and the shard's share of all records.

    The hottest key is the minimum of (-records, key), an ordinary mergeable aggregate,
    so no per-shard sort or window is needed.
    """
    per_key = records.groupBy("shard_id", "partition_key").agg(F.count(F.lit(1)).cast("long").alias("n"))
    per_shard = per_key.groupBy("shard_id").agg(
        F.sum("n").cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("partition_key").alias("key"))).alias("top"),
    )
    total = records.agg(F.count(F.lit(1)).cast("double")).scalar()
    return per_shard.select(
        "shard_id", "records", "keys",
        F.col("top.key").alias("top_key"), (-F.col("top.neg")).cast("long").alias("top_key_records"),
        (F.col("records").cast("double") / total).alias("share"),
    )


def feed_reject_summary(lines: DataFrame) -> DataFrame:
    """Per feed connection: lines, payload lines, payloads accepted as strict JSON objects,
    payloads rejected, and the first and last receive time."""
    payload = payload_of(F.col("value"))
    accepted = payload.isNotNull() & is_json_object(payload)
    agg = lines.groupBy("conn_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(payload).cast("long").alias("data_lines"),
        F.count_if(accepted).cast("long").alias("accepted"),
        F.min("received_at").alias("first_line_at"),
        F.max("received_at").alias("last_line_at"),
    )
    return agg.select("conn_id", "lines", "data_lines", "accepted",
                      (F.col("data_lines") - F.col("accepted")).alias("rejected"),
                      "first_line_at", "last_line_at")


#: Epochs compared in one task: about ten weeks of one a minute.
EPOCH_RANGE = 100_000


def epoch_inventory(snapshots: DataFrame) -> DataFrame:
    """Per stored epoch: rows, distinct rows, whether a retried write repeated rows, the
    previous stored epoch and the gap to it, and distinct wikis (NULL counted once).

    Rows are first collapsed to distinct rows with their multiplicity, so one shuffle feeds
    every per-epoch figure. The previous epoch is found within ranges of epochs, and for the
    first of a range from the last epochs of the ranges.
    """
    cols = ["epoch", "window_start", "window_end", "wiki", "edit_count"]
    distinct_rows = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("m"))
    per_epoch = distinct_rows.groupBy("epoch").agg(
        F.sum("m").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        (F.count_distinct("wiki") + F.max(F.col("wiki").isNull().cast("int"))).cast("long").alias("wikis"),
    )
    per_epoch = per_epoch.withColumn("range", F.floor(F.col("epoch") / EPOCH_RANGE))
    edges = (per_epoch.where(F.col("epoch").isNotNull()).groupBy("range").agg(F.max("epoch").alias("last"))
             .select("range", F.lag("last").over(Window.orderBy("range")).alias("last_before")))
    prev = F.coalesce(F.lag("epoch").over(Window.partitionBy("range").orderBy("epoch")), F.col("last_before"))
    return per_epoch.join(edges, "range", "left").select(
        "epoch", "rows", "distinct_rows", (F.col("rows") > F.col("distinct_rows")).alias("retried"),
        prev.alias("prev_epoch"), (F.col("epoch") - prev).alias("gap"), "wikis",
    )

