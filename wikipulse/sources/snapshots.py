"""Epoch snapshots: one folder per micro-batch of the speed layer, keyed ``epoch=N``.

A snapshot holds the (window, wiki) rows whose counts changed in that micro-batch, with
their cumulative counts; the current state is therefore spread across epochs. Once all files
of an epoch are written, its number is added to a table beside the snapshots. Readers leave
out every epoch that isn't in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.schema import SNAPSHOT_SCHEMA
from wikipulse.session import path_has_data

SNAPSHOT_COLUMNS = ("epoch", "window_start", "window_end", "wiki", "edit_count")


def flatten_window(counts: DataFrame, window_col: str = "window") -> DataFrame:
    """Turn Spark's window struct into flat ``window_start`` / ``window_end`` columns, so
    Parquet min/max statistics can skip old windows."""
    others = [c for c in counts.columns if c != window_col]
    return counts.select(F.col(f"{window_col}.start").alias("window_start"),
                         F.col(f"{window_col}.end").alias("window_end"), *others)


def _complete_table(path: str) -> str:
    return f"{path.rstrip('/')}-complete"


def write_epoch(batch: DataFrame, epoch: int, path: str) -> None:
    """Store one micro-batch's rows as folder ``epoch=N`` under ``path``, in one write.

    Update-mode output holds each (window, key) once per batch; a retried epoch replaces
    its earlier folder (dynamic partition overwrite touches only ``epoch=N``), and an
    empty batch creates no folder. The epoch is marked complete after its files.
    """
    rows = batch.withColumn("epoch", F.lit(int(epoch)).cast("long"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))
    spark = batch.sparkSession
    if path_has_data(spark, f"{path}/epoch={int(epoch)}"):
        spark.range(epoch, epoch + 1, 1, 1).toDF("epoch").write.mode("append").parquet(_complete_table(path))


def snapshot_writer(path: str):
    """A ``foreachBatch`` callback that stores each micro-batch as its own epoch."""
    def _write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, epoch_id, path)
    return _write


def read_epochs(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows of all complete epochs, whatever their other columns."""
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if not path_has_data(spark, _complete_table(path)):
        return rows.where(F.lit(False))
    done = spark.read.schema("epoch long").parquet(_complete_table(path))
    return rows.join(done, rows["epoch"].eqNullSafe(done["epoch"]), "left_semi")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """All complete epochs, with ``epoch`` as an integer partition column."""
    return read_epochs(spark, path, SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)


def snapshot_write(snapshots: DataFrame, path: str) -> None:
    """Store a frame of snapshot rows (one micro-batch per epoch value) as epoch folders in
    one distributed write; re-running it replaces the same epochs.

    The rebalance hint clusters each epoch into few files while adaptive execution splits
    an oversized epoch (a backlog batch) across several tasks instead of one.
    """
    rows = snapshots.select(*SNAPSHOT_COLUMNS).distinct()
    (rows.hint("rebalance", "epoch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))
    rows.select("epoch").distinct().write.mode("append").parquet(_complete_table(path))


def latest_epoch_value(snapshots: DataFrame) -> F.Column:
    """The newest epoch as a scalar subquery, 0 when there are none."""
    return snapshots.agg(F.coalesce(F.max("epoch"), F.lit(0)).cast("long")).scalar()


def snapshot_scan(snapshots: DataFrame, epoch: int | None = None) -> DataFrame:
    """Rows of exactly one epoch (default the newest), repeated rows kept as stored.

    The epoch is an integer compared for equality, so 7 never matches 71; on an
    ``epoch=N`` folder layout the filter prunes to one folder.
    """
    wanted = F.lit(epoch).cast("long") if epoch is not None else latest_epoch_value(snapshots)
    return snapshots.where(F.col("epoch") == wanted).select(*SNAPSHOT_COLUMNS)
