"""Batch views on storage, and JSON export of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions.labels import text_or_empty


def view_write(view: DataFrame, path: str) -> None:
    """Replace the view stored at ``path`` with ``view`` as Parquet; nothing old survives."""
    view.write.mode("overwrite").parquet(path)


def read_view(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def json_export(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row as a JSON object whose values are strings, NULL written as ''."""
    names = columns or table.columns
    return table.select(F.to_json(F.struct(*[text_or_empty(c).alias(c) for c in names])).alias("json"))


def write_json_export(table: DataFrame, path: str) -> None:
    """Write :func:`json_export` rows as a text file set, one JSON object per line."""
    json_export(table).write.mode("overwrite").text(path)
