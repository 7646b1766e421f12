"""A session catalog over stored views and snapshots, and parameterised SQL on it."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register frames as temporary views under their names; re-registering replaces them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def declare_tables(spark: SparkSession, database: str, tables: dict[str, tuple[str, str, str | None]]) -> None:
    """Declare a database and Parquet tables over stored folders, where they are missing.

    ``tables`` maps a name to its columns in SQL, its folder and its partition column, if any.
    Each call also makes the tables show what their folders hold now: replaced files and
    partitions that came or went since the last one.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, (columns, folder, partition) in tables.items():
        table = f"`{database}`.`{name}`"
        by = f"PARTITIONED BY ({partition})" if partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {by} LOCATION '{folder}'")
        if partition:
            spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
        spark.catalog.refreshTable(table)


def sql_query(spark: SparkSession, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run caller-supplied SQL with named parameters (``:name``) bound as literals, never
    spliced into the text. Errors raise; an empty result is an empty typed frame."""
    return spark.sql(sql, args=args or {})
