"""Intermediate tables in the shared folder, so that a lost executor never costs the job."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from wikipulse.session import fresh_dir

#: Once a table is written, nothing reads the shuffle files behind it again.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    usual = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, usual)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned, once no later step reads them."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
