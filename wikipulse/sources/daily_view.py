"""All-time counts per wiki, kept up to date one delivery day at a time.

Each day has its own share, counted from that day's rows alone, and the totals as they stood
after it. A day's totals are those of the day before plus its share, so the archive is never
counted again. A day that runs again replaces its share, and the stored totals of later days are
added up anew from the stored shares.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators.counts import wiki_counts
from wikipulse.schema import PARTITION_FIELDS
from wikipulse.session import path_has_data

Day = tuple[int, int, int]
_FOLDER = re.compile(r"year=(-?\d+)/month=(-?\d+)/day=(-?\d+)/")


def _folder(day: Day) -> str:
    return "/".join(f"{name}={value}" for name, value in zip(PARTITION_FIELDS, day, strict=True))


class DailyView:
    """The view stored under ``path``: ``shares`` and ``totals``, a folder for each day."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._shares, self._totals = spark, f"{path}/shares", f"{path}/totals"

    def days(self) -> list[Day]:
        """The days that have been counted, in order."""
        if not path_has_data(self._spark, self._shares):
            return []
        files = self._spark.read.schema("wiki string, total_edits long").parquet(self._shares).inputFiles()
        return sorted({tuple(map(int, found.groups())) for f in files if (found := _FOLDER.search(f))})

    def update(self, archive: DataFrame, day: Day) -> None:
        """Count the rows of ``archive`` delivered on ``day`` and bring the totals up to date."""
        rows = archive.where(" AND ".join(f"{name} = {int(value)}" for name, value in zip(PARTITION_FIELDS, day, strict=True)))
        wiki_counts(rows).coalesce(1).write.mode("overwrite").parquet(f"{self._shares}/{_folder(day)}")
        days = self.days()
        for at in range(days.index(day), len(days)):
            share = self._spark.read.parquet(f"{self._shares}/{_folder(days[at])}").select("wiki", F.col("total_edits").alias("new_edits"), "total_edits")
            if at:
                before = self._spark.read.parquet(f"{self._totals}/{_folder(days[at - 1])}")
                share = share.union(before.select("wiki", F.lit(0).cast("long"), "total_edits"))
            total = share.groupBy("wiki").agg(F.sum("new_edits").alias("new_edits"), F.sum("total_edits").alias("total_edits"))
            total.coalesce(1).write.mode("overwrite").parquet(f"{self._totals}/{_folder(days[at])}")

    def history(self) -> DataFrame:
        """Per day and wiki with rows delivered that day: its new rows and its total after that day."""
        schema = "wiki string, new_edits long, total_edits long, year int, month int, day int"
        if not self.days():
            return self._spark.createDataFrame([], schema).select(*PARTITION_FIELDS, "wiki", "new_edits", "total_edits")
        stored = self._spark.read.schema(schema).parquet(self._totals)
        return stored.where("new_edits > 0").select(*PARTITION_FIELDS, "wiki", "new_edits", "total_edits")
