"""Archive delivery: append the record stream to the day-partitioned JSON-lines archive.

Each record whose payload is a JSON object becomes one compact JSON line under
``year=/month=/day=`` of its UTC arrival date. The file sink only adds new files and logs
them in its metadata log, so delivered files are never rewritten; with the checkpoint, a
restarted query neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wikipulse.functions.json_fields import is_json_object
from wikipulse.sources.records import payload_text


def archive_rows(records: DataFrame, data_col: str = "data") -> DataFrame:
    """JSON-object records as archive lines with their delivery partition."""
    text = payload_text(data_col)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    # The accepted text itself; a line break between its values becomes a space.
    line = F.regexp_replace(text, r"[\r\n]", " ")
    return (records.where(is_json_object(text))
                   .select(line.alias("value"), day.alias("d"))
                   .select("value",
                           F.year("d").alias("year"), F.month("d").alias("month"), F.dayofmonth("d").alias("day")))


def start_archive_delivery(records: DataFrame, archive_path: str, checkpoint: str,
                           trigger: str = "60 seconds") -> StreamingQuery:
    """Start the delivery stream; ``trigger="availableNow"`` drains what has landed and stops."""
    writer = (archive_rows(records).writeStream.format("text").outputMode("append")
              .partitionBy("year", "month", "day")
              .option("path", archive_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
    return writer.start()
