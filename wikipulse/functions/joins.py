"""Let Spark choose a join by the measured size of its smaller side."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wikipulse.session import fresh_dir


def measured(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder and read back.

    The stored size in bytes is known when the join is planned, so the side is broadcast
    only below ``spark.sql.autoBroadcastJoinThreshold``, and the large side isn't shuffled just
    to find that out. Later uses read the same stored rows.
    """
    path = fresh_dir(df.sparkSession, "join-side")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
