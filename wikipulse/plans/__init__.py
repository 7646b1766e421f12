"""Whole jobs over a dataset folder ``root`` holding the stored tables.

Each job takes ``(spark, root)`` and returns a lazy DataFrame; jobs that write (views,
archives, snapshots) write under a fresh folder of the shared root named by
``spark.checkpoint.dir`` and return what they read back.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each job returns, by job name, over the stored tables
    registered as views under their own names. Used to test the Spark jobs."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
