"""Session defaults and the shared folder for job output, checkpoints and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, adaptive re-planning (runtime broadcast
# decisions from measured sizes, partition coalescing, skew splitting) and Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # An object with a repeated key inside one field makes that field unusable, not the event.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wikipulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def pin_utc(spark: SparkSession) -> SparkSession:
    """Event dates, hours and labels are defined in UTC, and repeated keys inside a field don't
    reject its event; jobs pin both settings."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be durable shared storage and is never invented here. A local
    session without the setting (a laptop or a test run) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared durable storage on a cluster")
    root = tempfile.mkdtemp(prefix="wikipulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds at least one data file (not only ``_`` / ``.``
    bookkeeping files), checked on the file system without reading any data."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    base = fs.makeQualified(hpath).toUri().getPath().rstrip("/")
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        rel = files.next().getPath().toUri().getPath()[len(base):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False
