"""Session construction and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast conversion).
# JSON and HTML work is heavy per byte, so a small shuffle is not coalesced
# below 64 KB partitions (large shuffles still coalesce to the advisory
# size).  Streaming state lives in RocksDB, off the JVM heap, with changelog
# checkpoints, since the seen-token and latest-payload states grow with the
# number of listings.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Texts and images run to tens of kilobytes: smaller Arrow batches keep the
    # Python memory bounded (bytes are capped as well).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kavosh",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package, wherever they start.

    Jobs with Python stages need it on every worker.  A cluster that has the
    package installed can do without.
    """
    sc = spark.sparkContext
    if getattr(sc, "_kavosh_shipped", False):
        return
    top = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="kavosh-")) / "kavosh.zip"
    with zipfile.ZipFile(archive, "w") as package:
        for path in sorted(top.rglob("*.py")):
            package.write(path, path.relative_to(top.parent))
    sc.addPyFile(str(archive))
    sc._kavosh_shipped = True


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, state and snapshots.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session with
    no setting gets a fresh temporary folder of its own; on a cluster an unset
    value is an error, because executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="kavosh-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str):
    """Write ``df`` as Parquet to a new run folder and read it back.

    Used where a plan reads one expensive intermediate result several times:
    it is computed once, and the lineage is cut, so a lost executor
    recomputes from this table rather than from the raw responses.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
