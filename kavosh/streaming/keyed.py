"""A replay-safe keyed table fed by an update-mode streaming aggregation.

Each micro-batch's updated keys are written to their own folder named by
batch id, overwriting it, so a batch replayed after a restart rewrites the
same files.  Readers merge the folders per key (newest batch wins, or a
merge function of the caller's choice) — a merge-on-read table that needs no
transactional storage format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")
    return write


def read_newest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row per key: the row of the newest batch that updated it."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in ("_batch", "batch_id", key)]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def read_min(spark: SparkSession, path: str, key: str, order: list[str]) -> DataFrame:
    """One row per key: the smallest row by ``order`` across all batches."""
    df = spark.read.parquet(path)
    cols = order + [c for c in df.columns if c not in ("_batch", "batch_id", key, *order)]
    best = df.groupBy(key).agg(F.min(F.struct(*cols)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def file_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``source``.

    ``source`` is a folder or a pattern such as ``<root>/feed_pages*.parquet``,
    which takes tables stored as single files and as folders of part files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
