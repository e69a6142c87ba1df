"""Tables kept as numbered version folders, and the merging of landed files into such a table.

Every change writes a new folder (v000000, v000001, ...) and never touches one that
may be read.  A version counts once the table that is written last is complete, so
readers see the old version or the new one, and a run that breaks off changes nothing.
"""

from __future__ import annotations

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 * 1024 * 1024


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system and path of a folder, wherever it is stored."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def _numbers(spark: SparkSession, path: str) -> list[int]:
    files, root = _folder(spark, path)
    names = [s.getPath().getName() for s in files.listStatus(root) if s.isDirectory()] if files.exists(root) else []
    return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())


def current_version(spark: SparkSession, path: str, last: str) -> str | None:
    """The newest complete version under ``path``, or None.  ``last`` names the table written last."""
    for number in reversed(_numbers(spark, path)):
        version = f"{path}/v{number:06d}"
        files, marker = _folder(spark, f"{version}/{last}/_SUCCESS")
        if files.exists(marker):
            return version
    return None


def next_version(spark: SparkSession, path: str) -> str:
    """The folder after the newest one present, complete or not, so that none is used twice."""
    return f"{path}/v{max(_numbers(spark, path), default=-1) + 1:06d}"


def _landed(spark: SparkSession, source: str, schema: str, path: str) -> tuple[DataFrame | None, list[str], list[str]]:
    """The current rows, the landed files that they already hold, and those they don't."""
    version = current_version(spark, path, "files")  # before the files are listed, so that none is missed
    files = [unquote(f) for f in spark.read.schema(schema).parquet(source).inputFiles()]
    if version is None:
        return None, [], files
    taken = {r.file for r in spark.read.parquet(f"{version}/files").toLocalIterator()}
    return (spark.read.schema(schema).parquet(f"{version}/rows"), [f for f in files if f in taken],
            [f for f in files if f not in taken])


def read_compacted(spark: SparkSession, source: str, schema: str, path: str) -> DataFrame:
    """The newest version under ``path`` and whatever has landed since in ``source``."""
    rows, _, new = _landed(spark, source, schema, path)
    fresh = spark.read.schema(schema).parquet(*new) if new else None
    if rows is None:
        return fresh if fresh is not None else spark.createDataFrame([], schema)
    return rows.unionByName(fresh) if fresh is not None else rows


def compact(spark: SparkSession, source: str, schema: str, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the Parquet files landed in ``source`` (a folder or pattern) into a new version under ``path``.

    Rows that are equal in all columns stay once.  Files are of about ``file_bytes``,
    however many came in.
    The version lists the files it holds, so those that land meanwhile are read
    from ``source`` until the next run.  Landed files may be deleted once nobody reads an
    earlier version.
    """
    rows, old, new = _landed(spark, source, schema, path)
    parts = [df for df in (rows, spark.read.schema(schema).parquet(*new) if new else None) if df is not None]
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    sizes = [p.select("_metadata.file_path", "_metadata.file_size").distinct() for p in parts]
    size = sum(s.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0] for s in sizes)
    version = next_version(spark, path)
    # The distinct rows are found in many small tasks and then dealt out by their hash, so that files are of similar
    # size and the tasks that write them hold no rows.
    (both.distinct().repartition(max(1, ceil(size / file_bytes)), F.xxhash64(*both.columns))
     .write.mode("errorifexists").parquet(f"{version}/rows"))
    spark.createDataFrame([(f,) for f in old + new], "file string").coalesce(1).write.parquet(f"{version}/files")
    return spark.read.schema(schema).parquet(f"{version}/rows")
