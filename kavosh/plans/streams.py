"""Streaming jobs over a folder of landed tables.

Each stream takes every file of its table that lands in the folder
(``feed_pages*.parquet``, ``detail_payloads*.parquet``, as files or as folders of
part files), so new landings are new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavosh.session import run_dir
from kavosh.sources.tables import read_table
from kavosh.streaming import alerts, jobs


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_dedup")
    return jobs.stream_dedup(spark, f"{root}/feed_pages*.parquet", f"{base}/out", f"{base}/checkpoint")


def stream_latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_latest_payloads")
    return jobs.stream_latest_payloads(spark, f"{root}/detail_payloads*.parquet", f"{base}/out",
                                       f"{base}/checkpoint")


def stream_search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The stored listings that came to match each saved search, and when."""
    base = run_dir(spark, "search_alerts")
    return alerts.stream_search_alerts(
        spark, f"{root}/detail_payloads*.parquet", read_table(spark, root, "stored_listings"),
        read_table(spark, root, "search_queries"), f"{base}/out", f"{base}/checkpoint")
