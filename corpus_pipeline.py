"""From crawled documents to a training mix, in five stages.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
the columns of ``docs``; ``root`` holds further tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh.llm import decontaminate, mixing, near_dedup, quality_rules, substring_dedup
from kavosh.session import stage
from kavosh.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_dedup.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    cut = substring_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixing.copy_documents(docs, mixing.mix(docs))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
