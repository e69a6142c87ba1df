"""A search index that lasts between searches.

Each version of the index holds documents, postings, statistics and suggestions (see
``sources.versioned``).  Postings and statistics lie in folders by a hash of their
term, and a search reads the folders of its own terms alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh.operators import index, search, suggest
from kavosh.session import stage
from kavosh.sources.versioned import current_version, next_version

FOLDERS = 128
SPREAD = 8  # files of a folder, so that a frequent term is written by several tasks
BY_TERM = ("postings", "stats")


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def _save(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    version = next_version(spark, path)
    for name in ("postings", "stats", "suggestions", "docs"):
        table = tables[name]
        if name in BY_TERM:
            spread = F.pmod(F.xxhash64(*table.columns), F.lit(SPREAD if name == "postings" else 1))
            table.withColumn("folder", _folder(F.col("term"))).repartition("folder", spread).write.partitionBy("folder").parquet(
                f"{version}/{name}")
        else:
            table.write.parquet(f"{version}/{name}")
    return open_index(spark, path)


def create_index(docs: DataFrame, as_of, path: str) -> dict[str, DataFrame]:
    """Write a new version of the index under ``path`` with these search documents only."""
    post = stage(search.postings(docs), "postings")
    return _save(docs.sparkSession, {"docs": docs, "postings": post, "stats": search.corpus_stats(post),
                                     "suggestions": suggest.build_suggestions(docs, as_of)}, path)


def open_index(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the newest complete version under ``path``."""
    version = current_version(spark, path, "docs")
    if version is None:
        raise FileNotFoundError(f"no search index in {path}")
    return {name: spark.read.parquet(f"{version}/{name}") for name in ("docs", "postings", "stats", "suggestions")}


def update_index(spark: SparkSession, path: str, changed: DataFrame, gone: DataFrame, as_of) -> dict[str, DataFrame]:
    """A new version in which ``changed`` documents are replaced or added and ``gone`` ones (external_id) are not.

    Only changed documents are analysed, and statistics follow from the postings that
    leave and arrive.
    """
    old = open_index(spark, path)
    old = {name: old[name].drop("folder") for name in old}
    leaving = gone.select("external_id").unionByName(changed.select("external_id")).distinct()
    added = stage(search.postings(changed), "new-postings")
    removed = old["postings"].join(leaving, "external_id", "left_semi")
    sources = leaving.withColumnRenamed("external_id", "source_id")
    return _save(spark, {
        "docs": old["docs"].join(leaving, "external_id", "left_anti").unionByName(changed.select(*old["docs"].columns)),
        "postings": old["postings"].join(leaving, "external_id", "left_anti").unionByName(added),
        "stats": index.refresh_statistics(old["stats"], removed, added),
        "suggestions": (old["suggestions"].join(sources, "source_id", "left_anti")
                        .unionByName(suggest.build_suggestions(changed, as_of)))}, path)


def search_index(queries: DataFrame, tables: dict[str, DataFrame], k: int = search.RESULTS) -> DataFrame:
    """The top documents of each query out of an open index (see ``search.search_listings``)."""
    # At most one row per folder, which Spark sends to the scans before they start.
    wanted = stage(search.query_terms(queries).select(_folder(F.col("term")).alias("folder")).distinct(), "query-folders")
    wanted = wanted.where(F.col("folder") >= 0)
    found = {name: tables[name].join(F.broadcast(wanted), "folder", "left_semi").drop("folder") for name in BY_TERM}
    return search.search_listings(queries, tables["docs"], found["postings"], found["stats"], k)
