"""Alerts of saved searches over the stream of detail payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh import schemas
from kavosh.functions.text import ustrip
from kavosh.operators.attributes import amenity_fields, core_fields, with_attributes
from kavosh.operators.search import filter_documents, postings, query_terms
from kavosh.operators.store import search_documents
from kavosh.session import stage
from kavosh.streaming.keyed import file_stream

# Of several fetches at the earliest time the one with the lowest known price counts.
FIRST = ["first_match", "no_price", "price"]


def first_matches(payloads: DataFrame, stored: DataFrame, searches: DataFrame) -> DataFrame:
    """The first fetch with which each stored listing matches each saved search.

    Price, rooms and amenities are those fetched; type and text are those of the stored
    listing.  Only listings with a fetch in ``payloads`` are looked at.
    """
    known = payloads.join(stored.select(F.col("external_id").alias("token")), "token", "left_semi")
    rows = with_attributes(known)
    core, flags = core_fields(F.col("attrs")), amenity_fields(F.col("attrs"))
    fetches = stage(rows.select("token", "fetched_at", core["price"].alias("price"), core["bedrooms"].alias("bedrooms"),
                                *[c.alias(n) for n, c in flags.items()]).distinct(), "fetched-details")
    docs = search_documents(stored.join(fetches.select(F.col("token").alias("external_id")), "external_id", "left_semi"))
    # A fetch is filtered like a document; what tells it apart takes the place of the id.
    seen = (fetches.join(docs.select(F.col("external_id").alias("token"), "property_type"), "token")
            .select(F.struct("token", "fetched_at", "price").alias("external_id"), F.col("price").alias("price_long"),
                    "bedrooms", *flags, "property_type"))
    passed = filter_documents(searches, seen).select("query_id", F.col("external_id.token").alias("external_id"),
                                                     "external_id.fetched_at", "external_id.price")
    first = (passed.groupBy("query_id", "external_id")
             .agg(F.min(F.struct(F.col("fetched_at").alias("first_match"), F.col("price").isNull().alias("no_price"), "price")).alias("_f"))
             .select("query_id", "external_id", "_f.*"))
    blank = F.length(ustrip(F.coalesce("query", F.lit("")))) == 0
    worded = (query_terms(searches).join(postings(docs), ["field", "term"]).select("query_id", "external_id").distinct())
    return (first.join(searches.where(blank).select("query_id"), "query_id", "left_semi")
            .unionByName(first.join(worded, ["query_id", "external_id"], "left_semi")))


def stream_search_alerts(spark: SparkSession, source: str, stored: DataFrame, searches: DataFrame, out: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Tell each saved search once about every listing that comes to match it.

    Each micro-batch writes its new alerts to ``out``/batch_id=N.  A listing that an
    earlier batch reported for a search is written again only if a late fetch shows that it
    matched before, which corrects the alert.  A batch that is repeated after a restart
    rewrites its own folder.  Returns all alerts as they stand.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        found = stage(first_matches(batch, stored, searches), "matches")
        if batch_id > 0:
            told = spark.read.parquet(out).where(F.col("batch_id") < batch_id)
            told = (told.join(found.select("query_id", "external_id"), ["query_id", "external_id"], "left_semi")
                    .groupBy("query_id", "external_id").agg(F.min(F.struct(*FIRST)).alias("_told")))
            found = (found.join(told, ["query_id", "external_id"], "left")
                     .where(F.col("_told").isNull() | (F.struct(*FIRST) < F.col("_told"))).drop("_told"))
        found.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (file_stream(spark, source, schemas.DETAIL_PAYLOADS, files_per_batch).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(run_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    alerts = spark.read.parquet(out).groupBy("query_id", "external_id").agg(F.min(F.struct(*FIRST)).alias("_f"))
    return alerts.select("query_id", "external_id", "_f.first_match", "_f.price")
