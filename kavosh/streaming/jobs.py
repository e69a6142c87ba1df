"""Streaming jobs: token dedup over feed pages, latest payload per token."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh import schemas
from kavosh.operators.feed import explode_posts
from kavosh.sources.landed import decode_details
from kavosh.streaming.keyed import batch_writer, file_stream, read_min, read_newest

POST_ORDER = ["fetched_at", "run_id", "page_num", "pos"]


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Emit each post token once, the post first by (fetched_at, run_id, page_num, pos).

    Posts are reduced per token by a streaming aggregation whose state lives
    in the checkpoint, so a restart resumes without re-emitting.  The chosen
    post carries the time of the batch that brought it, and a batch writes only
    the posts it brought itself.  So a token is written again only if a late
    page holds an earlier sighting, which then replaces it; the merged table
    equals the batch result.  The state holds one row per token ever seen.
    """
    posts = explode_posts(file_stream(spark, source, schemas.FEED_PAGES, files_per_batch))
    brought = posts.withColumn("_batch_time", F.current_timestamp())
    best = brought.groupBy("token").agg(F.min(F.struct(*POST_ORDER, "sort_date", "_batch_time")).alias("_p"))
    flat = (best.where(F.col("_p._batch_time") == F.current_timestamp())
                .select("token", *[F.col(f"_p.{c}").alias(c) for c in POST_ORDER + ["sort_date"]]))
    q = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(batch_writer(out)).trigger(availableNow=True).start())
    _run(q)
    return read_min(spark, out, "token", POST_ORDER).select("token", "run_id", "page_num", "pos", "sort_date")


def recent_posts(posts: DataFrame, delay: str) -> DataFrame:
    """A stream of posts with each token once per ``delay``, whose state doesn't grow for ever.

    Event time is the page's fetch time.  A token is forgotten once the newest page is
    more than ``delay`` younger than the token's first post, and passes again if it is
    posted after that.  Of posts within the delay the one that arrives first passes.  Late
    rule: a page more than ``delay`` older than the newest one is ignored.
    """
    return posts.withWatermark("fetched_at", delay).dropDuplicatesWithinWatermark(["token"])


def stream_recent_tokens(spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "30 days",
                         files_per_batch: int | None = None) -> list[dict]:
    """Write the tokens of ``recent_posts`` batch by batch to ``out``.  Returns each batch's progress.

    Suits crawls that only need to know whether a listing was handled lately; see
    ``stream_dedup`` for a list that never repeats a token.
    """
    posts = recent_posts(explode_posts(file_stream(spark, source, schemas.FEED_PAGES, files_per_batch)), delay)
    q = (posts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(batch_writer(out)).trigger(availableNow=True).start())
    _run(q)
    return [p if isinstance(p, dict) else p.jsonValue for p in q.recentProgress]


def stream_latest_payloads(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Newest good payload per token maintained from the payload stream.

    State per token holds the best (fetched_at, body) and the counts; a late
    row with an older fetch time cannot win the max.  Updated tokens are
    upserted into a keyed table.
    """
    rows = decode_details(file_stream(spark, source, schemas.DETAIL_PAYLOADS,
                                      files_per_batch)).select("token", "fetched_at", "body", "has_payload")
    agg = rows.groupBy("token").agg(
        F.max(F.when(F.col("has_payload"), F.struct("fetched_at", "body"))).alias("_best"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.col("has_payload").cast("long")).alias("good_fetches"))
    flat = agg.select("token", F.col("_best.fetched_at").alias("fetched_at"), F.col("_best.body").alias("body"),
                      "fetches", "good_fetches")
    q = (flat.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(batch_writer(out)).trigger(availableNow=True).start())
    _run(q)
    table = read_newest(spark, out, "token")
    return table.where(F.col("fetched_at").isNotNull()).select(
        "token", "fetched_at", "body", "fetches", "good_fetches")
