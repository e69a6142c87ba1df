"""Detail-fetch history: latest good fetch, price changes, daily health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavosh import vocabulary as V
from kavosh.functions.ranking import rank_top
from kavosh.functions.text import ustrip
from kavosh.operators.attributes import amenity_fields, core_fields, with_attributes
from kavosh.functions.times import utc_day
from kavosh.sources.landed import decode_details


def latest_fetch_per_token(payloads: DataFrame) -> DataFrame:
    """Newest good payload per token, with fetch counts.

    One hash aggregation: ``max(struct(fetched_at, body))`` over good rows
    picks the newest fetch (ties by greatest body), counts ride along.  The
    aggregation is partial on the map side, so a token holding a large share
    of all rows is reduced per input partition before the shuffle.
    """
    df = decode_details(payloads).select("token", "fetched_at", "body", "has_payload")
    agg = df.groupBy("token").agg(
        F.max(F.when(F.col("has_payload"), F.struct("fetched_at", "body"))).alias("_best"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.col("has_payload").cast("long")).alias("good_fetches"))
    return (agg.where(F.col("_best").isNotNull())
               .select("token", "_best.fetched_at", "_best.body", "fetches", "good_fetches"))


def price_history(payloads: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per token, the first good fetch and every fetch whose price changed.

    Fetches of a token are ordered by (fetched_at, body).  The previous fetch
    is found in two levels so that one very busy token is not sorted in a
    single task: inside (token, time bucket) partitions with ``lag``, and for
    the first row of a bucket from the last row of the token's previous
    non-empty bucket, found over the per-bucket summary (one narrow row per
    bucket).  Minute buckets cut a token holding a third of all fetches into
    about 260,000 pieces over six months; ordinary tokens have about one
    fetch per bucket either way.
    """
    df = with_attributes(payloads)
    rows = df.select("token", "fetched_at", "body",
                     core_fields(F.col("attrs"))["price"].alias("price"),
                     F.floor(F.unix_micros("fetched_at") / F.lit(bucket_seconds * 1_000_000)).alias("_b"))
    w_in = Window.partitionBy("token", "_b").orderBy("fetched_at", "body")
    rows = (rows.withColumn("_rn", F.row_number().over(w_in))
                .withColumn("_prev_in", F.lag("price").over(w_in)))
    buckets = rows.groupBy("token", "_b").agg(
        F.max(F.struct("fetched_at", "body", "price")).alias("_last"))
    w_b = Window.partitionBy("token").orderBy("_b")
    buckets = buckets.select("token", "_b",
                             F.lag("_last.price").over(w_b).alias("_prev_b"),
                             (F.lag("_b").over(w_b).isNotNull()).alias("_has_prev_b"))
    joined = rows.join(buckets, ["token", "_b"], "left")
    first_in_bucket = F.col("_rn") == 1
    prev = F.when(first_in_bucket, F.col("_prev_b")).otherwise(F.col("_prev_in"))
    is_first = first_in_bucket & ~F.col("_has_prev_b")
    return (joined.withColumn("prev_price", F.when(~is_first, prev))
                  .where(is_first | ~F.col("price").eqNullSafe(F.col("prev_price")))
                  .select("token", "fetched_at", "price", "prev_price"))


def cheapest_apartments_with_parking(payloads: DataFrame, k: int = 20, min_bedrooms: int = 2) -> DataFrame:
    """The k cheapest apartments with parking and enough bedrooms.

    Uses each token's latest good fetch.  The latest fetch is chosen before
    any attribute work, so only one body per token is flattened.
    """
    latest = latest_fetch_per_token(payloads).select(
        "token", F.lit(200).alias("status"), "body", "fetched_at")
    df = with_attributes(latest)
    core = core_fields(F.col("attrs"))
    flags = amenity_fields(F.col("attrs"))
    ptype = ustrip(core["property_type"])
    cand = (df.select("token", core["price"].alias("price"), core["bedrooms"].alias("bedrooms"),
                      flags["has_parking"].alias("has_parking"), ptype.alias("ptype"))
              .where(F.col("has_parking") & (F.col("bedrooms") >= min_bedrooms) & F.col("price").isNotNull()
                     & (F.col("ptype").contains(V.APARTMENT) | F.col("ptype").contains(V.APARTMENT_ALT)))
              .select("token", "price", "bedrooms"))
    ranked = rank_top(cand, [("price", True), ("token", True)], k)
    return ranked.select("rank", "token", "price", "bedrooms")


def fetch_health_daily(payloads: DataFrame) -> DataFrame:
    """Per UTC day: fetches, good payloads, rate limits, not-found and other failures."""
    df = decode_details(payloads).select("token", "status", "has_payload", utc_day("fetched_at").alias("day"))
    s = F.col("status")
    agg = df.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.col("has_payload").cast("long")).alias("ok"),
        F.sum(F.coalesce(s == 429, F.lit(False)).cast("long")).alias("rate_limited"),
        F.sum(F.coalesce(s == 404, F.lit(False)).cast("long")).alias("not_found"),
        F.count_distinct("token").alias("distinct_tokens"))
    return agg.select("day", "fetches", "ok", "rate_limited", "not_found",
                      (F.col("fetches") - F.col("ok") - F.col("rate_limited") - F.col("not_found"))
                      .alias("other_failed"), "distinct_tokens")
