"""The history of a listing's details as versions with periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavosh.functions.text import ascii_digits
from kavosh.operators.normalize import coerce_fields
from kavosh.operators.records import FLAG_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS, payload_fields
from kavosh.session import stage
from kavosh.sources.landed import decode_details

DETAILS = NUMERIC_FIELDS + FLAG_FIELDS + TEXT_FIELDS
BUCKET_SECONDS = 3600


def listing_details(payloads: DataFrame) -> DataFrame:
    """One row per token and fetch time, with the details of the greatest body fetched then."""
    good = decode_details(payloads.where(F.col("status") == 200)).where("has_payload")
    one = good.groupBy("token", "fetched_at").agg(F.max("body").alias("body")).withColumn("status", F.lit(200))
    return (coerce_fields(payload_fields(one)).withColumn("floor_info", ascii_digits("floor_info"))
            .select("token", "fetched_at", *DETAILS))


def listing_versions(payloads: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """A row for each longest run of a token's fetches with equal details.

    Time is cut into buckets, so that a listing that is fetched all the time is
    spread over many tasks.  Inside a bucket, only the first fetch and those that
    differ from the one before are kept.  The first fetches alone are then compared
    across buckets, which also gives the number of the version that holds at each and
    the start of the next one after the bucket.  Results don't depend on ``bucket_seconds``.
    """
    bucket = F.floor(F.unix_micros("fetched_at") / F.lit(bucket_seconds * 1_000_000))
    fetches = (listing_details(payloads).select("token", "fetched_at", F.struct(*DETAILS).alias("now"), bucket.alias("bucket"))
               .where("token IS NOT NULL AND bucket IS NOT NULL"))
    inside = Window.partitionBy("token", "bucket").orderBy("fetched_at")
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(inside) - 1
    changes = (fetches.withColumn("before", F.lag("now").over(inside)).where(~F.col("now").eqNullSafe(F.col("before")))
               .select("token", "bucket", "fetched_at", "now", place.alias("place"), F.lead("fetched_at").over(inside).alias("until"),
                       (F.count(F.lit(1)).over(whole) - 1).alias("more"), F.last("now").over(whole).alias("last"))
               .withColumn("last", F.when((F.col("place") == 0) & (F.col("more") > 0), F.col("last"))))
    changes = stage(changes, "listing-changes")

    across = Window.partitionBy("token").orderBy("bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("token").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    opens = ~F.col("now").eqNullSafe(F.lag(F.coalesce("last", "now")).over(across))
    start = F.when(F.col("opens"), F.col("fetched_at")).otherwise(F.col("until"))
    firsts = (changes.where("place = 0").withColumn("opens", opens)
              .withColumn("begun", F.coalesce(F.sum(F.col("opens").cast("int") + F.col("more")).over(before), F.lit(0))
                          + F.col("opens").cast("int"))
              .withColumn("next_start", F.min(start).over(after)).drop("last", "more"))
    firsts = stage(firsts, "listing-buckets")

    others = changes.where("place > 0").drop("last", "more").join(firsts.select("token", "bucket", "begun", "next_start"), ["token", "bucket"])
    return (firsts.where("opens").drop("opens").unionByName(others)
            .select("token", (F.col("begun") + F.col("place")).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
                    F.coalesce("until", "next_start").alias("valid_to"), "now.*"))


def details_at(versions: DataFrame, moment) -> DataFrame:
    """The details of every listing as they were at a moment."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
