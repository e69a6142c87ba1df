"""Market questions over stored listings and their fetches."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavosh.functions.times import utc_day
from kavosh.operators.attributes import core_fields, with_attributes
from kavosh.operators.feed import explode_posts
from kavosh.operators.store import classify, location_struct
from kavosh.session import stage
from kavosh.sources.landed import decode_details

NEAREST = 5
FOLDS = 5
GONE = 404


def waiting_tokens(feed_pages: DataFrame, html_pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Posted tokens without a usable page: when first posted, and the attempts so far.

    Equal page rows count once.  The html itself stays out of the shuffle.
    """
    posted = explode_posts(feed_pages).groupBy("token").agg(F.min("fetched_at").alias("first_posted"))
    usable = F.coalesce(F.col("success"), F.lit(False)) & F.coalesce(F.length("html") > 0, F.lit(False))
    tries = (html_pages.select("token", "fetched_at", "success", F.sha2("html", 256).alias("_html"), usable.alias("_usable"))
             .distinct().groupBy("token").agg(F.max("_usable").alias("_usable"), F.count(F.lit(1)).alias("attempts"),
                                              F.max("fetched_at").alias("last_attempt")))
    good = (decode_details(payloads.where(F.col("status") == 200)).where("has_payload").select("token").distinct()
            .withColumn("has_payload", F.lit(True)))
    return (posted.join(tries, "token", "left").where(~F.coalesce("_usable", F.lit(False)))
            .join(good, "token", "left")
            .select("token", "first_posted", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    "last_attempt", F.coalesce("has_payload", F.lit(False)).alias("has_payload")))


def gone_listings(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored listings whose latest telling fetch says that they no longer exist.

    Only a listing that was once not found can be gone, so the bodies of all others stay unread.
    """
    keys = stored.select(F.col("external_id").alias("token"))
    missed = stage(payloads.where(F.col("status") == GONE).select("token").distinct().join(keys, "token", "left_semi"),
                   "missed-listings")
    telling = stage(decode_details(payloads.where(F.col("status").isin(200, GONE)).join(missed, "token", "left_semi"))
                    .where(F.col("has_payload") | (F.col("status") == GONE))
                    .select("token", "fetched_at", "has_payload").distinct(), "telling-fetches")
    alive = telling.where("has_payload").groupBy("token").agg(F.max("fetched_at").alias("last_alive"))
    gone = (telling.where("NOT has_payload").join(alive, "token", "left")
            .where(F.col("last_alive").isNull() | (F.col("fetched_at") > F.col("last_alive")))
            .groupBy("token").agg(F.max("last_alive").alias("last_alive"), F.min("fetched_at").alias("gone_since")))
    return (stored.select("id", "external_id").join(gone, F.col("external_id") == F.col("token"))
            .select("id", "external_id", "last_alive", "gone_since"))


def market_trend(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Median price per square metre of each district and month, and its monthly change.

    A listing counts once a month, with its last payload of that month.
    """
    places = stored.select(F.col("external_id").alias("token"),
                           location_struct(F.col("location"))["district"].alias("district"))
    asked = (decode_details(payloads.where(F.col("status") == 200).join(places.select("token"), "token", "left_semi"))
             .where("has_payload").groupBy("token", F.trunc(utc_day("fetched_at"), "month").alias("month"))
             .agg(F.max(F.struct("fetched_at", "body")).alias("_f")))
    fields = core_fields(F.col("attrs"))
    priced = (with_attributes(asked.select("token", "month", "_f.*", F.lit(200).alias("status")))
              .select("token", "month", fields["price"].alias("price"), fields["area"].alias("area"))
              .where("price > 0 AND area > 0"))
    levels = (priced.join(places, "token").groupBy("district", "month")
              .agg(F.count(F.lit(1)).alias("listings"), F.median(F.col("price") / F.col("area")).alias("median_per_m2")))
    months = Window.partitionBy("district").orderBy("month")
    before = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("median_per_m2").over(months))
    return levels.select("district", "month", "listings", "median_per_m2",
                         (F.col("median_per_m2") / before - 1).alias("change"))


def _finite_price() -> Column:
    price = F.col("price")
    return (price > 0) & (price < float("inf")) & ~F.isnan(price)


def similar_listings(stored: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """For each listing, those of its district and type with the nearest prices.

    Listings of one price are told apart by id alone, so each price keeps its
    first few ids, and only the few nearest prices on either side matter.
    Prices are ordered inside narrow price bands.  A band also gets the outermost
    prices of the bands around it, so a busy district is spread over many tasks.
    """
    group = ["district", "label"]
    priced = stored.where(_finite_price()).select(
        "external_id", "price", location_struct(F.col("location"))["district"].alias("district"),
        classify(F.col("title"), F.col("description")).alias("label"),
        F.floor(F.log("price") * 50).alias("band")).where("district IS NOT NULL AND label IS NOT NULL")
    priced = stage(priced, "priced-listings")
    ids = Window.partitionBy(*group, "band", "price").orderBy("external_id")
    prices = (priced.withColumn("_n", F.row_number().over(ids)).where(F.col("_n") <= nearest + 1)
              .groupBy(*group, "band", "price").agg(F.sort_array(F.collect_list("external_id")).alias("ids")))
    prices = stage(prices, "listing-prices")

    def outermost(order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group, "band").orderBy(order))
        return (prices.withColumn("_n", rank).where(F.col("_n") <= nearest)
                .groupBy(*group, "band").agg(F.collect_list(F.struct("price", "ids")).alias("edge")))

    bands = Window.partitionBy(*group).orderBy("band")
    lower = outermost(F.col("price").desc()).withColumn(
        "lower", F.flatten(F.collect_list("edge").over(bands.rowsBetween(-nearest, -1)))).drop("edge")
    upper = outermost(F.col("price").asc()).withColumn(
        "upper", F.flatten(F.collect_list("edge").over(bands.rowsBetween(1, nearest)))).drop("edge")
    inside = Window.partitionBy(*group, "band").orderBy("price").rowsBetween(-nearest, nearest)
    around = (prices.withColumn("_near", F.collect_list(F.struct("price", "ids")).over(inside))
              .join(lower, [*group, "band"]).join(upper, [*group, "band"])
              .select(*group, "price", F.concat("_near", "lower", "upper").alias("_near")))
    own, price = F.col("external_id"), F.col("price")
    others = F.flatten(F.transform("_near", lambda near: F.transform(near["ids"], lambda i: F.struct(
        F.abs(near["price"] - price).alias("distance"), i.alias("similar_id"), (near["price"] - price).alias("price_gap")))))
    chosen = F.slice(F.sort_array(F.filter(others, lambda o: o["similar_id"] != own)), 1, nearest)
    return (priced.join(around, [*group, "price"]).select("external_id", F.posexplode(chosen).alias("_i", "_o"))
            .select("external_id", (F.col("_i") + 1).cast("int").alias("rank"), "_o.similar_id", "_o.price_gap"))


def investment_scores(stored: DataFrame, folds: int = FOLDS) -> DataFrame:
    """What each priced listing should cost by its other fields, against its asking price.

    A linear model of the logarithm of the price is fitted once per fold, on
    all other folds, so a listing's own price never reaches its estimate.  A
    raw location may hold the price and is used only for its place names.
    """
    place = location_struct(F.col("location"))
    text = F.concat_ws(" ", "title", "description")
    rows = stored.where(_finite_price()).select(
        "id", "external_id", "price", F.log("price").alias("_label"), F.pmod(F.xxhash64("id"), F.lit(folds)).alias("_fold"),
        F.log1p(F.greatest(F.coalesce("area", F.lit(0.0)), F.lit(0.0))).alias("area"),
        F.coalesce("area", F.lit(0.0)).between(1e-9, 1e9).alias("has_area"),
        F.coalesce("bedrooms", F.lit(-1)).cast("string").alias("rooms"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_parking", "has_storage", "has_balcony")],
        F.coalesce("type", classify(F.col("title"), F.col("description")), F.lit("")).alias("kind"),
        F.coalesce(place["district"], F.lit("")).alias("district"),
        F.coalesce(place["neighborhood"], F.lit("")).alias("neighborhood"),
        F.log1p(F.length(text)).alias("text_length"))
    inputs = ["area", "has_area", "rooms", "has_parking", "has_storage", "has_balcony", "kind", "district", "neighborhood",
              "text_length"]
    hashed = stage(FeatureHasher(inputCols=inputs, outputCol="_x", numFeatures=512).transform(rows)
                   .select("id", "external_id", "price", "_label", "_fold", "_x"), "listing-features")
    parts = []
    for fold in range(folds):
        others, own = hashed.where(F.col("_fold") != fold), hashed.where(F.col("_fold") == fold)
        low, high = others.agg(F.min("_label"), F.max("_label")).first()
        if low is None or low == high:
            parts.append(own.withColumn("_guess", F.lit(low or 0.0)))
            continue
        model = LinearRegression(featuresCol="_x", labelCol="_label", predictionCol="_guess", regParam=0.01,
                                 solver="normal").fit(others)
        # An odd listing is not priced beyond what others cost.
        parts.append(model.transform(own).withColumn("_guess", F.greatest(F.least("_guess", F.lit(high)), F.lit(low))))
    scored = reduce(DataFrame.unionByName, parts).withColumn("estimate", F.exp("_guess"))
    return scored.select("id", "external_id", "price", "estimate",
                         (F.col("estimate") / F.col("price") - 1).alias("investment_score"))
