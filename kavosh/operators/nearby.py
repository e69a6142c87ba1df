"""Prices of the listings around each listing on the map."""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.session import stage

EARTH_KM = 6371.0
RADIUS_KM = 1.0


def latest_positions(posts: DataFrame) -> DataFrame:
    """Each token's position by its latest post that has one on the globe."""
    valid = posts.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    return (valid.groupBy("token").agg(F.max(F.struct("sort_ts", "lat", "lon")).alias("_p"))
            .select("token", "_p.lat", "_p.lon"))


def nearby_price_level(stored: DataFrame, posts: DataFrame, radius: float = RADIUS_KM) -> DataFrame:
    """Each listing's price per square metre against the median within ``radius`` km.

    Positions become points in space, where distances are straight lines and
    neither the poles nor the date line are special.  Space is cut into cubes
    twice as wide as the search distance, so that a listing's surroundings touch
    two cubes per axis.  Listings of one position and price per square metre count
    as one spot, with their number.
    """
    positive = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("price", "area")]
    priced = (stored.where(positive[0] & positive[1])
              .select("id", "external_id", (F.col("price") / F.col("area")).alias("per_m2"))
              .join(latest_positions(posts).withColumnRenamed("token", "external_id"), "external_id"))
    priced = stage(priced, "priced-positions")
    # Straight through the globe: the chord below an arc of the given length.
    reach = 2 * EARTH_KM * (sin(radius / EARTH_KM / 2) if radius < pi * EARTH_KM else 1.0)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spots = (priced.groupBy("lat", "lon", "per_m2").agg(F.count(F.lit(1)).alias("n"))
             .select("*", *[(EARTH_KM * c).alias(a) for a, c in axes.items()]))

    def cube(at: Column) -> Column:
        return F.floor(at / F.lit(2 * reach))

    others = spots.select("per_m2", "n", *axes, *[cube(F.col(a)).alias(f"c{a}") for a in axes])
    around = spots
    for a in axes:
        ends = F.array_distinct(F.array(cube(F.col(a) - reach), cube(F.col(a) + reach)))
        around = around.withColumn(f"c{a}", F.explode(ends))
    pairs = around.alias("s").join(others.alias("o"), [f"c{a}" for a in axes])
    apart = sum(((F.col(f"s.{a}") - F.col(f"o.{a}")) ** 2 for a in axes), F.lit(0.0))
    same = (apart == 0) & (F.col("s.per_m2") == F.col("o.per_m2"))
    near = (pairs.where(apart <= reach ** 2)
            .select("s.lat", "s.lon", "s.per_m2", F.col("o.per_m2").alias("price"), (F.col("o.n") - same.cast("int")).alias("times"))
            .where("times > 0").groupBy("lat", "lon", "per_m2")
            .agg(F.sum("times").alias("nearby"), F.percentile("price", F.lit(0.5), F.col("times")).alias("median_nearby")))
    return (priced.join(near, ["lat", "lon", "per_m2"], "left")
            .select("id", "external_id", "per_m2", F.coalesce("nearby", F.lit(0)).cast("long").alias("nearby"), "median_nearby",
                    (F.col("per_m2") / F.col("median_nearby") - 1).alias("premium")))
