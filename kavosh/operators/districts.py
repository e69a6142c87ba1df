"""Listings measured against the other listings of their district."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.functions.text import blank_to_null
from kavosh.operators.attributes import modal_fields
from kavosh.operators.records import FEATURE_FIELDS, FLAG_FIELDS, latest_payload_fields
from kavosh.operators.store import location_struct
from kavosh.session import stage

RIDGE = 0.01       # added to each variance, so that equal listings have a distance too
RARE_PERCENT = 5
LONGEST_SET = 3


def _in_districts(stored: DataFrame) -> DataFrame:
    return (stored.withColumn("district", location_struct(F.col("location"))["district"])
            .where(F.col("district").isNotNull()))


def _positive(name: str) -> Column:
    value = F.col(name)
    return (value > 0) & (value < float("inf"))


def neighborhood_fit_scores(stored: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """How typical each listing is of its district in price, size and rooms together.

    The score is 1 / (1 + d), where d is the squared Mahalanobis distance of
    (log price per square metre, log area, bedrooms) from the district's mean.
    Means and covariances merge, so a busy district is summed up in many tasks,
    and only one row per district meets the listings again.
    """
    point = {"x": F.log("price") - F.log("area"), "y": F.log("area"), "z": F.col("bedrooms").cast("double")}
    listings = (_in_districts(stored).where(_positive("price") & _positive("area") & F.col("bedrooms").isNotNull())
                .select("id", "external_id", "district", *[c.alias(n) for n, c in point.items()]))
    pairs = ["xx", "yy", "zz", "xy", "xz", "yz"]
    level = listings.groupBy("district").agg(
        *[F.avg(n).alias(f"_{n}") for n in point], *[F.covar_pop(*p).alias(p) for p in pairs])
    xx, yy, zz = (F.col(p) + ridge for p in pairs[:3])
    xy, xz, yz = (F.col(p) for p in pairs[3:])
    # The inverse of a symmetric 3 x 3 matrix, by its cofactors.
    cofactors = {"xx": yy * zz - yz * yz, "yy": xx * zz - xz * xz, "zz": xx * yy - xy * xy,
                 "xy": xz * yz - xy * zz, "xz": xy * yz - xz * yy, "yz": xy * xz - yz * xx}
    determinant = xx * cofactors["xx"] + xy * cofactors["xy"] + xz * cofactors["xz"]
    inverse = level.select("district", *[f"_{n}" for n in point], *[(c / determinant).alias(p) for p, c in cofactors.items()])
    terms = [(1 if p[0] == p[1] else 2) * F.col(p) * (F.col(p[0]) - F.col(f"_{p[0]}")) * (F.col(p[1]) - F.col(f"_{p[1]}"))
             for p in pairs]
    distance = F.greatest(reduce(Column.__add__, terms), F.lit(0.0))
    return (listings.join(inverse, "district")
            .select("id", "external_id", "district", (1 / (1 + distance)).alias("neighborhood_fit_score")))


def listing_traits(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Listings with a district and a payload, and their traits such as 'has_parking=true' in order."""
    places = _in_districts(stored).select("id", "external_id", "district")
    fields = latest_payload_fields(payloads.join(places.select(F.col("external_id").alias("token")), "token", "left_semi"))
    texts = FEATURE_FIELDS + list(modal_fields(F.col("attributes")))
    traits = [F.when(F.col(c), F.lit(f"{c}=true")) for c in FLAG_FIELDS]
    traits += [F.concat(F.lit(f"{c}="), blank_to_null(F.col(c))) for c in texts]
    return places.join(fields.select(F.col("token").alias("external_id"),
                                     F.sort_array(F.array_compact(F.array(*traits))).alias("traits")), "external_id")


def _larger_sets(traits: Column, sets: Column) -> Column:
    """Sets of one trait more, all of whose parts are in ``sets``.  Traits are in order."""
    def grown(one: Column) -> Column:
        def fits(trait: Column) -> Column:
            swapped = F.transform(one, lambda left: F.array_append(F.filter(one, lambda t: t != left), trait))
            return (trait > F.element_at(one, -1)) & F.forall(swapped, lambda s: F.array_contains(sets, s))
        return F.transform(F.filter(traits, fits), lambda trait: F.array_append(one, trait))
    return F.flatten(F.transform(sets, grown))


def highlight_flags(listings: DataFrame, percent: int = RARE_PERCENT, longest: int = LONGEST_SET) -> DataFrame:
    """The smallest sets of traits that few listings of a district share, per listing.

    ``listings`` has id, external_id, district and traits.  A set is rare if one
    listing alone has it, or at most ``percent`` of the district's.  Sets grow by
    one trait at a time and only out of sets that are not rare.  Of those a
    district has few, as each is held by over ``percent`` of its listings; so they
    travel as one row per district.
    """
    rows = stage(listings.withColumn("sets", F.transform("traits", lambda t: F.array(t))), "traits")
    sizes = rows.groupBy("district").agg(F.count(F.lit(1)).alias("listings")).where("listings > 1")
    rare = (F.col("holders") == 1) | (100 * F.col("holders") <= percent * F.col("listings"))
    found = []
    for length in range(1, longest + 1):
        held = rows.select("id", "external_id", "district", F.explode("sets").alias("set"))
        counts = stage(held.groupBy("district", "set").agg(F.count(F.lit(1)).alias("holders"))
                       .join(sizes, "district").withColumn("rare", rare), "trait-sets")
        found.append(held.join(counts.where("rare"), ["district", "set"])
                     .select("id", "external_id", F.array_join("set", " + ").alias("highlight"), "holders",
                             (F.col("holders") / F.col("listings")).alias("share")))
        if length < longest:
            # Text compares faster than lists do.
            common = counts.where("NOT rare").groupBy("district").agg(F.collect_list(F.to_json("set")).alias("common"))
            left = F.filter("sets", lambda s: F.array_contains("common", F.to_json(s)))
            rows = stage(rows.join(common, "district").withColumn("sets", left)
                         .withColumn("sets", _larger_sets(F.col("traits"), F.col("sets"))).drop("common"), "traits")
    return reduce(DataFrame.unionByName, found)
