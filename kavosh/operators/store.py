"""The listing store: type classification, backfill, location, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh import vocabulary as V
from kavosh.functions.text import ustrip


def _has(title: Column, desc: Column, word: str) -> Column:
    """Title or description contains the word; a null field counts as empty."""
    t = F.lower(F.coalesce(title, F.lit("")))
    d = F.lower(F.coalesce(desc, F.lit("")))
    return t.contains(word) | d.contains(word)


def classify(title: Column, desc: Column) -> Column:
    """Keyword classifier: villa, then apartment, then land, else null.

    Each keyword is looked for in the title and in the description on their
    own, as a substring (also inside longer words).
    """
    def has(w):
        return _has(title, desc, w)

    villa = has(V.VILLA)
    apartment = (has(V.APARTMENT) | has(V.APARTMENT_ALT) | has(V.TOWER) | has(V.COMPLEX)
                 | (has(V.UNIT) & ~has(V.VILLA) & ~has(V.LAND)))
    land = (has(V.LAND) | has(V.PLOT)
            | (has(V.GARDEN) & ~has(V.VILLA) & ~has(V.APARTMENT) & ~has(V.APARTMENT_ALT)))
    return (F.when(villa, F.lit(V.VILLA)).when(apartment, F.lit(V.APARTMENT))
             .when(land, F.lit(V.LAND)))


def store_classifier(title: Column, desc: Column) -> Column:
    """The store's SQL classifier with English labels and SQL null logic.

    Every test is ``ILIKE`` on the raw column, so a null title or description
    makes a test unknown and the guarded clauses cannot fire.
    """
    def has(w):
        pat = f"%{w}%"
        return title.ilike(pat) | desc.ilike(pat)

    villa = has(V.VILLA)
    apartment = (has(V.APARTMENT) | has(V.APARTMENT_ALT) | has(V.TOWER) | has(V.COMPLEX)
                 | (has(V.UNIT) & ~has(V.VILLA) & ~has(V.LAND)))
    land = (has(V.LAND) | has(V.PLOT)
            | (has(V.GARDEN) & ~has(V.VILLA) & ~has(V.APARTMENT) & ~has(V.APARTMENT_ALT)))
    labels = V.STORE_LABELS
    return (F.when(villa, F.lit(labels["villa"])).when(apartment, F.lit(labels["apartment"]))
             .when(land, F.lit(labels["land"])))


def classify_listings(stored: DataFrame) -> DataFrame:
    """Persian type label of every stored listing from its title and description."""
    return stored.select("id", "external_id", classify(F.col("title"), F.col("description")).alias("label"))


def backfill_types(stored: DataFrame) -> DataFrame:
    """The store with null types filled by the store classifier; other rows unchanged."""
    filled = F.coalesce(F.col("type"), store_classifier(F.col("title"), F.col("description")))
    return stored.withColumn("type", filled)


def backfill_stored_type(stored: DataFrame) -> DataFrame:
    return backfill_types(stored).select("id", "external_id", "type")


# -- location -----------------------------------------------------------------

def _string_member(v: Column, name: str) -> Column:
    member = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def location_struct(location_json: Column) -> Column:
    """Neighbourhood, district and city of a raw location held as JSON text.

    An object gives its string members.  A string starting with '{' is read
    as such an object (city only if that fails).  Another string with a comma
    gives neighbourhood and district from its first two parts and the default
    city.  Anything else gives the default city only.
    """
    v = F.try_parse_json(location_json)
    kind = F.schema_of_variant(v)
    s = F.try_variant_get(v, "$", "string")
    inner = F.try_parse_json(s)
    inner_kind = F.schema_of_variant(inner)
    parts = F.split(s, ",")
    city = F.lit(V.CITY)
    null = F.lit(None).cast("string")

    def obj(x):
        return F.struct(_string_member(x, "neighborhood").alias("neighborhood"),
                        _string_member(x, "district").alias("district"),
                        _string_member(x, "city").alias("city"))

    as_split = F.struct(ustrip(parts[0]).alias("neighborhood"),
                        ustrip(parts[1]).alias("district"), city.alias("city"))
    city_only = F.struct(null.alias("neighborhood"), null.alias("district"), city.alias("city"))
    is_str = kind == "STRING"
    return (F.when(kind.startswith("OBJECT"), obj(v))
             .when(is_str & s.startswith("{"),
                   F.when(F.coalesce(inner_kind.startswith("OBJECT"), F.lit(False)), obj(inner))
                    .otherwise(city_only))
             .when(is_str & s.contains(","), as_split)
             .otherwise(city_only))


def structure_location(stored: DataFrame) -> DataFrame:
    loc = location_struct(F.col("location"))
    return stored.select("id", loc.alias("_l")).select("id", "_l.neighborhood", "_l.district", "_l.city")


# -- summaries ---------------------------------------------------------------

def store_type_mix(stored: DataFrame) -> DataFrame:
    """Listings per backfilled type with their share, mean price and parking count."""
    agg = backfill_types(stored).groupBy("type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.sum(F.coalesce(F.col("has_parking"), F.lit(False)).cast("long")).alias("with_parking"))
    # The store's row count, as a scalar subquery evaluated once.
    total = agg.select(F.sum("listings")).scalar()
    return agg.select("type", "listings", (F.col("listings") / total).alias("share"),
                      "avg_price", "with_parking")


def district_price_quantiles(stored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of price per square metre per district.

    ``percentile_approx`` keeps a mergeable sketch per group, so a district
    holding a large share of rows is summarised in partial aggregates before
    the shuffle; rank error is at most n/accuracy and values are actual ones.
    """
    df = (stored.where((F.col("price") > 0) & (F.col("area") > 0))
                .select(location_struct(F.col("location"))["district"].alias("district"),
                        (F.col("price") / F.col("area")).alias("per_m2")))
    agg = df.groupBy("district").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("per_m2", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("district", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def search_documents(stored: DataFrame) -> DataFrame:
    """Search corpus: one document per stored listing.

    Location is structured, the type is the keyword classifier's label and
    price is truncated to a whole number for range filters.
    """
    loc = location_struct(F.col("location"))
    return stored.select(
        "external_id", "title", "description",
        classify(F.col("title"), F.col("description")).alias("property_type"),
        loc["neighborhood"].alias("neighborhood"), loc["district"].alias("district"),
        loc["city"].alias("city"),
        F.col("price").try_cast("long").alias("price_long"),
        F.col("bedrooms").cast("int").alias("bedrooms"),
        "has_parking", "has_storage", "has_balcony")
