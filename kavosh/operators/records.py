"""Extracted listing records: page fields joined to payload fields per token.

A record is what one extraction of a token yields before normalisation:
the page's title, description, images and raw location, the payload's
ordered attributes and the fields read from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh import schemas
from kavosh import vocabulary as V
from kavosh.functions.text import parse_number, ustrip
from kavosh.operators import attributes as A
from kavosh.operators.fetches import latest_fetch_per_token
from kavosh.operators.pages import page_fields
from kavosh.sources.landed import read_pages

FEATURE_FIELDS = [c for c, _, _, _ in V.FEATURE_RULES]
NUMERIC_FIELDS = ["price", "price_per_meter", "area", "land_area", "year_built", "bedrooms"]
TEXT_FIELDS = ["property_type", "title_deed_type", "building_direction", "renovation_status",
               "floor_material", "bathroom_type", "cooling_system", "heating_system",
               "hot_water_system", "floor_info"]
FLAG_FIELDS = ["has_parking", "has_storage", "has_balcony"]

# Record columns in the order listings keep them.
RECORD_COLUMNS = [
    "external_id", "title", "description", "location", "attributes", "image_urls",
    "price", "price_per_meter", "area", "land_area", "year_built", "bedrooms",
    "has_parking", "has_storage", "has_balcony",
    "property_type", "title_deed_type", "building_direction", "renovation_status",
    "floor_material", "bathroom_type", "cooling_system", "heating_system", "hot_water_system",
    "floor_info"]

API_ONLY_TITLE = "API Test Mode"


def listing_attributes(attrs: Column) -> Column:
    """Attribute structs as kept on a record: title, value, availability, icon key."""
    return F.transform(attrs, lambda a: F.struct(
        a["title"].alias("title"), a["value"].alias("value"),
        a["available"].alias("available"), a["icon"].alias("key")))


def feature_fallback(attrs: Column, field: str) -> Column:
    """First available attribute carrying the field's label and icon.

    Unlike the payload rule, flooring needs its TEXTURE icon here.  The value
    is the title without the label, stripped; it may be empty.
    """
    _, label, _, need = next(r for r in V.FEATURE_RULES if r[0] == field)

    def pred(a):
        return (F.coalesce(a["available"], F.lit(False)) & a["title"].contains(label)
                & (a["key"] == need))

    hit = F.try_element_at(F.filter(attrs, pred), F.lit(1))
    return F.when(hit.isNotNull(), ustrip(F.replace(hit["title"], F.lit(label), F.lit(""))))


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Per good fetch: every attribute field, with the extraction-time fills.

    Bedrooms and year built are filled from the first attribute with the
    title when null or zero; empty feature fields from the first available
    attribute with the label and icon.
    """
    df = A.with_attributes(payloads)
    attrs = F.col("attrs")
    fields = A.attribute_fields(attrs)
    df = df.select("token", "fetched_at", listing_attributes(attrs).alias("attributes"),
                   *[v.alias(k) for k, v in fields.items()])
    df = (df.withColumn("bedrooms", _pass1(F.col("attributes"), F.col("bedrooms"), V.ROOMS))
            .withColumn("year_built", _pass1(F.col("attributes"), F.col("year_built"), V.BUILT)))
    for f in FEATURE_FIELDS:
        cur = F.col(f)
        df = df.withColumn(f, F.when(cur.isNull() | (cur == ""), feature_fallback(F.col("attributes"), f))
                           .otherwise(cur))
    return df


def _pass1(attrs: Column, current: Column, title: str) -> Column:
    """Null or zero: the number of the first attribute with the exact title."""
    first = F.try_element_at(F.filter(attrs, lambda a: a["title"] == title), F.lit(1))
    return F.when(current.isNull() | (current == 0), parse_number(first["value"])).otherwise(current)


def fill_features(payloads: DataFrame) -> DataFrame:
    """Feature fields of each good fetch after the fallback from attributes."""
    return payload_fields(payloads).select("token", "fetched_at", *FEATURE_FIELDS)


def latest_payload_fields(payloads: DataFrame) -> DataFrame:
    """Fields of each token's newest good fetch (only that body is parsed again)."""
    latest = latest_fetch_per_token(payloads).select(
        "token", F.lit(200).alias("status"), "body", "fetched_at")
    return payload_fields(latest)


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each token's newest kept page with its extracted fields (ties: greatest html).

    ``max(struct)`` per token is a partial aggregation; the html of only one
    page per token is parsed.
    """
    kept = read_pages(pages)
    best = kept.groupBy("token").agg(F.max(F.struct("fetched_at", "html")).alias("_p"))
    one = best.select("token", "_p.fetched_at", "_p.html", F.lit(True).alias("success"))
    return page_fields(one)


def assemble_records(page_rows: DataFrame, payload_rows: DataFrame) -> DataFrame:
    """Join page fields to payload fields on the token (left join from pages).

    A token without a payload keeps its page fields with empty attributes,
    null numbers and features, and false flags.  Spark takes decoded payloads
    for far smaller than they are and would broadcast them all through the
    driver, so the join is a merge join.
    """
    p = page_rows.alias("p")
    d = payload_rows.hint("merge").alias("d")
    joined = p.join(d, F.col("p.token") == F.col("d.token"), "left")
    cols = [F.col("p.token").alias("external_id"), F.col("p.title").alias("title"),
            F.col("p.description").alias("description"), F.col("p.location").alias("location"),
            F.coalesce(F.col("d.attributes"), F.expr(f"cast(array() as array<{schemas.LISTING_ATTRIBUTE}>)"))
            .alias("attributes"),
            F.col("p.image_urls").alias("image_urls")]
    for c in RECORD_COLUMNS[6:]:
        v = F.col(f"d.{c}")
        if c in FLAG_FIELDS:
            v = F.coalesce(v, F.lit(False))
        cols.append(v.alias(c))
    return joined.select(*cols)


def payload_only_records(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Records of tokens with a payload but no usable page: a fixed title and empty page fields."""
    df = latest_payload_fields(payloads).join(read_pages(pages).select("token"), "token", "left_anti")
    cols = [F.col("token").alias("external_id"), F.lit(API_ONLY_TITLE).alias("title"),
            F.lit("").alias("description"), F.lit(None).cast("string").alias("location"),
            "attributes", F.expr("cast(array() as array<string>)").alias("image_urls")]
    return df.select(*cols, *RECORD_COLUMNS[6:])


def extract_records(pages: DataFrame, payloads: DataFrame, tokens: DataFrame | None = None) -> DataFrame:
    """Extracted records of every token with a kept page (optionally only ``tokens``)."""
    pg = pages
    pl = payloads
    if tokens is not None:
        keys = tokens.select("token")
        pg = pg.join(keys, "token", "left_semi")
        pl = pl.join(keys, "token", "left_semi")
    return assemble_records(latest_pages(pg), latest_payload_fields(pl))
