"""Normalisation of extracted records into canonical listings and store rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh import schemas
from kavosh import vocabulary as V
from kavosh.functions.text import blank_to_null, parse_number
from kavosh.operators.records import (FEATURE_FIELDS, FLAG_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS,
                                      feature_fallback)
from kavosh.operators.store import classify, store_classifier
from kavosh.session import stage
from kavosh.sources.tables import conform

# Canonical listing columns (store form, no prefixes).
LISTING_COLUMNS = [
    "external_id", "title", "description", "location", "attributes", "image_urls",
    "price", "price_per_meter", "area", "land_area", "year_built", "bedrooms",
    "has_parking", "has_storage", "has_balcony",
    "property_type", "title_deed_type", "building_direction", "renovation_status",
    "floor_material", "bathroom_type", "cooling_system", "heating_system", "hot_water_system",
    "floor_info",
    "investment_score", "market_trend", "neighborhood_fit_score", "rent_to_price_ratio",
    "highlight_flags", "similar_properties"]

# A stored listing: the store's own columns and all other canonical fields.
STORE_ROW = f"{schemas.STORED_LISTINGS}, {schemas.LISTING_DETAILS}"

# Columns of a store row in the store's argument order.
EXPORT_COLUMNS = [
    "external_id", "title", "description", "price", "location", "attributes", "image_urls",
    "investment_score", "market_trend", "neighborhood_fit_score", "rent_to_price_ratio",
    "highlight_flags", "similar_properties", "price_per_meter", "has_parking", "has_storage",
    "has_balcony", "bedrooms", "bathroom_type", "heating_system", "cooling_system",
    "floor_material", "hot_water_system", "area", "year_built"]
# Those of them that are stored as JSON text.
JSON_COLUMNS = {"location", "attributes", "image_urls", "highlight_flags", "similar_properties"}

# Core attributes appended when missing, in this order: (title, field).
CORE_ATTRIBUTES = [(V.AREA, "area"), (V.LAND_AREA, "land_area"), (V.TYPE, "property_type"),
                   (V.BUILT, "year_built"), (V.ROOMS, "bedrooms"), (V.PRICE, "price"),
                   (V.UNIT_PRICE, "price_per_meter"), (V.FLOOR, "floor_info")]


def rejection_reason(external_id: Column, title: Column) -> Column:
    """Why a record cannot be stored, or null when it can."""
    return (F.when(external_id.isNull() | (external_id == ""), F.lit("empty_id"))
             .when(title.isNull() | (title == ""), F.lit("empty_title"))
             .when(title == V.NO_TITLE, F.lit("no_title")))


def validate_listings(records: DataFrame) -> DataFrame:
    """Every record with ``accepted`` and, for rejects, a ``reason``."""
    reason = rejection_reason(F.col("external_id"), F.col("title"))
    return records.select("external_id", "title", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted(records: DataFrame) -> DataFrame:
    return records.where(rejection_reason(F.col("external_id"), F.col("title")).isNull())


def _finite(x: Column) -> Column:
    d = x.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def coerce_numerics(records: DataFrame) -> DataFrame:
    """The six numeric fields as finite doubles; year built and bedrooms
    truncated toward zero to ints.  Unparsable, NaN and infinite values are null."""
    return records.withColumns({
        f: (_finite(F.col(f)).try_cast("int") if f in ("year_built", "bedrooms") else _finite(F.col(f)))
        for f in NUMERIC_FIELDS})


def coerce_booleans(records: DataFrame) -> DataFrame:
    """The three amenity flags as non-null booleans.

    A string flag is true only for the yes words; any other type by its
    truthiness.  Flags read from payloads are already booleans.
    """
    out = {}
    for f in FLAG_FIELDS:
        c = F.col(f)
        if dict(records.dtypes)[f] == "string":
            out[f] = F.coalesce(F.lower(c).isin("true", "1", "yes", V.YES), F.lit(False))
        else:
            out[f] = F.coalesce(c.cast("boolean"), F.lit(False))
    return records.withColumns(out)


def clean_text_fields(records: DataFrame) -> DataFrame:
    """The ten text fields stripped of Unicode white space; blank becomes null."""
    return records.withColumns({f: blank_to_null(F.col(f)) for f in TEXT_FIELDS})


def coerce_fields(records: DataFrame) -> DataFrame:
    """Typed, cleaned fields: numbers, flags and text (see the three steps)."""
    return clean_text_fields(coerce_booleans(coerce_numerics(records)))


def coerce_listing_fields(records: DataFrame) -> DataFrame:
    return coerce_fields(accepted(records)).select(
        "external_id", *NUMERIC_FIELDS, *FLAG_FIELDS, *TEXT_FIELDS)


def _number_text(x: Column) -> Column:
    """A number as text, whole values without a decimal point."""
    d = x.cast("double")
    return F.when(d == F.floor(d), d.cast("long").cast("string")).otherwise(d.cast("string"))


def _titles(attrs: Column) -> Column:
    return F.transform(attrs, lambda a: a["title"])


def append_core_attributes(raw: DataFrame) -> Column:
    """Attributes plus each core field (pre-coercion, non-null) whose title is absent."""
    attrs = F.col("attributes")
    extra = []
    for title, field in CORE_ATTRIBUTES:
        v = F.col(f"_raw_{field}")
        text = v if field in ("property_type", "floor_info") else _number_text(v)
        extra.append(F.when(v.isNotNull() & ~F.array_contains(_titles(attrs), title),
                            F.struct(F.lit(title).alias("title"), text.alias("value"),
                                     F.lit(None).cast("boolean").alias("available"),
                                     F.lit(None).cast("string").alias("key"))))
    return F.concat(attrs, F.array_compact(F.array(*extra)))


def _normalise(records: DataFrame) -> DataFrame:
    """Listing columns of every accepted record plus ``type_source``.

    Validation, coercion, the second bedroom fill, feature fills, core
    attributes, and type resolution (explicit, then the first type attribute,
    then the keyword classifier, which also adds a type attribute), plus the
    placeholder fields a listing carries.  ``type_source`` says which rule
    chose the type.
    """
    df = accepted(records)
    for _, field in CORE_ATTRIBUTES:
        df = df.withColumn(f"_raw_{field}", F.col(field))
    df = coerce_fields(df)
    attrs = F.col("attributes")
    rooms = F.try_element_at(F.filter(attrs, lambda a: (a["title"] == V.ROOMS) & (F.length(a["value"]) > 0)),
                             F.lit(1))
    df = df.withColumn("bedrooms", F.coalesce(F.col("bedrooms"), parse_number(rooms["value"]).try_cast("int")))
    for f in FEATURE_FIELDS:
        df = df.withColumn(f, F.coalesce(F.col(f), feature_fallback(attrs, f)))
    df = df.withColumn("attributes", append_core_attributes(df))
    type_attr = F.try_element_at(F.filter(F.col("attributes"), lambda a: a["title"] == V.TYPE), F.lit(1))
    df = df.withColumn("_cls", classify(F.col("title"), F.col("description")))
    resolved = F.coalesce(F.col("property_type"), type_attr["value"], F.col("_cls"))
    add_type = (F.col("property_type").isNull() & type_attr.isNull() & F.col("_cls").isNotNull())
    type_row = F.struct(F.lit(V.TYPE).alias("title"), F.col("_cls").alias("value"),
                        F.lit(None).cast("boolean").alias("available"), F.lit(None).cast("string").alias("key"))
    source = (F.when(F.col("property_type").isNotNull(), F.lit("explicit"))
                .when(type_attr.isNotNull(), F.lit("attribute"))
                .when(F.col("_cls").isNotNull(), F.lit("classifier")))
    df = (df.withColumn("attributes", F.when(add_type, F.array_append(F.col("attributes"), type_row))
                        .otherwise(F.col("attributes")))
            .withColumn("type_source", source)
            .withColumn("property_type", resolved))
    df = (df.withColumn("investment_score", F.lit(None).cast("double"))
            .withColumn("market_trend", F.lit(None).cast("string"))
            .withColumn("neighborhood_fit_score", F.lit(None).cast("double"))
            .withColumn("rent_to_price_ratio", F.lit(None).cast("double"))
            .withColumn("highlight_flags", F.expr("cast(array() as array<string>)"))
            .withColumn("similar_properties", F.expr("cast(array() as array<string>)")))
    return df.select(*LISTING_COLUMNS, "type_source")


def canonical_listings(records: DataFrame) -> DataFrame:
    """The whole normalisation of extracted records into listings."""
    return _normalise(records).select(*LISTING_COLUMNS)


def resolve_type(records: DataFrame) -> DataFrame:
    """Each accepted record's resolved type and where it came from.

    One pass over the records: the source is decided where the type is.
    """
    return _normalise(records).select("external_id", "property_type", "type_source", "attributes")


def export_rows(listings: DataFrame) -> DataFrame:
    """The store's 25 relational columns; five are JSON text (nulls kept).

    A falsy location (null or empty) becomes null.
    """
    cols = []
    for name in EXPORT_COLUMNS:
        if name == "location":
            cols.append(F.when(F.length(name) > 0, F.col(name)).alias(name))
        elif name in JSON_COLUMNS:
            cols.append(F.to_json(name, {"ignoreNullFields": "false"}).alias(name))
        else:
            cols.append(F.col(name))
    return listings.select(*cols)


def store_id(external_id: Column, attempt: int = 0) -> Column:
    """A store key for a new listing: a positive number from its hash."""
    return F.pmod(F.xxhash64(external_id, F.lit(attempt)), F.lit(2 ** 62)) + F.lit(2 ** 40)


def assign_ids(new: DataFrame, taken: DataFrame, key=store_id) -> DataFrame:
    """An id of its own for each external id in ``new``, none of them in ``taken``.

    If two listings hash to one id, the first in order gets it.  The others,
    like those whose id is taken, try again with another hash.
    """
    done, waiting, attempt = None, new.select("external_id").distinct(), 0
    while True:
        tried = waiting.groupBy(key(F.col("external_id"), attempt).alias("id")).agg(F.min("external_id").alias("external_id"))
        # Only taken ids that this batch wants take part in the join.
        clash = taken.select("id").join(tried.select("id"), "id", "left_semi")
        given = stage(tried.join(clash, "id", "left_anti"), "listing-ids")
        done = given if done is None else done.unionByName(given)
        waiting = waiting.join(given, "external_id", "left_anti")
        if waiting.isEmpty():
            return done
        taken, attempt = taken.select("id").unionByName(given.select("id")), attempt + 1


def upserted_rows(store: DataFrame, listings: DataFrame, as_of, on_conflict: str = "replace",
                  taken: DataFrame | None = None) -> DataFrame:
    """The store rows a batch of listings writes: one per external id it changes.

    ``replace`` overwrites stored fields with the batch's (keeping id and
    creation time); ``ignore`` writes only listings not yet stored.  Only the
    batch's keys are looked up in the store (a semi join, which Catalyst
    pushes into the store's scan or merge).  New rows get an id that is not in
    ``taken`` (by default the ids of ``store``) and ``as_of`` timestamps.  A
    missing type is filled by the store's classifier.
    """
    if on_conflict not in ("replace", "ignore"):
        raise ValueError("on_conflict must be 'replace' or 'ignore'")
    stamp = F.lit(as_of).cast("timestamp")
    batch = listings.select(*LISTING_COLUMNS)
    existing = store.select("external_id", "id", "type", "created_at").join(
        batch.select("external_id"), "external_id", "left_semi")
    ids = assign_ids(batch.join(existing, "external_id", "left_anti"), store if taken is None else taken)
    fresh = (batch.join(existing, "external_id", "left")
             .join(ids.withColumnRenamed("id", "_new"), "external_id", "left"))
    if on_conflict == "ignore":
        fresh = fresh.where(F.col("id").isNull())
    return conform(fresh.select(
        *LISTING_COLUMNS, F.coalesce("id", "_new").alias("id"),
        F.coalesce("type", store_classifier(F.col("title"), F.col("description"))).alias("type"),
        F.coalesce("created_at", stamp).alias("created_at"), stamp.alias("updated_at")), STORE_ROW)


def upsert_listings(store: DataFrame, listings: DataFrame, as_of, on_conflict: str = "replace") -> DataFrame:
    """New store snapshot: one row per external id, the batch's rows upserted.

    The batch is the small side of every join, so the store is scanned, never
    shuffled.  Listings keep all their canonical fields.  Rows of a store from
    before it had some field are null there.
    """
    rows = upserted_rows(store, listings, as_of, on_conflict)
    kept = store.join(rows.select("external_id"), "external_id", "left_anti")
    return conform(kept, STORE_ROW).unionByName(rows)
