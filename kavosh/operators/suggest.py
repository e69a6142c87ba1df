"""Typeahead suggestions built from search documents, and their lookup.

A document yields up to seven suggestions (location, type, bedrooms, price
and one per amenity).  All are built in one pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh import vocabulary as V
from kavosh.functions.ranking import top_k_per_group
from kavosh.functions.text import word_tokens
from kavosh.session import stage

DEFAULT_LIMIT = 10

# What a suggestion carries besides its source and creation time.
FIELDS = {
    "suggestion_text": "string", "suggestion_type": "string", "context": "string", "priority": "int", "city": "string",
    "district": "string", "neighborhood": "string", "min_price": "bigint", "max_price": "bigint",
    "min_bedrooms": "int", "max_bedrooms": "int", "property_types": "array<string>", "features": "array<string>"}

SUGGESTION_COLUMNS = [
    "source_id", "suggestion_text", "suggestion_type", "context", "priority", "city", "district",
    "neighborhood", "min_price", "max_price", "min_bedrooms", "max_bedrooms", "property_types",
    "features", "created_at"]


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def _typed() -> Column:
    return _nonempty(F.col("city")) & _nonempty(F.col("property_type"))


def _city_type() -> Column:
    return F.concat_ws(" ", F.col("city"), F.col("property_type"))


def bedroom_label(n: Column) -> Column:
    """'<n>+' below five bedrooms, '<n>' from five up."""
    return F.when(n < 5, F.concat(n.cast("string"), F.lit("+"))).otherwise(n.cast("string"))


def _one_decimal(x: Column) -> Column:
    """x with exactly one decimal, rounded half-even on its exact binary value."""
    return F.call_function("format_number", x, F.lit("0.0"))


def price_label(p: Column, divisor: float = 1_000_000.0) -> Column:
    """Price ceiling label: whole thousands of the unit below one, else one decimal.

    ``m = p / divisor``; below 1 the label is ``trunc(m * 1000)`` with the
    million word, else ``m`` to one decimal (half-even on the exact binary
    value) with the billion word.  With the default divisor the billion label
    reads 1,000 times the true value, which is how existing suggestions were
    labelled; a divisor of 1e9 gives true billions.
    """
    m = p.cast("double") / F.lit(divisor)
    small = F.concat((m * 1000).cast("long").cast("string"), F.lit(" " + V.MILLION))
    large = F.concat(_one_decimal(m), F.lit(" " + V.BILLION))
    return F.when(m < 1, small).otherwise(large)


def _suggestion(when: Column, kind: str, text: Column, context: Column, priority: int, **fields: Column) -> Column:
    """One suggestion as a struct, or null where the document doesn't give it."""
    given = {"suggestion_text": text, "suggestion_type": F.lit(kind), "context": context, "priority": F.lit(priority),
             "city": F.col("city"), **fields}
    return F.when(when, F.struct(*[given.get(name, F.lit(None)).cast(t).alias(name) for name, t in FIELDS.items()]))


def _location() -> list[Column]:
    text = F.concat("neighborhood", F.lit(", "), "city")
    return [_suggestion(_nonempty(F.col("city")) & _nonempty(F.col("neighborhood")), "location", text, F.lit("initial"), 100,
                        district=F.col("district"), neighborhood=F.col("neighborhood"))]


def _type() -> list[Column]:
    return [_suggestion(_typed(), "property_type", _city_type(), F.col("city"), 90,
                        property_types=F.array("property_type"))]


def _bedrooms() -> list[Column]:
    n = F.col("bedrooms")
    text = F.concat_ws(" ", _city_type(), F.lit(V.WITH), bedroom_label(n), F.lit(V.ROOMS))
    return [_suggestion(_typed() & n.isNotNull() & (n != 0), "bedroom_filter", text, _city_type(), 80,
                        min_bedrooms=n, max_bedrooms=F.when(n >= 5, n), property_types=F.array("property_type"))]


def _price(divisor: float) -> list[Column]:
    p = F.col("price_long")
    text = F.concat_ws(" ", _city_type(), F.lit(V.UNDER), price_label(p, divisor))
    return [_suggestion(_typed() & p.isNotNull() & (p != 0), "price_filter", text, _city_type(), 70,
                        max_price=p, property_types=F.array("property_type"))]


def _features() -> list[Column]:
    return [_suggestion(_typed() & F.coalesce(F.col(flag), F.lit(False)), "feature_filter",
                        F.concat_ws(" ", _city_type(), F.lit(V.WITH), F.lit(word)), _city_type(), 60,
                        features=F.array(F.lit(word)), property_types=F.array("property_type"))
            for flag, word in V.AMENITY_RULES]


def _expand(docs: DataFrame, suggestions: list[Column]) -> DataFrame:
    """A row for each suggestion a document gives, in one pass over the documents."""
    return docs.select(F.col("external_id").alias("source_id"), F.inline(F.array_compact(F.array(*suggestions))))


def location_suggestions(docs: DataFrame) -> DataFrame:
    return _expand(docs, _location()).select(
        "source_id", "suggestion_text", "suggestion_type", "context", "priority", "city", "district", "neighborhood")


def type_suggestions(docs: DataFrame) -> DataFrame:
    return _expand(docs, _type()).select(
        "source_id", "suggestion_text", "suggestion_type", "context", "priority", "property_types", "city")


def bedroom_suggestions(docs: DataFrame) -> DataFrame:
    return _expand(docs, _bedrooms()).select(
        "source_id", "suggestion_text", "suggestion_type", "context", "priority", "min_bedrooms", "max_bedrooms",
        "property_types", "city")


def price_suggestions(docs: DataFrame, divisor: float = 1_000_000.0) -> DataFrame:
    return _expand(docs, _price(divisor)).select(
        "source_id", "suggestion_text", "suggestion_type", "context", "priority", "min_price", "max_price",
        "property_types", "city")


def feature_suggestions(docs: DataFrame) -> DataFrame:
    return _expand(docs, _features()).select(
        "source_id", F.col("features")[0].alias("feature"), "suggestion_text", "suggestion_type", "context", "priority",
        "features", "property_types", "city")


def build_suggestions(docs: DataFrame, as_of, divisor: float = 1_000_000.0) -> DataFrame:
    """All suggestions of all documents, equal texts kept, stamped ``as_of``."""
    every = _expand(docs, [*_location(), *_type(), *_bedrooms(), *_price(divisor), *_features()])
    return every.withColumn("created_at", F.lit(as_of).cast("timestamp")).select(*SUGGESTION_COLUMNS)


def typeahead(queries: DataFrame, suggestions: DataFrame, default_limit: int = DEFAULT_LIMIT,
              distinct_texts: bool = False) -> DataFrame:
    """Highest-priority matching suggestions per typed query.

    A suggestion matches when its context equals the query's and a query
    token other than the last equals one of its tokens, or the last query
    token is a prefix of one.  Many listings give the same text, so queries are
    matched with the distinct texts first, by context and first letter of a
    token.  Only the best texts of each query are then looked up, each with no more
    of its listings than a query can show.  Equal texts from different listings are separate rows and can
    fill the list; ``distinct_texts`` keeps one row per text and kind (the
    smallest source id).
    """
    text = ["context", "suggestion_text", "suggestion_type", "priority"]
    asked = (queries.select("query_id", "context", F.coalesce("max_results", F.lit(default_limit)).alias("_limit"),
                            word_tokens(F.col("query")).alias("_qt"))
                    .where(F.size("_qt") > 0)
                    .select("query_id", "context", "_limit", F.posexplode("_qt").alias("_i", "_word"),
                            (F.size("_qt") - 1).alias("_last"))
                    .withColumn("_letter", F.left("_word", F.lit(1))))
    tokens = (suggestions.select(*text).distinct()
              .select("*", F.explode(F.array_distinct(word_tokens(F.col("suggestion_text")))).alias("_token"))
              .withColumn("_letter", F.left("_token", F.lit(1))))
    hit = (F.col("_token") == F.col("_word")) | ((F.col("_i") == F.col("_last")) & F.col("_token").startswith(F.col("_word")))
    matched = tokens.join(asked, ["context", "_letter"]).where(hit).select("query_id", "_limit", *text).distinct()
    order = [F.col("priority").desc(), F.col("suggestion_text").asc()]
    best = stage(top_k_per_group(matched, ["query_id"], [*order, F.col("suggestion_type").asc()], F.col("_limit"),
                                 salt_on="suggestion_text").select("query_id", "_limit", *text), "best-texts")
    wanted = best.groupBy(*text).agg(F.max("_limit").alias("_most"))
    listed = suggestions.select("source_id", *text).join(wanted, text)
    if distinct_texts:
        listed = listed.groupBy(*text).agg(F.min("source_id").alias("source_id"))
    else:
        listed = top_k_per_group(listed, text, [F.col("source_id").asc()], F.col("_most"), salt_on="source_id")
    found = listed.select("source_id", *text).join(best, text)
    top = top_k_per_group(found, ["query_id"], [*order, F.col("source_id").asc()], F.col("_limit"), salt_on="source_id")
    return top.select("query_id", "rank", "suggestion_text", "suggestion_type", "priority", "source_id")
