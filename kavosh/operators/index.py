"""Search tables: publishing with fixed schemas, and incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from kavosh import vocabulary as V
from kavosh.functions.text import digits_only_int
from kavosh.operators import search, suggest
from kavosh.operators.records import feature_fallback
from kavosh.operators.store import classify, location_struct
from kavosh.sources.versioned import current_version, next_version

DOCS_SCHEMA = (
    "external_id string, title string, description string, property_type string, neighborhood string, "
    "district string, city string, price_long bigint, bedrooms int, has_parking boolean, "
    "has_storage boolean, has_balcony boolean")
SUGGESTIONS_SCHEMA = (
    "source_id string, suggestion_text string, suggestion_type string, context string, priority int, "
    "city string, district string, neighborhood string, min_price bigint, max_price bigint, "
    "min_bedrooms int, max_bedrooms int, property_types array<string>, features array<string>, "
    "created_at timestamp")


# Fields of a listing's search document, in document order.
INDEX_FIELDS = [
    "external_id", "title", "description", "price", "price_per_meter", "area", "land_area", "bedrooms",
    "year_built", "property_type", "has_parking", "has_storage", "has_balcony", "floor_info",
    "building_direction", "renovation_status", "title_deed_type", "floor_material", "bathroom_type",
    "cooling_system", "heating_system", "hot_water_system", "attributes", "image_urls", "location",
    "created_at", "updated_at"]


def index_documents(listings: DataFrame, as_of) -> DataFrame:
    """The search document of each canonical listing, as fields and as JSON.

    Last fallbacks at indexing time: bedrooms from the digits of the first
    non-empty rooms attribute; bathroom and heating from the first available
    attribute with their label and icon; an empty type from the keyword
    classifier when there is a title.  The raw location becomes
    neighbourhood, district and city; both timestamps are ``as_of``.  The
    JSON text leaves out null fields.
    """
    attrs = F.col("attributes")

    def blank(c):
        return c.isNull() | (F.length(c) == 0)

    rooms = F.try_element_at(F.filter(attrs, lambda a: (a["title"] == V.ROOMS)
                                      & (F.length(F.coalesce(a["value"], F.lit(""))) > 0)), F.lit(1))
    stamp = F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    fields = {c: F.col(c) for c in INDEX_FIELDS if c not in ("location", "created_at", "updated_at")}
    fields["bedrooms"] = F.coalesce(F.col("bedrooms"), digits_only_int(rooms["value"]))
    for name in ("bathroom_type", "heating_system"):
        fields[name] = F.when(blank(F.col(name)),
                              F.coalesce(feature_fallback(attrs, name), F.col(name))).otherwise(F.col(name))
    ptype = F.col("property_type")
    fields["property_type"] = F.when(blank(ptype) & ~blank(F.col("title")),
                                     classify(F.col("title"), F.col("description"))).otherwise(ptype)
    fields["location"] = location_struct(F.col("location"))
    fields["created_at"] = stamp
    fields["updated_at"] = stamp
    cols = [fields[c].alias(c) for c in INDEX_FIELDS]
    return listings.select(*cols, F.to_json(F.struct(*cols)).alias("document"))


def publish_search_tables(docs: DataFrame, suggestions: DataFrame, path: str, keep_existing: bool = True) -> dict:
    """Write the document and suggestion tables under ``path`` with fixed schemas.

    ``keep_existing`` keeps what is published: documents are replaced per
    external id and suggestions are added unless the same (source, type,
    text) is already there.  Otherwise both tables are rebuilt.  Each publish
    writes a new version folder and never overwrites a folder being read.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.col(f.name).cast(f.dataType) for f in _parse_datatype_string(DOCS_SCHEMA).fields])
    sugg = suggestions.select(*[F.col(f.name).cast(f.dataType)
                                for f in _parse_datatype_string(SUGGESTIONS_SCHEMA).fields])
    current = current_version(spark, path, "suggestions")
    if keep_existing and current is not None:
        old_docs = spark.read.parquet(f"{current}/docs")
        old_sugg = spark.read.parquet(f"{current}/suggestions")
        docs = old_docs.join(docs.select("external_id"), "external_id", "left_anti").unionByName(docs)
        key = ["source_id", "suggestion_type", "suggestion_text"]
        sugg = old_sugg.unionByName(sugg.join(old_sugg.select(*key), key, "left_anti"))
    version = next_version(spark, path)
    docs.write.mode("errorifexists").parquet(f"{version}/docs")
    sugg.write.mode("errorifexists").parquet(f"{version}/suggestions")
    return {"docs": spark.read.parquet(f"{version}/docs"),
            "suggestions": spark.read.parquet(f"{version}/suggestions"), "version": version}


def refresh_search_index(docs: DataFrame, post: DataFrame, changed_docs: DataFrame,
                         stats: DataFrame | None = None) -> dict:
    """Replace changed documents' postings and bring the statistics up to date.

    Only the changed documents are analysed again; their old postings are
    removed by an anti join.  The statistics are updated from the old ones
    with the postings that leave and those that arrive (see
    ``refresh_statistics``), so the work grows with the change and the
    vocabulary, not with the corpus.  Without ``stats`` the old statistics
    are first computed from ``post``.
    """
    keys = changed_docs.select("external_id")
    added = search.postings(changed_docs)
    new_docs = docs.join(keys, "external_id", "left_anti").unionByName(changed_docs.select(*docs.columns))
    new_post = post.join(keys, "external_id", "left_anti").unionByName(added)
    old_stats = stats if stats is not None else search.corpus_stats(post)
    removed = post.join(keys, "external_id", "left_semi")
    return {"docs": new_docs, "postings": new_post,
            "stats": refresh_statistics(old_stats, removed, added)}


def refresh_statistics(stats: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Corpus statistics after some postings leave and others arrive.

    Document frequencies change by the signed count of postings per (field,
    term).  A document's term counts in a field add up to its length, so the
    signed sums of ``tf / dl`` and ``tf`` change each field's document count
    and total length; the old total length is ``n_docs * avg_dl``, a whole
    number.  Terms and fields left with no document are dropped.  The result
    equals the statistics computed from the new postings.
    """
    signed = (removed.select("field", "term", "tf", "dl", F.lit(-1).alias("_s"))
              .unionByName(added.select("field", "term", "tf", "dl", F.lit(1).alias("_s"))))
    d_terms = signed.groupBy("field", "term").agg(F.sum("_s").alias("_d"))
    d_fields = signed.groupBy("field").agg(
        F.sum(F.col("_s") * search.document_share()).alias("_dn"),
        F.sum(F.col("_s") * F.col("tf")).alias("_dlen"))
    old_fields = stats.groupBy("field").agg(F.first("n_docs").alias("n_docs"), F.first("avg_dl").alias("avg_dl"))
    fields = old_fields.join(d_fields, "field", "full_outer")
    n_docs = (F.coalesce(F.col("n_docs"), F.lit(0)) + F.round(F.coalesce(F.col("_dn"), F.lit(0)))).cast("long")
    total = (F.round(F.coalesce(F.col("n_docs") * F.col("avg_dl"), F.lit(0.0))).cast("long")
             + F.coalesce(F.col("_dlen"), F.lit(0)).cast("long"))
    fields = (fields.select("field", n_docs.alias("n_docs"), total.alias("_len"))
                    .where(F.col("n_docs") > 0)
                    .select("field", "n_docs", (F.col("_len") / F.col("n_docs")).alias("avg_dl")))
    terms = (stats.select("field", "term", "df").join(d_terms, ["field", "term"], "full_outer")
                  .select("field", "term", (F.coalesce(F.col("df"), F.lit(0))
                                            + F.coalesce(F.col("_d"), F.lit(0))).cast("long").alias("df"))
                  .where(F.col("df") > 0))
    # At most one row per search field: a fixed, tiny broadcast.
    return terms.join(F.broadcast(fields), "field").select("field", "term", "df", "n_docs", "avg_dl")


def refresh_suggestions(suggestions: DataFrame, changed_docs: DataFrame, as_of) -> DataFrame:
    """Replace the suggestions of changed documents."""
    keys = changed_docs.select(F.col("external_id").alias("source_id"))
    fresh = suggest.build_suggestions(changed_docs, as_of)
    return suggestions.join(keys, "source_id", "left_anti").unionByName(fresh)


def remove_documents(docs: DataFrame, post: DataFrame, suggestions: DataFrame, gone: DataFrame) -> dict:
    """The search tables without the documents whose external_id is in ``gone``."""
    removed = post.join(gone, "external_id", "left_semi")
    return {"docs": docs.join(gone, "external_id", "left_anti"),
            "postings": post.join(gone, "external_id", "left_anti"),
            "suggestions": suggestions.join(gone.withColumnRenamed("external_id", "source_id"), "source_id", "left_anti"),
            "stats": refresh_statistics(search.corpus_stats(post), removed, removed.limit(0))}


def index_batch(docs: DataFrame, as_of, path: str, batch_id: int = 0) -> dict:
    """Add a batch of new or changed documents to the search index under ``path``.

    Documents, postings and suggestions each get a folder for the batch, which
    a repeated run writes again.  Earlier batches are left alone.
    """
    spark = docs.sparkSession
    docs.write.mode("overwrite").parquet(f"{path}/docs/batch_id={batch_id}")
    docs = spark.read.parquet(f"{path}/docs/batch_id={batch_id}")
    tables = {"postings": search.postings(docs), "suggestions": suggest.build_suggestions(docs, as_of)}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
    return {"docs": docs} | {name: spark.read.parquet(f"{path}/{name}/batch_id={batch_id}") for name in tables}


def read_index(spark, path: str) -> dict:
    """The search index under ``path``: docs, postings, suggestions and stats.

    Of a document that came in several batches, only the last counts.
    """
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in ("docs", "postings", "suggestions")}
    last = tables["docs"].groupBy("external_id").agg(F.max("batch_id").alias("batch_id"))
    kept = {"docs": tables["docs"].join(last, ["external_id", "batch_id"], "left_semi").drop("batch_id"),
            "postings": tables["postings"].join(last, ["external_id", "batch_id"], "left_semi").drop("batch_id"),
            "suggestions": tables["suggestions"].join(last.withColumnRenamed("external_id", "source_id"),
                                                      ["source_id", "batch_id"], "left_semi").drop("batch_id")}
    return kept | {"stats": search.corpus_stats(kept["postings"])}
