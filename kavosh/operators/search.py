"""BM25 search over listing documents, as joins and aggregations.

Postings are an ordinary table (field, term, external_id, tf, dl); corpus
statistics are aggregates of it.  A table of queries is analysed the same
way, joined to statistics and postings on (field, term), and scored with
BM25 best-fields.  Everything is hash aggregation and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.functions.ranking import top_k_per_group
from kavosh.functions.text import fold, prefix_terms, ustrip, word_tokens

TEXT_FIELDS = ["title", "description", "property_type"]
KEYWORD_FIELDS = ["neighborhood", "district"]
NGRAM_FIELD = "property_type.ngram"

# Field boosts of the best-fields query.
BOOSTS = {"title": 2.0, "property_type": 1.5, "description": 1.0,
          "neighborhood": 1.0, "district": 1.0, NGRAM_FIELD: 1.0}

# BM25 parameters (Lucene defaults).
K1 = 1.2
B = 0.75

RESULTS = 20


def _term_counts(long: DataFrame) -> DataFrame:
    """(field, external_id, term, dl) rows -> one row per term with its count.

    Rows of one document sit in one input partition, so the partial
    aggregation collapses repeats before the shuffle.
    """
    return (long.groupBy("field", "term", "external_id", "dl")
                .agg(F.count(F.lit(1)).cast("int").alias("tf"))
                .select("field", "term", "external_id", "tf", F.col("dl").cast("int").alias("dl")))


def word_postings(docs: DataFrame) -> DataFrame:
    """Term frequency and field length per (field, term, document).

    The lists of fields are never empty.  Exploding them as outer lists spares a test of
    that, for which the optimizer would analyse every text a second time.
    """
    text = docs.select("external_id", F.array(*[
        F.struct(F.lit(f).alias("field"), word_tokens(F.col(f)).alias("toks")) for f in TEXT_FIELDS
    ]).alias("_f")).select("external_id", F.explode_outer("_f").alias("_f"))
    text = (text.select("external_id", "_f.field", F.size("_f.toks").alias("dl"),
                        F.explode("_f.toks").alias("term")))
    kw = docs.select("external_id", F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("term")) for f in KEYWORD_FIELDS
    ]).alias("_k")).select("external_id", F.explode_outer("_k").alias("_k"))
    kw = (kw.where(F.col("_k.term").isNotNull())
            .select("external_id", "_k.field", F.lit(1).alias("dl"), "_k.term"))
    return _term_counts(text.unionByName(kw))


def prefix_postings(docs: DataFrame) -> DataFrame:
    """Edge prefixes (1..15) of the property type's runs, as postings."""
    # A generator's column is computed once, however many later steps read it.
    df = docs.select("external_id", F.explode(F.array(prefix_terms(F.col("property_type")))).alias("_p"))
    df = df.select("external_id", F.lit(NGRAM_FIELD).alias("field"), F.size("_p").alias("dl"),
                   F.explode("_p").alias("term"))
    return _term_counts(df)


def postings(docs: DataFrame) -> DataFrame:
    return word_postings(docs).unionByName(prefix_postings(docs))


def document_share() -> Column:
    """The part of its document's field that a posting covers.

    As a decimal, so that sums over billions of documents still round to their number.
    """
    return (F.col("tf") / F.col("dl")).cast("decimal(20,18)")


def corpus_stats(post: DataFrame) -> DataFrame:
    """Document frequency per (field, term) with the field's document count and mean length.

    A document's term counts in a field add up to the field's length, so
    over a field's postings ``sum(tf / dl)`` counts its documents and
    ``sum(tf)`` adds up their lengths.  The per-field statistics are thus a
    partial aggregation over at most six keys, with no regrouping of the
    postings by document (documents are keyed by external id).
    """
    df = post.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    sums = post.groupBy("field").agg(F.sum(document_share()).alias("_docs"),
                                     F.sum(F.col("tf").cast("long")).alias("_len"))
    n_docs = F.round("_docs").cast("long")
    fields = sums.select("field", n_docs.alias("n_docs"), (F.col("_len") / n_docs).alias("avg_dl"))
    # At most one row per search field: a fixed, tiny broadcast.
    return df.join(F.broadcast(fields), "field").select("field", "term", "df", "n_docs", "avg_dl")


def query_terms(queries: DataFrame) -> DataFrame:
    """Analyse each non-blank query per field: (query_id, field, term, qtf).

    ``qtf`` counts a repeated query term, which scores again.
    """
    q = queries.select("query_id", "query").where(F.length(ustrip(F.col("query"))) > 0)
    parts = [
        q.select("query_id", F.lit(f).alias("field"), F.explode(word_tokens(F.col("query"))).alias("term"))
        for f in TEXT_FIELDS
    ]
    parts += [q.select("query_id", F.lit(f).alias("field"), ustrip(F.col("query")).alias("term"))
              for f in KEYWORD_FIELDS]
    parts.append(q.select("query_id", F.lit(NGRAM_FIELD).alias("field"),
                          F.explode(prefix_terms(F.col("query"))).alias("term")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("query_id", "field", "term").agg(F.count(F.lit(1)).alias("qtf"))


def _boost(field: Column) -> Column:
    expr = F.lit(1.0)
    for f, b in BOOSTS.items():
        expr = F.when(field == f, F.lit(b)).otherwise(expr)
    return expr


def score_documents(queries: DataFrame, post: DataFrame, stats: DataFrame) -> DataFrame:
    """BM25 best-field score of every (query, document) sharing a term.

    The query side (terms joined to their statistics) is small and joins the
    postings on (field, term); adaptive execution broadcasts it when its
    measured size allows and falls back to a skew-split sort-merge join.
    """
    qt = query_terms(queries).join(stats, ["field", "term"])
    idf = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    qt = qt.select("query_id", "field", "term", (F.col("qtf") * idf * _boost(F.col("field"))).alias("_w"),
                   "avg_dl")
    hits = qt.join(post.select("field", "term", "external_id", "tf", "dl"), ["field", "term"])
    norm = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("dl") / F.col("avg_dl")))
    per_field = (hits.groupBy("query_id", "external_id", "field")
                     .agg(F.sum(F.col("_w") * norm).alias("_s")))
    best = per_field.groupBy("query_id", "external_id").agg(F.max("_s").alias("_s"))
    return best.select("query_id", "external_id", F.round("_s", 6).alias("score"))


# -- filters -------------------------------------------------------------------

_FLAGS = ["has_parking", "has_storage", "has_balcony"]


def _flag_key(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N")).when(c, F.lit("T")).otherwise(F.lit("F"))


def _accepted_keys(c: Column) -> Column:
    """Flag keys a query accepts: all three when its filter is off."""
    return F.when(c.isNull(), F.array(F.lit("T"), F.lit("F"), F.lit("N"))).otherwise(F.array(_flag_key(c)))


def _range_ok(doc_val: Column, bound: Column, op) -> Column:
    return bound.isNull() | F.coalesce(op(doc_val, bound), F.lit(False))


def _filter_ok(q: str = "q", d: str = "d") -> Column:
    """Range and type filters of query ``q`` against document ``d``."""
    def qc(n):
        return F.col(f"{q}.{n}")

    def dc(n):
        return F.col(f"{d}.{n}")

    type_ok = qc("property_type").isNull() | F.coalesce(
        fold(ustrip(dc("property_type"))) == fold(ustrip(qc("property_type"))), F.lit(False))
    return (_range_ok(dc("price_long"), qc("price_min"), lambda a, b: a >= b)
            & _range_ok(dc("price_long"), qc("price_max"), lambda a, b: a <= b)
            & _range_ok(dc("bedrooms"), qc("bedrooms_min"), lambda a, b: a >= b)
            & type_ok)


def _keyed_queries(queries: DataFrame) -> DataFrame:
    df = queries
    for f in _FLAGS:
        df = df.withColumn(f"_k_{f}", F.explode(_accepted_keys(F.col(f))))
    return df


def _keyed_docs(docs: DataFrame) -> DataFrame:
    df = docs
    for f in _FLAGS:
        df = df.withColumn(f"_k_{f}", _flag_key(F.col(f)))
    return df


def filter_documents(queries: DataFrame, docs: DataFrame) -> DataFrame:
    """Every (query, document) pair where the document passes the query's filters.

    The three equality flags become a join key: a query with a flag filter
    off is expanded to every flag value, so the join is an equi-join on the
    flags (never a nested loop) with the range and type tests as residual
    conditions.  The query table is the small side.
    """
    keys = [f"_k_{f}" for f in _FLAGS]
    q = _keyed_queries(queries).alias("q")
    d = _keyed_docs(docs).alias("d")
    cond = [F.col(f"q.{k}") == F.col(f"d.{k}") for k in keys]
    joined = d.join(q, cond + [_filter_ok()], "inner")
    return joined.select(F.col("q.query_id").alias("query_id"), F.col("d.external_id").alias("external_id"))


def search_listings(queries: DataFrame, docs: DataFrame, post: DataFrame, stats: DataFrame,
                    k: int = RESULTS) -> DataFrame:
    """Top k documents per query: relevance within the filters.

    Queries with text start from their scored documents (only documents that
    share a term), then apply the filters to those pairs.  Queries without
    text take every filtered document with score 0.  The per-query top k is
    salted by document so a query matching most of the corpus is ranked in
    many tasks.
    """
    blank = F.length(ustrip(F.coalesce(F.col("query"), F.lit("")))) == 0
    texted = queries.where(~blank)
    scores = score_documents(texted, post, stats)
    q = _keyed_queries(texted).alias("q")
    d = _keyed_docs(docs).alias("d")
    keys = [f"_k_{f}" for f in _FLAGS]
    scored = (scores.alias("s")
              .join(d, F.col("s.external_id") == F.col("d.external_id"))
              .join(q, [F.col("q.query_id") == F.col("s.query_id")]
                    + [F.col(f"q.{k}") == F.col(f"d.{k}") for k in keys] + [_filter_ok()])
              .select(F.col("s.query_id").alias("query_id"), F.col("s.external_id").alias("external_id"),
                      F.col("s.score").alias("score")))
    unscored = (filter_documents(queries.where(blank), docs)
                .select("query_id", "external_id", F.lit(0.0).alias("score")))
    cand = scored.unionByName(unscored)
    top = top_k_per_group(cand, ["query_id"], [F.col("score").desc(), F.col("external_id").asc()], k,
                          salt_on="external_id")
    return top.select("query_id", "rank", "external_id", "score")
