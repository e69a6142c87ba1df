"""Jobs over the listing store: classification, location, search and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavosh.operators import search, store, stored_index, suggest
from kavosh.plans import sql_text as T
from kavosh.session import run_dir, stage
from kavosh.sources.tables import newest, read_table


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_listings")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return store.search_documents(_stored(spark, root))


def _as_of(spark: SparkSession, root: str):
    """Default creation time: the store's newest update, so reruns are stable."""
    return newest(_stored(spark, root), "updated_at")


def _has(word: str) -> str:
    return (f"(strpos(lower(coalesce(title, '')), '{word}') > 0 "
            f"OR strpos(lower(coalesce(description, '')), '{word}') > 0)")


_TYPE_LABEL = f"""CASE WHEN {_has('ویلا')} THEN 'ویلا'
       WHEN {_has('آپارتمان')} OR {_has('اپارتمان')} OR {_has('برج')} OR {_has('مجتمع مسکونی')}
            OR ({_has('واحد')} AND NOT {_has('ویلا')} AND NOT {_has('زمین')}) THEN 'آپارتمان'
       WHEN {_has('زمین')} OR {_has('قطعه')}
            OR ({_has('باغ')} AND NOT {_has('ویلا')} AND NOT {_has('آپارتمان')} AND NOT {_has('اپارتمان')})
            THEN 'زمین'
  END"""

# Keyword type label of each stored listing; a null field counts as empty.
TYPE_LABELS_SQL = f"""
SELECT id, external_id, {_TYPE_LABEL} AS label
FROM stored_listings
"""


# Raw location JSON of each stored listing read as neighbourhood, district and
# city: object members that are strings; a string starting with '{' read as
# such an object (city only if it is not one); another string with a comma
# split into neighbourhood and district with the default city; else the
# default city only.
_LOCATION_PARTS = f"""
kinds AS (
  SELECT s.*, CASE WHEN coalesce(json_valid(location), false) THEN json_type(location) END AS kind
  FROM stored_listings s),
texts AS (SELECT *, CASE WHEN kind = 'VARCHAR' THEN json_extract_string(location, '$') END AS str FROM kinds),
objs AS (
  SELECT *, CASE WHEN kind = 'OBJECT' THEN location
                 WHEN coalesce(starts_with(str, '{{'), false)
                      AND coalesce(json_valid(str), false) AND json_type(str) = 'OBJECT' THEN str END AS obj
  FROM texts),
located AS (
  SELECT *,
    CASE WHEN obj IS NOT NULL THEN
           CASE WHEN json_type(obj, '$.neighborhood') = 'VARCHAR' THEN json_extract_string(obj, '$.neighborhood') END
         WHEN NOT starts_with(str, '{{') AND contains(str, ',') THEN {T.strip("split_part(str, ',', 1)")}
    END AS neighborhood,
    CASE WHEN obj IS NOT NULL THEN
           CASE WHEN json_type(obj, '$.district') = 'VARCHAR' THEN json_extract_string(obj, '$.district') END
         WHEN NOT starts_with(str, '{{') AND contains(str, ',') THEN {T.strip("split_part(str, ',', 2)")}
    END AS district,
    CASE WHEN obj IS NOT NULL THEN
           CASE WHEN json_type(obj, '$.city') = 'VARCHAR' THEN json_extract_string(obj, '$.city') END
         ELSE 'تهران' END AS city
  FROM objs)"""

# Neighbourhood, district and city of every stored listing.
STRUCTURED_LOCATION_SQL = f"""
WITH {_LOCATION_PARTS}
SELECT id, neighborhood, district, city FROM located
"""

# The search corpus: stored listings with location parts and keyword type.
_DOCUMENTS = f"""{_LOCATION_PARTS},
docs AS (
  SELECT external_id, title, description, {_TYPE_LABEL} AS property_type, neighborhood, district, city,
         TRY_CAST(trunc(price) AS BIGINT) AS price_long, bedrooms, has_parking, has_storage, has_balcony
  FROM located),
typed AS (SELECT * FROM docs WHERE coalesce(city, '') <> '' AND coalesce(property_type, '') <> '')"""

SEARCH_DOCUMENTS_SQL = f"""
WITH {_DOCUMENTS}
SELECT * FROM docs
"""

# Location suggestions: documents with a city and a neighbourhood.
LOCATION_SUGGESTIONS_SQL = f"""
WITH {_DOCUMENTS}
SELECT external_id AS source_id, neighborhood || ', ' || city AS suggestion_text,
       'location' AS suggestion_type, 'initial' AS context, 100 AS priority, city, district, neighborhood
FROM docs WHERE coalesce(city, '') <> '' AND coalesce(neighborhood, '') <> ''
"""

# City-and-type suggestions of typed documents.
TYPE_SUGGESTIONS_SQL = f"""
WITH {_DOCUMENTS}
SELECT external_id AS source_id, city || ' ' || property_type AS suggestion_text,
       'property_type' AS suggestion_type, city AS context, 90 AS priority,
       [property_type] AS property_types
FROM typed
"""

_BEDROOM_TEXT = """city || ' ' || property_type || ' با ' || CAST(bedrooms AS VARCHAR)
         || CASE WHEN bedrooms < 5 THEN '+' ELSE '' END || ' اتاق'"""

_PRICE_TEXT = """city || ' ' || property_type || ' زیر '
         || CASE WHEN price_long / 1000000.0 < 1
                 THEN CAST(CAST(trunc(price_long / 1000000.0 * 1000) AS BIGINT) AS VARCHAR) || ' میلیون'
                 ELSE printf('%.1f', price_long / 1000000.0) || ' میلیارد' END"""

# Bedroom-count suggestions: '<n>+' below five, '<n>' with a maximum from five.
BEDROOM_SUGGESTIONS_SQL = f"""
WITH {_DOCUMENTS}
SELECT external_id AS source_id,
       {_BEDROOM_TEXT} AS suggestion_text,
       'bedroom_filter' AS suggestion_type, city || ' ' || property_type AS context, 80 AS priority,
       bedrooms AS min_bedrooms, CASE WHEN bedrooms >= 5 THEN bedrooms END AS max_bedrooms,
       [property_type] AS property_types
FROM typed WHERE bedrooms IS NOT NULL AND bedrooms <> 0
"""

# Price-ceiling suggestions labelled from m = price / 1e6 (the million label
# below 1, else m with one decimal and the billion label).
PRICE_SUGGESTIONS_SQL = f"""
WITH {_DOCUMENTS}
SELECT external_id AS source_id,
       {_PRICE_TEXT} AS suggestion_text,
       'price_filter' AS suggestion_type, city || ' ' || property_type AS context, 70 AS priority,
       CAST(NULL AS BIGINT) AS min_price, price_long AS max_price, [property_type] AS property_types
FROM typed WHERE price_long IS NOT NULL AND price_long <> 0
"""

# One amenity suggestion per true flag of a typed document.
FEATURE_SUGGESTIONS_SQL = f"""
WITH {_DOCUMENTS},
flags AS (
  SELECT *, 'پارکینگ' AS feature FROM typed WHERE has_parking
  UNION ALL SELECT *, 'انباری' FROM typed WHERE has_storage
  UNION ALL SELECT *, 'بالکن' FROM typed WHERE has_balcony)
SELECT external_id AS source_id, feature, city || ' ' || property_type || ' با ' || feature AS suggestion_text,
       'feature_filter' AS suggestion_type, city || ' ' || property_type AS context, 60 AS priority,
       [feature] AS features, [property_type] AS property_types
FROM flags
"""



# Every suggestion of every document, unioned with the columns a part lacks
# set to null.
_SUGGESTIONS = f"""{_DOCUMENTS},
amenities AS (
  SELECT *, 'پارکینگ' AS feature FROM typed WHERE has_parking
  UNION ALL SELECT *, 'انباری' FROM typed WHERE has_storage
  UNION ALL SELECT *, 'بالکن' FROM typed WHERE has_balcony),
suggestions AS (
  SELECT external_id AS source_id, neighborhood || ', ' || city AS suggestion_text,
         'location' AS suggestion_type, 'initial' AS context, 100 AS priority, city, district, neighborhood,
         CAST(NULL AS BIGINT) AS min_price, CAST(NULL AS BIGINT) AS max_price,
         CAST(NULL AS INTEGER) AS min_bedrooms, CAST(NULL AS INTEGER) AS max_bedrooms,
         CAST(NULL AS VARCHAR[]) AS property_types, CAST(NULL AS VARCHAR[]) AS features
  FROM docs WHERE coalesce(city, '') <> '' AND coalesce(neighborhood, '') <> ''
  UNION ALL
  SELECT external_id, city || ' ' || property_type, 'property_type', city, 90, city, NULL, NULL,
         NULL, NULL, NULL, NULL, [property_type], NULL
  FROM typed
  UNION ALL
  SELECT external_id, {_BEDROOM_TEXT}, 'bedroom_filter', city || ' ' || property_type, 80, city, NULL, NULL,
         NULL, NULL, bedrooms, CASE WHEN bedrooms >= 5 THEN bedrooms END, [property_type], NULL
  FROM typed WHERE bedrooms IS NOT NULL AND bedrooms <> 0
  UNION ALL
  SELECT external_id, {_PRICE_TEXT}, 'price_filter', city || ' ' || property_type, 70, city, NULL, NULL,
         NULL, price_long, NULL, NULL, [property_type], NULL
  FROM typed WHERE price_long IS NOT NULL AND price_long <> 0
  UNION ALL
  SELECT external_id, city || ' ' || property_type || ' با ' || feature, 'feature_filter',
         city || ' ' || property_type, 60, city, NULL, NULL, NULL, NULL, NULL, NULL, [property_type], [feature]
  FROM amenities)"""

# All suggestions stamped with the store's newest update time.
ALL_SUGGESTIONS_SQL = f"""
WITH {_SUGGESTIONS}
SELECT *, (SELECT max(updated_at) FROM stored_listings) AS created_at FROM suggestions
"""


# Postings of the analysed, keyword and prefix fields, and the corpus
# statistics over them.
_POSTINGS = f"""{_DOCUMENTS},
analysed AS (
  SELECT external_id, 'title' AS field, {T.words('title')} AS toks FROM docs
  UNION ALL SELECT external_id, 'description', {T.words('description')} FROM docs
  UNION ALL SELECT external_id, 'property_type', {T.words('property_type')} FROM docs),
word_rows AS (
  SELECT field, unnest(toks) AS term, external_id, len(toks) AS dl FROM analysed WHERE len(toks) > 0
  UNION ALL SELECT 'neighborhood', neighborhood, external_id, 1 FROM docs WHERE neighborhood IS NOT NULL
  UNION ALL SELECT 'district', district, external_id, 1 FROM docs WHERE district IS NOT NULL),
word_post AS (
  SELECT field, term, external_id, CAST(count(*) AS INTEGER) AS tf, CAST(dl AS INTEGER) AS dl
  FROM word_rows GROUP BY field, term, external_id, dl),
prefixed AS (SELECT external_id, {T.prefixes('property_type')} AS p FROM docs),
prefix_post AS (
  SELECT 'property_type.ngram' AS field, term, external_id, CAST(count(*) AS INTEGER) AS tf,
         CAST(dl AS INTEGER) AS dl
  FROM (SELECT external_id, unnest(p) AS term, len(p) AS dl FROM prefixed WHERE len(p) > 0)
  GROUP BY term, external_id, dl),
post AS (SELECT * FROM word_post UNION ALL SELECT * FROM prefix_post),
field_stats AS (
  SELECT field, count(*) AS n_docs, avg(dl) AS avg_dl
  FROM (SELECT field, external_id, max(dl) AS dl FROM post GROUP BY field, external_id) GROUP BY field),
stats AS (
  SELECT p.field, p.term, count(*) AS df, f.n_docs, f.avg_dl
  FROM post p JOIN field_stats f USING (field) GROUP BY p.field, p.term, f.n_docs, f.avg_dl)"""

WORD_POSTINGS_SQL = f"""
WITH {_POSTINGS}
SELECT * FROM word_post
"""

PREFIX_POSTINGS_SQL = f"""
WITH {_POSTINGS}
SELECT * FROM prefix_post
"""

CORPUS_STATS_SQL = f"""
WITH {_POSTINGS}
SELECT * FROM stats
"""

# BM25 (k1 1.2, b 0.75) best-field scores of each non-blank search query,
# with boosts title 2, property_type 1.5 and 1 elsewhere.
_SCORES = f"""{_POSTINGS},
texted AS (SELECT query_id, query FROM search_queries WHERE length({T.strip("coalesce(query, '')")}) > 0),
qterms AS (
  SELECT query_id, f.field, unnest({T.words('query')}) AS term
  FROM texted, (VALUES ('title'), ('description'), ('property_type')) AS f(field)
  UNION ALL SELECT query_id, 'neighborhood', {T.strip('query')} FROM texted
  UNION ALL SELECT query_id, 'district', {T.strip('query')} FROM texted
  UNION ALL SELECT query_id, 'property_type.ngram', unnest({T.prefixes('query')}) FROM texted),
field_scores AS (
  SELECT q.query_id, p.external_id, q.field,
         sum(CASE q.field WHEN 'title' THEN 2.0 WHEN 'property_type' THEN 1.5 ELSE 1.0 END
             * ln(1 + (st.n_docs - st.df + 0.5) / (st.df + 0.5))
             * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / st.avg_dl))) AS s
  FROM qterms q JOIN stats st USING (field, term) JOIN post p USING (field, term)
  GROUP BY q.query_id, p.external_id, q.field),
scores AS (SELECT query_id, external_id, round(max(s), 6) AS score FROM field_scores
           GROUP BY query_id, external_id)"""

SCORES_SQL = f"""
WITH {_SCORES}
SELECT * FROM scores
"""

# Query filters: each non-null filter must hold; a null document field fails.
_FILTERED = f"""
filtered AS (
  SELECT q.query_id, d.external_id
  FROM search_queries q, docs d
  WHERE (q.price_min IS NULL OR coalesce(d.price_long >= q.price_min, false))
    AND (q.price_max IS NULL OR coalesce(d.price_long <= q.price_max, false))
    AND (q.bedrooms_min IS NULL OR coalesce(d.bedrooms >= q.bedrooms_min, false))
    AND (q.has_parking IS NULL OR coalesce(d.has_parking = q.has_parking, false))
    AND (q.has_storage IS NULL OR coalesce(d.has_storage = q.has_storage, false))
    AND (q.has_balcony IS NULL OR coalesce(d.has_balcony = q.has_balcony, false))
    AND (q.property_type IS NULL OR coalesce(
          {T.fold(T.strip('d.property_type'))} = {T.fold(T.strip('q.property_type'))}, false)))"""

FILTERED_DOCUMENTS_SQL = f"""
WITH {_DOCUMENTS},{_FILTERED}
SELECT * FROM filtered
"""

# Top 20 filtered documents per query by score (0 without text), then id.
TOP_LISTINGS_SQL = f"""
WITH {_SCORES},{_FILTERED},
cand AS (
  SELECT f.query_id, f.external_id, coalesce(s.score, 0.0) AS score
  FROM filtered f JOIN search_queries q USING (query_id)
  LEFT JOIN scores s USING (query_id, external_id)
  WHERE s.score IS NOT NULL OR length({T.strip("coalesce(q.query, '')")}) = 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, external_id) AS rank
           FROM cand)
SELECT query_id, CAST(rank AS INTEGER) AS rank, external_id, score FROM ranked WHERE rank <= 20
"""


# Typeahead: suggestions in the query's context where a query token but the
# last equals a suggestion token or the last is a prefix of one; the first
# max_results (default 10) by priority, text and source.
TYPEAHEAD_SQL = f"""
WITH {_SUGGESTIONS},
tokened AS (SELECT *, {T.words('suggestion_text')} AS toks FROM suggestions),
asked AS (SELECT query_id, context, coalesce(max_results, 10) AS lim, {T.words('query')} AS qt
          FROM typeahead_queries),
split AS (SELECT query_id, context, lim, qt[1:len(qt) - 1] AS init, qt[len(qt)] AS last
          FROM asked WHERE len(qt) > 0),
matched AS (
  SELECT a.query_id, a.lim, t.suggestion_text, t.suggestion_type, t.priority, t.source_id
  FROM split a JOIN tokened t ON t.context = a.context
  WHERE len(list_intersect(a.init, t.toks)) > 0 OR list_bool_or(list_transform(t.toks, lambda x: starts_with(x, a.last)))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id
                                         ORDER BY priority DESC, suggestion_text, source_id) AS rank
           FROM matched)
SELECT query_id, CAST(rank AS INTEGER) AS rank, suggestion_text, suggestion_type, priority, source_id
FROM ranked WHERE rank <= lim
"""

def _like(word: str) -> str:
    return f"(title ILIKE '%{word}%' OR description ILIKE '%{word}%')"


_STORE_CASE = f"""CASE WHEN {_like('ویلا')} THEN 'vila'
       WHEN {_like('آپارتمان')} OR {_like('اپارتمان')} OR {_like('برج')} OR {_like('مجتمع مسکونی')}
            OR ({_like('واحد')} AND NOT {_like('ویلا')} AND NOT {_like('زمین')}) THEN 'apartment'
       WHEN {_like('زمین')} OR {_like('قطعه')}
            OR ({_like('باغ')} AND NOT {_like('ویلا')} AND NOT {_like('آپارتمان')} AND NOT {_like('اپارتمان')})
            THEN 'land'
  END"""

# Null stored types filled by the store's classifier, with SQL null logic.
STORE_TYPE_BACKFILL_SQL = f"""
SELECT id, external_id, coalesce(type, {_STORE_CASE}) AS type FROM stored_listings
"""

# Listings per backfilled type with share, mean price and parking count.
TYPE_MIX_SQL = f"""
WITH filled AS (SELECT coalesce(type, {_STORE_CASE}) AS type, price, has_parking FROM stored_listings)
SELECT type, count(*) AS listings, count(*) / (SELECT count(*) FROM stored_listings) AS share,
       avg(price) AS avg_price, sum(CAST(coalesce(has_parking, false) AS BIGINT)) AS with_parking
FROM filled GROUP BY type
"""


def classify_listings(spark: SparkSession, root: str) -> DataFrame:
    return store.classify_listings(_stored(spark, root))


def backfill_stored_type(spark: SparkSession, root: str) -> DataFrame:
    """Types after the backfill, read from the new store snapshot it writes."""
    return stage(store.backfill_types(_stored(spark, root)), "store").select("id", "external_id", "type")


def structure_location(spark: SparkSession, root: str) -> DataFrame:
    return store.structure_location(_stored(spark, root))


def store_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return store.store_type_mix(_stored(spark, root))


def district_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return store.district_price_quantiles(_stored(spark, root))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    return _docs(spark, root)


def word_postings(spark: SparkSession, root: str) -> DataFrame:
    return search.word_postings(_docs(spark, root))


def prefix_postings(spark: SparkSession, root: str) -> DataFrame:
    return search.prefix_postings(_docs(spark, root))


def _postings(docs: DataFrame) -> DataFrame:
    """The postings of all documents, analysed and written once for all that reads them."""
    return stage(search.postings(docs), "postings")


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    return search.corpus_stats(_postings(_docs(spark, root)))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    post = _postings(_docs(spark, root))
    return search.score_documents(read_table(spark, root, "search_queries"), post, search.corpus_stats(post))


def filter_documents(spark: SparkSession, root: str) -> DataFrame:
    return search.filter_documents(read_table(spark, root, "search_queries"), _docs(spark, root))


def search_listings(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    post = _postings(docs)
    return search.search_listings(read_table(spark, root, "search_queries"), docs, post,
                                  search.corpus_stats(post))


def location_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggest.location_suggestions(_docs(spark, root))


def type_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggest.type_suggestions(_docs(spark, root)).drop("city")


def bedroom_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggest.bedroom_suggestions(_docs(spark, root)).drop("city")


def price_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggest.price_suggestions(_docs(spark, root)).drop("city")


def feature_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggest.feature_suggestions(_docs(spark, root)).drop("city")


def build_suggestions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    stamp = as_of if as_of is not None else _as_of(spark, root)
    return suggest.build_suggestions(_docs(spark, root), stamp)


def typeahead(spark: SparkSession, root: str) -> DataFrame:
    sugg = suggest.build_suggestions(_docs(spark, root), None)
    return suggest.typeahead(read_table(spark, root, "typeahead_queries"), sugg)


def search_saved_index(spark: SparkSession, root: str) -> DataFrame:
    """The top listings of each query, out of an index written to a folder of its own."""
    stored = read_table(spark, root, "stored_listings")
    tables = stored_index.create_index(_docs(spark, root), newest(stored, "updated_at"), run_dir(spark, "search-index"))
    return stored_index.search_index(read_table(spark, root, "search_queries"), tables)
