"""BM25 scoring, filters and top-k against a brute-force computation."""

import math

import regex

from kavosh.operators import search, store
from kavosh.sources.tables import read_table

DOCS = ("external_id string, title string, description string, property_type string, neighborhood string, "
        "district string, city string, price_long bigint, bedrooms int, has_parking boolean, "
        "has_storage boolean, has_balcony boolean")
QUERIES = ("query_id bigint, query string, price_min bigint, price_max bigint, bedrooms_min int, "
           "has_parking boolean, has_storage boolean, has_balcony boolean, property_type string")

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+(?:[‌.'][\p{L}\p{M}\p{Nd}]+)*")
RUN = regex.compile(r"[\p{L}\p{Nd}]+")
FOLD = str.maketrans({"ی": "ي", "ے": "ي", "ک": "ك", "ۀ": "ه",
                      "ہ": "ه", "ٔ": None})


def words(text):
    return [t for t in (w.lower().translate(FOLD) for w in WORD.findall(text or "")) if t]


def prefixes(text):
    runs = [t for t in (w.lower().translate(FOLD) for w in RUN.findall(text or "")) if t]
    return [r[:n] for r in runs for n in range(1, min(len(r), 15) + 1)]


def analyse(field, text):
    if field in ("neighborhood", "district"):
        return [text] if text is not None else []
    if field == search.NGRAM_FIELD:
        return prefixes(text)
    return words(text)


def brute_scores(docs, queries):
    fields = ["title", "description", "property_type", "neighborhood", "district", search.NGRAM_FIELD]
    src = {f: ("property_type" if f == search.NGRAM_FIELD else f) for f in fields}
    terms = {f: {d["external_id"]: analyse(f, d[src[f]]) for d in docs} for f in fields}
    out = {}
    for q in queries:
        text = q["query"]
        if text is None or not text.strip():
            continue
        best = {}
        for f in fields:
            qterms = [text.strip()] if f in ("neighborhood", "district") else analyse(f, text)
            present = {k: v for k, v in terms[f].items() if v}
            n = len(present)
            if not n:
                continue
            avg = sum(len(v) for v in present.values()) / n
            for doc, toks in present.items():
                s, hit = 0.0, False
                for t in qterms:
                    tf = toks.count(t)
                    if not tf:
                        continue
                    hit = True
                    df = sum(1 for v in present.values() if t in v)
                    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                    s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avg))
                if hit:
                    best[doc] = max(best.get(doc, 0.0), s * search.BOOSTS[f])
        for doc, s in best.items():
            out[(q["query_id"], doc)] = round(s, 6)
    return out


def test_golden_three_titles(spark):
    rows = [(i, t, None, None, None, None, "c", None, None, False, False, False)
            for i, t in [("1", "red villa"), ("2", "red red flat"), ("3", "land")]]
    docs = spark.createDataFrame(rows, DOCS)
    q = spark.createDataFrame([(1, "red", None, None, None, None, None, None, None)], QUERIES)
    post = search.postings(docs)
    got = {r.external_id: r.score for r in search.score_documents(q, post, search.corpus_stats(post)).collect()}
    assert got == {"2": 1.133159, "1": 0.940007}


def test_scores_match_brute_force(spark, odd_root):
    docs = store.search_documents(read_table(spark, odd_root, "stored_listings"))
    queries = read_table(spark, odd_root, "search_queries")
    post = search.postings(docs)
    got = {(r.query_id, r.external_id): r.score
           for r in search.score_documents(queries, post, search.corpus_stats(post)).collect()}
    want = brute_scores([r.asDict() for r in docs.collect()], [r.asDict() for r in queries.collect()])
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 2e-6, k


def passes(q, d):
    def rng(val, bound, ok):
        return bound is None or (val is not None and ok(val, bound))
    ok = (rng(d["price_long"], q["price_min"], lambda a, b: a >= b)
          and rng(d["price_long"], q["price_max"], lambda a, b: a <= b)
          and rng(d["bedrooms"], q["bedrooms_min"], lambda a, b: a >= b))
    for f in ("has_parking", "has_storage", "has_balcony"):
        ok = ok and (q[f] is None or (d[f] is not None and d[f] == q[f]))
    if q["property_type"] is not None:
        a = (d["property_type"] or None)
        norm = lambda s: s.strip().lower().translate(FOLD)
        ok = ok and a is not None and norm(a) == norm(q["property_type"])
    return ok


def test_filters_and_top_k_match_brute_force(spark, odd_root):
    docs = store.search_documents(read_table(spark, odd_root, "stored_listings"))
    queries = read_table(spark, odd_root, "search_queries")
    d_rows = [r.asDict() for r in docs.collect()]
    q_rows = [r.asDict() for r in queries.collect()]
    got = {(r.query_id, r.external_id) for r in search.filter_documents(queries, docs).collect()}
    want = {(q["query_id"], d["external_id"]) for q in q_rows for d in d_rows if passes(q, d)}
    assert got == want
    post = search.postings(docs)
    top = search.search_listings(queries, docs, post, search.corpus_stats(post)).collect()
    scores = brute_scores(d_rows, q_rows)
    expected = {}
    for q in q_rows:
        blank = q["query"] is None or not q["query"].strip()
        cands = [(0.0 if blank else scores[(q["query_id"], d["external_id"])], d["external_id"])
                 for d in d_rows if passes(q, d) and (blank or (q["query_id"], d["external_id"]) in scores)]
        cands.sort(key=lambda c: (-c[0], c[1]))
        for i, (s, e) in enumerate(cands[:20]):
            expected[(q["query_id"], i + 1)] = e
    assert {(r.query_id, r["rank"]): r.external_id for r in top} == expected


def test_refreshed_statistics_equal_recomputed(spark, root):
    from pyspark.sql import functions as F

    from kavosh.operators import index, search, store
    from kavosh.sources.tables import read_table

    docs = store.search_documents(read_table(spark, root, "stored_listings"))
    post = search.postings(docs)
    ids = [r.external_id for r in docs.select("external_id").orderBy("external_id").collect()]
    # Change some documents' text, drop none, and add one new document.
    changed = (docs.where(F.col("external_id").isin(ids[::3]))
                   .withColumn("title", F.concat(F.coalesce("title", F.lit("")), F.lit(" ویلا باغ ویلا")))
                   .unionByName(docs.where(F.col("external_id") == ids[0])
                                .withColumn("external_id", F.lit("new-document"))))
    res = index.refresh_search_index(docs, post, changed)
    want = search.corpus_stats(res["postings"])

    def rows(df):
        return sorted((r.field, r.term, r.df, r.n_docs, round(r.avg_dl, 9)) for r in df.collect())

    assert rows(res["stats"]) == rows(want)


def test_publish_keeps_or_rebuilds_with_fixed_schemas(spark, root, tmp_path):
    from pyspark.sql import functions as F

    from kavosh.operators import index, store, suggest
    from kavosh.sources.tables import read_table

    docs = store.search_documents(read_table(spark, root, "stored_listings"))
    path = str(tmp_path / "search")
    first = index.publish_search_tables(docs, suggest.build_suggestions(docs, None), path)
    assert first["version"].endswith("v000000")
    from pyspark.sql.types import _parse_datatype_string
    for table, ddl in ((first["docs"], index.DOCS_SCHEMA), (first["suggestions"], index.SUGGESTIONS_SCHEMA)):
        want = _parse_datatype_string(ddl)
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in want]

    # Re-publishing changed documents keeps one document per id and adds no
    # suggestion that is already there.
    changed = docs.limit(5).withColumn("title", F.lit("عنوان تازه"))
    second = index.publish_search_tables(changed, suggest.build_suggestions(changed, None), path)
    assert second["version"].endswith("v000001")
    got = second["docs"]
    assert got.count() == docs.count() == got.select("external_id").distinct().count()
    assert got.where(F.col("title") == "عنوان تازه").count() == 5
    key = ["source_id", "suggestion_type", "suggestion_text"]
    assert second["suggestions"].count() == second["suggestions"].select(*key).distinct().count()
    assert second["suggestions"].count() >= first["suggestions"].count()

    # Rebuilding keeps only what is published now.
    third = index.publish_search_tables(changed, suggest.build_suggestions(changed, None), path,
                                        keep_existing=False)
    assert third["version"].endswith("v000002")
    assert third["docs"].count() == 5


def test_refreshed_suggestions_equal_rebuilt(spark, root):
    from pyspark.sql import functions as F

    from kavosh.operators import index, search, store, suggest
    from kavosh.sources.tables import read_table

    docs = store.search_documents(read_table(spark, root, "stored_listings"))
    ids = [r.external_id for r in docs.select("external_id").orderBy("external_id").collect()]
    changed = (docs.where(F.col("external_id").isin(ids[::4]))
                   .withColumn("bedrooms", F.lit(6)).withColumn("has_storage", F.lit(True)))
    res = index.refresh_search_index(docs, search.postings(docs), changed)
    got = index.refresh_suggestions(suggest.build_suggestions(docs, None), changed, None)
    want = suggest.build_suggestions(res["docs"], None)
    assert sorted(got.collect()) == sorted(want.collect())


def test_index_documents_fallbacks_and_null_omission(spark):
    import json
    from datetime import datetime

    from kavosh.operators import index

    schema = (
        "external_id string, title string, description string, price double, price_per_meter double, "
        "area double, land_area double, bedrooms int, year_built int, property_type string, "
        "has_parking boolean, has_storage boolean, has_balcony boolean, floor_info string, "
        "building_direction string, renovation_status string, title_deed_type string, floor_material string, "
        "bathroom_type string, cooling_system string, heating_system string, hot_water_system string, "
        "attributes array<struct<title: string, value: string, available: boolean, key: string>>, "
        "image_urls array<string>, location string")
    attrs = [("اتاق", "", None, None), ("اتاق", "۳ خواب", None, None),
             ("سرویس بهداشتی ایرانی", None, False, "WC"), ("سرویس بهداشتی فرنگی", None, True, "WC")]
    rows = [("t1", "ویلای زیبا", None, 5e9, None, 120.0, None, None, None, "", False, True, False, None,
             None, None, None, None, "", None, None, None, attrs, [], '"ونک, شمال"'),
            ("t2", "خانه", "بی‌نام", None, None, 80.0, None, 2, None, "آپارتمان", True, False, False, None,
             None, None, None, None, "", None, None, None, [], [], None)]
    df = spark.createDataFrame(rows, schema)
    got = {r.external_id: r for r in index.index_documents(df, datetime(2026, 1, 2, 3, 4, 5)).collect()}
    one, two = got["t1"], got["t2"]
    assert one.bedrooms == 3 and two.bedrooms == 2
    assert one.bathroom_type == "فرنگی" and two.bathroom_type == ""
    assert one.property_type == "ویلا" and two.property_type == "آپارتمان"
    assert (one.location.neighborhood, one.location.district, one.location.city) == ("ونک", "شمال", "تهران")
    doc = json.loads(one.document)
    assert "heating_system" not in doc and "description" not in doc
    assert doc["created_at"] == doc["updated_at"] == "2026-01-02T03:04:05.000000"
    assert len(index.INDEX_FIELDS) == 27


def test_postings_analyse_each_text_once(spark):
    rows = [("a", "x y x", None, "ab", "n", None), ("a", "x y x", None, "ab", "n", None), ("b", None, None, None, None, None),
            (None, "x", "", "!", None, "d")]
    docs = spark.createDataFrame(rows, "external_id string, title string, description string, property_type string, "
                                       "neighborhood string, district string")
    post = search.postings(docs)
    assert sorted(map(tuple, post.collect()), key=str) == sorted([
        ("title", "x", "a", 4, 3), ("title", "y", "a", 2, 3), ("property_type", "ab", "a", 2, 1), ("neighborhood", "n", "a", 2, 1),
        ("property_type.ngram", "a", "a", 2, 2), ("property_type.ngram", "ab", "a", 2, 2),
        ("title", "x", None, 1, 1), ("district", "d", None, 1, 1)], key=str)
    # Three fields for words, and the property type once more for its prefixes.
    live = search.postings(docs.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert live.count("regexp_extract_all") == 4
