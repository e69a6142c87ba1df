"""Market jobs against plain statements of what they return."""

import json
import math
from collections import defaultdict
from datetime import date, datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from kavosh.operators import index, market, search, store, suggest
from kavosh.operators.attributes import pivot_core_fields
from kavosh.operators.feed import explode_posts
from kavosh.plans import market as jobs
from kavosh.session import stage
from kavosh.sources.landed import read_details, read_pages
from kavosh.sources.tables import read_table


def table(spark, root, name):
    return read_table(spark, root, name)


@pytest.fixture(params=["root", "odd_root"])
def any_root(request):
    return request.getfixturevalue(request.param)


def test_waiting_tokens(spark, any_root):
    pages = table(spark, any_root, "html_pages")
    kept = {r.token for r in read_pages(pages).select("token").collect()}
    posted = defaultdict(list)
    for r in explode_posts(table(spark, any_root, "feed_pages")).collect():
        posted[r.token].append(r.fetched_at)
    tries = defaultdict(set)
    for r in pages.collect():
        tries[r.token].add(r)
    good = {r.token for r in read_details(table(spark, any_root, "detail_payloads")).where("has_payload").collect()}
    want = {t: (min(at), len(tries[t]), max((r.fetched_at for r in tries[t]), default=None), t in good)
            for t, at in posted.items() if t not in kept}
    got = jobs.waiting_tokens(spark, any_root).collect()
    assert len(got) == len(want)
    assert {r.token: tuple(r)[1:] for r in got} == want


def test_gone_listings_leave_the_search_tables(spark, any_root):
    fetches = defaultdict(set)
    payloads = table(spark, any_root, "detail_payloads")
    for r in read_details(payloads).where("has_payload").collect():
        fetches[r.token].add((r.fetched_at, True))
    for r in payloads.where("status = 404").select("token", "fetched_at").collect():
        fetches[r.token].add((r.fetched_at, False))
    want = {}
    for r in table(spark, any_root, "stored_listings").collect():
        alive = max((t for t, ok in fetches[r.external_id] if ok), default=None)
        after = [t for t, ok in fetches[r.external_id] if not ok and (alive is None or t > alive)]
        if after:
            want[r.external_id] = (alive, min(after))
    got = jobs.retire_listings(spark, any_root).collect()
    assert {r.external_id: (r.last_alive, r.gone_since) for r in got} == want and len(got) == len(want)

    docs = store.search_documents(table(spark, any_root, "stored_listings"))
    gone = spark.createDataFrame([(k,) for k in want] or [("none",)], "external_id string")
    tables = index.remove_documents(docs, search.postings(docs), suggest.build_suggestions(docs, None), gone)
    left = docs.join(gone, "external_id", "left_anti")
    stats = {(r.field, r.term): (r.df, r.n_docs, round(r.avg_dl, 9)) for r in tables["stats"].collect()}
    assert stats == {(r.field, r.term): (r.df, r.n_docs, round(r.avg_dl, 9))
                     for r in search.corpus_stats(search.postings(left)).collect()}
    assert tables["suggestions"].count() == suggest.build_suggestions(left, None).count()


def test_retiring_listings_analyses_the_texts_once(spark, root, monkeypatch):
    given = []
    remove = index.remove_documents
    monkeypatch.setattr(index, "remove_documents", lambda docs, post, *rest: given.append(post) or remove(docs, post, *rest))
    jobs.retire_listings(spark, root)
    assert "Generate" not in given[0]._jdf.queryExecution().optimizedPlan().toString()


def test_gone_listings_reads_only_bodies_of_listings_once_not_found(spark, monkeypatch):
    staged = {}
    monkeypatch.setattr(market, "stage", lambda df, name: staged.setdefault(name, stage(df, name)))
    day = [datetime(2024, 1, d) for d in range(1, 9)]
    good = '{"sections": []}'
    payloads = spark.createDataFrame(
        [("live", 200, good, day[0]), ("live", 429, None, day[5]), ("live", None, None, day[6]),
         ("gone", 200, good, day[1]), ("gone", 200, good, day[1]), ("gone", 404, "{}", day[3]), ("gone", 404, "{}", day[2]),
         ("gone", 404, None, day[2]), ("gone", 200, "[]", day[4]), ("gone", None, good, day[4]),
         ("back", 404, None, day[1]), ("back", 200, good, day[1]),
         ("never", 404, None, day[7]), ("other", 404, None, day[7]), (None, 404, None, day[7]), (None, 200, good, day[0])],
        "token string, status int, body string, fetched_at timestamp")
    stored = spark.createDataFrame([(1, "live"), (2, "gone"), (3, "gone"), (4, "back"), (5, "never"), (6, None), (7, "unseen")],
                                   "id long, external_id string")
    got = {tuple(r) for r in market.gone_listings(stored, payloads).collect()}
    assert got == {(2, "gone", day[1], day[2]), (3, "gone", day[1], day[2]), (5, "never", None, day[7])}
    assert {r.token for r in staged["telling-fetches"].collect()} == {"gone", "back", "never"}


def test_market_trend(spark, any_root):
    payloads = table(spark, any_root, "detail_payloads")
    stored = table(spark, any_root, "stored_listings")
    keys = stored.select(F.col("external_id").alias("token"))
    place = {r.external_id: r.district for r in stored.select("id", "external_id").join(
        store.structure_location(stored), "id").collect()}
    ranked = payloads.where("status = 200").join(keys, "token", "left_semi").distinct()
    latest = {}
    for r in sorted(ranked.join(read_details(ranked).where("has_payload").select("token", "fetched_at").distinct(),
                                ["token", "fetched_at"]).collect(), key=lambda r: (r.fetched_at, (r.body or "").encode())):
        day = r.fetched_at
        try:
            if isinstance(json.loads(r.body), dict):
                latest[r.token, date(day.year, day.month, 1)] = r
        except ValueError:
            pass
    rows = [(f"{t}|{m}", 200, r.body, r.fetched_at) for (t, m), r in latest.items()]
    fields = pivot_core_fields(spark.createDataFrame(rows, "token string, status int, body string, fetched_at timestamp"))
    groups = defaultdict(list)
    for r in fields.where("price > 0 AND area > 0").collect():
        token, month = r.token.split("|")
        groups[place[token], date.fromisoformat(month)].append(r.price / r.area)
    got = {(r.district, r.month): r for r in jobs.market_trend(spark, any_root).collect()}
    assert set(got) == set(groups)
    for (district, month), values in groups.items():
        row = got[district, month]
        before = groups.get((district, date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)))
        assert row.listings == len(values) and math.isclose(row.median_per_m2, median(values))
        assert (row.change is None) == (before is None)
        assert before is None or math.isclose(row.change, median(values) / median(before) - 1, abs_tol=1e-9)


def test_similar_listings(spark, any_root):
    stored = table(spark, any_root, "stored_listings")
    # Some listings get equal prices, to test ties.
    tied = stored.withColumn("price", F.when(F.col("id") % 3 == 0, F.lit(5e9)).otherwise(F.col("price")))
    from kavosh.operators.market import similar_listings
    facts = tied.select("id", "external_id", "price").join(store.structure_location(tied), "id").join(
        store.classify_listings(tied).select("id", "label"), "id").collect()
    groups = defaultdict(list)
    for r in facts:
        if r.price and 0 < r.price < math.inf and r.district is not None and r.label is not None:
            groups[r.district, r.label].append((r.external_id, r.price))
    want = {}
    for members in groups.values():
        for own, price in members:
            near = sorted((abs(p - price), i.encode(), i, p - price) for i, p in members if i != own)[:5]
            want |= {(own, n + 1): (i, gap) for n, (_, _, i, gap) in enumerate(near)}
    got = similar_listings(tied).collect()
    assert len(got) == len(want)
    assert {(r.external_id, r["rank"]): (r.similar_id, r.price_gap) for r in got} == want


def test_estimates_do_not_depend_on_the_own_price(spark, root):
    from kavosh.operators.market import investment_scores
    stored = table(spark, root, "stored_listings")
    first = {r.id: r for r in investment_scores(stored).collect()}
    assert len(first) == stored.where("price > 0").count()
    assert all(0 < r.estimate < math.inf and math.isclose(r.investment_score, r.estimate / r.price - 1) for r in first.values())
    one = next(iter(sorted(first)))
    changed = stored.withColumn("price", F.when(F.col("id") == one, F.col("price") * 50).otherwise(F.col("price")))
    again = {r.id: r for r in investment_scores(changed).where(F.col("id") == one).collect()}
    assert math.isclose(again[one].estimate, first[one].estimate, rel_tol=1e-9)
    assert investment_scores(stored.limit(1)).count() <= 1


def test_days_do_not_depend_on_the_session_time_zone(spark, root):
    from kavosh.plans import feeds, payloads

    jobs_by_day = (feeds.distinct_tokens_per_day, feeds.new_posts_per_day, payloads.fetch_health_daily)
    utc = [sorted(map(str, job(spark, root).collect())) for job in jobs_by_day]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tehran")
    try:
        assert [sorted(map(str, job(spark, root).collect())) for job in jobs_by_day] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
