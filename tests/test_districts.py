"""Comparisons with a listing's surroundings, against plain Python over the same tables."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from kavosh.operators import districts, nearby
from kavosh.operators.attributes import amenity_flags, modal_details
from kavosh.operators.fetches import latest_fetch_per_token
from kavosh.operators.records import fill_features
from kavosh.operators.store import structure_location
from kavosh.plans import market as jobs
from kavosh.sources.tables import read_table


@pytest.fixture(params=["root", "odd_root"])
def any_root(request):
    return request.getfixturevalue(request.param)


def placed(spark, root):
    """Stored rows with their district, by id."""
    stored = read_table(spark, root, "stored_listings")
    where = {r.id: r.district for r in structure_location(stored).collect()}
    return [(r, where[r.id]) for r in stored.collect() if where[r.id] is not None]


def positive(x):
    return x is not None and 0 < x < math.inf


def test_fit_scores(spark, any_root):
    points = defaultdict(dict)
    for r, district in placed(spark, any_root):
        if positive(r.price) and positive(r.area) and r.bedrooms is not None:
            points[district][r.id] = (math.log(r.price / r.area), math.log(r.area), r.bedrooms)
    want = {}
    for own in points.values():
        x = np.array(list(own.values()))
        inverse = np.linalg.inv(np.cov(x.T, bias=True) + 0.01 * np.eye(3))
        for i, p in zip(own, x - x.mean(axis=0)):
            want[i] = 1 / (1 + p @ inverse @ p)
    got = {r.id: r.neighborhood_fit_score for r in jobs.neighborhood_fit_scores(spark, any_root).collect()}
    assert got.keys() == want.keys() and want
    assert all(math.isclose(got[i], want[i], rel_tol=1e-9) for i in want)


def test_a_listing_apart_fits_least(spark):
    rows = [(i, f"t{i}", 1e9 + 1e7 * (i % 5), 100.0 + i % 7, 2 + i % 2, '"x, one"') for i in range(40)]
    rows += [(100, "far", 9e9, 60.0, 7, '"x, one"'), (101, "alone", 1e9, 80.0, 1, '"x, two"'), (102, "none", 0.0, 80.0, 1, '"x, two"')]
    stored = spark.createDataFrame(rows, "id long, external_id string, price double, area double, bedrooms int, location string")
    got = {r.id: r.neighborhood_fit_score for r in districts.neighborhood_fit_scores(stored).collect()}
    assert min(got, key=got.get) == 100 and got[101] == 1 and 102 not in got
    raised = districts.neighborhood_fit_scores(stored.withColumn("price", 3 * F.col("price"))).collect()
    assert all(math.isclose(got[r.id], r.neighborhood_fit_score, rel_tol=1e-9) for r in raised)


def plain_highlights(listings):
    """(id, highlight, holders, share) out of (id, district, traits) by trying all sets."""
    members = defaultdict(list)
    for i, district, traits in listings:
        members[district].append((i, sorted(traits, key=str.encode)))
    out = set()
    for own in members.values():
        holders = Counter(s for _, traits in own for k in (1, 2, 3) for s in combinations(traits, k))
        rare = {s for s, n in holders.items() if n == 1 or 100 * n <= 5 * len(own)}
        for i, traits in own if len(own) > 1 else []:
            for s in (s for k in (1, 2, 3) for s in combinations(traits, k) if s in rare):
                if not any(part in rare for k in range(1, len(s)) for part in combinations(s, k)):
                    out.add((i, " + ".join(s), holders[s], holders[s] / len(own)))
    return out


def test_highlights(spark, any_root):
    payloads = read_table(spark, any_root, "detail_payloads")
    latest = latest_fetch_per_token(payloads).select("token", F.lit(200).alias("status"), "body", "fetched_at")
    traits = defaultdict(set)
    for job in (amenity_flags, fill_features, modal_details):
        for r in job(latest).collect():
            traits[r.token] |= set()
            for name, value in r.asDict().items():
                if value is True:
                    traits[r.token].add(f"{name}=true")
                elif isinstance(value, str) and name != "token" and value.strip():
                    traits[r.token].add(f"{name}={value.strip()}")
    want = plain_highlights([(r.id, d, traits[r.external_id]) for r, d in placed(spark, any_root) if r.external_id in traits])
    got = [(r.id, r.highlight, r.holders, r.share) for r in jobs.highlight_flags(spark, any_root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_highlights_of_large_districts(spark):
    """Made-up traits: some common, some only rare in pairs or threes."""
    rng = np.random.default_rng(2)
    rows = [(i, f"t{i}", "one" if i % 3 else "two", sorted({f"k{j}={rng.integers(0, 3)}" for j in range(6) if rng.random() < 0.7}))
            for i in range(400)]
    rows.append((999, "t999", "alone", ["k1=1"]))
    listings = spark.createDataFrame(rows, "id long, external_id string, district string, traits array<string>")
    got = {(r.id, r.highlight, r.holders, r.share) for r in districts.highlight_flags(listings).collect()}
    want = plain_highlights([(i, d, t) for i, _, d, t in rows])
    assert got == want and {h.count(" + ") for _, h, _, _ in want} >= {1, 2}


def arc(a, b):
    """Great-circle distance in km (haversine)."""
    (la, lo), (lb, lp) = [map(math.radians, p) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_levels(listings, radius):
    out = {}
    for i, at, price in listings:
        others = [p for j, b, p in listings if j != i and arc(at, b) <= radius]
        level = median(others) if others else None
        out[i] = (price, len(others), level, price / level - 1 if others else None)
    return out


def same_levels(rows, want):
    got = {r.id: (r.per_m2, r.nearby, r.median_nearby, r.premium) for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    for i in want:
        assert got[i][1] == want[i][1]
        for value, expected in zip(got[i], want[i]):
            assert value == expected or math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)


def test_nearby_prices(spark, any_root):
    last = {}
    for r in read_table(spark, any_root, "post_index").collect():
        if r.lat is not None and r.lon is not None and abs(r.lat) <= 90 and abs(r.lon) <= 180:
            last[r.token] = max(last.get(r.token, (r.sort_ts, -99, 0)), (r.sort_ts, r.lat, r.lon))
    stored = read_table(spark, any_root, "stored_listings").collect()
    listings = [(r.id, last[r.external_id][1:], r.price / r.area) for r in stored
                if r.external_id in last and positive(r.price) and positive(r.area)]
    same_levels(jobs.nearby_price_level(spark, any_root).collect(), plain_levels(listings, 1.0))


@pytest.mark.parametrize("radius", [5.0, 400.0, 30_000.0])
def test_nearby_across_the_date_line_and_at_a_pole(spark, radius):
    places = [(0.0, 179.99), (0.0, -179.99), (0.01, 180.0), (89.99, 10.0), (89.99, -170.0), (-90.0, 0.0), (35.7, 51.4), (35.7, 51.4),
              (35.7, 51.4), (35.72, 51.42)]
    stored = spark.createDataFrame([(i, f"t{i}", 100.0 + i // 2, 2.0) for i in range(len(places))],
                                   "id long, external_id string, price double, area double")
    posts = (spark.createDataFrame([(f"t{i}", *p) for i, p in enumerate(places)], "token string, lat double, lon double")
             .withColumn("sort_ts", F.lit("2024-01-01").cast("timestamp")))
    want = plain_levels([(i, p, (100.0 + i // 2) / 2) for i, p in enumerate(places)], radius)
    same_levels(nearby.nearby_price_level(stored, posts, radius).collect(), want)
