"""Property tests: number round trips, the number rule, slug round trips.

Each example is a whole list of values evaluated in one Spark job.
"""

import re
from urllib.parse import unquote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kavosh.functions.text import ARABIC_DIGITS, ASCII_DIGITS, PERSIAN_DIGITS, parse_number
from kavosh.operators.feed import slug_of

SCRIPTS = [ASCII_DIGITS, PERSIAN_DIGITS, ARABIC_DIGITS]
UNITS = ["", " تومان", " متر", " م", " تومان"]


def _localise(n: int, script: str, grouped: bool) -> str:
    text = f"{abs(n):,}".replace(",", "٬") if grouped else str(abs(n))
    text = "".join(script[int(c)] if c.isdigit() else c for c in text)
    return ("-" if n < 0 else "") + text


def _evaluate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(parse_number(F.col("v"))).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.sampled_from(range(3)), st.booleans(),
                          st.sampled_from(UNITS)), min_size=1, max_size=60))
def test_localised_integers_round_trip(spark, items):
    values = [_localise(n, SCRIPTS[s], g) + unit for n, s, g, unit in items]
    assert _evaluate(spark, values) == [float(n) for n, _, _, _ in items]


def _model(text):
    """The number rule in plain Python: map digits, keep digits, '.', '-'; then the shape."""
    if text is None:
        return None
    table = {ord(p): a for p, a in zip(PERSIAN_DIGITS + ARABIC_DIGITS, ASCII_DIGITS * 2)}
    kept = "".join(c for c in text.translate(table) if c in "0123456789.-")
    if re.fullmatch(r"-?[0-9]*\.?[0-9]*", kept) and re.search(r"[0-9]", kept):
        return float(kept)
    return None


ALPHABET = ASCII_DIGITS + PERSIAN_DIGITS + ARABIC_DIGITS + ".-+٫٬, \tازقبلمتر"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=1, max_size=80))
def test_number_rule_matches_its_statement(spark, values):
    assert _evaluate(spark, values) == [_model(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=20)), st.text("abcXYZ019", min_size=11,
                                                                                   max_size=11)),
                min_size=1, max_size=40))
def test_slug_decodes_to_title_with_dashes(spark, items):
    df = spark.createDataFrame(items, "title string, token string")
    got = [r[0] for r in df.select(slug_of(F.col("title"), F.col("token"))).collect()]
    want = [(t if t is not None else f"property-{k}").replace(" ", "-") for t, k in items]
    assert [unquote(s, errors="strict") for s in got] == want
    assert all(re.fullmatch(r"[A-Za-z0-9_.\-~/%]*", s) for s in got)


TAGS = ["<h1>", "</h1>", '<h1 class="kt-page-title__title">', "<p>", "</p>", '<div class="kt-carousel">',
        "</div>", "<picture>", "</picture>", '<img src="https://listcdn/a.jpg" srcset="x 1x, , y">',
        '<script type="application/ld+json">', "</script>", "<br>", "&amp;", "&#x0;", "<!--", "-->",
        '{"@type": "Product", "offers": {"price": [0]}}', "<", ">", '"', "'", "ویلا", "‌", "\x00"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(TAGS), st.text(max_size=8)), max_size=40))
def test_page_reader_never_raises(parts):
    from kavosh.functions.html import page_fields

    title, description, images, location = page_fields("".join(parts), "listcdn")
    assert isinstance(title, str) and title
    assert isinstance(description, str)
    assert isinstance(images, list) and all(isinstance(u, str) and u for u in images)
    assert len(images) == len(set(images))
    assert location is None or isinstance(location, str)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 3 * 10**10)), st.one_of(st.none(), st.integers(0, 3 * 10**10)),
    st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.booleans()), st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.sampled_from(["آپارتمان", " آپارتمان ", "ويلا", "ویلا", "زمین", "x"]))),
    min_size=1, max_size=12))
def test_filters_match_their_statement(spark, root, filters):
    from kavosh.functions.text import FOLD_FROM, FOLD_TO
    from kavosh.operators import search, store
    from kavosh.sources.tables import read_table

    docs = store.search_documents(read_table(spark, root, "stored_listings"))
    queries = spark.createDataFrame(
        [(i, None, *f) for i, f in enumerate(filters)],
        "query_id bigint, query string, price_min bigint, price_max bigint, bedrooms_min int, "
        "has_parking boolean, has_storage boolean, has_balcony boolean, property_type string")
    got = sorted(tuple(r) for r in search.filter_documents(queries, docs).collect())

    def fold(t):
        return t.strip().lower().translate(str.maketrans(FOLD_FROM[:5], FOLD_TO, FOLD_FROM[5:]))

    def passes(d, f):
        pmin, pmax, bmin, park, stor, balc, ptype = f
        checks = [(pmin, lambda: d.price_long >= pmin), (pmax, lambda: d.price_long <= pmax),
                  (bmin, lambda: d.bedrooms >= bmin), (park, lambda: d.has_parking == park),
                  (stor, lambda: d.has_storage == stor), (balc, lambda: d.has_balcony == balc),
                  (ptype, lambda: fold(d.property_type) == fold(ptype))]
        fields = [d.price_long, d.price_long, d.bedrooms, d.has_parking, d.has_storage, d.has_balcony,
                  d.property_type]
        return all(v is None or (field is not None and test())
                   for (v, test), field in zip(checks, fields))

    rows = docs.collect()
    want = sorted((i, d.external_id) for i, f in enumerate(filters) for d in rows if passes(d, f))
    assert got == want
