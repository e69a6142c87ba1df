"""Rendered page fields: selector cascades, images, JSON-LD."""

import time
from datetime import datetime

import pytest

from kavosh.functions import html as H
from kavosh.operators import pages, records
from kavosh.operators.quarantine import quarantine_pages

MARK = "listcdn"


def fields(doc):
    return H.page_fields(doc, MARK)


def test_empty_title_match_does_not_fall_through():
    doc = '<h1 class="kt-page-title__title kt-page-title__title--responsive-sized"> </h1><h1>real</h1>'
    assert fields(doc)[0] == "N/A"


def test_title_text_nodes_stripped_and_joined():
    assert fields("<h1> a <b> b </b></h1>")[0] == "ab"
    assert fields('<div class="kt-page-title"><h1>x &amp; y</h1></div><h1>z</h1>')[0] == "x & y"
    assert fields("<p>no title</p>")[0] == "N/A"


def test_title_selector_precedence():
    doc = ('<h1>plain</h1><div class="kt-page-title"><h1>boxed</h1></div>'
           '<h1 class="x kt-page-title__title-ish">contains</h1>')
    assert fields(doc)[0] == "contains"


def test_description_cascade_and_unclosed_paragraphs():
    doc = ('<div class="kt-description-row"><div><p class="kt-description-row__text">one'
           '<p class="kt-description-row__text"> </p><p class="kt-description-row__text">two</div></div>'
           '<script>var s = "</p>";</script>')
    assert fields(doc)[1] == "one\ntwo"
    second = '<div><p class="kt-description-row__text--primary">b</p></div>'
    assert fields(second)[1] == "b"
    third = '<div class="kt-base-row kt-base-row--large kt-description-row"><span><p>c</p></span></div>'
    assert fields(third)[1] == "c"
    assert fields("<p>none</p>")[1] == ""


def test_images_last_srcset_candidate_and_repeats():
    doc = ('<div class="kt-carousel wide">'
           '<picture><img src="https://a.listcdn.x/1.jpg" srcset="a 2x, b 1x"></picture>'
           '<picture><img src="https://a.listcdn.x/2.jpg" srcset="c 1x,"></picture>'
           '<picture><img src="https://a.listcdn.x/3.jpg"></picture>'
           '<picture><img src="https://a.listcdn.x/3.jpg"></picture>'
           '<picture><img src="https://other.example/4.jpg"></picture>'
           '<img src="https://a.listcdn.x/5.jpg"></div>'
           '<picture><img src="https://a.listcdn.x/6.jpg"></picture>')
    assert fields(doc)[2] == ["b", "https://a.listcdn.x/3.jpg"]


def test_jsonld_first_truthy_product_price():
    doc = ('<script type="application/ld+json">{bad</script>'
           '<script type="application/ld+json">[{"@type": "Product", "offers": {"price": 1}}]</script>'
           '<script type="application/ld+json">{"@type": "Product", "offers": {"price": 0}}</script>'
           '<script type="application/ld+json">{"@type": "Offer", "offers": {"price": 3}}</script>'
           '<script type="application/ld+json">{"@type": "Product", "offers": {"price": 7}}</script>')
    assert fields(doc)[3] == "7"
    text = '<script type="application/ld+json">{"@type": "Product", "offers": {"price": "a, b"}}</script>'
    assert fields(text)[3] == '"a, b"'


def test_page_udf_and_quarantine_partition_the_input(spark, odd_root):
    from kavosh.sources.tables import read_table
    html = read_table(spark, odd_root, "html_pages")
    q = quarantine_pages(html)
    kept = pages.page_fields(html)
    accepted = kept.where("title <> 'N/A' and length(token) > 0")
    assert q.count() + accepted.count() == html.count()
    assert q.where("reason = 'no_title'").count() == kept.where("title = 'N/A' and length(token) > 0").count()
    assert kept.where("image_urls is null").count() == 0
    assert kept.count() == html.where("success and html is not null and length(html) > 0").count()


def test_latest_page_per_token_is_unique(spark, odd_root):
    from kavosh.sources.tables import read_table
    latest = records.latest_pages(read_table(spark, odd_root, "html_pages"))
    assert latest.count() == latest.select("token").distinct().count()


def test_udf_handles_odd_rows(spark):
    # Made-up pages for the test; some are empty or left unclosed on purpose.
    rows = [("t", True, None, datetime(2026, 1, 1)), ("u", True, "", datetime(2026, 1, 1)),
            ("v", True, "  ", datetime(2026, 1, 1)), ("w", None, "<h1>x</h1>", datetime(2026, 1, 1)),
            ("x", True, "<h1>x<p>unclosed", datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "token string, success boolean, html string, fetched_at timestamp")
    got = {r.token: r.title for r in pages.page_titles(df).collect()}
    # A paragraph opened inside the heading stays inside it, as browsers parse it.
    assert got == {"v": "N/A", "x": "xunclosed"}


def test_jsonld_location_path_is_a_parameter(spark):
    from kavosh.operators.pages import page_jsonld

    html = ('<script type="application/ld+json">{"@type": "Product", "offers": {"price": 5},'
            ' "address": {"street": "x"}}</script>')
    pages = spark.createDataFrame([("t", True, html, None)],
                                  "token string, success boolean, html string, fetched_at timestamp")
    assert page_jsonld(pages).first().location == "5"
    assert page_jsonld(pages, ("address",)).first().location == '{"street": "x"}'
    assert page_jsonld(pages, ("address", "city")).first().location is None


def test_page_files_read_as_a_page_table(spark, tmp_path):
    from kavosh.operators.pages import page_titles
    from kavosh.sources.landed import read_page_files

    # Made-up pages for the test.
    (tmp_path / "AbCdEfGh123.html").write_text('<h1 class="kt-page-title__title">خانه</h1>', encoding="utf-8")
    (tmp_path / "ZyXwVuT9876_2.html").write_text("<p>بدون عنوان</p>", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a page", encoding="utf-8")
    pages = read_page_files(spark, str(tmp_path))
    got = sorted((r.token, r.title) for r in page_titles(pages).collect())
    assert got == [("AbCdEfGh123", "خانه"), ("ZyXwVuT9876", "N/A")]


def _read(html):
    from kavosh.functions.html import page_fields
    return page_fields(html, "cdn")


def test_text_between_tags_is_one_node():
    assert _read("<h1>a < b</h1>")[0] == "a < b"
    assert _read("<h1>a </i> b</h1>")[0] == "a  b"
    assert _read("<h1> a &amp; b <b> c</b><!-- x --> d</h1>")[0] == "a & bcd"


def test_one_bad_page_costs_only_itself(spark):
    from datetime import datetime

    from kavosh.operators.pages import page_fields

    # Made-up pages that strain a reader: deep nesting, broken JSON, half a surrogate pair.
    product = '<script type="application/ld+json">{"@type":"Product","offers":{"price":%s}}</script>'
    pages = {"deep": "<h1>" + "<b>" * 3000 + "t" + "</b>" * 3000 + "</h1>",
             "json": "<h1>t</h1>" + product % ("[" * 100_000) + product % 7,
             "half": "<h1>t</h1>" + product % '"\\ud800x"', "nan": "<h1>t</h1>" + product % "NaN",
             "good": "<h1>t</h1>" + product % 5, "many": "<h1>t</h1>" + "<div>" * 30_000 + "<p>x"}
    rows = [(k, True, v, datetime(2024, 1, 1)) for k, v in pages.items()]
    table = spark.createDataFrame(rows, "token string, success boolean, html string, fetched_at timestamp")
    got = {r.token: (r.title, r.location) for r in page_fields(table).collect()}
    assert got == {"deep": ("t", None), "json": ("t", "7"), "half": ("t", '"�x"'), "nan": ("t", None),
                   "good": ("t", "5"), "many": ("t", None)}


@pytest.mark.parametrize("page", [
    "<a " * 300_000, "<a b='" * 150_000, "</a " * 250_000, "<!--" * 250_000, "<div>" * 50_000 + "</zz>" * 50_000,
    "<div>" * 50_000 + "<p>" * 50_000, "<div class='kt-page-title'>" * 20_000 + "<h1>" * 50_000, "x</b>" * 200_000,
    "<div>" * 20_000 + "<img src='listcdn/1'>" * 20_000])
def test_broken_pages_take_no_longer(page):
    """Made-up broken markup; time that grows with the square of the length would be hours."""
    start = time.process_time()
    fields(page)
    assert time.process_time() - start < 10


def test_markup_is_read_as_browsers_do():
    page = ("<!doctype html><![if x]><H1 class=kt-page-title__title title='a > b'>One &amp; two<!-- no --> three</h1>"
            "<script type='application/ld+json'>{\"@type\": \"Product\", \"offers\": {\"price\": \"<b>&amp;\"}}</script>"
            "1 < 2 <a href='x")
    title, _, _, location = fields(page)
    assert title == "One & twothree" and location == '"<b>&amp;"'
