"""Quality rules, URL filter and page text."""

import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kavosh.llm import html_text, quality_rules, url_filter
from made_up import prose

SPACE = r"[^\x20\x09-\x0D]+"


def measured(text):
    words = re.findall(SPACE, text or "")
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_a_plain_count(spark, odd_docs):
    extra = [(20, "a b c a b c\nx\nx\n x\n", None, None, None, None), (21, "a a a a", None, None, None, None),
             (22, "# * <b>\n\n" + " ".join(prose(3, 40) * 2), None, None, None, None)]
    docs = odd_docs.union(spark.createDataFrame(extra, odd_docs.schema))
    rows = docs.select("text", quality_rules.ledger(F.col("text")).alias("m")).collect()
    assert len(rows) == 13
    for text, m in rows:
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == measured(text)


def test_policies_and_ablation(spark, odd_docs, no_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6, 6]
    assert quality_rules.keep_good(no_docs).count() == 0
    bits = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed_rules long")
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(bits, "v1").collect()}
    assert found["too_few_words"] == (3, 2) and found["repeated_phrases"] == (1, 0) and found["symbol_heavy"] == (1, 1)


def test_longest_url_entry_decides(spark):
    entries = spark.createDataFrame(
        [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "w.a.com", "/x/"), ("block", "b.org", "/p.html")],
        "action string, host string, path string")
    urls = {"http://a.com/x/1?q": "a.com/x/", "https://W.A.com/x/": "w.a.com/x/", "http://za.com/x/1": "com/",
            "http://a.com/xy": "com/", "http://a.com": None, "http://b.org/p.html#t": "b.org/p.html",
            "http://b.org/p.html/q": None, "a.com/x/1": None, "": None, None: None, "http://": None}
    table = spark.createDataFrame([(u, 1) for u in urls] + [("http://a.com/x/1?q", 1)], "url string, rule int")
    rows = url_filter.judge_urls(table, entries).collect()
    assert len(rows) == len(urls) + 1
    assert {r.url: r.rule for r in rows} == urls
    assert url_filter.judge_urls(table, entries.limit(0)).filter("rule IS NOT NULL").count() == 0


# Invented page with the usual parts around an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/a>Home</a></nav>
<div class="cookie-notice">We use cookies, sorry.</div><div id=main><h1>Heading</h1>
<p>Prose with an <a href="x>y">in&shy;line</a> link, and  more
text, of some length. <p>Second <b>para</b>graph &amp; end.<ul><li>one<li>two</ul></div>
<div class="comments"><p>Nice, I like it very much, thanks!</p></div><form>Name</form>
<script>var a = "</p><p>no</p>";</script><footer>(c)</footer>"""


def test_page_text_is_the_article():
    assert html_text.main_text(PAGE) == ("Heading Prose with an in\xadline link, and more text, of some length. "
                                         "Second paragraph & end. one two")


def test_short_parts_of_an_article_stay():
    long, short = "Many words, of prose; " * 18 + "end.", "Few words, here."
    parts = f"<section id=a><h2>A</h2><p>{long}</p></section><section id=b><h2>B</h2><div><p>{short}</p></div></section>"
    for name in ("article", "main", "div"):
        page = f"<body><div><ul><li><a href=/>Home page</a></ul><{name}><p class=lead>Lead</p>{parts}</{name}></div></body>"
        assert html_text.main_text(page) == f"Lead A {long} B {short}"


def test_wrappers_do_not_hide_the_article():
    prose = "Some words, of prose. " * 9 + "End."
    for name in ("site has-sidebar", "no-sidebar", "side-by-side", "no-comments"):
        assert html_text.main_text(f'<div class="{name}"><div><p>{prose}</p></div></div>') == prose
    for start, end in (("<div class=sidebar>", "</div>"), ("<form>", "</form>")):
        page = f"{start}<div class=menu>Menu</div><article><p>{prose}</p></article>{end}<div class=related-posts>More</div>"
        assert html_text.main_text(page) == prose
    comment = f"<div class=comments><article class=comment><p>{prose * 3}</p></article></div>"
    assert html_text.main_text(f"<article><p>{prose}</p></article>{comment}") == prose


def test_captions_and_formulas_stay():
    page = ("<article><p>Let <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1</annotation>"
            "</semantics></math>, as shown.</p><figure><img src=a><figcaption>A line</figcaption></figure></article>")
    assert html_text.main_text(page) == "Let x = 1, as shown. A line"


def test_odd_pages(spark):
    pages = [None, "", "<", "plain &lt; text", "<div>" * 3000 + "deep", "<p 'open", "<script>never closed", "</p></p>"]
    table = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r[0] for r in table.select(html_text.extract_text(F.col("html"))).collect()]
    assert got == ["", "", "<", "plain < text", "deep", "<p 'open", "", ""]


@pytest.mark.parametrize("name", ["reader-comments", "user-comments", "commentList", "ad-slot", "adSlot top", "ad_unit"])
def test_comments_and_adverts_by_class(name):
    """Made-up page parts, beside and inside the article."""
    prose = "A long sentence, with commas, that goes on for a while. " * 8
    part = f'<div class="{name}"><p>Nice text, thanks, I agree with all of it.</p></div>'
    assert html_text.main_text(f"<article><p>{prose}</p></article>{part}") == prose.strip()
    assert html_text.main_text(f"<article><p>{prose}</p>{part}<p>{prose}</p></article>") == (prose * 2).strip()


def test_sections_may_be_named_after_their_subject():
    prose = "A long sentence, with commas, that goes on for a while."
    page = f'<article><p>{prose}</p><section id="search"><h2>Search</h2><p>{prose}</p></section></article>'
    assert html_text.main_text(page) == f"{prose} Search {prose}"
    assert html_text.main_text(page.replace('id="search"', 'id="comments"')) == prose


@pytest.mark.parametrize("page", ["<a " * 300_000, "<!" * 500_000, "<div>" * 50_000 + "</zz>" * 50_000, "<a b='" * 150_000,
                                  "<p>x" + "<script " * 100_000, "<div>" * 90_000])
def test_broken_pages_take_no_longer(page):
    """Made-up broken markup; time that grows with the square of the length would be hours."""
    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 10
