"""Feed decoding, posts, first sightings, paging and the post index."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from kavosh.operators import feed
from kavosh.sources import landed
from kavosh.sources.tables import read_table

SCHEMA = "run_id string, page_num int, body string, fetched_at timestamp"
T0 = datetime(2026, 5, 1)


def post(token, sort_date=None, title=None, kind="POST_ROW"):
    w = {"widget_type": kind, "data": {"action": {"payload": {"token": token}}}}
    if title is not None:
        w["data"]["action"]["payload"]["web_info"] = {"title": title}
    if sort_date is not None:
        w["action_log"] = {"server_side_info": {"info": {"sort_date": sort_date}}}
    return w


def page(*widgets):
    return json.dumps({"list_widgets": list(widgets)})


def test_read_feed_statuses(spark):
    # Made-up feed bodies for the test; some are truncated or malformed on purpose.
    rows = [("r", 1, page(post("a"), post("b"), post("", kind="POST_ROW"), {"widget_type": "post_row"}), T0),
            ("r", 2, '{"list_widgets": [', T0), ("r", 3, None, T0), ("r", 4, "  ", T0),
            ("r", 5, '{"x": 1}', T0), ("r", 6, '{"list_widgets": "no"}', T0), ("r", 7, "[1]", T0)]
    got = {r.page_num: (r.status, r.n_widgets, r.n_posts)
           for r in landed.read_feed(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("ok", 4, 3), 2: ("malformed", None, None), 3: ("malformed", None, None),
                   4: ("malformed", None, None), 5: ("no_widgets", None, None),
                   6: ("no_widgets", None, None), 7: ("malformed", None, None)}


def test_unseen_tokens_first_sighting_and_seen(spark):
    rows = [("r2", 1, page(post("a", "s1"), post("b")), T0 + timedelta(hours=1)),
            ("r1", 2, page(post("x"), post("a", "s2")), T0),
            ("r1", 2, page(post("x"), post("a", "s2")), T0),
            ("r1", 1, page(post("c")), T0)]
    seen = spark.createDataFrame([("c", T0)], "token string, seen_at timestamp")
    got = {r.token: (r.run_id, r.page_num, r.pos, r.sort_date)
           for r in feed.unseen_tokens(spark.createDataFrame(rows, SCHEMA), seen).collect()}
    assert got == {"a": ("r1", 2, 1, "s2"), "x": ("r1", 2, 0, None), "b": ("r2", 1, 1, None)}


def test_update_seen_tokens_is_idempotent(spark):
    pages = spark.createDataFrame([("r", 1, page(post("a"), post("b")), T0)], SCHEMA)
    seen = spark.createDataFrame([("a", T0)], "token string, seen_at timestamp")
    once = feed.update_seen_tokens(pages, seen, T0)
    twice = feed.update_seen_tokens(pages, once, T0)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r.token for r in once.collect()) == ["a", "b"]


def test_page_cursors(spark):
    rows = [
        # run a: page 1 ends on a post with cursor c, page 2 has no widgets,
        # page 3 ends on a post without sort_date, page 4 is never visited.
        ("a", 1, page(post("t1", "c0"), post("t2", "c")), T0),
        ("a", 2, page(), T0),
        ("a", 3, page(post("t3", "d"), post("t4")), T0),
        ("a", 4, page(post("t5", "e")), T0),
        # run b: a gap after page 1.
        ("b", 1, page(post("u", "x")), T0), ("b", 3, page(post("v", "y")), T0),
        # run c: a bad page 2 keeps the cursor and stops; repeated page 1 uses the earliest fetch.
        ("c", 1, page(post("w", "late")), T0 + timedelta(days=1)),
        ("c", 1, page(post("w", "early")), T0),
        ("c", 2, "{", T0),
        # run d: six good pages, the fifth stops.
        *[("d", n, page(post(f"d{n}", f"k{n}")), T0) for n in range(1, 7)],
        # run e: a page of non-post widgets uses the last widget's sort_date.
        ("e", 1, page(post("z", "p1", kind="BANNER"), post("z2", "p2", kind="FILTER")), T0),
        # ... and keeps the cursor if that has none.
        ("e", 2, page(post("z", "p3", kind="BANNER"), post("z2", kind="FILTER")), T0),
        ("e", 3, page(post("y", "p4")), T0),
        # run f: no cursor after page 1.
        ("f", 1, page(), T0), ("f", 2, page(post("x", "q")), T0),
    ]
    got = {(r.run_id, r.page_num): (r.cursor, r.stop)
           for r in feed.page_cursors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("a", 1): ("c", False), ("a", 2): ("c", False), ("a", 3): (None, True),
        ("b", 1): ("x", True),
        ("c", 1): ("early", False), ("c", 2): ("early", True),
        ("d", 1): ("k1", False), ("d", 2): ("k2", False), ("d", 3): ("k3", False),
        ("d", 4): ("k4", False), ("d", 5): ("k5", True),
        ("e", 1): ("p2", False), ("e", 2): ("p2", False), ("e", 3): ("p4", True),
        ("f", 1): (None, True),
    }


def test_page_after_pages_without_gaps(spark, odd_root):
    index = read_table(spark, odd_root, "post_index")
    everything = feed.page_after(index, n=10_000).collect()
    assert [r["rank"] for r in everything] == list(range(1, len(everything) + 1))
    keys, cursor = [], (None, None)
    while True:
        chunk = feed.page_after(index, cursor[0], cursor[1], n=7).collect()
        keys.extend((r.sort_ts, r.token) for r in chunk)
        if len(chunk) < 7:
            break
        cursor = (chunk[-1].sort_ts, chunk[-1].token)
    # Keyset paging visits every (sort_ts, token) once, newest first; exact
    # repeats of the boundary row share its key and are not revisited.
    want = []
    for r in everything:
        if not want or want[-1] != (r.sort_ts, r.token):
            want.append((r.sort_ts, r.token))
    assert list(dict.fromkeys(keys)) == want
    assert want == sorted(want, key=lambda k: (-k[0].timestamp(), k[1]))


def test_run_summary_laws(spark, odd_root):
    rows = feed.run_summary(read_table(spark, odd_root, "feed_pages")).collect()
    assert rows
    for r in rows:
        assert r.distinct_tokens <= r.posts <= r.widgets
        assert r.bad_pages <= r.pages


def test_distinct_tokens_per_day_close_to_exact(spark, root):
    pages = read_table(spark, root, "feed_pages")
    approx = {r.day: (r.posts, r.approx_tokens) for r in feed.distinct_tokens_per_day(pages).collect()}
    posts = feed.explode_posts(pages).withColumn("day", F.to_date("fetched_at"))
    exact = {r.day: (r.n, r.d) for r in posts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("token").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for day, (n, d) in exact.items():
        assert approx[day][0] == n
        assert abs(approx[day][1] - d) <= 0.05 * d and approx[day][1] <= n


def test_scope_is_subset_and_monotone(spark, odd_root):
    index = read_table(spark, odd_root, "post_index")
    narrow = feed.scope_listings(index).count()
    wide = feed.scope_listings(index, lat=(30.0, 40.0), lon=(45.0, 60.0)).count()
    assert narrow <= wide <= index.count()


# Bodies with odd or broken JSON, made up for the test.
ODD_BODIES = {
    '{"list_widgets":["x",{"widget_type":"POST_ROW","data":{"action":{"payload":{"token":"t1"}}}},7,null,[1]]}':
        ("ok", 5, 1, ["t1"]),
    '{"list_widgets":[{"widget_type":"POST_ROW","data":{"action":{"payload":{"token":5}}}}]}': ("ok", 1, 1, []),
    '{"list_widgets":[{"widget_type":"POST_ROW","data":"s"},{"widget_type":"POST_ROW","data":{"action":{"payload":'
    '{"token":"t2","web_info":{"title":"a"}}}}}]}': ("ok", 2, 2, ["t2"]),
    '{"list_widgets":[]} <html>': ("malformed", None, None, []),
    "{'list_widgets':[]}": ("malformed", None, None, []),
    '[{"list_widgets":[]}]': ("malformed", None, None, []),
    '{"list_widgets":{}}': ("no_widgets", None, None, []),
    '{"list_widgets":[],"list_widgets_2":NaN}': ("malformed", None, None, []),
    ' {"list_widgets":[]} ': ("ok", 0, 0, []),
}


def test_an_odd_widget_costs_only_itself(spark):
    from datetime import datetime

    from kavosh.operators.feed import explode_posts
    from kavosh.sources.landed import read_feed

    rows = [(str(i), 1, body, datetime(2024, 1, 1)) for i, body in enumerate(ODD_BODIES)]
    pages = spark.createDataFrame(rows, "run_id string, page_num int, body string, fetched_at timestamp")
    read = {r.run_id: (r.status, r.n_widgets, r.n_posts) for r in read_feed(pages).collect()}
    posts = explode_posts(pages).collect()
    for i, (status, widgets, n_posts, tokens) in enumerate(ODD_BODIES.values()):
        assert read[str(i)] == (status, widgets, n_posts)
        assert [p.token for p in posts if p.run_id == str(i)] == tokens
