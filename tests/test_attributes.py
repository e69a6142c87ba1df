"""Payload decoding and the order-dependent attribute rules."""

import json
from datetime import datetime, timedelta

import pytest

from kavosh import vocabulary as V
from kavosh.operators import attributes as A
from kavosh.operators import fetches
from kavosh.operators import records
from kavosh.sources import landed

SCHEMA = "token string, status int, body string, fetched_at timestamp"
T0 = datetime(2026, 3, 1, 12, 0, 0)


def info(*pairs):
    return {"widget_type": "GROUP_INFO_ROW", "data": {"items": [{"title": t, "value": v} for t, v in pairs]}}


def row(title, value):
    return {"widget_type": "UNEXPANDABLE_ROW", "data": {"title": title, "value": value}}


def features(items, modal=None):
    data = {"items": [{"title": t, "available": a, "icon": {"icon_name": i}} for t, a, i in items]}
    if modal is not None:
        data["action"] = {"type": "LOAD_MODAL_PAGE", "payload": {"modal_page": {"widget_list": modal}}}
    return {"widget_type": "GROUP_FEATURE_ROW", "data": data}


def modal_feature(title, icon):
    return {"widget_type": "FEATURE_ROW", "data": {"title": title, "icon": {"icon_name": icon}}}


def body(*widgets):
    return json.dumps({"sections": [{"widgets": list(widgets)}]}, ensure_ascii=False)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_read_details_flags_bad_bodies(spark):
    # Made-up payload bodies for the test; some are truncated or malformed on purpose.
    rows = [("a", 200, body(row(V.PRICE, "۱")), T0), ("b", 200, '{"sections": [', T0),
            ("c", 200, "{}", T0), ("d", 429, '{"error": 1}', T0), ("e", None, body(), T0),
            ("f", 200, "[1, 2]", T0), ("g", 200, None, T0), ("h", 200, '  {"x": 1}', T0)]
    got = {r.token: (r.has_payload, r.n_sections, r.n_widgets)
           for r in landed.read_details(frame(spark, rows)).collect()}
    assert got == {"a": (True, 1, 1), "b": (False, None, None), "c": (False, None, None),
                   "d": (False, None, None), "e": (False, None, None), "f": (False, None, None),
                   "g": (False, None, None), "h": (True, None, 0)}


def test_flatten_order_origins_and_availability(spark):
    b = body(info((V.AREA, "۸۰"), (None, None)), row(V.PRICE, "۱۰"),
             features([(" " + V.PARKING + "\t", True, "CHECK"), ("x", "YES", None), ("y", 2, "I"),
                       ("z", "2", "I"), ("w", 0.0, "I"), ("v", "بله", "I")],
                      modal=[row(V.DEED, "a"), modal_feature(" " + V.BATH + " ", "WC"),
                             {"widget_type": "OTHER"}]),
             {"widget_type": "UNKNOWN", "data": {"title": "skip"}})
    flat = A.flatten_attributes(frame(spark, [("t", 200, b, T0)])).orderBy("pos").collect()
    got = [(r.pos, r.origin, r.title, r.value, r.available, r.icon) for r in flat]
    assert got == [
        (0, "info", V.AREA, "۸۰", None, None),
        (1, "info", "", "", None, None),
        (2, "row", V.PRICE, "۱۰", None, None),
        (3, "feature", V.PARKING, None, True, "CHECK"),
        (4, "feature", "x", None, True, ""),
        (5, "feature", "y", None, True, "I"),
        (6, "feature", "z", None, False, "I"),
        (7, "feature", "w", None, False, "I"),
        (8, "feature", "v", None, True, "I"),
        (9, "modal_row", V.DEED, "a", None, None),
        (10, "modal_feature", V.BATH, None, True, "WC"),
    ]


def test_pivot_last_match_wins_even_when_null(spark):
    rows = [("a", 200, body(info((V.AREA, "۸۰"), (V.AREA, "۹۰"))), T0),
            ("b", 200, body(info((V.AREA, "۸۰"), (V.AREA, "متن"))), T0),
            ("c", 200, body(info((V.PRICE, "۵")), row(V.FLOOR, "۳ از ۵")), T0)]
    got = {r.token: r for r in A.pivot_core_fields(frame(spark, rows)).collect()}
    assert got["a"].area == 90.0
    assert got["b"].area is None
    assert got["c"].price is None and got["c"].floor_info == "۳ از ۵"


def test_amenity_first_rule_and_modal_ignored(spark):
    b = body(features([(V.PARKING + " و " + V.STORAGE, True, "I")], modal=[modal_feature(V.BALCONY, "I")]))
    r = A.amenity_flags(frame(spark, [("t", 200, b, T0)])).first()
    assert (r.has_parking, r.has_storage, r.has_balcony) == (True, False, False)


def test_feature_values_need_icon(spark):
    b = body(features([(V.HEATING + " شوفاژ", True, "WC"), (V.FLOORING + " سرامیک", True, "ANY"),
                       (V.COOLING + " کولر", False, "SNOWFLAKE")],
                      modal=[modal_feature(V.HOT_WATER + " پکیج", "THERMOMETER")]))
    r = A.feature_values(frame(spark, [("t", 200, b, T0)])).first()
    assert r.heating_system is None
    assert r.floor_material == "سرامیک"
    assert r.cooling_system is None
    assert r.hot_water_system == "پکیج"


def test_fill_values_passes(spark):
    rows = [("a", 200, body(info((V.ROOMS, "۲"), (V.ROOMS, "۰"))), T0),
            ("b", 200, body(row(V.ROOMS, ""), row(V.ROOMS, "۳")), T0),
            ("c", 200, body(info((V.BUILT, "۰")), row(V.BUILT, "۱۳۹۰")), T0)]
    got = {r.token: (r.bedrooms, r.year_built) for r in A.fill_values(frame(spark, rows)).collect()}
    assert got["a"] == (2.0, None)
    assert got["b"] == (3.0, None)
    assert got["c"] == (None, 0.0)


def test_fill_values_keeps_odd_and_repeated_fetches(spark):
    empty = body(info((V.ROOMS, None)), row(V.BUILT, ""))
    rows = [(None, 200, body(info((V.ROOMS, "۰")), row(V.ROOMS, "۴")), None), ("a", 200, empty, T0), ("a", 200, empty, T0),
            ("b", 200, body(), T0), ("c", 404, None, T0), ("d", 200, body(row(V.ROOMS, "x"), info((V.ROOMS, "x"), (V.ROOMS, "۲"))), T0)]
    got = sorted(map(tuple, A.fill_values(frame(spark, rows)).collect()), key=str)
    assert got == sorted([(None, None, 0.0, None), ("a", T0, None, None), ("a", T0, None, None), ("b", T0, None, None),
                          ("d", T0, 2.0, None)], key=str)


def test_fill_values_looks_up_each_core_field_once(spark):
    plan = A.fill_values(frame(spark, []))._jdf.queryExecution().optimizedPlan()
    lookups = [line.count(".origin = info") for line in plan.toString().splitlines()]
    # Reading a text as a number names the text three times; there are two such fields.
    assert sum(lookups) == 6


def test_fill_features_requires_texture_for_flooring(spark):
    b = body(features([(V.FLOORING + " سرامیک", True, "ANY"), (V.FLOORING, True, "TEXTURE")]))
    r = records.fill_features(frame(spark, [("t", 200, b, T0)])).first()
    # The payload rule takes the last flooring item; its value is empty, so
    # the fallback reads the first available TEXTURE item, also empty.
    assert r.floor_material == ""


def test_latest_fetch_and_skew_safe_counts(spark):
    rows = [("t", 200, body(row(V.PRICE, "۱")), T0), ("t", 200, body(row(V.PRICE, "۲")), T0),
            ("t", 429, "{}", datetime(2026, 3, 2)), ("u", 404, "x", T0)]
    got = fetches.latest_fetch_per_token(frame(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert r.body == max(body(row(V.PRICE, "۱")), body(row(V.PRICE, "۲")))
    assert (r.fetches, r.good_fetches) == (3, 2)


def test_price_history_matches_brute_force(spark):
    prices = ["۱", "۱", "۲", None, None, "۲", "۱"]
    rows = []
    for i, p in enumerate(prices):
        b = body(row(V.PRICE, p)) if p is not None else body(row("x", "y"))
        rows.append(("t", 200, b, datetime(2026, 3, 1 + i // 3, i, 0, 0)))
    rows.append(rows[0])  # an exact duplicate fetch
    got = sorted((r.fetched_at, r.price, r.prev_price)
                 for r in fetches.price_history(frame(spark, rows), bucket_seconds=86400).collect())
    seq = sorted({(r[3], r[2]) for r in rows})
    nums = [(ts, A_num(b)) for ts, b in seq]
    expected, prev, first = [], None, True
    for ts, p in nums:
        if first or p != prev:
            expected.append((ts, p, None if first else prev))
        first, prev = False, p
    assert got == expected


def A_num(b):
    data = json.loads(b)
    vals = [w["data"]["value"] for s in data["sections"] for w in s["widgets"]
            if w["widget_type"] == "UNEXPANDABLE_ROW" and w["data"]["title"] == V.PRICE]
    if not vals:
        return None
    return float(vals[-1].translate(str.maketrans("۰۱۲۳۴۵۶۷۸۹", "0123456789")))


def test_cheapest_apartments(spark):
    def listing(price, rooms, ptype, parking=True):
        return body(info((V.ROOMS, rooms), (V.TYPE, ptype)), row(V.PRICE, price),
                    features([(V.PARKING, parking, "I")]))
    rows = [("a", 200, listing("۳۰", "۲", " آپارتمان "), T0),
            ("b", 200, listing("۱۰", "۳", "اپارتمان نوساز"), T0),
            ("c", 200, listing("۵", "۱", "آپارتمان"), T0),
            ("d", 200, listing("۵", "۴", "ویلا"), T0),
            ("e", 200, listing("۲۰", "۲", "آپارتمان", parking=False), T0),
            ("f", 200, listing("۱", "۴", "آپارتمان"), T0),
            ("f", 200, listing("۵۰", "۴", "آپارتمان"), datetime(2026, 4, 1))]
    got = [(r["rank"], r.token, r.price) for r in fetches.cheapest_apartments_with_parking(frame(spark, rows)).collect()]
    assert got == [(1, "b", 10.0), (2, "a", 30.0), (3, "f", 50.0)]


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 86400])
def test_price_history_is_the_same_for_any_bucket_size(spark, bucket_seconds):
    import random

    rnd = random.Random(bucket_seconds)
    rows = []
    for token, n in (("busy", 120), ("calm", 4)):
        for i in range(n):
            # Fetch times collide on purpose (ties broken by body) and leave gaps.
            ts = datetime(2026, 3, 1) + timedelta(seconds=rnd.choice([0, 1, 2, 61, 3700, 90000]) * (i // 3))
            p = rnd.choice(["۱", "۲", "۳", None])
            b = body(row(V.PRICE, p), row("n", str(i))) if p is not None else body(row("n", str(i)))
            rows.append((token, 200, b, ts))
    rows += rows[:5]  # exact duplicate fetches
    def key(r):
        return tuple(str(x) for x in r)

    got = sorted(((r.token, r.fetched_at, r.price, r.prev_price)
                  for r in fetches.price_history(frame(spark, rows), bucket_seconds=bucket_seconds).collect()),
                 key=key)
    expected = []
    for token in ("busy", "calm"):
        seq = sorted({(r[3], r[2]) for r in rows if r[0] == token})
        prev, first = None, True
        for ts, b in seq:
            p = A_num(b)
            if first or p != prev:
                expected.append((token, ts, p, None if first else prev))
            first, prev = False, p
    assert got == sorted(expected, key=key)


def test_an_odd_payload_element_costs_only_itself(spark):
    from datetime import datetime

    from kavosh.operators.attributes import flatten_attributes
    from kavosh.sources.landed import read_details

    # Made-up payloads with elements of the wrong kind.
    items = '{"widget_type":"GROUP_INFO_ROW","data":{"items":["x",{"title":"a","value":"b"},3]}}'
    modal = ('{"widget_type":"GROUP_FEATURE_ROW","data":{"items":[{"title":"f","available":true}],"action":{"type":'
             '"LOAD_MODAL_PAGE","payload":{"modal_page":{"widget_list":[1,{"widget_type":"FEATURE_ROW","data":{"title":"m"}}]}}}}}')
    bodies = {"odd": '{"sections":["s",{"widgets":["w",%s,%s]},{"widgets":5}]}' % (items, modal),
              "junk": '{"sections":[]} tail', "quotes": "{'sections':[]}", "fine": '{"sections":[{"widgets":[%s]}]}' % modal}
    rows = [(k, 200, v, datetime(2024, 1, 1)) for k, v in bodies.items()]
    payloads = spark.createDataFrame(rows, "token string, status int, body string, fetched_at timestamp")
    read = {r.token: (r.has_payload, r.n_sections, r.n_widgets) for r in read_details(payloads).collect()}
    assert read == {"odd": (True, 3, 3), "junk": (False, None, None), "quotes": (False, None, None), "fine": (True, 1, 1)}
    got = [(r.origin, r.title) for r in flatten_attributes(payloads).where("token = 'odd'").orderBy("pos").collect()]
    assert [g for g in got if g[1]] == [("info", "a"), ("feature", "f"), ("modal_feature", "m")]
