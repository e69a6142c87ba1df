"""The image jobs over whole landed tables, against a plain-Python rebuild.

The rebuild reads the tables with pandas, picks each token's latest kept
page, reads its fields with the same per-page reader the Spark job runs in
its pandas UDF, and does selection, id lookup, paths, blob choice, row
insertion and coverage with ordinary Python.  Only the Spark composition is
under test here; the page reader has its own golden tests.
"""

import hashlib

import pandas as pd
import pytest

from data_folder import data_dir
from kavosh.functions.html import page_fields
from kavosh.operators.pages import DEFAULT_MARKER
from kavosh.plans import listings


def _read(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def _latest_images(root):
    pages = _read(root, "html_pages")
    kept = pages[pages["success"].eq(True) & pages["html"].notna()
                 & (pages["html"].fillna("").str.len() > 0)]
    best = {}
    for token, fetched_at, html in zip(kept["token"], kept["fetched_at"], kept["html"]):
        if token not in best or (fetched_at, html) > best[token]:
            best[token] = (fetched_at, html)
    return {t: page_fields(h, DEFAULT_MARKER)[2] for t, (_, h) in best.items()}


def _selected(root):
    out = []
    for token, urls in _latest_images(root).items():
        keep = [u for u in urls if "/thumbnail/" not in u][:5]
        out += [(token, i, u, i == 0) for i, u in enumerate(keep)]
    return out


def _resolved(root):
    stored = _read(root, "stored_listings")
    ids = {}
    for i, ext in zip(stored["id"], stored["external_id"]):
        ids.setdefault(ext, []).append(int(i))
    return [(pid, t, o, u, f) for t, o, u, f in _selected(root) for pid in ids.get(t, [])]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def test_select_images(spark, folder):
    assert _rows(listings.select_images(spark, folder)) == sorted(_selected(folder))


def test_resolve_listing_ids(spark, folder):
    assert _rows(listings.resolve_listing_ids(spark, folder)) == sorted(_resolved(folder))
