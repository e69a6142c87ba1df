"""The store keeps every field of a listing, and takes listings whose page never landed."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kavosh.operators import normalize, records
from kavosh.operators.feed import explode_posts
from kavosh.operators.index import read_index
from kavosh.plans import ingest
from kavosh.sources.landed import read_details, read_pages
from kavosh.sources.tables import read_store, read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def test_all_fields_survive_and_old_snapshots_still_read(spark, odd_root, tmp_path):
    old = read_table(spark, odd_root, "stored_listings")
    listings = normalize.canonical_listings(records.extract_records(
        read_table(spark, odd_root, "html_pages"), read_table(spark, odd_root, "detail_payloads")))
    store = normalize.upsert_listings(old, listings, "2026-01-01")
    mine = store.join(listings.select("external_id"), "external_id", "left_semi")
    assert rows(mine.select(*normalize.LISTING_COLUMNS)) == rows(listings)
    assert mine.where("floor_info IS NOT NULL AND size(attributes) > 0").count() > 0

    # A folder with files from before and after the fields were added.
    old.coalesce(1).write.parquet(f"{tmp_path}/stored_listings.parquet")
    mine.coalesce(1).write.mode("append").parquet(f"{tmp_path}/stored_listings.parquet")
    both = read_store(spark, str(tmp_path))
    assert both.count() == old.count() + mine.count()
    assert rows(both.where("size(attributes) >= 0").select(*mine.columns)) == rows(mine)
    # What is read back can be upserted again without losing anything.
    assert rows(normalize.upsert_listings(store, listings.limit(0), "2026-01-02")) == rows(store)


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_listings_without_pages(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    t = {n: read_table(spark, root, n) for n in ("feed_pages", "html_pages", "detail_payloads", "stored_listings")}
    # Some stored listings are taken out, so that there is something new.
    t["stored_listings"] = t["stored_listings"].where(F.xxhash64("external_id") % 2 == 0)
    kept = {r.token for r in read_pages(t["html_pages"]).select("token").collect()}
    stored = {r.external_id for r in t["stored_listings"].collect()}
    good = {r.token for r in read_details(t["detail_payloads"]).where("has_payload").collect()}
    titles = defaultdict(set)
    for r in explode_posts(t["feed_pages"]).collect():
        if r.title and r.title.strip():
            titles[r.token].add((r.fetched_at, r.run_id, r.page_num, r.pos, r.title.strip()))
    want = {token: max(seen)[-1] for token, seen in titles.items() if token in good - kept - stored}

    done = ingest.ingest_payload_only(*t.values(), str(tmp_path / "run"))
    got = done["listings"].collect()
    assert {r.external_id: r.title for r in got} == want and len(got) == len(want) > 0
    assert done["store"].count() == t["stored_listings"].count() + len(want)
    published = read_index(spark, str(tmp_path / "run/search"))
    assert {r.external_id for r in published["docs"].collect()} == set(want)

    # Once a page lands, it replaces the listing under the same id.
    late = done["listings"].withColumn("title", F.lit("from the page"))
    after = normalize.upsert_listings(done["store"], late, "2026-01-01").where("title = 'from the page'")
    assert rows(after.select("id", "external_id")) == rows(
        done["store"].join(late.select("external_id"), "external_id", "left_semi").select("id", "external_id"))
