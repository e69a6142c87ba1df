"""Jobs compared with independent SQL over the same tables in DuckDB."""

import datetime
import math

import duckdb
import pytest

from data_folder import data_dir
from kavosh.plans import feeds, listings, payloads, store, streams

CASES = [
    ("read_feed", feeds.read_feed, feeds.FEED_STATUS_SQL),
    ("explode_posts", feeds.explode_posts, feeds.FEED_POSTS_SQL),
    ("unseen_tokens", feeds.unseen_tokens, feeds.UNSEEN_TOKENS_SQL),
    ("update_seen_tokens", feeds.update_seen_tokens, feeds.SEEN_SET_SQL),
    ("run_summary", feeds.run_summary, feeds.RUN_SUMMARY_SQL),
    ("page_cursors", feeds.page_cursors, feeds.PAGE_CURSORS_SQL),
    ("page_after", feeds.page_after, feeds.FIRST_PAGE_SQL),
    ("read_details", payloads.read_details, payloads.PAYLOAD_SHAPE_SQL),
    ("compact_payloads", payloads.compact_payloads, payloads.DISTINCT_PAYLOADS_SQL),
    ("structure_location", store.structure_location, store.STRUCTURED_LOCATION_SQL),
    ("search_documents", store.search_documents, store.SEARCH_DOCUMENTS_SQL),
    ("location_suggestions", store.location_suggestions, store.LOCATION_SUGGESTIONS_SQL),
    ("type_suggestions", store.type_suggestions, store.TYPE_SUGGESTIONS_SQL),
    ("bedroom_suggestions", store.bedroom_suggestions, store.BEDROOM_SUGGESTIONS_SQL),
    ("price_suggestions", store.price_suggestions, store.PRICE_SUGGESTIONS_SQL),
    ("feature_suggestions", store.feature_suggestions, store.FEATURE_SUGGESTIONS_SQL),
    ("scope_listings", feeds.scope_listings, feeds.SCOPED_POSTS_SQL),
    ("new_posts_per_day", feeds.new_posts_per_day, feeds.NEW_POSTS_PER_DAY_SQL),
    ("flatten_attributes", payloads.flatten_attributes, payloads.FLAT_ATTRIBUTES_SQL),
    ("parse_numbers", payloads.parse_numbers, payloads.VALUE_NUMBERS_SQL),
    ("pivot_core_fields", payloads.pivot_core_fields, payloads.CORE_FIELDS_SQL),
    ("amenity_flags", payloads.amenity_flags, payloads.AMENITY_FLAGS_SQL),
    ("feature_values", payloads.feature_values, payloads.FEATURE_VALUES_SQL),
    ("modal_details", payloads.modal_details, payloads.MODAL_DETAILS_SQL),
    ("fill_values", payloads.fill_values, payloads.FILLED_NUMBERS_SQL),
    ("fill_features", listings.fill_features, payloads.FILLED_FEATURES_SQL),
    ("price_history", payloads.price_history, payloads.PRICE_CHANGES_SQL),
    ("cheapest_apartments_with_parking", payloads.cheapest_apartments_with_parking,
     payloads.CHEAPEST_APARTMENTS_SQL),
    ("latest_fetch_per_token", payloads.latest_fetch_per_token, payloads.LATEST_GOOD_FETCH_SQL),
    ("stream_latest_payloads", streams.stream_latest_payloads, payloads.LATEST_GOOD_FETCH_SQL),
    ("stream_dedup", streams.stream_dedup, feeds.FIRST_SIGHTINGS_SQL),
    ("fetch_health_daily", payloads.fetch_health_daily, payloads.DAILY_FETCH_HEALTH_SQL),
    ("word_postings", store.word_postings, store.WORD_POSTINGS_SQL),
    ("prefix_postings", store.prefix_postings, store.PREFIX_POSTINGS_SQL),
    ("corpus_stats", store.corpus_stats, store.CORPUS_STATS_SQL),
    ("score_documents", store.score_documents, store.SCORES_SQL),
    ("filter_documents", store.filter_documents, store.FILTERED_DOCUMENTS_SQL),
    ("search_listings", store.search_listings, store.TOP_LISTINGS_SQL),
    ("search_saved_index", store.search_saved_index, store.TOP_LISTINGS_SQL),
    ("build_suggestions", store.build_suggestions, store.ALL_SUGGESTIONS_SQL),
    ("typeahead", store.typeahead, store.TYPEAHEAD_SQL),
    ("classify_listings", store.classify_listings, store.TYPE_LABELS_SQL),
    ("backfill_stored_type", store.backfill_stored_type, store.STORE_TYPE_BACKFILL_SQL),
    ("store_type_mix", store.store_type_mix, store.TYPE_MIX_SQL),
    ("read_pages", listings.read_pages, listings.KEPT_PAGES_SQL),
]
TABLES = ["feed_pages", "seen_tokens", "post_index", "detail_payloads", "stored_listings", "html_pages",
          "search_queries", "typeahead_queries"]


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = f"{data_dir()}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=key)
    got = sorted((tuple(norm(v) for v in r) for r in job(spark, root).collect()), key=key)
    assert len(got) == len(want)
    assert got == want
