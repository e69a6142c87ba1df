"""Declared schemas of the landed tables and the JSON they carry.

Nothing is inferred: JSON bodies are decoded with these schemas, so an odd
body gives nulls and a flag instead of failing the job or changing types.
"""

from __future__ import annotations

FEED_PAGES = "run_id string, page_num int, body string, fetched_at timestamp"
POST_INDEX = "token string, city_id string, category string, lat double, lon double, sort_ts timestamp"
HTML_PAGES = "token string, success boolean, html string, fetched_at timestamp"
DETAIL_PAYLOADS = "token string, status int, body string, fetched_at timestamp"
IMAGE_BLOBS = "source_url string, content binary"
STORED_LISTINGS = (
    "id bigint, external_id string, type string, title string, description string, price double, "
    "area double, bedrooms int, has_parking boolean, has_storage boolean, has_balcony boolean, "
    "location string, created_at timestamp, updated_at timestamp")
# Attribute as kept on a listing record: title, value, availability, icon key.
LISTING_ATTRIBUTE = "struct<title: string, value: string, available: boolean, key: string>"
# Further fields of a canonical listing that the store keeps.  Snapshots from before
# a field existed read as null there.
LISTING_DETAILS = (
    f"property_type string, price_per_meter double, land_area double, year_built int, attributes array<{LISTING_ATTRIBUTE}>, "
    "image_urls array<string>, title_deed_type string, building_direction string, renovation_status string, "
    "floor_material string, bathroom_type string, cooling_system string, heating_system string, "
    "hot_water_system string, floor_info string, investment_score double, market_trend string, "
    "neighborhood_fit_score double, rent_to_price_ratio double, highlight_flags array<string>, "
    "similar_properties array<string>")
IMAGE_ROWS = "property_id bigint, url string, is_featured boolean, sort_order int, created_at timestamp"
SEEN_TOKENS = "token string, seen_at timestamp"
SEARCH_QUERIES = (
    "query_id bigint, query string, price_min bigint, price_max bigint, bedrooms_min int, "
    "has_parking boolean, has_storage boolean, has_balcony boolean, property_type string")
TYPEAHEAD_QUERIES = "query_id bigint, query string, context string, max_results int"

TABLES = {
    "feed_pages": FEED_PAGES,
    "post_index": POST_INDEX,
    "html_pages": HTML_PAGES,
    "detail_payloads": DETAIL_PAYLOADS,
    "image_blobs": IMAGE_BLOBS,
    "stored_listings": STORED_LISTINGS,
    "image_rows": IMAGE_ROWS,
    "seen_tokens": SEEN_TOKENS,
    "search_queries": SEARCH_QUERIES,
    "typeahead_queries": TYPEAHEAD_QUERIES,
}

# Name of the field that receives the raw text of a body that is not JSON.
CORRUPT = "_corrupt"

# A feed response body: the widget list, each post carrying its token, title
# and an opaque sort cursor.  The token keeps its JSON kind, as only strings
# are tokens.
FEED_WIDGET = (
    "widget_type: string, "
    "data: struct<action: struct<payload: struct<token: variant, web_info: struct<title: string>>>>, "
    "action_log: struct<server_side_info: struct<info: struct<sort_date: string>>>")
FEED_BODY = f"list_widgets: array<struct<{FEED_WIDGET}>>"

# A detail payload body: sections of widgets tagged by widget_type.  The
# feature flag 'available' is kept as a variant so that JSON true, numbers and
# strings can each be judged by their own kind.
_ICON = "icon: struct<icon_name: string>"
DETAIL_ITEM = f"title: string, value: string, available: variant, {_ICON}"
MODAL_WIDGET = f"widget_type: string, data: struct<title: string, value: string, {_ICON}>"
DETAIL_WIDGET = (
    "widget_type: string, "
    f"data: struct<title: string, value: string, items: array<struct<{DETAIL_ITEM}>>, "
    f"action: struct<type: string, payload: struct<modal_page: struct<widget_list: array<struct<{MODAL_WIDGET}>>>>>>")
DETAIL_BODY = f"sections: array<struct<widgets: array<struct<{DETAIL_WIDGET}>>>>"

# One flattened attribute, in payload order.
ATTRIBUTE = "struct<origin: string, title: string, value: string, available: boolean, icon: string>"
ATTRIBUTES = f"array<{ATTRIBUTE}>"
