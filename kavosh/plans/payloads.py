"""Jobs over detail payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavosh import schemas
from kavosh import vocabulary as V
from kavosh.operators import attributes, fetches, versions
from kavosh.plans import sql_text as T
from kavosh.session import run_dir
from kavosh.sources import landed
from kavosh.sources.tables import read_table, table_path
from kavosh.sources.versioned import compact


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detail_payloads")


def read_details(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_details(_payloads(spark, root))


def flatten_attributes(spark: SparkSession, root: str) -> DataFrame:
    return attributes.flatten_attributes(_payloads(spark, root))


def parse_numbers(spark: SparkSession, root: str) -> DataFrame:
    return attributes.parse_numbers(_payloads(spark, root))


def pivot_core_fields(spark: SparkSession, root: str) -> DataFrame:
    return attributes.pivot_core_fields(_payloads(spark, root))


def amenity_flags(spark: SparkSession, root: str) -> DataFrame:
    return attributes.amenity_flags(_payloads(spark, root))


def feature_values(spark: SparkSession, root: str) -> DataFrame:
    return attributes.feature_values(_payloads(spark, root))


def modal_details(spark: SparkSession, root: str) -> DataFrame:
    return attributes.modal_details(_payloads(spark, root))


def fill_values(spark: SparkSession, root: str) -> DataFrame:
    return attributes.fill_values(_payloads(spark, root))


def listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each listing's details, with the time it was valid."""
    return versions.listing_versions(_payloads(spark, root))


def compact_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The landed payload files merged into a new version without copies."""
    return compact(spark, table_path(root, "detail_payloads"), schemas.DETAIL_PAYLOADS, run_dir(spark, "payloads"))


# All payload rows, copies once.
DISTINCT_PAYLOADS_SQL = "SELECT DISTINCT token, status, body, fetched_at FROM detail_payloads"


# A fetch holds a payload: status 200 and a JSON object body with a member.
_GOOD_FETCH = ("(coalesce(status = 200, false) AND CASE WHEN coalesce(json_valid(body), false) "
               "THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 ELSE false END)")

# Each payload fetch: whether it holds a payload, its section and widget counts.
PAYLOAD_SHAPE_SQL = f"""
WITH checked AS (SELECT token, fetched_at, CASE WHEN {_GOOD_FETCH} THEN body END AS ok_body
                 FROM detail_payloads)
SELECT token, fetched_at, ok_body IS NOT NULL AS has_payload,
       CASE WHEN json_type(ok_body, '$.sections') = 'ARRAY'
            THEN CAST(json_array_length(ok_body, '$.sections') AS INTEGER) END AS n_sections,
       CASE WHEN ok_body IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(
            json_extract(ok_body, '$.sections[*].widgets'),
            lambda w: CASE WHEN json_type(w) = 'ARRAY' THEN json_array_length(w) ELSE 0 END)), 0) AS INTEGER)
       END AS n_widgets
FROM checked
"""

# Newest good fetch per token (ties: greatest body) with fetch counts.
LATEST_GOOD_FETCH_SQL = f"""
WITH marked AS (SELECT token, fetched_at, body, {_GOOD_FETCH} AS good FROM detail_payloads),
counts AS (SELECT token, count(*) AS fetches, sum(CAST(good AS BIGINT)) AS good_fetches
           FROM marked GROUP BY token),
ranked AS (SELECT token, fetched_at, body,
                  row_number() OVER (PARTITION BY token ORDER BY fetched_at DESC, body DESC) AS rn
           FROM marked WHERE good)
SELECT r.token, r.fetched_at, r.body, c.fetches, c.good_fetches
FROM ranked r JOIN counts c USING (token) WHERE r.rn = 1
"""

# Daily fetch health: payloads, rate limits, not found, other failures, tokens.
DAILY_FETCH_HEALTH_SQL = f"""
WITH marked AS (SELECT token, status, CAST(fetched_at AS DATE) AS day, {_GOOD_FETCH} AS good
                FROM detail_payloads)
SELECT day, count(*) AS fetches, sum(CAST(good AS BIGINT)) AS ok,
       sum(CAST(coalesce(status = 429, false) AS BIGINT)) AS rate_limited,
       sum(CAST(coalesce(status = 404, false) AS BIGINT)) AS not_found,
       count(*) - sum(CAST(good AS BIGINT)) - sum(CAST(coalesce(status = 429, false) AS BIGINT))
         - sum(CAST(coalesce(status = 404, false) AS BIGINT)) AS other_failed,
       count(DISTINCT token) AS distinct_tokens
FROM marked GROUP BY day
"""


def _text(doc: str, path: str) -> str:
    return f"coalesce(json_extract_string({doc}, '{path}'), '')"


def _truthy(doc: str) -> str:
    """JSON truthiness of a feature's 'available' member."""
    kind = f"json_type({doc}, '$.available')"
    return (f"CASE WHEN {kind} = 'BOOLEAN' THEN json_extract_string({doc}, '$.available') = 'true' "
            f"WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '$.available') AS DOUBLE) <> 0 "
            f"WHEN {kind} = 'VARCHAR' THEN lower(json_extract_string({doc}, '$.available')) "
            f"IN ('true', '1', 'yes', '{V.YES}') ELSE false END")


def _items(doc: str, path: str) -> str:
    """Elements of an array member (nothing when the member is not an array)."""
    return f"json_each(CASE WHEN json_type({doc}, '{path}') = 'ARRAY' THEN {doc} END, '{path}')"


# Each fetch with a payload, numbered, and its attributes in payload order:
# GROUP_INFO_ROW items ('info'), UNEXPANDABLE_ROW ('row'), GROUP_FEATURE_ROW
# items ('feature') followed by the widget's modal rows and features.
_FLAT = f"""
fetches AS (
  SELECT row_number() OVER () AS rid, token, fetched_at, body FROM detail_payloads WHERE {_GOOD_FETCH}),
sections AS (SELECT rid, CAST(s.key AS INTEGER) AS si, s.value AS sec FROM fetches, {_items('body', '$.sections')} AS s),
widgets AS (
  SELECT rid, si, CAST(w.key AS INTEGER) AS wi, w.value AS w, json_extract_string(w.value, '$.widget_type') AS kind
  FROM sections, {_items('sec', '$.widgets')} AS w),
attrs AS (
  SELECT rid, si, wi, 0 AS part, CAST(i.key AS INTEGER) AS ii, 'info' AS origin,
         {_text('i.value', '$.title')} AS title, {_text('i.value', '$.value')} AS value,
         CAST(NULL AS BOOLEAN) AS available, CAST(NULL AS VARCHAR) AS icon
  FROM widgets, {_items('w', '$.data.items')} AS i WHERE kind = 'GROUP_INFO_ROW'
  UNION ALL
  SELECT rid, si, wi, 0, 0, 'row', {_text('w', '$.data.title')}, {_text('w', '$.data.value')}, NULL, NULL
  FROM widgets WHERE kind = 'UNEXPANDABLE_ROW'
  UNION ALL
  SELECT rid, si, wi, 0, CAST(i.key AS INTEGER), 'feature', {T.strip(_text('i.value', '$.title'))}, NULL,
         {_truthy('i.value')}, {_text('i.value', '$.icon.icon_name')}
  FROM widgets, {_items('w', '$.data.items')} AS i WHERE kind = 'GROUP_FEATURE_ROW'
  UNION ALL
  SELECT rid, si, wi, 1, CAST(m.key AS INTEGER),
         CASE json_extract_string(m.value, '$.widget_type') WHEN 'UNEXPANDABLE_ROW' THEN 'modal_row'
              ELSE 'modal_feature' END,
         CASE json_extract_string(m.value, '$.widget_type') WHEN 'UNEXPANDABLE_ROW'
              THEN {_text('m.value', '$.data.title')} ELSE {T.strip(_text('m.value', '$.data.title'))} END,
         CASE json_extract_string(m.value, '$.widget_type') WHEN 'UNEXPANDABLE_ROW'
              THEN {_text('m.value', '$.data.value')} END,
         CASE json_extract_string(m.value, '$.widget_type') WHEN 'UNEXPANDABLE_ROW' THEN NULL ELSE true END,
         CASE json_extract_string(m.value, '$.widget_type') WHEN 'UNEXPANDABLE_ROW'
              THEN NULL ELSE {_text('m.value', '$.data.icon.icon_name')} END
  FROM widgets, {_items('w', '$.data.action.payload.modal_page.widget_list')} AS m
  WHERE kind = 'GROUP_FEATURE_ROW' AND json_extract_string(w, '$.data.action.type') = 'LOAD_MODAL_PAGE'
    AND json_extract_string(m.value, '$.widget_type') IN ('UNEXPANDABLE_ROW', 'FEATURE_ROW')),
flat AS (
  SELECT rid, CAST(row_number() OVER (PARTITION BY rid ORDER BY si, wi, part, ii) - 1 AS INTEGER) AS pos,
         origin, title, value, available, icon
  FROM attrs)"""

# The ordered attribute list of every fetch with a payload.
FLAT_ATTRIBUTES_SQL = f"""
WITH {_FLAT}
SELECT f.token, f.fetched_at, a.pos, a.origin, a.title, a.value, a.available, a.icon
FROM flat a JOIN fetches f USING (rid)
"""

# Every distinct value text of info, row and modal-row attributes as a number.
VALUE_NUMBERS_SQL = f"""
WITH {_FLAT}
SELECT value, {T.number('value')} AS number
FROM (SELECT DISTINCT value FROM flat WHERE origin IN ('info', 'row', 'modal_row'))
"""


def _last(origin: str, title: str) -> str:
    return f"arg_max(value, pos) FILTER (WHERE origin = '{origin}' AND title = '{title}')"


# Core fields per fetch: the last matching info or row attribute.
_CORE = f"""{_FLAT},
core AS (
  SELECT f.rid, f.token, f.fetched_at, f.body,
         {T.number(_last('info', V.AREA))} AS area,
         {T.number(_last('info', V.LAND_AREA))} AS land_area,
         {T.number(_last('info', V.BUILT))} AS year_built,
         {T.number(_last('info', V.ROOMS))} AS bedrooms,
         {_last('info', V.TYPE)} AS property_type,
         {T.number(_last('row', V.PRICE))} AS price,
         {T.number(_last('row', V.UNIT_PRICE))} AS price_per_meter,
         {_last('row', V.FLOOR)} AS floor_info,
         {T.number(f"arg_min(value, pos) FILTER (WHERE title = '{V.ROOMS}')")} AS first_rooms,
         {T.number(f"arg_min(value, pos) FILTER (WHERE title = '{V.BUILT}')")} AS first_built,
         {T.number(f"arg_min(value, pos) FILTER (WHERE title = '{V.ROOMS}' AND length(value) > 0)")}
           AS first_nonempty_rooms
  FROM fetches f LEFT JOIN flat a USING (rid)
  GROUP BY f.rid, f.token, f.fetched_at, f.body)"""

CORE_FIELDS_SQL = f"""
WITH {_CORE}
SELECT token, fetched_at, area, land_area, year_built, bedrooms, property_type, price, price_per_meter,
       floor_info
FROM core
"""

# Bedrooms and year built after the two fill passes.
FILLED_NUMBERS_SQL = f"""
WITH {_CORE},
pass1 AS (
  SELECT token, fetched_at, first_nonempty_rooms,
         CASE WHEN bedrooms IS NULL OR bedrooms = 0 THEN first_rooms ELSE bedrooms END AS bedrooms,
         CASE WHEN year_built IS NULL OR year_built = 0 THEN first_built ELSE year_built END AS year_built
  FROM core)
SELECT token, fetched_at, coalesce(bedrooms, first_nonempty_rooms) AS bedrooms, year_built FROM pass1
"""

# Amenity flags: a feature item sets the first flag its title names; the last
# item per flag wins; unset flags are false.
_AMENITIES = f"""
tagged AS (
  SELECT rid, pos, available,
         CASE WHEN contains(title, '{V.PARKING}') THEN 'parking'
              WHEN contains(title, '{V.STORAGE}') THEN 'storage'
              WHEN contains(title, '{V.BALCONY}') THEN 'balcony' END AS flag
  FROM flat WHERE origin = 'feature'),
amenities AS (
  SELECT f.rid,
         coalesce(arg_max(t.available, t.pos) FILTER (WHERE t.flag = 'parking'), false) AS has_parking,
         coalesce(arg_max(t.available, t.pos) FILTER (WHERE t.flag = 'storage'), false) AS has_storage,
         coalesce(arg_max(t.available, t.pos) FILTER (WHERE t.flag = 'balcony'), false) AS has_balcony
  FROM fetches f LEFT JOIN tagged t USING (rid) GROUP BY f.rid)"""

AMENITY_FLAGS_SQL = f"""
WITH {_FLAT},{_AMENITIES}
SELECT f.token, f.fetched_at, a.has_parking, a.has_storage, a.has_balcony
FROM fetches f JOIN amenities a USING (rid)
"""

_FEATURE_CASE = " ".join(
    f"WHEN contains(title, '{label}')" + (f" AND icon = '{icon}'" if icon else "") + f" THEN '{col}'"
    for col, label, icon, _ in V.FEATURE_RULES)
_FEATURE_VALUE = " ".join(
    f"WHEN '{col}' THEN {T.strip(f'replace(title, {chr(39)}{label}{chr(39)}, {chr(39)}{chr(39)})')}"
    for col, label, _, _ in V.FEATURE_RULES)

# Feature values: available features and all modal features meet the first
# rule that fits; the value is the title without the label, stripped.
FEATURE_VALUES_SQL = f"""
WITH {_FLAT},
items AS (
  SELECT rid, pos, title, CASE {_FEATURE_CASE} END AS field
  FROM flat WHERE (origin = 'feature' AND available) OR origin = 'modal_feature'),
valued AS (SELECT rid, pos, field, CASE field {_FEATURE_VALUE} END AS value FROM items WHERE field IS NOT NULL)
SELECT f.token, f.fetched_at,
       {", ".join(f"arg_max(v.value, v.pos) FILTER (WHERE v.field = '{col}') AS {col}"
                  for col, _, _, _ in V.FEATURE_RULES)}
FROM fetches f LEFT JOIN valued v USING (rid)
GROUP BY f.rid, f.token, f.fetched_at
"""

# Feature values after the fallback: an empty or missing value takes the
# first available attribute carrying the label and the fallback icon
# (flooring needs TEXTURE here).
FILLED_FEATURES_SQL = f"""
WITH {_FLAT},
items AS (
  SELECT rid, pos, title, CASE {_FEATURE_CASE} END AS field
  FROM flat WHERE (origin = 'feature' AND available) OR origin = 'modal_feature'),
valued AS (SELECT rid, pos, field, CASE field {_FEATURE_VALUE} END AS value FROM items WHERE field IS NOT NULL),
found AS (
  SELECT f.rid, f.token, f.fetched_at,
         {", ".join(f"arg_max(v.value, v.pos) FILTER (WHERE v.field = '{col}') AS {col}"
                    for col, _, _, _ in V.FEATURE_RULES)}
  FROM fetches f LEFT JOIN valued v USING (rid)
  GROUP BY f.rid, f.token, f.fetched_at),
fallback AS (
  SELECT rid,
         {", ".join(f"arg_min({T.strip(f'replace(title, {chr(39)}{label}{chr(39)}, {chr(39)}{chr(39)})')}, pos) "
                    f"FILTER (WHERE coalesce(available, false) AND contains(title, '{label}') "
                    f"AND icon = '{need}') AS {col}"
                    for col, label, _, need in V.FEATURE_RULES)}
  FROM flat GROUP BY rid)
SELECT f.token, f.fetched_at,
       {", ".join(f"CASE WHEN coalesce(f.{col}, '') = '' THEN b.{col} ELSE f.{col} END AS {col}"
                  for col, _, _, _ in V.FEATURE_RULES)}
FROM found f LEFT JOIN fallback b USING (rid)
"""

# Deed, direction and condition from modal rows, last match as is.
MODAL_DETAILS_SQL = f"""
WITH {_FLAT}
SELECT f.token, f.fetched_at,
       {_last('modal_row', V.DEED)} AS title_deed_type,
       {_last('modal_row', V.DIRECTION)} AS building_direction,
       {_last('modal_row', V.CONDITION)} AS renovation_status
FROM fetches f LEFT JOIN flat a USING (rid)
GROUP BY f.rid, f.token, f.fetched_at
"""

# The first fetch of each token and every fetch whose price changed from the
# previous one (identical rows once; order by fetch time, then body).
PRICE_CHANGES_SQL = f"""
WITH {_CORE},
distinct_fetches AS (SELECT DISTINCT token, fetched_at, body, price FROM core),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY fetched_at, body) AS rn,
         lag(price) OVER (PARTITION BY token ORDER BY fetched_at, body) AS prev_price
  FROM distinct_fetches)
SELECT token, fetched_at, price, CASE WHEN rn > 1 THEN prev_price END AS prev_price
FROM ordered WHERE rn = 1 OR price IS DISTINCT FROM prev_price
"""

# The 20 cheapest apartments with parking and two or more bedrooms, each by
# its latest good fetch.
CHEAPEST_APARTMENTS_SQL = f"""
WITH {_CORE},{_AMENITIES},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY fetched_at DESC, body DESC) AS rn FROM core),
chosen AS (
  SELECT l.token, l.price, l.bedrooms
  FROM latest l JOIN amenities a USING (rid)
  WHERE l.rn = 1 AND a.has_parking AND l.bedrooms >= 2 AND l.price IS NOT NULL
    AND (contains({T.strip('l.property_type')}, '{V.APARTMENT}')
         OR contains({T.strip('l.property_type')}, '{V.APARTMENT_ALT}')))
SELECT CAST(row_number() OVER (ORDER BY price, token) AS INTEGER) AS rank, token, price, bedrooms
FROM chosen ORDER BY price, token LIMIT 20
"""


def latest_fetch_per_token(spark: SparkSession, root: str) -> DataFrame:
    return fetches.latest_fetch_per_token(_payloads(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return fetches.price_history(_payloads(spark, root))


def cheapest_apartments_with_parking(spark: SparkSession, root: str) -> DataFrame:
    return fetches.cheapest_apartments_with_parking(_payloads(spark, root))


def fetch_health_daily(spark: SparkSession, root: str) -> DataFrame:
    return fetches.fetch_health_daily(_payloads(spark, root))
