"""Jobs over feed pages, the post index and the seen-token set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavosh.operators import feed
from kavosh.session import stage
from kavosh.sources import landed
from kavosh.sources.tables import newest, read_table


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_feed(read_table(spark, root, "feed_pages"))


def explode_posts(spark: SparkSession, root: str) -> DataFrame:
    posts = feed.with_slug(feed.explode_posts(read_table(spark, root, "feed_pages")))
    return posts.select("run_id", "page_num", "pos", "token", "title", "sort_date", "slug")


def unseen_tokens(spark: SparkSession, root: str) -> DataFrame:
    """First sightings of new tokens, which are added to a new snapshot of the seen set."""
    pages, seen = read_table(spark, root, "feed_pages"), read_table(spark, root, "seen_tokens")
    new = stage(feed.unseen_tokens(pages, seen), "unseen-tokens")
    stage(feed.extend_seen(seen, new, newest(pages, "fetched_at")), "seen-tokens")
    return new


def update_seen_tokens(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The new seen set.  ``as_of`` defaults to the newest feed fetch time, so
    a rerun over the same tables gives the same table."""
    pages = read_table(spark, root, "feed_pages")
    stamp = as_of if as_of is not None else newest(pages, "fetched_at")
    return stage(feed.update_seen_tokens(pages, read_table(spark, root, "seen_tokens"), stamp), "seen-tokens")


def page_cursors(spark: SparkSession, root: str) -> DataFrame:
    return feed.page_cursors(read_table(spark, root, "feed_pages"))


def page_after(spark: SparkSession, root: str, cursor_ts=None, cursor_token=None, n: int = 24) -> DataFrame:
    return feed.page_after(read_table(spark, root, "post_index"), cursor_ts, cursor_token, n)


# Posts of the post index inside the default crawl scope (standard SQL).
SCOPED_POSTS_SQL = """
SELECT token, city_id, category, lat, lon, sort_ts
FROM post_index
WHERE city_id = '1' AND category = 'residential-sell'
  AND lat BETWEEN 35.56 AND 35.84 AND lon BETWEEN 51.1 AND 51.61
"""

# Tokens first appearing in the post index per day, in scope and overall, and bumps.
NEW_POSTS_PER_DAY_SQL = """
WITH marked AS (
  SELECT token, sort_ts,
         coalesce(city_id = '1' AND category = 'residential-sell'
                  AND lat BETWEEN 35.56 AND 35.84 AND lon BETWEEN 51.1 AND 51.61, false) AS in_scope
  FROM post_index),
firsts AS (SELECT token, min(sort_ts) AS first_ts FROM marked GROUP BY token),
per_token AS (
  SELECT f.token, CAST(f.first_ts AS DATE) AS day, bool_or(m.in_scope) AS in_scope
  FROM firsts f JOIN marked m ON m.token = f.token AND m.sort_ts = f.first_ts
  GROUP BY f.token, f.first_ts),
new AS (SELECT day, count(*) AS new_posts, sum(CAST(in_scope AS BIGINT)) AS new_in_scope
        FROM per_token GROUP BY day),
rows_per_day AS (SELECT CAST(sort_ts AS DATE) AS day, count(*) AS n FROM post_index GROUP BY 1)
SELECT new.day, new.new_posts, new.new_in_scope, r.n - new.new_posts AS bumps
FROM new JOIN rows_per_day r ON r.day = new.day
"""


# Status of a landed feed body: 'malformed' unless it is a JSON object,
# 'no_widgets' unless list_widgets is an array, else 'ok' (DuckDB JSON).
_FEED_STATUS = """CASE WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(body, '$.list_widgets'), '') <> 'ARRAY' THEN 'no_widgets'
            ELSE 'ok' END"""

# Feed rows with their status; the body is kept only on 'ok' pages.
_FEED_CHECKED = f"""
checked AS (
  SELECT run_id, page_num, fetched_at, status, CASE WHEN status = 'ok' THEN body END AS ok_body
  FROM (SELECT run_id, page_num, fetched_at, body, {_FEED_STATUS} AS status FROM feed_pages))"""

# Post widgets of 'ok' pages that carry a non-empty token.
_FEED_POSTS = f"""{_FEED_CHECKED},
widgets AS (
  SELECT c.run_id, c.page_num, c.fetched_at, CAST(w.key AS INTEGER) AS pos, w.value AS w
  FROM checked c, json_each(c.ok_body, '$.list_widgets') AS w),
posts AS (
  SELECT run_id, page_num, fetched_at, pos,
         json_extract_string(w, '$.data.action.payload.token') AS token,
         json_extract_string(w, '$.data.action.payload.web_info.title') AS title,
         json_extract_string(w, '$.action_log.server_side_info.info.sort_date') AS sort_date
  FROM widgets
  WHERE json_extract_string(w, '$.widget_type') = 'POST_ROW'
    AND coalesce(json_extract_string(w, '$.data.action.payload.token'), '') <> '')"""

# Each run's paging replayed: the cursor after every visited page and where
# the run stops (bad page, no cursor, a gap in page numbers, page 5).
PAGE_CURSORS_SQL = f"""
WITH firsts AS (
  SELECT run_id, page_num, body FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_num ORDER BY fetched_at, body NULLS FIRST) AS rn
    FROM feed_pages WHERE page_num BETWEEN 1 AND 5)
  WHERE rn = 1),
checked AS (
  SELECT run_id, page_num, status, CASE WHEN status = 'ok' THEN body END AS ok_body
  FROM (SELECT run_id, page_num, body, {_FEED_STATUS} AS status FROM firsts)),
elems AS (
  SELECT c.run_id, c.page_num, CAST(w.key AS INTEGER) AS i,
         coalesce(json_extract_string(w.value, '$.widget_type') = 'POST_ROW', false) AS is_post,
         nullif(json_extract_string(w.value, '$.action_log.server_side_info.info.sort_date'), '') AS sd
  FROM checked c, json_each(c.ok_body, '$.list_widgets') AS w),
lasts AS (SELECT run_id, page_num, coalesce(max(i) FILTER (WHERE is_post), max(i)) AS li
          FROM elems GROUP BY run_id, page_num),
chosen AS (SELECT e.run_id, e.page_num, e.sd, e.is_post FROM elems e JOIN lasts l USING (run_id, page_num) WHERE e.i = l.li),
marked AS (
  SELECT k.run_id, k.page_num, k.status <> 'ok' AS bad,
         CASE WHEN c.is_post OR c.sd IS NOT NULL THEN coalesce(c.sd, '') END AS sets
  FROM checked k LEFT JOIN chosen c USING (run_id, page_num)),
moved AS (
  SELECT *, nullif(last_value(sets IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY page_num
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS cursor FROM marked),
ended AS (SELECT *, bad OR cursor IS NULL OR page_num >= 5 AS ends FROM moved),
walked AS (
  SELECT *, page_num = row_number() OVER w AS contiguous,
         coalesce(bool_or(ends) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped,
         lead(page_num) OVER w AS next_page
  FROM ended WINDOW w AS (PARTITION BY run_id ORDER BY page_num))
SELECT run_id, page_num, cursor, ends OR next_page IS NULL OR next_page <> page_num + 1 AS stop
FROM walked WHERE contiguous AND NOT stopped
"""

# The first keyset page (24 posts) of the post index, newest first.
FIRST_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sort_ts DESC, token, city_id NULLS FIRST, category NULLS FIRST,
                                        lat NULLS FIRST, lon NULLS FIRST) AS INTEGER) AS rank,
       token, city_id, category, lat, lon, sort_ts
FROM post_index WHERE sort_ts IS NOT NULL
ORDER BY rank LIMIT 24
"""

# Every landed feed response with its status, widget and post counts.
FEED_STATUS_SQL = f"""
WITH {_FEED_CHECKED}
SELECT run_id, page_num, fetched_at, status,
       CAST(json_array_length(ok_body, '$.list_widgets') AS INTEGER) AS n_widgets,
       CAST(len(list_filter(json_extract_string(ok_body, '$.list_widgets[*].widget_type'),
                            lambda t: t = 'POST_ROW')) AS INTEGER) AS n_posts
FROM checked
"""

# Every post widget with its slug: title or 'property-<token>', spaces to
# '-', percent-encoded with '/' kept.
FEED_POSTS_SQL = f"""
WITH {_FEED_POSTS}
SELECT run_id, page_num, pos, token, title, sort_date,
       replace(url_encode(replace(coalesce(title, 'property-' || token), ' ', '-')), '%2F', '/') AS slug
FROM posts
"""

# First sighting of each post token that the seen set does not hold.
UNSEEN_TOKENS_SQL = f"""
WITH {_FEED_POSTS},
fresh AS (SELECT * FROM posts p WHERE NOT EXISTS (SELECT 1 FROM seen_tokens s WHERE s.token = p.token)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY fetched_at, run_id, page_num, pos,
                                                  title NULLS FIRST, sort_date NULLS FIRST) AS rn
  FROM fresh)
SELECT token, run_id, page_num, pos, title, sort_date FROM ranked WHERE rn = 1
"""

# First sighting of every post token, the result of deduplicating the feed.
FIRST_SIGHTINGS_SQL = f"""
WITH {_FEED_POSTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY fetched_at, run_id, page_num, pos,
                                                  title NULLS FIRST, sort_date NULLS FIRST) AS rn
  FROM posts)
SELECT token, run_id, page_num, pos, sort_date FROM ranked WHERE rn = 1
"""

# The seen set plus this batch's new tokens, stamped with the newest fetch.
SEEN_SET_SQL = f"""
WITH {_FEED_POSTS}
SELECT token, seen_at FROM seen_tokens
UNION ALL
SELECT DISTINCT p.token, (SELECT max(fetched_at) FROM feed_pages) AS seen_at
FROM posts p WHERE NOT EXISTS (SELECT 1 FROM seen_tokens s WHERE s.token = p.token)
"""

# Per crawl run: pages, bad pages, widgets, posts, distinct tokens, last page.
RUN_SUMMARY_SQL = f"""
WITH {_FEED_POSTS},
per_run AS (
  SELECT run_id, count(*) AS pages, sum(CAST(status <> 'ok' AS BIGINT)) AS bad_pages,
         coalesce(sum(json_array_length(ok_body, '$.list_widgets')), 0) AS widgets,
         max(page_num) AS last_page
  FROM checked GROUP BY run_id),
post_counts AS (SELECT run_id, count(*) AS posts, count(DISTINCT token) AS distinct_tokens
                FROM posts GROUP BY run_id)
SELECT r.run_id, r.pages, r.bad_pages, CAST(r.widgets AS BIGINT) AS widgets,
       coalesce(c.posts, 0) AS posts, coalesce(c.distinct_tokens, 0) AS distinct_tokens, r.last_page
FROM per_run r LEFT JOIN post_counts c USING (run_id)
"""


def scope_listings(spark: SparkSession, root: str) -> DataFrame:
    return feed.scope_listings(read_table(spark, root, "post_index"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return feed.run_summary(read_table(spark, root, "feed_pages"))


def distinct_tokens_per_day(spark: SparkSession, root: str) -> DataFrame:
    return feed.distinct_tokens_per_day(read_table(spark, root, "feed_pages"))


def new_posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return feed.new_posts_per_day(read_table(spark, root, "post_index"))
