"""Feed pages and the site's post index: posts, dedup, paging, scope, counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavosh.functions.ranking import rank_top
from kavosh.functions.text import blank_to_null
from kavosh.functions.times import utc_day
from kavosh.session import stage
from kavosh.sources.landed import decode_feed

# Default crawl scope: the capital's city id, residential sales and a box
# around it (inclusive bounds).
DEFAULT_CITY = "1"
DEFAULT_CATEGORY = "residential-sell"
DEFAULT_LAT = (35.56, 35.84)
DEFAULT_LON = (51.1, 51.61)

# Pages a crawl run visits at most.
MAX_PAGES = 5


def slug_of(title: Column, token: Column) -> Column:
    """URL slug of a post: its title (or 'property-<token>'), spaces to '-',
    percent-encoded as UTF-8 keeping letters, digits and ``_.-~/``."""
    raw = F.replace(F.coalesce(title, F.concat(F.lit("property-"), token)), F.lit(" "), F.lit("-"))
    enc = F.url_encode(raw)
    # url_encode leaves '*' and escapes '~' and '/'; the slug does the opposite.
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def post_token(widget: Column) -> Column:
    """The token of a POST_ROW widget; null for other widgets and without a non-empty string token."""
    raw = widget["data"]["action"]["payload"]["token"]
    token = F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))
    return F.when((widget["widget_type"] == "POST_ROW") & (F.length(token) > 0), token)


def explode_posts(pages: DataFrame) -> DataFrame:
    """Every POST_ROW widget with a non-empty token on parseable feed pages."""
    df = decode_feed(pages).where(F.col("status") == "ok")
    posts = df.select("run_id", "page_num", "fetched_at", F.posexplode("widgets").alias("pos", "w"))
    return posts.where(post_token(F.col("w")).isNotNull()).select(
        "run_id", "page_num", "fetched_at", F.col("pos").cast("int").alias("pos"),
        post_token(F.col("w")).alias("token"),
        F.col("w.data.action.payload.web_info.title").alias("title"),
        F.col("w.action_log.server_side_info.info.sort_date").alias("sort_date"))


def with_slug(posts: DataFrame) -> DataFrame:
    return posts.withColumn("slug", slug_of(F.col("title"), F.col("token")))


def first_sightings(posts: DataFrame) -> DataFrame:
    """One row per token: the post first by (fetched_at, run_id, page_num, pos).

    A single aggregation with ``min(struct)``; partial aggregation reduces a
    token repeated on many pages before the shuffle.
    """
    best = posts.groupBy("token").agg(
        F.min(F.struct("fetched_at", "run_id", "page_num", "pos", "title", "sort_date")).alias("_p"))
    return best.select("token", "_p.run_id", "_p.page_num", "_p.pos", "_p.title", "_p.sort_date",
                       "_p.fetched_at")


def unseen_posts(posts: DataFrame, seen: DataFrame) -> DataFrame:
    """First sighting of every token in ``posts`` not already in the seen set.

    Posts are reduced to one row per token and written, so the feed is parsed
    once and the anti join works on one row per token.
    """
    first = stage(first_sightings(posts), "first-sightings")
    # The seen set is cut down to this batch's tokens first (a semi join the
    # batch side can be broadcast into), so it is scanned but not shuffled.
    known = seen.select("token").join(first.select("token"), "token", "left_semi")
    fresh = first.join(known, "token", "left_anti")
    return fresh.select("token", "run_id", "page_num", "pos", "title", "sort_date")


def latest_titles(pages: DataFrame) -> DataFrame:
    """Each posted token's newest title that isn't blank, stripped."""
    titled = explode_posts(pages).withColumn("title", blank_to_null(F.col("title"))).where("title IS NOT NULL")
    newest = F.max(F.struct("fetched_at", "run_id", "page_num", "pos", "title"))
    return titled.groupBy("token").agg(newest["title"].alias("title"))


def unseen_tokens(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """First sighting of every post token not already in the seen set."""
    return unseen_posts(explode_posts(pages), seen)


def extend_seen(seen: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """The seen set with new tokens added, stamped ``as_of``."""
    added = new.select("token", F.lit(as_of).cast("timestamp").alias("seen_at"))
    return seen.select("token", "seen_at").unionByName(added)


def update_seen_tokens(pages: DataFrame, seen: DataFrame, as_of) -> DataFrame:
    """The seen set extended by this batch's new tokens, stamped ``as_of``."""
    return extend_seen(seen, unseen_tokens(pages, seen), as_of)


def page_cursors(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Replay each run's paging: the cursor handed on after each page and the stop.

    Repeated rows of a page use the earliest fetch.  A page with posts sets the
    cursor to its last post's sort_date, or to null if that is missing.  A page
    without posts sets it to its last widget's sort_date, and keeps the earlier
    cursor if that is missing; so does a bad page.  A run stops after a bad
    page, without a cursor, at a gap in page numbers, or after ``max_pages``.
    Windows are per run over at most ``max_pages`` rows.
    """
    first = (pages.where(F.col("page_num").between(1, max_pages))
                  .groupBy("run_id", "page_num")
                  .agg(F.min(F.struct("fetched_at", "body")).alias("_f"))
                  .select("run_id", "page_num", "_f.fetched_at", "_f.body"))
    df = decode_feed(first)
    bad = F.col("status") != "ok"
    posts = F.filter("widgets", lambda w: F.coalesce(w["widget_type"] == "POST_ROW", F.lit(False)))
    last = F.coalesce(F.try_element_at(posts, F.lit(-1)), F.try_element_at("widgets", F.lit(-1)))
    date = last["action_log"]["server_side_info"]["info"]["sort_date"]
    date = F.when(F.length(date) > 0, date)
    sets = ~bad & ((F.size(posts) > 0) | date.isNotNull())
    w = Window.partitionBy("run_id").orderBy("page_num")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (df.select("run_id", "page_num", bad.alias("_bad"), F.when(sets, F.struct(date.alias("date"))).alias("_set"))
            .withColumn("cursor", F.last("_set", ignorenulls=True).over(upto)["date"])
            .withColumn("_ends", F.col("_bad") | F.col("cursor").isNull() | (F.col("page_num") >= max_pages))
            .withColumn("_contig", F.col("page_num") == F.row_number().over(w))
            .withColumn("_stopped", F.coalesce(F.max("_ends").over(before), F.lit(False)))
            .withColumn("_next", F.lead("page_num").over(w)))
    visited = df.where(F.col("_contig") & ~F.col("_stopped"))
    stop = F.col("_ends") | F.col("_next").isNull() | (F.col("_next") != F.col("page_num") + 1)
    return visited.select("run_id", "page_num", "cursor", stop.alias("stop"))


def page_after(index: DataFrame, cursor_ts=None, cursor_token: str | None = None, n: int = 24) -> DataFrame:
    """One keyset page of the post index, newest first, strictly after a cursor."""
    df = index.where(F.col("sort_ts").isNotNull())
    if cursor_ts is not None:
        ts = F.lit(cursor_ts).cast("timestamp")
        after = F.col("sort_ts") < ts
        if cursor_token is not None:
            after = after | ((F.col("sort_ts") == ts) & (F.col("token") > F.lit(cursor_token)))
        df = df.where(after)
    # Rows tied on (sort_ts, token) are ordered by their other columns, so a
    # page is the same on every run.
    order = [("sort_ts", False), ("token", True), ("city_id", True), ("category", True), ("lat", True),
             ("lon", True)]
    return rank_top(df.select("token", "city_id", "category", "lat", "lon", "sort_ts"), order, n)


def scope_filter(city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY,
                 lat=DEFAULT_LAT, lon=DEFAULT_LON) -> Column:
    """The crawl scope as a predicate (null when a tested column is null).

    Used bare in a filter, where null fails the row, it is pushed into the
    Parquet scan; as a flag, wrap it in ``coalesce(.., false)``.
    """
    return ((F.col("city_id") == city) & (F.col("category") == category)
            & F.col("lat").between(lat[0], lat[1]) & F.col("lon").between(lon[0], lon[1]))


def scope_listings(index: DataFrame, city: str = DEFAULT_CITY, category: str = DEFAULT_CATEGORY,
                   lat=DEFAULT_LAT, lon=DEFAULT_LON) -> DataFrame:
    """Indexed posts inside one city, category and box; a pushed-down filter."""
    return index.where(scope_filter(city, category, lat, lon))


def run_summary(pages: DataFrame) -> DataFrame:
    """Per crawl run: pages, bad pages, widgets, posts, distinct tokens, last page.

    A page becomes one row per post, or a single row without any; its first row
    also carries the page's own counts.  So one pass over the feed gives both.
    """
    tokens = F.array_compact(F.transform("widgets", post_token))
    rows = decode_feed(pages).select("run_id", "page_num", "status", F.size("widgets").alias("_size"),
                                     F.posexplode_outer(tokens).alias("_pos", "token"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    ok = F.col("status") == "ok"
    by_token = rows.groupBy("run_id", "token").agg(
        F.count_if(first).alias("pages"), F.count_if(first & ~ok).alias("bad_pages"),
        F.sum(F.when(first & ok, F.col("_size")).otherwise(0)).alias("widgets"),
        F.count("token").alias("posts"), F.max("page_num").alias("last_page"))
    return by_token.groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in ("pages", "bad_pages", "widgets", "posts")],
        F.count("token").alias("distinct_tokens"), F.max("last_page").alias("last_page"))


def distinct_tokens_per_day(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC landing day with posts: exact posts and an HLL++ distinct-token estimate."""
    posts = explode_posts(pages).withColumn("day", utc_day("fetched_at"))
    agg = posts.groupBy("day").agg(F.count(F.lit(1)).alias("posts"),
                                   F.approx_count_distinct("token", rsd).alias("_approx"))
    return agg.select("day", "posts", F.least("_approx", "posts").cast("long").alias("approx_tokens"))


def new_posts_per_day(index: DataFrame) -> DataFrame:
    """Per UTC day: tokens first seen that day (overall and in scope) and bumps."""
    df = index.withColumn("_in", F.coalesce(scope_filter(), F.lit(False)))
    first = (df.groupBy("token").agg(F.min(F.struct("sort_ts", (~F.col("_in")).alias("_out"))).alias("_f"))
               .select(utc_day("_f.sort_ts").alias("day"), (~F.col("_f._out")).alias("_in")))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_posts"),
                                   F.sum(F.col("_in").cast("long")).alias("new_in_scope"))
    rows = df.groupBy(utc_day("sort_ts").alias("day")).agg(F.count(F.lit(1)).alias("_rows"))
    return (new.join(rows, "day", "left")
               .select("day", "new_posts", "new_in_scope",
                       (F.col("_rows") - F.col("new_posts")).alias("bumps")))
