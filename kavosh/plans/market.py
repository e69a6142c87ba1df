"""Jobs about the market, the crawl backlog and listings that are gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavosh.operators import districts, index, market, nearby, search, store, suggest
from kavosh.session import stage
from kavosh.sources.tables import newest, read_table


def waiting_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Crawl backlog: posted listings whose page has not landed usably."""
    return market.waiting_tokens(*[read_table(spark, root, t) for t in ("feed_pages", "html_pages", "detail_payloads")])


def retire_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that the site has taken down, which also leave the search tables."""
    stored = read_table(spark, root, "stored_listings")
    gone = stage(market.gone_listings(stored, read_table(spark, root, "detail_payloads")), "gone-listings")
    docs = store.search_documents(stored)
    post = stage(search.postings(docs), "postings")
    tables = index.remove_documents(docs, post, suggest.build_suggestions(docs, newest(stored, "updated_at")),
                                    gone.select("external_id"))
    for name, table in tables.items():
        stage(table, f"search-{name}")
    return gone


def market_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price level of each district and its change."""
    return market.market_trend(read_table(spark, root, "stored_listings"), read_table(spark, root, "detail_payloads"))


def similar_listings(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar listings of every stored listing."""
    return market.similar_listings(read_table(spark, root, "stored_listings"))


def investment_scores(spark: SparkSession, root: str) -> DataFrame:
    """How far each listing is asked below the price that others suggest."""
    return market.investment_scores(read_table(spark, root, "stored_listings"))


def neighborhood_fit_scores(spark: SparkSession, root: str) -> DataFrame:
    """How typical each listing is of its district."""
    return districts.neighborhood_fit_scores(read_table(spark, root, "stored_listings"))


def highlight_flags(spark: SparkSession, root: str) -> DataFrame:
    """What makes each listing stand out in its district."""
    stored, payloads = read_table(spark, root, "stored_listings"), read_table(spark, root, "detail_payloads")
    return districts.highlight_flags(districts.listing_traits(stored, payloads))


def nearby_price_level(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's price per square metre against that of the listings within a kilometre."""
    return nearby.nearby_price_level(read_table(spark, root, "stored_listings"), read_table(spark, root, "post_index"))
