"""Rendered detail pages: title, description, images and JSON-LD location.

One UDF parses each page once and returns all four fields; the rest is Spark
expressions.  Only the html column crosses to Python, a hundred pages at a time,
so that the memory of the Python workers doesn't depend on the number of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavosh.functions import html as H
from kavosh.sources.landed import read_pages

# Host marker of the image CDN whose carousel images are kept.
DEFAULT_MARKER = "listcdn"

PAGE_FIELDS = "struct<title: string, description: string, image_urls: array<string>, location: string>"


def _fields_udf(marker: str, location_path=H.LOCATION_PATH):
    path = tuple(location_path)

    def fields(html: str | None) -> tuple:
        return H.page_fields(html, marker, path)

    # Declared nondeterministic, as the optimizer would else copy it into later filters and parse pages twice.
    return F.udf(fields, PAGE_FIELDS, useArrow=False).asNondeterministic()


def page_fields(pages: DataFrame, marker: str = DEFAULT_MARKER, location_path=H.LOCATION_PATH) -> DataFrame:
    """Kept pages (see ``read_pages``) with their four extracted fields.

    ``marker`` picks the carousel images of the listing CDN; ``location_path``
    is where a JSON-LD Product block keeps the raw location.
    """
    kept = read_pages(pages)
    f = _fields_udf(marker, location_path)(F.col("html"))
    return kept.select("token", "fetched_at", "html", f.alias("_f")).select(
        "token", "fetched_at", "html", "_f.title", "_f.description", "_f.image_urls", "_f.location")


def page_titles(pages: DataFrame) -> DataFrame:
    return page_fields(pages).select("token", "fetched_at", "title")


def page_descriptions(pages: DataFrame) -> DataFrame:
    return page_fields(pages).select("token", "fetched_at", "description")


def page_images(pages: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    return page_fields(pages, marker).select("token", "fetched_at", "image_urls")


def page_jsonld(pages: DataFrame, location_path=H.LOCATION_PATH) -> DataFrame:
    return page_fields(pages, location_path=location_path).select("token", "fetched_at", "location")
