"""Jobs from rendered pages and payloads to records, listings and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavosh.operators import images, normalize, pages, quarantine, records
from kavosh.session import run_dir, stage
from kavosh.sources import landed
from kavosh.sources.tables import newest, read_store, read_table


def _pages(spark, root):
    return read_table(spark, root, "html_pages")


def _payloads(spark, root):
    return read_table(spark, root, "detail_payloads")


def _stored(spark, root):
    return read_table(spark, root, "stored_listings")


# Successful, non-empty landed pages.
KEPT_PAGES_SQL = """
SELECT token, html, fetched_at FROM html_pages
WHERE coalesce(success, false) AND html IS NOT NULL AND length(html) > 0
"""


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return landed.read_pages(_pages(spark, root))


def page_titles(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_titles(_pages(spark, root))


def page_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_descriptions(_pages(spark, root))


def page_images(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_images(_pages(spark, root))


def page_jsonld(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_jsonld(_pages(spark, root))


def fill_features(spark: SparkSession, root: str) -> DataFrame:
    return records.fill_features(_payloads(spark, root))


def assemble_records(spark: SparkSession, root: str) -> DataFrame:
    return records.extract_records(_pages(spark, root), _payloads(spark, root))


def quarantine_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rejected pages, written to a quarantine table of their own."""
    return stage(quarantine.quarantine_pages(_pages(spark, root)), "quarantine")


def payload_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of listings known from their payload alone, as their page is missing."""
    return records.payload_only_records(_pages(spark, root), _payloads(spark, root))


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    return normalize.validate_listings(assemble_records(spark, root))


def coerce_listing_fields(spark: SparkSession, root: str) -> DataFrame:
    return normalize.coerce_listing_fields(assemble_records(spark, root))


def resolve_type(spark: SparkSession, root: str) -> DataFrame:
    return normalize.resolve_type(assemble_records(spark, root))


def canonical_listings(spark: SparkSession, root: str) -> DataFrame:
    return normalize.canonical_listings(assemble_records(spark, root))


def export_rows(spark: SparkSession, root: str) -> DataFrame:
    return normalize.export_rows(canonical_listings(spark, root))


def upsert_listings(spark: SparkSession, root: str, as_of=None, on_conflict: str = "replace") -> DataFrame:
    """The store after merging this batch's canonical listings.

    ``as_of`` defaults to the newest page fetch, so reruns are stable."""
    pg = _pages(spark, root)
    stamp = as_of if as_of is not None else newest(pg, "fetched_at")
    listings = stage(canonical_listings(spark, root), "upsert-listings")
    return normalize.upsert_listings(read_store(spark, root), listings, stamp, on_conflict)


def _selected(spark, root):
    return images.select_images(records.latest_pages(_pages(spark, root)))


def select_images(spark: SparkSession, root: str) -> DataFrame:
    return _selected(spark, root)


def resolve_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return images.resolve_listing_ids(_selected(spark, root), _stored(spark, root))


def image_manifest(spark: SparkSession, root: str) -> DataFrame:
    return images.image_manifest(resolve_listing_ids(spark, root)).drop("is_featured")


def _mirrored(spark, root, image_files=None):
    manifest = stage(images.image_manifest(resolve_listing_ids(spark, root)), "image-manifest")
    blobs = landed.read_image_files(spark, image_files, manifest) if image_files else read_table(spark, root, "image_blobs")
    return images.mirror_images(manifest, blobs)


def mirror_images(spark: SparkSession, root: str, image_files: str | None = None) -> DataFrame:
    """Mirrored images; their bytes are stored under their object paths in a new folder.

    The bytes come from the blob table or, if given, from a folder of landed image files.
    """
    return stage(images.write_objects(_mirrored(spark, root, image_files), run_dir(spark, "objects")), "mirrored")


def insert_image_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    existing = read_table(spark, root, "image_rows")
    stamp = as_of if as_of is not None else newest(_pages(spark, root), "fetched_at")
    return stage(images.insert_image_rows(existing, _mirrored(spark, root).drop("content"), stamp), "image-rows")


def image_coverage(spark: SparkSession, root: str) -> DataFrame:
    resolved = stage(resolve_listing_ids(spark, root), "coverage-images")
    manifest = stage(images.image_manifest(resolved), "coverage-manifest")
    mirrored = images.mirror_images(manifest, read_table(spark, root, "image_blobs"))
    return images.image_coverage(_stored(spark, root), resolved, mirrored.drop("content"))
