"""kavosh: Spark jobs for real-estate listing data.

Landed classifieds responses (feed pages, rendered detail pages, detail
payloads, image bytes) become typed listing tables, an image manifest, a
listing store, BM25 search postings and typeahead suggestions.  Every job is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__all__ = ["vocabulary", "schemas"]
