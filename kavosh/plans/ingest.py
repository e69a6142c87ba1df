"""The ingest pipeline: new feed tokens to store, images and search tables.

Every stage's result is written under one run folder and read back, which
cuts lineage (a lost executor recomputes from the last written stage, not
from the raw responses) and keeps the Python page parsing to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh import schemas
from kavosh.operators import feed, images, market, normalize, records, search, store, suggest
from kavosh.operators import index as idx
from kavosh.operators.quarantine import quarantine_pages
from kavosh.session import run_dir, stage
from kavosh.sources.tables import conform, newest, read_store, read_table
from kavosh.streaming.keyed import file_stream


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def archive_records(recs: DataFrame, path: str) -> None:
    """Write records as UTF-8 JSON lines with null fields kept."""
    recs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def extract_new(feed_pages: DataFrame, seen: DataFrame, html_pages: DataFrame, payloads: DataFrame, out: str,
                waiting: DataFrame | None = None) -> dict:
    """New tokens of the feed, their extracted records (archived as JSON) and the new seen set.

    ``waiting`` holds tokens of earlier runs whose page had not landed by then.
    They are taken up here, and those that still lack a page are written to
    ``out``/waiting for the next run.
    """
    new = _save(feed.unseen_tokens(feed_pages, seen), f"{out}/new_tokens")
    new_seen = _save(feed.extend_seen(seen, new, newest(feed_pages, "fetched_at")), f"{out}/seen_tokens")
    tokens = new.select("token")
    if waiting is not None:
        tokens = tokens.unionByName(waiting.select("token")).distinct()
    recs = _extract(tokens, html_pages, payloads, out)
    still = tokens.join(recs.select(F.col("external_id").alias("token")), "token", "left_anti")
    return {"new_tokens": new, "seen_tokens": new_seen, "extracted": recs, "waiting": _save(still, f"{out}/waiting")}


def _extract(tokens: DataFrame, html_pages: DataFrame, payloads: DataFrame, out: str) -> DataFrame:
    recs = _save(records.extract_records(html_pages, payloads, tokens=tokens), f"{out}/extracted")
    archive_records(recs, f"{out}/archive")
    return recs


def ingest(feed_pages: DataFrame, seen: DataFrame, html_pages: DataFrame, payloads: DataFrame, blobs: DataFrame,
           stored: DataFrame, image_rows: DataFrame, out: str, as_of=None, waiting: DataFrame | None = None,
           search_index: str | None = None, batch_id: int = 0) -> dict:
    """Run the whole ingest for one batch of landed responses into ``out``.

    The seen set, the store and the image rows are written as new whole
    snapshots under ``out``.  See ``extract_new`` for ``waiting`` and ``load``
    for the search index.
    """
    stamp = as_of if as_of is not None else newest(feed_pages, "fetched_at")
    ext = extract_new(feed_pages, seen, html_pages, payloads, out, waiting)
    return ext | load(ext["extracted"], html_pages, blobs, stored, image_rows, out, stamp,
                      search_index=search_index, batch_id=batch_id)


def load(recs: DataFrame, html_pages: DataFrame, blobs: DataFrame, stored, image_rows: DataFrame, out: str, stamp,
         deltas: dict | None = None, taken: DataFrame | None = None, search_index: str | None = None,
         batch_id: int = 0) -> dict:
    """Bring extracted records into the store, the image tables and the search tables.

    With ``deltas`` (paths for 'store' and 'image_rows'), only the rows this
    batch adds or replaces are written there, so a long-running stream never
    rewrites the store.  ``stored`` is then a function giving the store rows of
    some keys, and ``taken`` holds all ids in use.  Either way the store is
    only looked up for the batch's tokens.  The documents become batch
    ``batch_id`` of the index in ``search_index``, by default a new one.
    """
    keys = recs.select("external_id")
    _save(quarantine_pages(html_pages.join(keys.withColumnRenamed("external_id", "token"), "token", "left_semi")),
          f"{out}/quarantine")
    listings = _save(normalize.canonical_listings(recs), f"{out}/listings")
    if deltas:
        before, new_store = stored(keys), None
        upserted = _save(normalize.upserted_rows(before, listings, stamp, taken=taken), deltas["store"])
    else:
        before = stored.join(keys, "external_id", "left_semi")
        new_store = _save(normalize.upsert_listings(stored, listings, stamp), f"{out}/stored_listings")
        upserted = new_store.join(listings.select("external_id"), "external_id", "left_semi")
    # Store rows of this batch's tokens after the upsert.
    batch_store = before.join(upserted.select("external_id"), "external_id", "left_anti").unionByName(
        upserted.select(*before.columns))
    selected = images.select_images(recs.select(F.col("external_id").alias("token"), "image_urls"))
    manifest = images.image_manifest(images.resolve_listing_ids(selected, batch_store))
    mirrored = _save(images.write_objects(images.mirror_images(manifest, blobs), f"{out}/objects"), f"{out}/mirrored")
    if deltas:
        new_rows = _save(images.new_image_rows(image_rows, mirrored, stamp), deltas["image_rows"])
    else:
        new_rows = _save(images.insert_image_rows(image_rows, mirrored, stamp), f"{out}/image_rows")
    indexed = idx.index_batch(store.search_documents(upserted), stamp, search_index or f"{out}/search", batch_id)
    report = (recs.select(F.col("external_id").alias("token"), "title")
                  .join(listings.select("external_id", F.lit(True).alias("normalised"))
                        .withColumnRenamed("external_id", "token"), "token", "left")
                  .join(batch_store.select(F.col("external_id").alias("token"), F.col("id").alias("store_id")),
                        "token", "left")
                  .join(mirrored.groupBy("token").agg(F.count(F.lit(1)).alias("images")), "token", "left")
                  .join(indexed["suggestions"].groupBy(F.col("source_id").alias("token"))
                        .agg(F.count(F.lit(1)).alias("suggestions")), "token", "left")
                  .select("token", "title", F.coalesce("normalised", F.lit(False)).alias("normalised"),
                          "store_id", F.coalesce("images", F.lit(0)).cast("long").alias("images"),
                          F.coalesce("suggestions", F.lit(0)).cast("long").alias("suggestions")))
    report = _save(report, deltas["report"] if deltas else f"{out}/report")
    return {"report": report, "store": new_store, "upserted": upserted, "image_rows": new_rows,
            "listings": listings, "docs": indexed["docs"], "suggestions": indexed["suggestions"]}


def ingest_payload_only(feed_pages: DataFrame, html_pages: DataFrame, payloads: DataFrame, stored: DataFrame, out: str,
                        as_of=None, search_index: str | None = None, batch_id: int = 0) -> dict:
    """Store and publish new listings that have a payload but no usable page.

    The title comes from the feed; a listing without one goes on waiting, and
    so do all others for their page, which then replaces what is stored here under the
    same id.  Listings in the store are left alone.  Writes a new store snapshot to ``out`` and
    the documents as batch ``batch_id`` of the search index.
    """
    stamp = as_of if as_of is not None else newest(feed_pages, "fetched_at")
    waiting = market.waiting_tokens(feed_pages, html_pages, payloads).where("has_payload").select("token")
    new = waiting.join(stored.select(F.col("external_id").alias("token")), "token", "left_anti")
    titled = _save(feed.latest_titles(feed_pages).join(new, "token", "left_semi"), f"{out}/titles")
    recs = records.payload_only_records(html_pages, payloads.join(titled, "token", "left_semi")).drop("title")
    recs = (recs.hint("merge").join(titled.withColumnRenamed("token", "external_id"), "external_id")
            .select(*records.RECORD_COLUMNS))
    listings = _save(normalize.canonical_listings(recs), f"{out}/listings")
    new_store = _save(normalize.upsert_listings(stored, listings, stamp, on_conflict="ignore"), f"{out}/stored_listings")
    docs = store.search_documents(new_store.join(listings.select("external_id"), "external_id", "left_semi"))
    return {"listings": listings, "store": new_store} | idx.index_batch(docs, stamp, search_index or f"{out}/search", batch_id)


def ingest_without_pages(spark: SparkSession, root: str) -> DataFrame:
    """New listings known from feed and payload alone, as they are stored and published."""
    done = ingest_payload_only(*[read_table(spark, root, t) for t in ("feed_pages", "html_pages", "detail_payloads")],
                               read_store(spark, root), run_dir(spark, "payload-only"))
    return done["listings"].select("external_id", "title", "property_type", *records.NUMERIC_FIELDS, *records.FLAG_FIELDS)


def _tables(spark, root):
    names = ["feed_pages", "seen_tokens", "html_pages", "detail_payloads", "image_blobs", "image_rows"]
    return {n: read_table(spark, root, n) for n in names} | {"stored_listings": read_store(spark, root)}


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per new token: title, whether it was normalised, store id, images, suggestions."""
    t = _tables(spark, root)
    res = ingest(t["feed_pages"], t["seen_tokens"], t["html_pages"], t["detail_payloads"],
                 t["image_blobs"], t["stored_listings"], t["image_rows"], run_dir(spark, "ingest"))
    return res["report"]


def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Extracted records of the feed's unseen tokens (also archived as JSON)."""
    t = _tables(spark, root)
    return extract_new(t["feed_pages"], t["seen_tokens"], t["html_pages"], t["detail_payloads"],
                       run_dir(spark, "extract"))["extracted"]


def archive_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON lines archived for every extracted record, read back as text."""
    out = run_dir(spark, "archive")
    recs = records.extract_records(read_table(spark, root, "html_pages"), read_table(spark, root, "detail_payloads"))
    archive_records(recs, out)
    return spark.read.text(out).withColumnRenamed("value", "json")


def refresh_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Corpus statistics after re-indexing the listings this batch changed.

    The index starts from the current store; the batch's canonical listings
    are upserted and the changed documents replace their old postings.
    """
    stored = read_table(spark, root, "stored_listings")
    docs = store.search_documents(stored)
    post = stage(search.postings(docs), "postings")
    pages = read_table(spark, root, "html_pages")
    listings = stage(normalize.canonical_listings(
        records.extract_records(pages, read_table(spark, root, "detail_payloads"))), "refresh-listings")
    stamp = newest(pages, "fetched_at")
    # The store rows the batch writes are exactly the documents that change.
    changed = store.search_documents(normalize.upserted_rows(stored, listings, stamp))
    return idx.refresh_search_index(docs, post, changed)["stats"]


def index_documents(spark: SparkSession, root: str) -> DataFrame:
    """The search document (fields and JSON) of every canonical listing from the landed pages."""
    pages = read_table(spark, root, "html_pages")
    listings = normalize.canonical_listings(
        records.extract_records(pages, read_table(spark, root, "detail_payloads")))
    return idx.index_documents(listings, newest(pages, "fetched_at"))


def publish_search_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish documents and suggestions of the store; returns the published documents."""
    stored = read_table(spark, root, "stored_listings")
    docs = store.search_documents(stored)
    stamp = newest(stored, "updated_at")
    res = idx.publish_search_tables(docs, suggest.build_suggestions(docs, stamp), run_dir(spark, "search"))
    return res["docs"]


def stream_ingest(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The ingest as a file stream over the landed responses in ``root``."""
    return run_stream_ingest(spark, root, run_dir(spark, "stream_ingest"), files_per_batch)


def landed_events(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of what lands: feed posts, and the tokens of pages and payloads."""
    posts = feed.explode_posts(file_stream(spark, f"{folder}/feed_pages*.parquet", schemas.FEED_PAGES, files_per_batch))
    events = posts.withColumn("is_post", F.lit(True))
    for name in ("html_pages", "detail_payloads"):
        rows = file_stream(spark, f"{folder}/{name}*.parquet", schemas.TABLES[name], files_per_batch)
        events = events.unionByName(rows.select("token", "fetched_at", F.lit(False).alias("is_post")),
                                    allowMissingColumns=True)
    return events


def run_stream_ingest(spark: SparkSession, folder: str, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream landed responses through the ingest, one micro-batch at a time.

    A token enters the seen set with its first post.  It is ingested once its
    page is there, and again if another page or payload of it lands, in
    whatever order they come; tokens seen before the stream began are left
    alone.  Each micro-batch works against the seen set, store and image rows
    as left by earlier ones: the tables in ``folder`` plus the deltas under
    ``base/deltas/<table>/batch_id=N``.  A batch writes only into folders named
    by its id, so one that is replayed after a restart rewrites the same
    folders; the checkpoint records which files each batch took.  Returns the
    latest report on every token.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        out = f"{base}/batches/batch_id={batch_id}"
        t = _tables(spark, folder)  # read anew, as files land all the time
        landed = _save(batch, f"{out}/landed")
        stamp = newest(landed, "fetched_at")
        views = delta_views(spark, f"{base}/deltas", batch_id, t["seen_tokens"], t["stored_listings"], t["image_rows"])
        paths = {name: f"{base}/deltas/{name}/batch_id={batch_id}" for name in DELTA_TABLES}
        new = feed.unseen_posts(landed.where("is_post").drop("is_post"), views["seen"])
        added = _save(new.select("token", F.lit(stamp).cast("timestamp").alias("seen_at")), paths["seen"])
        arrived = landed.where("NOT is_post").select("token").distinct()
        tokens = added.select("token").union(arrived.join(views["streamed"], "token", "left_semi")).distinct()
        recs = _extract(tokens, t["html_pages"], t["detail_payloads"], out)
        load(recs, t["html_pages"], t["image_blobs"], views["store_for"], views["image_rows"], out, stamp,
             deltas=paths, taken=views["ids"], search_index=f"{base}/search", batch_id=batch_id)

    q = (landed_events(spark, folder, files_per_batch).writeStream.option("checkpointLocation", f"{base}/checkpoint")
         .foreachBatch(run_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    reports = spark.read.parquet(f"{base}/deltas/report")
    columns = [c for c in reports.columns if c not in ("token", "batch_id")]
    return (reports.groupBy("token").agg(F.max_by(F.struct(*columns), "batch_id").alias("_r"))
            .select("token", "_r.*"))


DELTA_TABLES = ["seen", "store", "image_rows", "report"]


def _deltas(spark: SparkSession, path: str, before: int):
    """Rows of delta folders ``path/batch_id=N`` with N < before, or None if there are none."""
    if before == 0 or not _folder_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < before)


def _folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def delta_views(spark: SparkSession, path: str, batch_id: int, seen: DataFrame, stored: DataFrame,
                image_rows: DataFrame) -> dict:
    """The seen set, store and image rows as left by batches before ``batch_id``.

    Seen tokens and image rows only grow, so they are the landed table plus
    every earlier delta.  The store is merged on read: per external id, the
    row of the latest batch that wrote it, else the landed row.  ``store_for``
    gives the merged rows of some keys only, restricting every source to
    those keys before the merge, so a batch never regroups the whole store.
    ``streamed`` holds the tokens that earlier batches saw first, ``ids`` every
    store id in use.
    """
    stored = conform(stored, normalize.STORE_ROW)
    out = {"seen": seen.select("token", "seen_at"), "streamed": seen.select("token").limit(0), "ids": stored.select("id"),
           "image_rows": image_rows.select("property_id", "url", "is_featured", "sort_order", "created_at")}
    d_seen = _deltas(spark, f"{path}/seen", batch_id)
    if d_seen is not None:
        out["seen"] = out["seen"].unionByName(d_seen.select("token", "seen_at"))
        out["streamed"] = d_seen.select("token")
    d_rows = _deltas(spark, f"{path}/image_rows", batch_id)
    if d_rows is not None:
        out["image_rows"] = out["image_rows"].unionByName(d_rows.select(*out["image_rows"].columns))
    d_store = _deltas(spark, f"{path}/store", batch_id)
    if d_store is not None:
        out["ids"] = out["ids"].unionByName(d_store.select("id"))

    def merged(keys: DataFrame | None) -> DataFrame:
        if d_store is None:
            return stored if keys is None else stored.join(keys, "external_id", "left_semi")
        base = stored.withColumn("batch_id", F.lit(-1))
        delta = d_store.select(*stored.columns, F.col("batch_id").cast("int"))
        if keys is not None:
            base = base.join(keys, "external_id", "left_semi")
            delta = delta.join(keys, "external_id", "left_semi")
        cols = [c for c in stored.columns if c != "external_id"]
        best = base.unionByName(delta).groupBy("external_id").agg(
            F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
        return best.select(*[F.col("external_id") if c == "external_id" else F.col(f"_r.{c}").alias(c)
                             for c in stored.columns])

    out["store"] = merged(None)
    out["store_for"] = lambda keys: merged(keys.select("external_id"))
    return out
