"""Streams equal batch results, across many micro-batches and a restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from kavosh.operators.feed import explode_posts, first_sightings
from kavosh.operators.fetches import latest_fetch_per_token
from kavosh.sources.tables import read_table
from kavosh.streaming import jobs


def split_into_files(df, folder, column, parts):
    """Write ``df`` as ``parts`` files, in reverse time order to make rows late."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(column).desc())))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
        for name in os.listdir(f"{folder}/part{i:03d}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part{i:03d}/{name}", f"{folder}/f{i:03d}.parquet")


def written(spark, out):
    """All rows that a stream's batches wrote."""
    return spark.read.parquet(out)


def test_stream_dedup_equals_batch_with_late_pages_and_restart(spark, odd_root, tmp_path):
    pages = read_table(spark, odd_root, "feed_pages")
    src = str(tmp_path / "src")
    split_into_files(pages, src, "fetched_at", 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = jobs.stream_dedup(spark, f"{src}/*.parquet", out, ck, files_per_batch=1)
    batch = first_sightings(explode_posts(pages)).select("token", "run_id", "page_num", "pos", "sort_date")
    assert sorted(first.collect()) == sorted(batch.collect())
    again = jobs.stream_dedup(spark, f"{src}/*.parquet", out, ck, files_per_batch=1)
    assert sorted(again.collect()) == sorted(first.collect())


def test_stream_dedup_writes_a_token_again_only_for_an_earlier_post(spark, odd_root, tmp_path):
    pages = read_table(spark, odd_root, "feed_pages")
    table = tmp_path / "feed_pages.parquet"  # a table stored as a folder
    table.mkdir()
    split_into_files(pages, str(tmp_path / "src"), "fetched_at", 3)
    for i, name in enumerate(("f003", "f002", "f001", "f003")):  # earliest posts first, one file delivered twice
        (table / f"part-{i}.parquet").write_bytes((tmp_path / "src" / f"{name}.parquet").read_bytes())
        os.utime(table / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    out = str(tmp_path / "out")
    got = jobs.stream_dedup(spark, f"{tmp_path}/feed_pages*.parquet", out, str(tmp_path / "ck"), files_per_batch=1)
    assert written(spark, out).count() == got.count() == explode_posts(pages).select("token").distinct().count()


def test_stream_latest_payloads_equals_batch(spark, odd_root, tmp_path):
    payloads = read_table(spark, odd_root, "detail_payloads")
    src = str(tmp_path / "src")
    split_into_files(payloads, src, "fetched_at", 3)
    got = jobs.stream_latest_payloads(spark, f"{src}/*.parquet", str(tmp_path / "out"), str(tmp_path / "ck"),
                                      files_per_batch=1)
    want = latest_fetch_per_token(payloads)
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_ingest_takes_late_pages_and_ends_where_batch_ingest_does(spark, root, tmp_path):
    from kavosh.operators import index, search, store, suggest
    from kavosh.plans import ingest

    names = ["feed_pages", "seen_tokens", "html_pages", "detail_payloads", "image_blobs",
             "stored_listings", "image_rows"]
    t = {n: read_table(spark, root, n) for n in names}
    land, base = str(tmp_path / "landed"), str(tmp_path / "run")
    late = F.pmod(F.xxhash64("token"), F.lit(3))
    for name in names:
        early = t[name]
        if name == "html_pages":
            early = early.where(late == 0)
        elif name == "detail_payloads":
            early = early.where(late != 1)
        early.coalesce(2).write.parquet(f"{land}/{name}.parquet")
    first = ingest.run_stream_ingest(spark, land, base, files_per_batch=1)
    before = first.count()

    # Most pages and some payloads land after the feed; the stream is restarted.
    t["html_pages"].where(late != 0).coalesce(1).write.mode("append").parquet(f"{land}/html_pages.parquet")
    t["detail_payloads"].where(late == 1).coalesce(1).write.mode("append").parquet(f"{land}/detail_payloads.parquet")
    reports = ingest.run_stream_ingest(spark, land, base, files_per_batch=1)
    whole = ingest.ingest(*[t[n] for n in ("feed_pages", "seen_tokens", "html_pages", "detail_payloads", "image_blobs",
                                           "stored_listings", "image_rows")], str(tmp_path / "batch"))
    assert before < reports.count()
    assert sorted(reports.collect()) == sorted(whole["report"].collect())

    # The state merged from the deltas is what one batch ingest leaves
    # (creation and update times aside: each micro-batch stamps its own).
    views = ingest.delta_views(spark, f"{base}/deltas", 99, t["seen_tokens"], t["stored_listings"], t["image_rows"])

    def rows(df, drop):
        return sorted(df.drop(*drop).collect(), key=str)

    assert rows(views["store"], ["created_at", "updated_at"]) == rows(whole["store"], ["created_at", "updated_at"])
    assert rows(views["seen"], ["seen_at"]) == rows(whole["seen_tokens"], ["seen_at"])
    assert rows(views["image_rows"], ["created_at"]) == rows(whole["image_rows"], ["created_at"])

    # Searching the index that all batches share equals searching a rebuilt one.
    ingested = views["store"].join(reports.where("normalised").select(
        F.col("token").alias("external_id")), "external_id", "left_semi")
    docs = store.search_documents(ingested)
    post = search.postings(docs)
    queries = read_table(spark, root, "search_queries")
    shared = index.read_index(spark, f"{base}/search")
    found = search.search_listings(queries, shared["docs"], shared["postings"], shared["stats"])
    assert sorted(found.collect()) == sorted(
        search.search_listings(queries, docs, post, search.corpus_stats(post)).collect())
    assert shared["suggestions"].count() == suggest.build_suggestions(docs, None).count()

    # Restarting from the checkpoint takes no file twice: nothing changes.
    again = ingest.run_stream_ingest(spark, land, base, files_per_batch=1)
    assert sorted(again.collect()) == sorted(reports.collect())


def test_batch_ingest_takes_up_waiting_tokens(spark, root, tmp_path):
    from kavosh.plans import ingest

    t = {n: read_table(spark, root, n) for n in ("feed_pages", "seen_tokens", "html_pages", "detail_payloads")}
    first = ingest.extract_new(t["feed_pages"], t["seen_tokens"], t["html_pages"].limit(0), t["detail_payloads"],
                               str(tmp_path / "first"))
    assert first["extracted"].count() == 0 and first["waiting"].count() == first["new_tokens"].count() > 0
    second = ingest.extract_new(t["feed_pages"], first["seen_tokens"], t["html_pages"], t["detail_payloads"],
                                str(tmp_path / "second"), waiting=first["waiting"])
    once = ingest.extract_new(t["feed_pages"], t["seen_tokens"], t["html_pages"], t["detail_payloads"], str(tmp_path / "once"))
    assert second["new_tokens"].count() == 0
    assert sorted(r.external_id for r in second["extracted"].collect()) == sorted(
        r.external_id for r in once["extracted"].collect())


def test_recent_tokens_keep_a_bounded_state(spark, odd_root, tmp_path):
    pages = read_table(spark, odd_root, "feed_pages")
    # Oldest pages first; those of the first file land once more when they are much too late.
    parts = pages.withColumn("_part", F.ntile(12).over(Window.orderBy("fetched_at")))
    for i in range(1, 13):
        split_into_files(parts.where(F.col("_part") == i).drop("_part"), f"{tmp_path}/part{i}", "fetched_at", 1)
        os.makedirs(f"{tmp_path}/landed", exist_ok=True)
        os.rename(f"{tmp_path}/part{i}/f001.parquet", f"{tmp_path}/landed/f{i:03d}.parquet")
    run = {"source": f"{tmp_path}/landed", "out": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/checkpoint",
           "delay": "1 day", "files_per_batch": 1}
    progress = jobs.stream_recent_tokens(spark, **run)
    held = [p["stateOperators"][0]["numRowsTotal"] for p in progress if p["stateOperators"]]
    tokens = {r.token for r in explode_posts(pages).select("token").collect()}
    assert len(held) >= 12 and max(held) < len(tokens) / 2 and held[-1] < max(held)
    assert {r.token for r in written(spark, run["out"]).collect()} == tokens
    rows = written(spark, run["out"]).count()
    split_into_files(parts.where("_part = 1").drop("_part"), f"{tmp_path}/late", "fetched_at", 1)
    os.rename(f"{tmp_path}/late/f001.parquet", f"{tmp_path}/landed/late.parquet")
    jobs.stream_recent_tokens(spark, **run)
    assert written(spark, run["out"]).count() == rows
