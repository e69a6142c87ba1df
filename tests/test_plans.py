"""Physical-plan rules every job keeps, and results that do not depend on partitioning.

Rules: no cartesian product or nested-loop join; a window always has a
partitioning key; Python runs only in the page-field stage (jobs that read
rendered pages).
"""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from kavosh.operators import feed, fetches
from kavosh.plans import feeds, ingest, listings, payloads, store
from kavosh.sources.tables import read_table

# Whole pipelines write tables as they go; their stages are covered by the jobs below.
PIPELINES = {"stream_dedup", "stream_latest_payloads", "stream_ingest", "ingest_batch", "extract_listings",
             "archive_json", "publish_search_tables", "refresh_search_index"}
# Jobs that read rendered pages, where the page-field UDF may run.
PAGE_JOBS = {"page_titles", "page_descriptions", "page_images", "page_jsonld", "quarantine_pages",
             "assemble_records", "validate_listings", "coerce_listing_fields", "resolve_type",
             "canonical_listings", "export_rows", "upsert_listings", "select_images", "resolve_listing_ids",
             "image_manifest", "mirror_images", "insert_image_rows", "image_coverage", "index_documents"}


def _jobs():
    out = []
    for module in (feeds, payloads, listings, store, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and name not in PIPELINES
                    and not name.startswith("_")):
                out.append((name, fn))
    return out


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_rules(spark, root, name, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*", plan):
        assert "SinglePartition" not in window
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan), "a window without a partitioning key"
    if name not in PAGE_JOBS:
        assert "EvalPython" not in plan


@pytest.mark.parametrize("job", [feeds.read_feed, feeds.explode_posts, feeds.run_summary, payloads.read_details,
                                 payloads.flatten_attributes, payloads.parse_numbers, payloads.amenity_flags, listings.fill_features])
def test_each_body_is_decoded_once(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(only,") == 1


@pytest.mark.parametrize("job", [listings.export_rows, listings.resolve_type])
def test_decoded_payloads_are_not_broadcast(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("job", [ingest.index_documents, listings.page_titles, listings.validate_listings,
                                 listings.canonical_listings, listings.assemble_records])
def test_each_page_is_parsed_once_in_small_batches(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, odd_root, parts):
    pages = read_table(spark, odd_root, "feed_pages")
    seen = read_table(spark, odd_root, "seen_tokens")
    pays = read_table(spark, odd_root, "detail_payloads")

    def run(p, s, d):
        return (sorted(feed.unseen_tokens(p, s).collect()),
                sorted(fetches.latest_fetch_per_token(d).collect()),
                sorted(fetches.price_history(d).collect()),
                sorted(feed.page_cursors(p).collect()))

    base = run(pages, seen, pays)
    moved = run(pages.repartition(parts, F.rand(7)), seen.repartition(parts),
                pays.repartition(parts, F.rand(11)))
    assert moved == base


def test_workers_can_import_the_package_from_any_folder(tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    top = Path(__file__).resolve().parents[1]
    code = f"""
import sys
sys.path.insert(0, {str(top)!r})
from kavosh.session import build_session
from kavosh.operators.pages import page_titles
spark = build_session("local[1]", extra={{"spark.checkpoint.dir": {str(tmp_path)!r}}})
rows = spark.createDataFrame([("t", True, "<h1>x</h1>", None)], "token string, success boolean, html string, fetched_at timestamp")
assert page_titles(rows).first().title == "x"
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)
