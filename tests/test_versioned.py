"""Merging landed files while others read and write."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kavosh import schemas
from kavosh.operators.fetches import latest_fetch_per_token
from kavosh.sources.tables import read_table
from kavosh.sources.versioned import compact, current_version, read_compacted

SCHEMA = schemas.DETAIL_PAYLOADS


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def landing(spark, odd_root, tmp_path):
    """Payloads that landed as 40 small files, and 7 more that have not landed yet."""
    payloads = read_table(spark, odd_root, "detail_payloads")
    late = F.xxhash64("token") % 5 == 0
    payloads.where(~late).repartition(40).write.parquet(f"{tmp_path}/landed/one")
    return payloads, payloads.where(late).repartition(7), f"{tmp_path}/landed/*", f"{tmp_path}/table"


def test_versions_follow_what_lands(spark, landing):
    payloads, late, source, path = landing
    assert rows(read_compacted(spark, source, SCHEMA, path)) == rows(spark.read.parquet(source))
    first = compact(spark, source, SCHEMA, path)
    assert len(first.inputFiles()) == 1
    assert rows(first) == rows(spark.read.parquet(source).distinct())
    assert rows(read_compacted(spark, source, SCHEMA, path)) == rows(first)

    late.write.parquet(source.replace("*", "two"))
    assert rows(read_compacted(spark, source, SCHEMA, path).distinct()) == rows(payloads.distinct())
    second = compact(spark, source, SCHEMA, path)
    assert rows(second) == rows(payloads.distinct()) == rows(read_compacted(spark, source, SCHEMA, path))
    assert rows(first) != rows(second)  # whoever still reads the old version is not disturbed
    assert rows(compact(spark, source, SCHEMA, path)) == rows(second)
    best = ["token", "fetched_at", "body"]
    assert rows(latest_fetch_per_token(second).select(best)) == rows(latest_fetch_per_token(payloads).select(best))


def test_a_run_that_breaks_off_changes_nothing(spark, landing):
    _, late, source, path = landing
    first = compact(spark, source, SCHEMA, path)
    before = current_version(spark, path, "files")
    late.write.parquet(f"{path}/v000001/rows")  # a version whose list of files was never written
    assert current_version(spark, path, "files") == before
    assert rows(read_compacted(spark, source, SCHEMA, path)) == rows(first)
    compact(spark, source, SCHEMA, path)
    assert current_version(spark, path, "files").endswith("v000002")


def test_few_files_of_similar_size(spark, landing):
    _, _, source, path = landing
    total = sum(f.stat().st_size for f in Path(source[:-1]).rglob("*.parquet"))
    merged = compact(spark, source, SCHEMA, path, file_bytes=total // 3)
    sizes = [f.stat().st_size for f in Path(path).rglob("rows/*.parquet")]
    assert 2 <= len(sizes) == len(merged.inputFiles()) <= 4 and max(sizes) < 3 * min(sizes)


def test_files_of_a_size_however_few_the_shuffle_partitions(spark, landing, tmp_path):
    _, _, source, path = landing
    size = sum(f.stat().st_size for f in Path(tmp_path, "landed").rglob("*.parquet"))
    merged = compact(spark, source, SCHEMA, path, file_bytes=size // 20)
    assert len(merged.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows(merged) == rows(spark.read.parquet(source).distinct())
