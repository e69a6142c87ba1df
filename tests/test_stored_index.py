"""The lasting search index gives what a rebuilt one gives."""

import re

import pytest
from pyspark.sql import functions as F

from kavosh.operators import search, suggest
from kavosh.operators.store import search_documents
from kavosh.operators.stored_index import create_index, open_index, search_index, update_index
from kavosh.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def rebuilt(queries, docs):
    post = search.postings(docs)
    return rows(search.search_listings(queries, docs, post, search.corpus_stats(post)))


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_search_update_and_typeahead(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    docs = search_documents(read_table(spark, root, "stored_listings")).dropDuplicates(["external_id"])
    queries, typed = read_table(spark, root, "search_queries"), read_table(spark, root, "typeahead_queries")
    kind = F.pmod(F.xxhash64("external_id"), F.lit(4))
    early, gone = docs.where(kind != 0), docs.where(kind == 1)
    changed = docs.where(kind == 0).unionByName(docs.where(kind == 2).withColumn("title", F.concat(F.lit("new "), "title")))

    first = create_index(early, "2026-01-01", str(tmp_path))
    assert rows(search_index(queries, first)) == rebuilt(queries, early)
    update_index(spark, str(tmp_path), changed, gone, "2026-01-02")
    now = docs.where(kind == 3).unionByName(changed)
    second = open_index(spark, str(tmp_path))
    assert rows(search_index(queries, second)) == rebuilt(queries, now)
    assert rows(second["stats"].drop("folder")) == rows(search.corpus_stats(search.postings(now)))
    assert rows(suggest.typeahead(typed, second["suggestions"])) == rows(
        suggest.typeahead(typed, suggest.build_suggestions(now, None)))
    assert rows(search_index(queries, first)) == rebuilt(queries, early)  # the old version stays readable


def test_a_search_reads_the_folders_of_its_terms(spark, root, tmp_path):
    tables = create_index(search_documents(read_table(spark, root, "stored_listings")), "2026-01-01", str(tmp_path))
    one = spark.createDataFrame([(1, "ویلا", *[None] * 7)], read_table(spark, root, "search_queries").schema)
    found = search_index(one, tables)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"PartitionFilters: \[[^\]]*\]", plan)
    assert sum("dynamicpruning" in s for s in scans) >= 2
