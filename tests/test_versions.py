"""Listing histories against a plain walk through each listing's fetches."""

import json
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kavosh import vocabulary as V
from kavosh.operators import versions
from kavosh.operators.normalize import coerce_fields
from kavosh.operators.records import payload_fields
from kavosh.operators.versions import DETAILS, details_at, listing_versions
from kavosh.plans import payloads as jobs
from kavosh.session import stage
from kavosh.sources.tables import read_table

DIGITS = str.maketrans("۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩", "01234567890123456789")


@pytest.mark.parametrize("folder", ["root", "odd_root"])
@pytest.mark.parametrize("bucket_seconds", [3600, 10 ** 8])
def test_versions(spark, request, folder, bucket_seconds):
    payloads = read_table(spark, request.getfixturevalue(folder), "detail_payloads")
    details = coerce_fields(payload_fields(payloads.withColumn("token", F.to_json(F.struct("token", "body")))))
    # The details of every body, then each listing's fetches in order.
    fetches = {}
    for r in details.join(payloads.select(F.to_json(F.struct("token", "body")).alias("token"), F.col("token").alias("own"), "body")
                          .distinct(), "token").collect():
        found = tuple(r[c].translate(DIGITS) if c == "floor_info" and r[c] else r[c] for c in DETAILS)
        now = fetches.setdefault(r.own, {})
        now[r.fetched_at] = max(now.get(r.fetched_at, (b"",)), (r.body.encode(), found), key=lambda x: x[0])
    want = set()
    for token, own in fetches.items():
        runs = [(next(run)[0], state) for state, run in groupby(((t, own[t][1]) for t in sorted(own)), key=lambda x: x[1])]
        for n, (start, state) in enumerate(runs):
            want.add((token, n + 1, start, runs[n + 1][0] if n + 1 < len(runs) else None, *state))
    got = [tuple(r) for r in listing_versions(payloads, bucket_seconds).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[1] > 2 for r in want)


def fetch(token, at, floor):
    row = {"widget_type": "UNEXPANDABLE_ROW", "data": {"title": V.FLOOR, "value": floor}}
    return token, 200, json.dumps({"sections": [{"widgets": [row]}]}), at


@pytest.mark.parametrize("bucket_seconds", [1, 3600, 7200, 10 ** 8])
def test_versions_within_and_across_buckets(spark, bucket_seconds):
    at = [datetime(2024, 1, 1) + timedelta(minutes=20 * n) for n in range(10)]
    floors = ["1", "1", "2", "2", "2", "1", "3", "3", "3", "3"]
    rows = [fetch("a", t, floor) for t, floor in zip(at, floors, strict=True)]
    rows += [rows[3], fetch("a", at[6], "2"), ("a", 404, None, at[7]), fetch(None, at[0], "1"), fetch("a", None, "4"), fetch("b", at[9], "1")]
    payloads = spark.createDataFrame(rows, "token string, status int, body string, fetched_at timestamp")
    got = listing_versions(payloads, bucket_seconds).select("token", "version", "valid_from", "valid_to", "floor_info").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == [
        ("a", 1, at[0], at[2], "1"), ("a", 2, at[2], at[5], "2"), ("a", 3, at[5], at[6], "1"), ("a", 4, at[6], None, "3"),
        ("b", 1, at[9], None, "1")]


def test_versions_shuffle_each_fetch_few_times(spark, root, monkeypatch):
    plans = []
    monkeypatch.setattr(versions, "stage", lambda df, name: plans.append(df) or stage(df, name))
    plans.append(listing_versions(read_table(spark, root, "detail_payloads")))
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in plans]
    # Bodies by fetch, details by bucket, first details by listing; the last two join what is left.
    assert sum(shuffles) <= 5


def test_details_at_a_moment(spark, root):
    history = jobs.listing_versions(spark, root)
    moment = history.agg(F.max("valid_from")).first()[0]
    then = details_at(history, moment)
    assert then.count() == then.select("token").distinct().count() == history.select("token").distinct().count()
