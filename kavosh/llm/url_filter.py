"""URL filtering against a list of canonical URLs.

A list entry is a host and a path.  It covers its host and all subdomains.  A
path that ends in ``/`` covers everything below it; any other covers that one
path.  The longest covering entry decides.

Every entry that could cover a URL is first looked up in a blocked Bloom filter
of the list (see ``bloom``).  Only possible hits go on to an exact
hash join with the list, which removes false positives.  A null or
malformed URL has an empty host and path and is covered by no entry.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.llm.bloom import possible_matches
from kavosh.llm.columns import bind, lower_ascii
from kavosh.session import stage

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _candidates(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every entry that could cover the URL, no longer than the list's longest."""
    parts = F.split(host, r"\.")
    steps = F.split(path, "/")
    hosts = bind(parts, lambda p: F.transform(
        F.sequence(F.lit(1), F.least(F.size(p), F.lit(labels))),
        lambda n: F.array_join(F.slice(p, -n, n), ".")))
    folders = bind(steps, lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.least(F.size(s) - 1, F.lit(depth)), F.lit(1))),
        lambda n: F.when(F.size(s) > n, F.concat(F.array_join(F.slice(s, 1, n), "/"), F.lit("/")))))
    paths = F.array_distinct(F.array_compact(F.array_append(folders, path)))
    return bind(paths, lambda ps: F.flatten(F.transform(
        hosts, lambda h: F.transform(ps, lambda p: F.concat(h, p)))))


def judge_urls(urls: DataFrame, entries: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with the columns host, path, rule and action.

    ``entries`` has the columns action, host and path.  ``rule`` is the longest
    covering entry, as host and path joined, and null where none covers the
    URL.  Earlier columns of these names are replaced.
    """
    listed = (entries.select(F.concat("host", "path").alias("rule"), "action",
                             F.size(F.split("host", r"\.")).alias("labels"),
                             (F.size(F.split("path", "/")) - 1).alias("depth"))
              .filter(F.col("rule").isNotNull()))
    labels, depth = listed.agg(F.max("labels"), F.max("depth")).first()
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "action", "_keys")]
    parsed = urls.select(*[F.col(f"`{c}`") for c in kept],
                         url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = parsed.withColumn("_keys", _candidates(F.col("host"), F.col("path"), labels or 1, depth or 1))
    # URLs of one host and folder share their candidates and are judged once.
    probes = keyed.select("_keys").distinct().select("_keys", F.explode("_keys").alias("rule"))
    maybe = possible_matches(probes, listed, "rule")
    longest = F.max_by(F.struct("rule", "action"), F.struct(F.length("rule"), "rule", "action"))
    found = stage(maybe.join(listed.select("rule", "action"), "rule")
                  .groupBy("_keys").agg(longest.alias("_found")), "url-verdicts")
    return (keyed.join(found, "_keys", "left")
            .select(*[F.col(f"`{c}`") for c in kept], "host", "path", "_found.rule", "_found.action"))
