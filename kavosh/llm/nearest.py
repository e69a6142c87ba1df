"""Nearest vectors by inner product, found in pruned neighbour graphs.

All vectors are spread over shards of about SHARD_ROWS, and each shard gets a
graph (see ``neighbour_graph``).  Queries travel in blocks to every shard, where a
beam search finds the shard's nearest; the best of all shards are the result.
The work is queries times shards, so larger shards suit larger tables.

Equal vectors are one node.  It keeps the smallest ids, one more than can be
asked for, since a query's own row never counts.  Vectors of different length
are not compared.  Rows without an id or a usable vector, or with a zero vector,
take no part.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.functions.ranking import top_k_per_group
from kavosh.llm.neighbour_graph import build_graph, search
from kavosh.llm.vectors import matrix, usable_vectors
from kavosh.session import stage

NEAREST = 20
SHARD_ROWS = 8192
BLOCK_ROWS = 2048
GRAPH = "dims int, shard int, vectors binary, edges binary, entries binary, ids binary, sizes binary"


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("first")
    dims = int(shard["dims"].iloc[0])
    vectors = matrix(shard["vector"], dims)
    edges, entries = build_graph(vectors)
    packed = [vectors, edges.astype(np.int32), entries.astype(np.int32), np.concatenate([*shard["ids"]]).astype(np.int64),
              np.array([len(i) for i in shard["ids"]], np.int32)]
    return pd.DataFrame([[dims, shard["shard"].iloc[0], *[p.tobytes() for p in packed]]],
                        columns=[c.split()[0] for c in GRAPH.split(", ")])


def _pack(block: pd.DataFrame) -> pd.DataFrame:
    dims = int(block["dims"].iloc[0])
    return pd.DataFrame({"dims": [dims], "block": block["block"].iloc[:1].to_numpy(),
                         "query_ids": [block["vec_id"].to_numpy(np.int64).tobytes()],
                         "queries": [matrix(block["vector"], dims).tobytes()]})


def _search(pair: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The best rows of one shard for one block of queries."""
    row, dims = pair.iloc[0], int(pair["dims"].iloc[0])
    vectors, queries = (np.frombuffer(row[c]).reshape(-1, dims) for c in ("vectors", "queries"))
    edges, entries, sizes = (np.frombuffer(row[c], np.int32) for c in ("edges", "entries", "sizes"))
    ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
    nodes = search(vectors, edges.reshape(len(vectors), -1), entries, queries, nearest + 1)
    query, place = np.nonzero(nodes >= 0)
    node = nodes[query, place]
    score = (vectors[node] * queries[query]).sum(axis=1)
    # One row for each id that a found node stands for.
    times = sizes[node]
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    found = pd.DataFrame({"query_id": np.repeat(query_ids[query], times), "score": np.repeat(score, times),
                          "vec_id": ids[np.repeat((np.cumsum(sizes) - sizes)[node], times) + step]})
    found = found[found["query_id"] != found["vec_id"]].sort_values(["score", "vec_id"], ascending=[False, True])
    found = found.drop_duplicates(["query_id", "vec_id"])
    return found.groupby("query_id", sort=False).head(nearest)[["query_id", "vec_id", "score"]]


def nearest_neighbours(rows: DataFrame, is_query: Column, nearest: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each row of (vec_id, embedding) that ``is_query`` picks, its nearest other rows.

    Returns query_id, rank (from 1), vec_id and score, the inner product; equal
    scores are ordered by vec_id.  Rows that share a vec_id count as one that may
    be reached by any of their vectors.
    """
    vectors = (usable_vectors(rows).filter(F.col("vec_id").isNotNull() & F.exists("vector", lambda c: c != 0))
               .distinct().withColumn("dims", F.size("vector")))
    firsts = top_k_per_group(vectors, ["dims", "vector"], [F.col("vec_id")], nearest + 1, salt_on="vec_id")
    nodes = stage(firsts.groupBy("dims", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    queries = stage(vectors.filter(is_query), "queries")
    shards, blocks = max(1, ceil(nodes.count() / shard_rows)), max(1, ceil(queries.count() / BLOCK_ROWS))

    def part(of: Column, parts: int) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(parts)).cast("int")

    graphs = stage(nodes.select("dims", "vector", "ids", F.col("ids")[0].alias("first"), part(F.col("vector"), shards).alias("shard"))
                   .groupBy("dims", "shard").applyInPandas(_build, GRAPH), "graphs")
    packed = (queries.withColumn("block", part(F.col("vec_id"), blocks)).groupBy("dims", "block")
              .applyInPandas(_pack, "dims int, block int, query_ids binary, queries binary"))
    pairs = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(graphs, ["dims", "shard"])
    found = pairs.groupBy("dims", "shard", "block").applyInPandas(
        lambda pair: _search(pair, nearest), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (top_k_per_group(best, ["query_id"], [F.col("score").desc(), F.col("vec_id")], nearest)
            .select("query_id", "rank", "vec_id", "score"))
