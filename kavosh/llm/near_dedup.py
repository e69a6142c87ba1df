"""Near-duplicate documents by SuperMinHash.

A document is the set of its distinct five-word shingles (ASCII letters folded;
a shorter text is one shingle).  Two documents are linked when their sets
overlap by at least 75 % (Jaccard), and linked documents form groups.

SuperMinHash ranks the slots of a signature by a random permutation per shingle.
Because one shingle never gives the same rank to two slots, signatures vary less
than with independent hashes, and later ranks are skipped once every slot has a
better one.  Documents that agree in a band of four slots become candidates.
Texts with equal sets count as one.  Candidates are compared on their full sets.

A null or empty text is linked with nothing.  Rows that share a doc_id count as
one document.  A row without doc_id is in no group and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavosh.llm.bloom import possible_matches, without
from kavosh.llm.components import connected_components
from kavosh.llm.word_hashes import BASE, U64, hash_runs, hash_words, mix
from kavosh.session import stage

SHINGLE = 5
OVERLAP = (75, 100)
SLOTS, BAND = 128, 4  # a pair at 75 % shares no band once in 200,000 cases
BLOCK = 256           # documents compared at once
BAND_FACTORS = mix(np.arange(1, BAND + 1, dtype=U64)) | U64(1)


def shingles(data: bytes | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = hash_words(data.lower()) if data else np.zeros(0, U64)
    if not len(words):
        return words
    return np.unique(hash_runs(words, min(SHINGLE, len(words))) + U64(min(SHINGLE, len(words))))


def signature(items: np.ndarray) -> np.ndarray:
    """SuperMinHash of a non-empty set: for each slot, its least (rank, value)."""
    slots = np.full(SLOTS, ~U64(0))
    order, rows = None, np.arange(len(items))
    for rank in range(SLOTS):
        random = mix(items + U64((rank + 1) * BASE % (1 << 64)))
        pick = (rank + (random >> U64(40)) % U64(SLOTS - rank)).astype(np.int64)
        value = (random & U64(0xFFFFFFFF)) | U64(rank << 32)
        if rank == 0:
            slot = pick
        else:
            if order is None:
                order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(items), 1))
                order[rows, first], order[rows, 0] = 0, first
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
        np.minimum.at(slots, slot, value)
        if slots.max() < U64((rank + 1) << 32):
            break
        first = pick
    return slots


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for data in batch["text"]:
            items = shingles(data)
            if not len(items):
                rows.append((0, None, None, []))
                continue
            slots = signature(items).reshape(-1, BAND)
            bands = mix((slots * BAND_FACTORS).sum(axis=1, dtype=U64) + np.arange(len(slots), dtype=U64))
            # Two sums over all shingles identify the set.
            ids = [int(mix(items + U64(k)).sum(dtype=U64).astype(np.int64)) for k in (1, 2)]
            rows.append((len(items), *ids, bands.astype(np.int64)))
        yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(
            ("n_shingles", "set_a", "set_b", "bands"), map(list, zip(*rows))))}).astype({"set_a": "Int64", "set_b": "Int64"})


def find_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect all linked sets, without comparing every pair.

    Starting from one set, everything it links to leaves the pool and is
    visited next, so members of one group are hardly compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    values, where = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(where, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), bool)
    pool, links = np.arange(len(sets)), []
    while len(pool) > 1:
        root, pool = pool[0], pool[1:]
        visit = [root]
        while visit and len(pool):
            one = visit.pop()
            marked[parts[one]] = True
            starts = np.concatenate([[0], np.cumsum(sizes[pool])[:-1]])
            shared = np.add.reduceat(marked[np.concatenate([parts[i] for i in pool])].astype(np.int64), starts)
            marked[parts[one]] = False
            near = OVERLAP[1] * shared >= OVERLAP[0] * (sizes[one] + sizes[pool] - shared)
            links += [(root, i) for i in pool[near]]
            visit += list(pool[near])
            pool = pool[~near]
    return links


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("doc_id")
    ids = group["doc_id"].to_numpy()
    links = find_links([shingles(data) for data in group["text"]])
    return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that can be reached over links.
    Tables that grow with the documents meet in merge joins: as files they are
    small enough for Spark to broadcast them, but not in the driver's memory.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = stage(texts.mapInPandas(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    known = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stage(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = classes.select("set_a", "set_b", F.col("first").alias("doc_id")).hint("merge")
    banded = (known.join(firsts, ["set_a", "set_b", "doc_id"])
              .select("doc_id", F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last")
    candidates = banded.join(shared.hint("merge"), "band").filter("doc_id <> hub").select("doc_id", "hub")
    families = stage(connected_components(candidates), "families")

    # A large family is cut into blocks, and every two blocks are compared.
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = (families.join(sizes.hint("merge"), "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                                             .otherwise(F.array_remove(other, F.col("block")))))
              .select(F.col("node").alias("doc_id"), "component", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    # Texts outside all families stay where they are.
    members = families.select(F.col("node").alias("doc_id"))
    links = (possible_matches(texts, members, "doc_id").join(placed.hint("merge"), "doc_id")
             .groupBy("component", "low", "high").applyInPandas(_compare, "a long, b long"))
    groups = stage(connected_components(links), "groups")

    members = (classes.join(groups.hint("merge"), classes["first"] == groups["node"], "left")
               .select("set_a", "set_b", F.coalesce("component", "first").alias("group")))
    return (sketches.join(members.hint("merge"), ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id")))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of near-duplicates."""
    extra = stage(near_duplicates(docs).filter("component_id <> doc_id").select("doc_id"), "extra-copies")
    return without(docs, extra, "doc_id")
