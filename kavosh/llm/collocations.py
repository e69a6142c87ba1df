"""Word groups that stand together more often than their parts suggest.

Counting follows the stripes pattern.  Each prefix (the first words of a phrase)
keys a stripe: a counter of the words that come next.  Tasks fill stripes from
their own texts and send them out, and stripes of one prefix are merged entry by
entry.  An entry is the count of a longer phrase, which is the prefix of further
stripes, so the merged stripes hold all that is needed: extensions, totals of
prefixes, and how much of a phrase its most frequent extension takes up.

A phrase is only frequent if all its parts are.  So three passes count words,
then pairs of frequent words, then longer phrases made of frequent pairs.  What
was frequent before goes to the tasks as a Bloom filter of at most 16 MB.  A full
filter lets more phrases be counted, but never changes a count.

Phrases are told apart by 64-bit hashes while they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.functions.ranking import top_k_per_group
from kavosh.llm.word_hashes import BASE, SPACE, U64, hash_words, mix
from kavosh.session import stage

LONGEST = 5
LEAST = 100            # occurrences of a frequent phrase
TOP = 2000
PARTS = 16             # a stripe is cut by its next words into as many parts
SHARD_WORDS = 1_000_000
MERGE_AT = 2_000_000   # stripe entries a task holds before it merges them
CHUNK = 60_000         # bytes of short texts that are read together
BLOCK_BITS = 21        # of the filter, in blocks of 64 bits

# A-Z become lower case; every mark that ends a piece becomes a line feed.
FOLD = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Frequent:
    """Bloom filter of phrase hashes: four bits in one of many blocks."""

    def __init__(self, phrases: DataFrame):
        key = F.col("key")
        bits = F.lit(0).cast("long")
        for i in range(4):
            shift = F.shiftright(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")
            bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
        blocks = (phrases.groupBy(F.shiftrightunsigned(key, 64 - BLOCK_BITS).cast("int").alias("block"))
                  .agg(F.bit_or(bits).alias("bits")).toPandas())
        self.blocks = np.zeros(1 << BLOCK_BITS, U64)
        self.blocks[blocks["block"]] = blocks["bits"].to_numpy(np.int64).view(U64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bits = np.zeros(len(keys), U64)
        for i in range(4):
            bits |= U64(1) << ((keys >> U64(6 * i)) & U64(63))
        return (self.blocks[keys >> U64(64 - BLOCK_BITS)] & bits) == bits


def extend(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one more word."""
    return mix(prefix * U64(BASE) + following)


def _language_texts(batch: pd.DataFrame) -> Iterator[tuple[str, bytes]]:
    """The folded texts of a batch by language, short ones joined."""
    for lang, texts in batch.groupby("lang")["text"]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text) + 1
            if size > CHUNK:
                yield lang, b"\n".join(held).translate(FOLD)
                held, size = [], 0
        if held:
            yield lang, b"\n".join(held).translate(FOLD)


def _words(lang: str, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, bounds (first and next byte) and piece of every word.  Equal words of two languages differ."""
    raw = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], SPACE[raw], [True]])
    bounds = np.flatnonzero(space[1:] != space[:-1]).reshape(-1, 2)
    keys = mix(hash_words(text) ^ hash_words(b"lang=" + lang.encode())[0])
    return keys, bounds, np.cumsum(raw == 10)[bounds[:, 0]]


def count_words(docs: DataFrame) -> DataFrame:
    """Per language the frequent words with their hash (key) and count n.

    One row more per language, with a null key, counts all words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {}
            for lang, text in _language_texts(batch):
                keys, bounds, _ = _words(lang, text)
                if not len(keys):
                    continue
                known = found.setdefault(lang, {})
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                for key, (start, end), n in zip(keys.view(np.int64).tolist(), bounds[first].tolist(), counts.tolist()):
                    if key in known:
                        known[key][1] += n
                    else:
                        known[key] = [text[start:end], n]
            for lang, words in found.items():
                total = sum(n for _, n in words.values())
                yield pd.DataFrame({"lang": lang, "key": pd.array([None, *words], "Int64"),
                                    "word": [None, *[w for w, _ in words.values()]],
                                    "n": [total, *[n for _, n in words.values()]]})

    counted = docs.mapInPandas(count, "lang string, key long, word binary, n long")
    return (counted.groupBy("lang", "key").agg(F.first("word").cast("string").alias("word"), F.sum("n").alias("n"))
            .filter(F.col("key").isNull() | (F.col("n") >= LEAST)))


def _merge(prefix: np.ndarray, following: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stripes merged: equal entries of equal prefixes added up."""
    order = np.argsort(extend(prefix, following), kind="stable")
    prefix, following = prefix[order], following[order]
    new = np.ones(len(order), bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1])
    first = np.flatnonzero(new)
    return prefix[first], following[first], np.add.reduceat(n[order], first) if len(first) else n


def _bundles(stripes: list[np.ndarray], shards: int) -> pd.DataFrame:
    """Stripes packed in one row for each shard."""
    prefix, following, n = stripes
    shard = (mix(prefix + following % U64(PARTS)) % U64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    ends = np.flatnonzero(np.diff(shard[order], append=-1)) + 1
    cut = [np.split(a[order], ends[:-1]) for a in (prefix, following, n.astype(np.int32))]
    return pd.DataFrame({"shard": shard[order][ends - 1], **{
        name: [a.tobytes() for a in parts] for name, parts in zip(("prefix", "following", "n"), cut)}})


def count_phrases(docs: DataFrame, lengths: range, frequent: Frequent, shards: int) -> DataFrame:
    """The frequent phrases of some lengths as stripe entries: prefix, following, n and the phrase's own key.

    Below three words every word must pass ``frequent``, else every pair.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for lang, text in _language_texts(batch):
                words, _, piece = _words(lang, text)
                together = piece[1:] == piece[:-1]
                if lengths[0] == 2:
                    good = shared.value.may_hold(words)
                    together &= good[1:] & good[:-1]
                else:
                    together &= shared.value.may_hold(extend(words[:-1], words[1:]))
                phrase, whole = words, np.ones(len(words), bool)
                for length in range(2, lengths[-1] + 1):
                    prefix, following = phrase[:-1], words[length - 1:]
                    whole = whole[:-1] & together[length - 2:]
                    phrase = extend(prefix, following)
                    if length in lengths:
                        held.append((prefix[whole], following[whole], np.ones(whole.sum(), np.int64)))
                        size += len(held[-1][0])
            if size > MERGE_AT:
                held = [_merge(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > MERGE_AT / 2:
                    yield _bundles(held[0], shards)
                    held, size = [], 0
        if size:
            yield _bundles(_merge(*map(np.concatenate, zip(*held))), shards)

    def merge(bundles: pd.DataFrame) -> pd.DataFrame:
        prefix, following = (np.frombuffer(b"".join(bundles[c]), U64) for c in ("prefix", "following"))
        prefix, following, n = _merge(prefix, following, np.frombuffer(b"".join(bundles["n"]), np.int32).astype(np.int64))
        often = n >= LEAST
        prefix, following = prefix[often], following[often]
        return pd.DataFrame({"prefix": prefix.view(np.int64), "following": following.view(np.int64),
                             "key": extend(prefix, following).view(np.int64), "n": n[often]})

    return (docs.mapInPandas(fill, "shard int, prefix binary, following binary, n binary").groupBy("shard")
            .applyInPandas(merge, "prefix long, following long, key long, n long"))


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to LONGEST words that occur LEAST times, and the words per language.

    The first has lang, words (array) and n, the second lang and total.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    counted = stage(count_words(texts), "frequent-words")
    totals = counted.filter("key IS NULL").select("lang", F.col("n").alias("total"))
    words = counted.filter("key IS NOT NULL")
    shards = max(64, (totals.agg(F.sum("total")).first()[0] or 0) // SHARD_WORDS)
    pairs = stage(count_phrases(texts, range(2, 3), Frequent(words), shards), "frequent-pairs")
    longer = stage(count_phrases(texts, range(3, LONGEST + 1), Frequent(pairs), shards), "frequent-phrases")
    following = words.select(F.col("key").alias("following"), F.col("word").alias("next_word"))
    level = words.select("lang", "key", F.array("word").alias("words"), "n")
    phrases = level
    for length in range(2, LONGEST + 1):
        entries = (pairs if length == 2 else longer).join(following, "following")
        level = stage(entries.join(level.select("lang", F.col("key").alias("prefix"), "words"), "prefix")
                      .select("lang", "key", F.array_append("words", F.col("next_word")).alias("words"), "n"), "phrases")
        phrases = phrases.unionByName(level)
    return phrases.drop("key"), totals


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's best phrases of (lang, text) rows: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` occurrences is cut in two; ``l`` and ``r`` count the parts
    and ``n`` all words of the language.  The score of a cut is 1000 a n / (l r),
    rounded down, and the lowest cut counts.  A phrase that only occurs within a
    longer one is left out.  A null lang is 'und'; a null or empty text has no
    words.
    """
    found, totals = frequent_phrases(docs)
    size = F.size("words")
    counts = found.select("lang", _text(F.col("words")).alias("phrase"), F.col("n").alias("count"))
    longer = found.filter(size > 2)
    # Whatever always occurs within a longer phrase does so within one that is a word longer.
    within = (longer.select("lang", "n", F.explode(F.array(_text(F.slice("words", 1, size - 1)), _text(F.slice("words", F.lit(2), size - 1))))
                            .alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("most")))
    candidates = (found.filter(size > 1).select("lang", "words", _text(F.col("words")).alias("phrase"), F.col("n").alias("a"))
                  .join(within, ["lang", "phrase"], "left").filter("most IS NULL OR most < a"))
    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _text(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        _text(F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "n", "l", "r")}
    scored = (cuts.join(totals.withColumnRenamed("total", "n"), "lang")
              .withColumn("above", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = top_k_per_group(best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), ["lang"],
                             [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top, salt_on="phrase")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
