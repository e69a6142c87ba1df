"""Remove passages that also stand in an earlier document.

A window of ``WINDOW`` consecutive words is repeated if the same words occur in
a document with a smaller doc_id.  All words in repeated windows are removed.

Passages shared by very many documents are confirmed first: their windows are
counted, compiled into one Aho-Corasick automaton, and found while the texts are
scanned.  A window counts as very common from one ten-thousandth of all words,
so the automaton has at most that many phrases, and no group of equal windows
that is left can fill a task.

The other windows meet by content.  The least of a window's word runs is its
anchor, and neighbouring windows mostly share one.  Windows travel in one row
per anchor and document, to the shard of their anchor, where equal ones are
matched by 64-bit hashes of all their words.  Even among a million different windows
around one anchor, two agree by chance only once in tens of millions of cases.

A null or empty text has no words.  Rows without doc_id keep all their words and
do not count as earlier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.llm.phrases import PhraseAutomaton, merge
from kavosh.llm.word_hashes import U64, hash_runs, hash_words, mix
from kavosh.session import stage

WINDOW = 50
RUN = 8                  # words of an anchor
MAX_PHRASES = 10_000
SHARD_WORDS = 200_000  # expected words in a shard
PLACE_BITS = U64(24)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def find_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text given as word hashes: hash and first window.

    Equal windows have equal anchors, whatever surrounds them.
    """
    longest = 1 << int(PLACE_BITS)
    if len(words) > longest:
        # Places count from the start of a block.  Each window lies in exactly one.
        starts = range(0, len(words) - WINDOW + 1, longest - WINDOW + 1)
        found = [find_anchors(words[i:i + longest]) for i in starts]
        return np.concatenate([a for a, _ in found]), np.concatenate([first + i for i, (_, first) in zip(starts, found)])
    if len(words) < WINDOW:
        none = np.zeros(0, np.int64)
        return none.view(U64), none
    runs = hash_runs(words, RUN)
    # Least run of each window, found by doubling; ties go to the first place.
    least = (runs >> PLACE_BITS << PLACE_BITS) | np.arange(len(runs), dtype=U64)
    wide, width = WINDOW - RUN + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wide:
        least = np.minimum(least[:width - wide], least[wide - width:])
    place = (least & ((U64(1) << PLACE_BITS) - U64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return runs[place[first]], first


def _common_phrases(docs: DataFrame) -> tuple[dict[tuple[bytes, ...], int], int, np.ndarray, np.ndarray]:
    """Very common windows with the first document of each, and the number of words.

    Also returned are the hashes of the common anchors and common windows.
    Only windows at common anchors need counting.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(find_anchors(hash_words(data))[0]) for data in batch["text"]]
            yield pd.DataFrame({"key": np.concatenate([*found, np.zeros(0, U64)]).view(np.int64)})

    # About six bytes a word; only sizes of shards and phrase lists follow from it.
    n_words = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // 6
    least = max(20, n_words // MAX_PHRASES)
    counted = docs.mapInPandas(anchors, "key long").groupBy("key").count()
    common = np.array([r[0] for r in counted.filter(F.col("count") >= least).select("key").collect()], np.int64).view(U64)
    if not len(common):
        return {}, n_words, common, common

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [np.zeros(0, U64)]
            for data in batch["text"]:
                words = hash_words(data)
                anchor, first = find_anchors(words)
                if (hot := np.isin(anchor, common)).any():
                    hashes = hash_runs(words, WINDOW)
                    keys.append(np.unique(hashes[np.repeat(hot, np.diff(first, append=len(hashes)))]))
                else:
                    keys.append(keys[0])
            yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64),
                                "doc_id": np.repeat(batch["doc_id"], [len(k) for k in keys[1:]])})

    hot = (docs.mapInPandas(windows, "key long, doc_id long").groupBy("key")
           .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).filter(F.col("n") >= least)).collect()
    wanted = np.array([r["key"] for r in hot], np.int64).view(U64)

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"], batch["text"]):
                hashes, words = hash_runs(hash_words(data), WINDOW), data.split()
                at = np.flatnonzero(np.isin(hashes, wanted))
                yield pd.DataFrame({"key": hashes[at].view(np.int64), "first": doc_id,
                                    "phrase": [b" ".join(words[i:i + WINDOW]) for i in at]})

    firsts = docs.sparkSession.createDataFrame([(d,) for d in sorted({r["first"] for r in hot})] or [(None,)], "doc_id long")
    found = docs.join(F.broadcast(firsts), "doc_id").mapInPandas(texts, "key long, first long, phrase binary").distinct()
    first = {r["key"]: r["first"] for r in hot}
    phrases = {tuple(bytes(r["phrase"]).split()): r["first"] for r in found.toLocalIterator() if first[r["key"]] == r["first"]}
    return phrases, n_words, common, wanted


def _match(shard: pd.DataFrame) -> pd.DataFrame:
    """Word spans of the windows in a shard that an earlier document has too."""
    raw = [np.frombuffer(w, U64) for w in shard["windows"]]
    sizes = np.array([len(r) for r in raw])
    row = np.repeat(np.arange(len(raw)), sizes)
    step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    doc = shard["doc_id"].to_numpy(np.int64)[row]
    _, group = np.unique(np.concatenate(raw), return_inverse=True)
    earliest = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, doc)
    again = np.flatnonzero(earliest[group] < doc)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(again) != 1) | (np.diff(row[again]) != 0)])[:len(again)])
    start = (shard["first"].to_numpy(np.int64)[row] + step)[again]
    last = np.append(new[1:], len(again)) - 1 if len(new) else new
    return pd.DataFrame({"doc_id": doc[again][new], "text_id": shard["text_id"].to_numpy(np.int64)[row[again]][new],
                         "start": start[new], "end": start[last] + WINDOW})


def repeated_spans(docs: DataFrame, n_words: int, common: np.ndarray, known: np.ndarray) -> DataFrame:
    """Spans of repeated words, apart from the very common windows in ``known``."""
    shards = max(256, n_words // SHARD_WORDS)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            goals, firsts, content, sizes = [np.zeros(0, U64)], [np.zeros(0, np.int64)], [], []
            for data in batch["text"]:
                words = hash_words(data)
                goal, first = find_anchors(words)
                sizes.append(len(goal))
                if not len(goal):
                    continue
                hashes = hash_runs(words, WINDOW)
                ends = np.append(first[1:], len(hashes))
                if len(common) and (hot := np.isin(goal, common)).any():
                    # At a common anchor every window travels on its own.
                    alone = np.flatnonzero(np.repeat(hot, ends - first) & ~np.isin(hashes, known))
                    goal = np.concatenate([goal[~hot], hashes[alone]])
                    first, ends = np.concatenate([first[~hot], alone]), np.concatenate([ends[~hot], alone + 1])
                    sizes[-1] = len(goal)
                data = hashes.tobytes()
                content += [data[a:b] for a, b in zip((8 * first).tolist(), (8 * ends).tolist())]
                goals.append(goal)
                firsts.append(first)
            yield pd.DataFrame({
                "shard": (mix(np.concatenate(goals)) % U64(shards)).astype(np.int32),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes), "text_id": np.repeat(batch["text_id"].to_numpy(), sizes),
                "first": np.concatenate(firsts).astype(np.int32), "windows": content})

    rows = docs.mapInPandas(windows, "shard int, doc_id long, text_id long, first int, windows binary")
    return rows.groupBy("shard").applyInPandas(_match, "doc_id long, text_id long, start int, end int")


def _cut(data: bytes | None, doc_id: int | None, spans: list | None, automaton: PhraseAutomaton) -> tuple:
    if not data:
        return 0, 0, data
    words = data.split()
    found = [(s["start"], s["end"]) for s in spans] if spans is not None else []
    if doc_id is not None and len(words) >= WINDOW:
        found += [(start, end) for start, end, first in automaton.find(words) if first < doc_id]
    if not found:
        return len(words), 0, data
    starts = [m.start() for m in WORD.finditer(data)] + [len(data)]
    kept, at, removed = [], 0, 0
    for start, end in merge(found):
        kept.append(data[at:starts[start]])
        at = starts[end]
        removed += end - start
    return len(words), removed, b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and n_words and n_removed.

    ``n_words`` counts the words before the cut.  Other columns stay as they are.
    """
    key = F.xxhash64("text")
    texts = (docs.filter(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
             .select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_id"), F.col("text").cast("binary").alias("text")))
    phrases, n_words, common, known = _common_phrases(texts)
    spans = stage(repeated_spans(texts, n_words, common, known).distinct().groupBy("doc_id", "text_id")
                  .agg(F.collect_list(F.struct("start", "end")).alias("_spans")), "repeated-spans")
    shared = docs.sparkSession.sparkContext.broadcast(PhraseAutomaton(phrases))

    @F.pandas_udf("n_words long, n_removed long, text binary")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for text, doc_id, found in batches:
            ids = [None if pd.isna(d) else int(d) for d in doc_id]
            yield pd.DataFrame([_cut(*row, shared.value) for row in zip(text, ids, found)],
                               columns=["n_words", "n_removed", "text"])

    def column(name: str) -> Column:
        return F.col("_cut.text").cast("string").alias(name) if name == "text" else F.col(f"`{name}`")

    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.select(*[F.col(f"`{c}`") for c in names], key.alias("_key")).join(
        spans.withColumnsRenamed({"doc_id": "_id", "text_id": "_text_id"}),
        (F.col("doc_id") == F.col("_id")) & (F.col("_key") == F.col("_text_id")), "left")
    return (joined.withColumn("_cut", cut(F.col("text").cast("binary"), F.col("doc_id").cast("long"), "_spans"))
            .select(*map(column, names), "_cut.n_words", "_cut.n_removed"))
