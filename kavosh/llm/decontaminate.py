"""Find passages of benchmark items in documents.

Benchmark questions and answers are normalised to words (ASCII letters folded
to lower case; digits, letters and everything beyond ASCII count, the rest
separates).  Each run of ``window`` item words is a pattern of one Aho-Corasick
automaton, an item with fewer words is one pattern.  Documents are normalised
the same way and scanned once.  Normalising never moves a byte, so hits map
straight back to offsets in the original text.

An automaton holds at most MAX_PATTERNS, about 350 MB in every Python worker.  Test sets are
far smaller; one that isn't gets several automata, and texts are scanned
for one after the other.

A null text or a text without words has no hits.  Items without words are
ignored.  Passages of items without an id count as hits, but name no item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh.llm.phrases import PhraseAutomaton, merge
from kavosh.session import stage

MAX_PATTERNS = 200_000
WORD = re.compile(rb"[^ ]+")
# Byte to byte: letters to lower case, separators to a space.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SPANS = "array<struct<start: int, end: int>>"
HITS = f"struct<n_words: long, n_hit: long, items: array<string>, passages: {SPANS}, words: {SPANS}>"


def build_automata(benchmark: DataFrame, window: int) -> Iterator[PhraseAutomaton]:
    """Automata over the windows of all items, at least one."""
    owners: dict[tuple[bytes, ...], set[str]] = {}
    items = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in items.toLocalIterator():
        words = bytes(text).translate(NORMAL).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            if len(owners) >= MAX_PATTERNS:
                yield PhraseAutomaton(owners)
                owners = {}
            owners.setdefault(tuple(words[i:i + window]), set()).update([] if item is None else [item])
    yield PhraseAutomaton(owners)


def _scan(data: bytes | None, automaton: PhraseAutomaton, known: dict | None) -> tuple:
    """The hits in a text, with those that are known already."""
    if not data:
        return 0, 0, [], [], []
    plain = data.translate(NORMAL)
    words = plain.split()
    items = set(known["items"]) if known else set()
    spans = [(s["start"], s["end"]) for s in known["words"]] if known else []
    for start, end, found in automaton.find(words):
        items |= found
        spans.append((start, end))
    if not spans:
        return len(words), 0, [], [], []
    spans = merge(spans)
    places = [m.span() for m in WORD.finditer(plain)]
    passages, seen, chars = [], 0, 0
    for start, end in spans:
        ends = []
        for at in (places[start][0], places[end - 1][1]):
            chars += len(data[seen:at].decode("utf-8", "replace"))
            seen = at
            ends.append(chars)
        passages.append(tuple(ends))
    return len(words), sum(end - start for start, end in spans), sorted(items), passages, spans


def _hits(text: Column, automaton: PhraseAutomaton, spark: SparkSession, known: Column | None = None) -> Column:
    packed = spark.sparkContext.broadcast(automaton)
    names = ["n_words", "n_hit", "items", "passages", "words"]

    @F.pandas_udf(HITS)
    def first(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([_scan(data, packed.value, None) for data in batch], columns=names)

    @F.pandas_udf(HITS)
    def further(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for batch, found in batches:
            rows = zip(batch, found[["items", "words"]].to_dict("records"))
            yield pd.DataFrame([_scan(data, packed.value, row) for data, row in rows], columns=names)

    return first(text.cast("binary")) if known is None else further(text.cast("binary"), known)


def with_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, name: str = "hits") -> DataFrame:
    """``docs`` with a struct column of the benchmark passages in ``text``.

    ``benchmark`` has the columns item_id and text.  The struct has n_words, n_hit, items
    and ``passages``, character offsets in the original text, merged where hits touch;
    ``words`` are the same passages counted in words.
    """
    known = None
    for automaton in build_automata(benchmark, window):
        if known is not None:
            docs = stage(docs, "scanned-texts")
        docs = docs.withColumn(name, _hits(F.col("text"), automaton, docs.sparkSession, known))
        known = F.col(name)
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    for i, automaton in enumerate(build_automata(benchmark, window)):
        docs = stage(docs, "clean-texts") if i else docs
        docs = docs.filter(_hits(F.col("text"), automaton, docs.sparkSession).getField("n_hit") == 0)
    return docs


def items_digest(items: Column) -> Column:
    """SHA-256 of item ids in string order, joined by commas."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)
