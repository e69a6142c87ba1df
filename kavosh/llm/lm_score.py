"""Score texts with a subword lattice language model.

A piece vocabulary with scores gives every word a probability: the sum over all
ways to split it into pieces, found by a forward pass in log space.  The corpus
adds its own word counts c.  With N counted tokens of V kinds, a word has
probability (c + V * lattice) / (N + V), so unseen words fall back on their
pieces.  A text's score is the sum over its words and one end token, in base 10.

Each distinct word goes through the lattice once.  The most frequent words, a
bounded number, are looked up inside the scan of the texts; all others are
joined by word.  Words are ASCII-lower-cased runs without white space.  A null
or empty text consists of its end token.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.session import stage

MAX_FREQUENT = 1 << 18
FLUSH_WORDS = 400_000
START = "▁"
COUNTS = "word binary, n long, learned long"
PARTIAL = ("doc_id long, key long, n_tokens long, n_known long, base_score double, score double, "
           "lattice_score double, rare array<struct<word: binary, n: long>>")


def default_vocabulary() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> tuple[dict[str, float], list[float]]:
    """Natural log-probabilities of text pieces and of the 256 single bytes.

    The scores of merge-based models are ranks, not probabilities, so a piece
    gets weight 1 / (rank + 10), and the weights are scaled to sum to one.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    weights = {i: 1.0 / (10.0 - min(0.0, model.get_score(i))) for i in usable if not model.is_byte(i)}
    rare = min(weights.values())
    total = sum(weights.values()) + 256 * rare
    return ({model.id_to_piece(i): math.log(w / total) for i, w in weights.items()}, [math.log(rare / total)] * 256)


def lattice_log_probability(word: str, pieces: dict[str, float], single: list[float], longest: int) -> float:
    """Natural log of the summed probability of all segmentations of a word."""
    text = START + word
    n = len(text)
    forward = [-math.inf] * (n + 1)
    forward[0] = 0.0
    for i in range(n):
        so_far = forward[i]
        for j in range(i + 1, min(n, i + longest) + 1):
            score = pieces.get(text[i:j])
            if score is None:
                if j > i + 1:
                    continue
                score = sum(single[b] for b in text[i].encode("utf-8", "replace"))
            a, b = so_far + score, forward[j]
            if a < b:
                a, b = b, a
            forward[j] = a + math.log1p(math.exp(b - a))
    return forward[n]


def count_words(docs: DataFrame, learn: Column) -> DataFrame:
    """Per word: occurrences in all texts (n) and in those to learn from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, learned = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            words = list(every.keys() | learned.keys())
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()),
                                              pa.array([every[w] + learned[w] for w in words], pa.int64()),
                                              pa.array([learned[w] for w in words], pa.int64())],
                                             names=["word", "n", "learned"])
            every.clear()
            learned.clear()
            return out

        for batch in batches:
            for text, known in zip(batch.column(0), batch.column(1)):
                (learned if known.as_py() else every).update((text.as_py() or b"").lower().split())
                if len(every) + len(learned) > FLUSH_WORDS:
                    yield flush()
        yield flush()

    return (docs.select(F.col("text").cast("binary"), F.coalesce(learn, F.lit(False))).mapInArrow(count, COUNTS)
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")))


def add_lattice(words: DataFrame, vocabulary: tuple[dict[str, float], list[float]]) -> DataFrame:
    """Adds ``lattice``, the base-10 log-probability of each word's pieces."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, single = shared.value
        longest = max(map(len, pieces))
        for batch in batches:
            yield pd.Series([lattice_log_probability(w.decode("utf-8", "replace"), pieces, single, longest)
                             / math.log(10) for w in batch])

    return words.withColumn("lattice", score("word"))


def score_texts(docs: DataFrame, learn: Column, vocabulary_path: str) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text).

    ``learn`` marks the documents that are counted.  The result has n_tokens,
    n_known (tokens seen in counted texts), train_tokens (N), base_score (the
    add-one word model), score and lattice_score (pieces alone).  Rows with the
    same id and text get the same scores.
    """
    vocabulary = read_pieces(vocabulary_path)
    words = stage(add_lattice(count_words(docs, learn), vocabulary), "word-scores")
    n_learned = docs.filter(learn).count()
    # Words by the bit length of their count: a handful of rows, from which the
    # lowest count follows that at most MAX_FREQUENT words reach.
    classes = dict(words.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count(F.lit(1))).collect())
    total, kinds = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    least, room = 1 << 62, MAX_FREQUENT
    for bits in sorted(classes, reverse=True):
        room -= classes[bits]
        if room < 0:
            break
        least = 1 << (bits - 1)
    total, kinds = total + n_learned, kinds + 1

    def base(count):
        return math.log10((count + 1) / (total + kinds + 1))

    end_lattice = math.log10(math.exp(min(vocabulary[0].values())))

    def adapted(count, lattice):
        return math.log10((count + kinds * 10 ** lattice) / (total + kinds))

    frequent = {bytes(w): (int(c > 0), base(c), adapted(c, lattice), lattice)
                for w, c, lattice in words.filter(F.col("n") >= least).select("word", "learned", "lattice").toLocalIterator()}
    end = (int(n_learned > 0), base(n_learned), adapted(n_learned, end_lattice), end_lattice)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, end))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, end = shared.value
        kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        for batch in batches:
            rows = []
            for text in batch.column(2):
                counts = Counter((text.as_py() or b"").lower().split())
                n, (known, base_score, own, lattice), rare = 1, end, []
                for word, k in counts.items():
                    n += k
                    found = frequent.get(word)
                    if found is None:
                        rare.append({"word": word, "n": k})
                    else:
                        known += k * found[0]
                        base_score += k * found[1]
                        own += k * found[2]
                        lattice += k * found[3]
                rows.append((n, known, base_score, own, lattice, rare))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c, pa.int64()) for c in columns[:2]],
                 *[pa.array(c, pa.float64()) for c in columns[2:5]], pa.array(columns[5], kind)],
                names=["doc_id", "key", "n_tokens", "n_known", "base_score", "score", "lattice_score", "rare"])

    sums = ("n_known", "base_score", "score", "lattice_score")
    partial = stage(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("key"), F.col("text").cast("binary"))
                    .mapInArrow(score, PARTIAL), "text-scores")
    lattice = F.pow(F.lit(10.0), F.col("lattice"))
    rare = (partial.select("doc_id", "key", F.inline("rare").alias("word", "k"))
            .join(words.filter(F.col("n") < least), "word")
            .select("doc_id", "key", F.lit(0).alias("rows"), F.lit(0).cast("long").alias("n_tokens"),
                    F.when(F.col("learned") > 0, F.col("k")).otherwise(0).alias("n_known"),
                    (F.col("k") * F.log10((F.col("learned") + 1) / F.lit(float(total + kinds + 1)))).alias("base_score"),
                    (F.col("k") * F.log10((F.col("learned") + kinds * lattice) / F.lit(float(total + kinds)))).alias("score"),
                    (F.col("k") * F.col("lattice")).alias("lattice_score")))
    whole = partial.select("doc_id", "key", F.lit(1).alias("rows"), "n_tokens", *sums)
    # Repeated rows fall together here and are told apart again by their number.
    joined = (whole.unionByName(rare).groupBy("doc_id", "key")
              .agg(F.sum("rows").cast("int").alias("rows"), F.max("n_tokens").alias("n_tokens"),
                   *[F.sum(c).alias(c) for c in sums]))
    return (joined.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "n_tokens", (F.col("n_known") / F.col("rows")).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    *[(F.col(c) / F.col("rows")).alias(c) for c in sums[1:]]))
