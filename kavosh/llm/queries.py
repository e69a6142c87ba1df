"""Jobs that apply the text operators to whole tables.

Each takes (spark, root), where root holds the tables as ``<name>.parquet``,
and returns one row per document or page, or several per vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh.llm import (collocations, decontaminate, html_text, language_id, lm_score, mixing, near_dedup, nearest,
                        quality_classifier, quality_rules, substring_dedup, url_filter, whitening)
from kavosh.llm.columns import in_fold, split_words
from kavosh.llm.vectors import usable_vectors
from kavosh.sources.tables import table_path

# Hosts and folders to let through or to block; the longest match decides.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is found in benchmark items, and in which."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return (decontaminate.with_hits(docs, _table(spark, root, "benchmark"), name="h")
            .select("doc_id", "h.n_words", "h.n_hit", F.size("h.items").cast("long").alias("n_items"),
                    decontaminate.items_digest(F.col("h.items")).alias("items_sha256"),
                    (F.col("h.n_hit") > 0).alias("contaminated"), "h.passages"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages")
    text = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule measurements, failed rules and verdict."""
    entry = _table(spark, root, "documents").select("doc_id", quality_rules.ledger(F.col("text")).alias("m"))
    return entry.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                        (~quality_rules.passes(F.col("m.failed_rules"), "base")).alias("base_failed"),
                        quality_rules.passes(F.col("m.failed_rules"), "v1").alias("kept"), "m.failed_rules")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used; a URL that no entry covers may."""
    rules = ", ".join(f"('{action}', '{host}', '{path}')" for action, host, path in URL_RULES)
    entries = spark.sql(f"SELECT * FROM VALUES {rules} AS rules(action, host, path)")
    judged = url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), entries)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("action", F.lit("allow")).alias("verdict"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    mixed = mixing.mix(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out of training."""
    docs = _table(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    net = language_id.fit(docs.filter(~held_out).select("text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), net).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log-probability; a seventh of the documents is held out of the counts."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = lm_score.score_texts(docs, ~held_out, lm_score.default_vocabulary())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "lattice_score")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score; a fifth of the documents is held out of training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    forest = quality_classifier.fit(docs, _table(spark, root, "labels").filter(~held_out).select("doc_id", "quality"))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_classifier.quality_score(F.col("text"), forest).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    groups = near_dedup.near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    cut = substring_dedup.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    left = F.array_join(split_words(F.col("text")), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(left.cast("binary"), 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's leading uncorrelated components, one per row.

    Entries count in steps of 1/64.  One of 2**40 or more is taken as broken.
    """
    usable = usable_vectors(_table(spark, root, "embeddings"), most=2.0 ** 40)
    steps = F.transform("vector", lambda c: (F.floor(64 * c) + 1_000_000).cast("double"))
    vectors, dims = whitening.same_length(usable.select("vec_id", steps.alias("vector")))
    model = whitening.fit(vectors, dims)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("i")).alias("explained"),
                    F.lit(whitening.identity_error(vectors, model)).alias("identity_error")))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest word groups of every language in the documents."""
    return collocations.collocations(_table(spark, root, "documents").select("lang", "text"))
