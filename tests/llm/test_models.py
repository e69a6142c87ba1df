"""Language model, quality classifier, language identification and source mix."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from kavosh.llm import language_id, lm_score, mixing, quality_classifier
from made_up import prose


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁a": .2, "▁": .1, "a": .1, "b": .15, "ab": .05, "ba": .1, "▁ab": .05, "aba": .02}
    logs = {k: math.log(v) for k, v in pieces.items()}
    for word in ("a", "ab", "abab", "babaab"):
        text, total = "▁" + word, 0.0
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(text)]
            total += math.prod(pieces.get(text[a:b], 0) for a, b in zip(at, at[1:]))
        assert math.isclose(lm_score.lattice_log_probability(word, logs, [math.log(1e-9)] * 256, 4), math.log(total), rel_tol=1e-6)


def test_text_scores(spark, odd_docs, no_docs, monkeypatch):
    def scores():
        rows = lm_score.score_texts(odd_docs.select("doc_id", "text"), F.col("doc_id") != 5, lm_score.default_vocabulary())
        return sorted((tuple(r) for r in rows.collect()), key=str)

    whole = scores()
    monkeypatch.setattr(lm_score, "MAX_FREQUENT", 3)  # nearly all words are joined
    joined = scores()
    assert len(whole) == 10
    for a, b in zip(whole, joined):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:])
    by_id = {r[0]: r for r in whole}
    assert by_id[2][1:] == by_id[3][1:] and by_id[2][1] == 1  # only the end token
    assert all(r[5] < 0 for r in whole)
    assert lm_score.score_texts(no_docs.select("doc_id", "text"), F.lit(True), lm_score.default_vocabulary()).count() == 0


def test_classifier_on_held_out_texts(spark, odd_docs, no_docs):
    # Invented texts: good ones are plain, bad ones shout.
    rows = [(i, " ".join(prose(i, 60)) if i % 3 else "! ".join(prose(i, 60)).upper()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.filter("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    forest = quality_classifier.fit(docs, labels)
    scored = docs.filter("doc_id >= 200").select("doc_id", quality_classifier.quality_score(F.col("text"), forest).alias("s"))
    assert all((r.s >= 0.5) == (r.doc_id % 3 > 0) for r in scored.collect())
    odd = odd_docs.select(quality_classifier.quality_score(F.col("text"), forest).alias("s")).collect()
    assert len(odd) == 10 and all(0 <= r.s <= 1 for r in odd)
    empty = quality_classifier.fit(no_docs, labels)
    assert {r[0] for r in odd_docs.select(quality_classifier.quality_score(F.col("text"), empty)).collect()} == {0.5}


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    letters = {"one": "abcdefgh", "two": "ghijklmn", "three": "опрстуфх"}
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(rng.choice((8, 200)))), lang)
            for i in range(400) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.fit(docs.filter("doc_id < 300"))
    found = docs.filter("doc_id >= 300").select("lang", language_id.identify(F.col("text"), net).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.98
    odd = {r.doc_id: r.p for r in odd_docs.select("doc_id", language_id.identify(F.col("text"), net).alias("p")).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (2, 3, 4)) and odd[7].lang_pred in letters
    for text, known in [("² ½ ① Ⅷ 12 _ !", False), ("12 ª", True), ("文", True)]:
        assert (language_id._identify(text.encode(), net)[0] != "und") == known
    assert language_id.fit(no_docs) is None


def test_every_language_is_sampled(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_ROWS", 120)
    rows = [(" ".join(prose(1000 * k + i, 9)), f"l{k}") for k in range(6) for i in range(300)] + [("one text", "rare")] * 500
    sample = language_id.sample_rows(spark.createDataFrame(rows, "text string, lang string").coalesce(1)).distinct().collect()
    assert {r.lang for r in sample} == {"l0", "l1", "l2", "l3", "l4", "l5", "rare"}
    assert len(sample) < 180


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice((5, 5, 40, 300))), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == 900 and set(mixed.copies) <= {0, 1, 2}
    sums = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source", dropna=False).agg(
        target=("target", "first"), size=("source_size", "first"), taken=("taken", "sum"), real=("size", "sum"))
    assert (sums["size"] == sums.real).all() and (sums.target <= 2 * sums["size"] + 1e-6).all()
    assert math.isclose(sums.target.sum(), 1.5 * sums["size"].sum())
    assert ((sums.taken - sums.target).abs() <= 10).all()
    assert mixing.copy_documents(docs, mixing.mix(docs)).count() == mixed.copies.sum()
    assert mixing.mix(odd_docs).count() == 10 and mixing.mix(no_docs).count() == 0


def test_balance_over_two_groupings(spark):
    cells = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 300.0), ("b", "x", 200.0), ("b", "y", 50.0)],
                                  "source string, lang string, tokens double")
    by_source = spark.createDataFrame([("a", 300.0), ("b", 250.0)], "source string, target double")
    by_lang = spark.createDataFrame([("x", 350.0), ("y", 200.0)], "lang string, target double")
    rows = mixing.balance(cells, {"source": by_source, "lang": by_lang}, most=5, tolerance=1e-4).collect()
    taken = {(r.source, r.lang): r.tokens * r.rate for r in rows}
    rate = {(r.source, r.lang): r.rate for r in rows}
    assert math.isclose(taken["a", "x"] + taken["a", "y"], 300, rel_tol=1e-3)
    assert math.isclose(taken["a", "x"] + taken["b", "x"], 350, rel_tol=1e-3)
    # Rates are products of one factor for each group.
    assert math.isclose(rate["a", "x"] * rate["b", "y"], rate["a", "y"] * rate["b", "x"], rel_tol=1e-3)
