"""Near-duplicates, repeated passages, benchmark passages and components."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kavosh.llm import decontaminate, near_dedup, substring_dedup
from kavosh.llm.components import connected_components
from kavosh.llm.word_hashes import U64, hash_runs, hash_words
from made_up import prose


def test_run_hashes_depend_on_the_words_alone():
    words = [w.encode() for w in prose(4, 80)]
    hashes = hash_words(b" \n".join(words))
    for n in (1, 2, 3, 5, 8, 50):
        runs = hash_runs(hashes, n)
        assert len(runs) == 81 - n
        assert all(hash_runs(hash_words(b"\t" + b" ".join(words[i:i + n])), n)[0] == runs[i] for i in range(0, 30, 7))


def test_signatures_estimate_the_overlap():
    rng = np.random.default_rng(1)
    errors = []
    for n in (40, 400, 4000):
        for _ in range(20):
            items = rng.integers(0, 1 << 63, n).astype(U64)
            a, b = near_dedup.signature(items[n // 8:]), near_dedup.signature(items[:-(n // 8)])
            errors.append((a == b).mean() - (n - 2 * (n // 8)) / n)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(50, 60)] + [(3, 3), (9, 8), (8, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(50, 60)]} | {8: 8, 9: 8}


def test_groups_are_looked_up_without_a_broadcast(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 30))) for i in range(20)], "doc_id long, text string")
    plan = near_dedup.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def edited(words, seed, n):
    out = list(words)
    for k in range(n):
        out[(seed * 37 + k * 61) % len(out)] = f"edit{seed}x{k}"
    return out


def groups(texts):
    """Components by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0 and found[i] < found[j]:
                    found[j] = found[i]
    return {i: (len(sets[i]), found[i]) for i in texts}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 6)  # several blocks in one family
    base, other = prose(5, 150), prose(6, 30)
    texts = {i: " ".join(edited(base, i, 1 + i % 6)) for i in range(10, 40)}
    texts |= {50: " ".join(other), 51: " ".join(other).upper(), 52: " ".join(other[:-3]), 53: "a b", 54: "A  B", 55: "a b c",
              56: None, 57: "", 5: " ".join(base)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == groups(texts)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == 10
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, None: None}
    kept = near_dedup.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 8
    assert near_dedup.near_duplicates(no_docs).count() == 0


def without_repeats(texts):
    """Kept words of each text, by remembering every window."""
    seen, kept = {}, {}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        cut = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(dict.fromkeys(windows))
        kept[i] = [w for k, w in enumerate(words) if k not in cut]
    return kept


def test_repeated_passages_equal_a_plain_search(spark):
    common, rare = prose(7, 70), prose(8, 64)
    texts = {i: " ".join(prose(100 + i, 30 + i) + common[i % 9:] + prose(200 + i, 40)) for i in range(60)}
    texts |= {70: " ".join(rare), 71: "\n".join(["x", *rare[5:], "y"]), 72: " ".join(rare[:49]), 73: " ".join(rare + rare),
              74: "a " * 300, 75: "a " * 120, 76: None, 77: "", 78: "é ü " + " ".join(rare[3:60]) + " 中文"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    texts_only = docs.filter("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    assert len(substring_dedup._common_phrases(texts_only)[0]) > 0  # the automaton takes part
    expected = without_repeats(texts)
    for r in substring_dedup.remove_repeats(docs).collect():
        assert re.findall(r"[^\x20\x09-\x0D]+", r.text or "") == expected[r.doc_id], r.doc_id
        assert r.n_words - r.n_removed == len(expected[r.doc_id])


def test_similar_hashes_are_no_repeats(spark):
    # Two windows that differ in the last word, chosen because half of their hash bits agree.
    texts = [" ".join([*prose(30, 49), last]) for last in ("w95575", "w208337")]
    one, two = (int(hash_runs(hash_words(t.encode()), 50)[0]) for t in texts)
    assert one != two and one >> 32 == two >> 32
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.remove_repeats(docs).collect()] == [0, 0]


def test_anchors_of_texts_longer_than_a_block(monkeypatch):
    words = hash_words(" ".join(prose(31, 1000)).encode())

    def each_window():
        anchor, first = substring_dedup.find_anchors(words)
        return np.repeat(anchor, np.diff(first, append=951)).tolist()

    whole = each_window()
    monkeypatch.setattr(substring_dedup, "PLACE_BITS", U64(7))
    assert len(whole) == 951 and each_window() == whole


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    rows = substring_dedup.remove_repeats(odd_docs).collect()
    assert len(rows) == 10
    assert {r.doc_id: r.n_removed for r in rows} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 3000, 7: 0, 8: 0, None: 0}
    assert {r.doc_id: r.text for r in rows if r.doc_id in (2, 3, 7)} == {2: None, 3: "", 7: "ein é 中文 \U0001F600 wort"}
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_benchmark_passages(spark, odd_docs, no_docs):
    item = prose(9, 15)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Short, item!"), (3, None), (None, "word"), (4, "?!"),
                                   (10, " ".join(item[2:13]))], "item_id long, text string")
    texts = {1: "é! " + "; ".join(item[:11]).upper() + " tail", 2: "a SHORT -- item, short items", 3: " ".join(item[:9]),
             4: None, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.h for r in decontaminate.with_hits(docs, items, name="h").collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in range(1, 6)] == [
        (13, 11, ["1"]), (5, 2, ["2"]), (9, 0, []), (0, 0, []), (0, 0, [])]
    assert [texts[2][a:b] for a, b in got[2].passages] == ["SHORT -- item"]
    assert [texts[1][a:b] for a, b in got[1].passages] == ["; ".join(item[:11]).upper()]
    # The item without an id is one document's whole text.
    assert 8 not in [r.doc_id for r in decontaminate.drop_contaminated(odd_docs, items).collect()]
    assert decontaminate.drop_contaminated(odd_docs, items).count() == 9
    hits = decontaminate.with_hits(odd_docs.filter("doc_id = 8"), items).first().hits
    assert (hits.n_hit, hits["items"]) == (1, [])
    assert decontaminate.drop_contaminated(odd_docs, items.limit(0)).count() == 10
    assert decontaminate.drop_contaminated(no_docs, items).count() == 0


@pytest.mark.parametrize("most", [200_000, 25])
def test_benchmark_passages_equal_a_plain_search(spark, monkeypatch, most):
    """One automaton or several: the same hits as looking for every window in every text."""
    monkeypatch.setattr(decontaminate, "MAX_PATTERNS", most)
    rng = random.Random(8)
    items = {str(i): " ".join(prose(50 + i, rng.choice([3, 9, 10, 14, 25]))) for i in range(8)}
    texts = []
    for i in range(60):
        words = prose(100 + i, rng.randint(0, 30))
        for item in rng.sample(sorted(items), 2):
            part = items[item].upper().split()
            start = rng.randint(0, max(0, len(part) - 10))
            at = rng.randint(0, len(words))
            words[at:at] = part[start:start + rng.choice([3, 9, 10, 12])]
        texts.append(", ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), ("none", None), ("blank", " .")], "item_id string, text string")
    got = {r.doc_id: r.hits for r in decontaminate.with_hits(docs, benchmark).collect()}
    clean = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, found = text.lower().split(", ") if text else [], set(), set()
        for item, whole in items.items():
            whole = whole.split()
            for k in range(max(1, len(whole) - 9)):
                window = whole[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
        assert (i in clean) == (not hit)
    assert 5 < len(clean) < 55
