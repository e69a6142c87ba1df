import random
import re
from collections import Counter

import pytest

from kavosh.llm import collocations


def plain_collocations(rows, least, top):
    """The same result by counting every phrase in plain Python."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if (i, j) != (1, len(p)) and count[(p[0], *p[i:j])] == a}
    out = {}
    for p, a in often.items():
        if p not in covered:
            lang, words, n = p[0], p[1:], total[p[0]]
            cuts = [(1000 * a * n // (count[(lang, *words[:k])] * count[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[(lang, *words[:k])],
                                             count[(lang, *words[k:])], n))
    return sorted((lang, rank, p.decode(), -a, left, right, n, -score) for lang, found in out.items()
                  for rank, (score, a, p, left, right, n) in enumerate(sorted(found)[:top], 1))


@pytest.fixture
def few(monkeypatch):
    """Phrases count as frequent from four occurrences; small tasks merge and send stripes early."""
    monkeypatch.setattr(collocations, "LEAST", 4)
    monkeypatch.setattr(collocations, "MERGE_AT", 500)
    monkeypatch.setattr(collocations, "CHUNK", 300)


def made_up_texts():
    rng = random.Random(5)
    words = ["la", "Le", "été", "x y", "中文", "is", "in", "on", "at", "New", "York", "City"]
    rows = []
    for i in range(300):
        text = [rng.choice(words) for _ in range(rng.randint(0, 30))]
        text.insert(rng.randint(0, len(text)), rng.choice(["New York City", "on the one hand of", "la la la la la la"]))
        rows.append((rng.choice(["a", "b", None]), rng.choice([" ", "  ", "\t"]).join(text).replace("at", rng.choice(["at,", "at\n", "at"]))))
    return rows + [("a", None), ("b", ""), ("c", " \n.,"), ("c", "once")] + rows[:20]


def test_equals_plain_counts(spark, few):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    want = plain_collocations(rows, 4, 40)
    assert sorted(map(tuple, collocations.collocations(docs, top=40).collect())) == want
    assert {r[0] for r in want} == {"a", "b", "und"} and len(want) > 60


def test_one_very_long_text(spark, few):
    rows = [("a", "deep blue sea " * 20_000 + ("w" * 10_000 + " ") * 5)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain_collocations(rows, 4, 2000)


def test_without_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string, n long")).count() == 0
