"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit for each failed rule, so a policy (a named set of rules) can be
applied, changed or compared later without reading the texts again.

A null or empty text has no words: all its measurements are zero and it fails
``too_few_words``.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.llm.columns import bind, split_words

MIN_WORDS = 50

# Rule i owns bit i of ``failed_rules``.  New rules go at the end, so that
# ledgers written earlier keep their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < MIN_WORDS,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbol_heavy": lambda m: 10 * m.n_symbols > m.n_words,
    "odd_word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "shouting": lambda m: 100 * m.n_capitals > 30 * m.word_chars,
}

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the positions
    of the repeated ones, in order, give the covered words.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                                 i.alias("i")))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, k: F.coalesce(F.get(ordered, k - 1).h == w.h, F.lit(False))
                            | F.coalesce(F.get(ordered, k + 1).h == w.h, F.lit(False)))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w.i)), start,
            lambda acc, i: F.struct(i.alias("last"), (acc.n + F.least(F.lit(3), i - acc.last)).alias("n")),
            lambda acc: acc.n)

    return bind(F.sort_array(windows), covered)


def _measure(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return bind(lines, lambda lines: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals")))
    return bind(split_words(text), of_words)


def ledger(text: Column) -> Column:
    """Measurements of a text and ``failed_rules``, as one struct column."""
    def entry(m: Column) -> Column:
        bits = [F.when(rule(m), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
                for i, rule in enumerate(RULES.values())]
        failed = bits[0]
        for bit in bits[1:]:
            failed = failed.bitwiseOR(bit)
        return F.struct(*[m[name].alias(name) for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")],
            failed.alias("failed_rules"))
    return bind(_measure(F.coalesce(text, F.lit(""))), entry)


def passes(failed_rules: Column, policy: str) -> Column:
    """The verdict of a policy on a ledger entry."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and those only it rejects.

    ``entries`` needs the column ``failed_rules``.  Documents are first counted
    by bitmask, so the rules are compared over a handful of rows.
    """
    mask = policy_mask(policy)
    counts = (entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
              .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[policy]])
    per_rule = counts.select("bits", "n", F.inline(rules))
    return per_rule.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"))


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with their columns."""
    return docs.filter(passes(ledger(F.col(text)).failed_rules, policy))
