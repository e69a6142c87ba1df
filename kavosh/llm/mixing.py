"""Mixing sources to target token counts by entropy balancing.

Among all ways to weight the documents that give each source its target number
of tokens, the operator takes the one whose token distribution is closest (in
relative entropy) to the original.  In that solution a document's rate is the
exponential of its groups' multipliers, capped at the most copies allowed.
Newton steps on the convex dual find the multipliers.  Rates are then rounded
to whole copies.

Sizes count words.  A null text has size 0 and is never copied.  Null sources
form one group of their own.  Rows that repeat are separate documents.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavosh.llm.columns import SPACE
from kavosh.session import stage

MAX_COPIES = 2


def word_count(text: Column) -> Column:
    """Number of words, without building them: each word shrinks to one letter."""
    short = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(short, SPACE, "")).cast("long")


def share_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1),
                  most: float = MAX_COPIES) -> DataFrame:
    """Adds ``target``: each source's part of ``share`` times all tokens.

    ``sizes`` has one row per source (source, source_size).  Sources in order,
    null last, get the repeating weights.  A target stops at ``most`` times its
    source's size, and the excess is shared out again by weight.  The table has
    one row per source, so ranking it in one task is cheap.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    repeating = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sizes.withColumn("_w", F.get(repeating, (F.row_number().over(order) - 1) % len(weights)))
                .withColumn("_cap", most * F.col("source_size")))
    # In order of cap per weight, a source is capped as long as the level that
    # the budget left by the earlier ones allows reaches its cap.
    filling = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").isNull(), "source")
    before, every = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
    capped = weighted.withColumn("_full", F.col("_cap") <= level * F.col("_w"))
    rest = (share * F.sum("source_size").over(every)
            - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(every))
    free = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_w"))).over(every)
    return capped.select("source", "source_size", F.when(F.col("_full"), F.col("_cap"))
                         .otherwise(rest * F.col("_w") / F.nullif(free, F.lit(0.0))).alias("target"))


def balance(cells: DataFrame, targets: dict[str, DataFrame], most: float = MAX_COPIES,
            tolerance: float = 1e-9, max_steps: int = 60) -> DataFrame:
    """Adds ``rate`` to ``cells`` so that every group meets its token target.

    ``cells`` has one row per combination of groups, with its ``tokens``.
    ``targets`` gives, for each group column, a table (that column, target).
    Groups of one column are disjoint, so their part of the Hessian is diagonal
    and one aggregation yields a Newton step for all of them at once.
    """
    cells = stage(cells.withColumn("_tilt", F.lit(0.0)), "mix-cells")
    rate = F.least(F.exp("_tilt"), F.lit(float(most)))
    for _ in range(max_steps):
        worst = 0.0
        for column, wanted in targets.items():
            sums = cells.groupBy(column).agg(F.sum(F.col("tokens") * rate).alias("_mass"))
            gap = F.col("target") - F.col("_mass")
            # The mass is also its own derivative, or above it where rates are
            # capped, which only makes the step shorter.
            step = F.when((F.abs(gap) > tolerance * F.greatest("target", F.lit(1.0))) & (F.col("_mass") > 0),
                          F.greatest(F.least(gap / F.col("_mass"), F.lit(math.log(most))), F.lit(-1.0))).otherwise(0.0)
            moves = (sums.join(wanted.select(F.col(column).alias("_key"), "target"), F.col(column).eqNullSafe(F.col("_key")))
                     .select("_key", step.alias("_step"), (F.abs(gap) / F.greatest("target", F.lit(1.0))).alias("_gap")))
            cells = stage(cells.drop("_gap").join(moves, F.col(column).eqNullSafe(F.col("_key")), "left")
                          .withColumn("_tilt", F.col("_tilt") + F.coalesce("_step", F.lit(0.0)))
                          .drop("_key", "_step"), "mix-cells")
            worst = max(worst, cells.agg(F.max("_gap")).first()[0] or 0.0)
        if worst <= tolerance:
            break
    return cells.withColumn("rate", rate).drop("_tilt", "_gap")


def _round_classes(classes: pd.DataFrame) -> pd.DataFrame:
    """Copies for each class of equally long documents of one source.

    Longest first, each class takes the copies that bring the running total
    nearest to what the rates ask for, unless the shorter documents could not
    make up for the rest.  The error left at the end is about one short
    document.
    """
    classes = classes.sort_values("size", ascending=False)
    words = classes["size"] * classes["n"]
    # What the classes still to come could add or leave out.
    more, less = (words * (classes["most"] - classes["rate"])).sum(), (words * classes["rate"]).sum()
    owed, copies = 0.0, []
    for size, n, rate, most in zip(classes["size"], classes["n"], classes["rate"], classes["most"]):
        owed += size * n * rate
        more -= size * n * (most - rate)
        less -= size * n * rate
        take = math.floor(owed / size + 0.5) if size else 0
        if size and owed - take * size > more:
            take += 1
        elif size and take * size - owed > less:
            take -= 1
        take = min(int(most * n), max(0, take))
        owed -= take * size
        copies.append(take)
    return classes.assign(copies=copies)[["source", "size", "n", "copies"]]


def round_to_copies(docs: DataFrame, rates: DataFrame, most: int = MAX_COPIES) -> DataFrame:
    """Adds whole ``copies`` to documents (doc_id, source, size).

    ``rates`` has one rate per source.  A source is rounded over its distinct
    sizes, of which there are no more than the longest text has words.  Within
    a class of equally long documents, the extra copies go to those first in
    hash order.  That order is counted in ranges of the hash, so a class that
    holds most documents is still ranked in many tasks.
    """
    classes = (docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
               .join(rates.select(F.col("source").alias("_key"), "rate"), F.col("source").eqNullSafe(F.col("_key")))
               .select("source", "size", "n", "rate", F.lit(float(most)).alias("most")))
    counts = classes.groupBy("source").applyInPandas(
        _round_classes, "source string, size long, n long, copies long")
    placed = (docs.withColumn("_h", F.xxhash64("doc_id"))
              .withColumn("_range", F.shiftrightunsigned("_h", 52)))
    ranges = placed.groupBy("source", "size", "_range").agg(F.count(F.lit(1)).alias("_in_range"))
    earlier = Window.partitionBy("source", "size").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.withColumn("_before", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)))
    plan = (before.alias("r").join(counts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
                                   & (F.col("r.size") == F.col("c.size")))
            .select(F.col("r.source").alias("_s"), F.col("r.size").alias("_z"), F.col("r._range").alias("_r"),
                    "_before", F.floor(F.col("copies") / F.col("n")).alias("_each"),
                    (F.col("copies") % F.col("n")).alias("_extra")))
    within = Window.partitionBy("source", "size", "_range").orderBy("_h", "doc_id")
    ranked = placed.withColumn("_rank", F.row_number().over(within))
    return (ranked.join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z"))
                        & (F.col("_range") == F.col("_r")))
            .withColumn("copies", (F.col("_each") + F.when(F.col("_before") + F.col("_rank") <= F.col("_extra"), 1)
                                   .otherwise(0)).cast("long"))
            .drop("_h", "_range", "_rank", "_s", "_z", "_r", "_before", "_each", "_extra"))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies."""
    sized = stage(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                              word_count(F.col("text")).alias("size")), "mix-sizes")
    sizes = stage(share_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights),
                  "mix-targets")
    rates = balance(sizes.select("source", F.col("source_size").alias("tokens")),
                    {"source": sizes.select("source", "target")})
    copies = round_to_copies(sized, rates)
    totals = sizes.select(F.col("source").alias("_key"), "source_size", "target")
    return copies.join(totals, F.col("source").eqNullSafe(F.col("_key"))).drop("_key")


def copy_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` with every document repeated as often as ``mixed`` says.

    Rows that share a doc_id share its largest number of copies.
    """
    copies = (mixed.filter("copies > 0").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").cast("int").alias("_copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
