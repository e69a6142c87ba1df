"""Top-k and ordering helpers that stay distributed and skew-safe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _comparator(spec: list[tuple[str, bool]]) -> str:
    """SQL comparator for array_sort: fields in order, ascending or not.

    Nulls sort first when ascending and last when descending, as orderBy does.
    """
    expr = "0"
    for field, asc in reversed(spec):
        lo, hi = ("-1", "1") if asc else ("1", "-1")
        expr = (f"CASE WHEN l.`{field}` IS NULL AND r.`{field}` IS NULL THEN {expr} "
                f"WHEN l.`{field}` IS NULL THEN {lo} WHEN r.`{field}` IS NULL THEN {hi} "
                f"WHEN l.`{field}` < r.`{field}` THEN {lo} WHEN l.`{field}` > r.`{field}` THEN {hi} "
                f"ELSE {expr} END")
    return expr


def rank_top(df: DataFrame, spec: list[tuple[str, bool]], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` ordered by ``spec``, numbered 1..k.

    ``spec`` lists (column, ascending).  ``orderBy().limit(k)`` runs as a
    per-partition top-k and a merge of at most k rows per partition; the k
    survivors are then numbered by sorting them in one bounded array, so no
    window without partitioning is needed.
    """
    cols = df.columns
    order = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in spec]
    top = df.orderBy(*order).limit(k)
    packed = top.agg(F.collect_list(F.struct(*cols)).alias("_rows"))
    ordered = packed.select(F.posexplode(F.expr(f"array_sort(_rows, (l, r) -> {_comparator(spec)})"))
                            .alias("_pos", "_r"))
    return ordered.select((F.col("_pos") + 1).cast("int").alias(rank_col),
                          *[F.col("_r")[c].alias(c) for c in cols])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k,
                    rank_col: str = "rank", salt_on: str | None = None,
                    salt_buckets: int = 32) -> DataFrame:
    """Per group, the first ``k`` rows in ``order``, ranked from 1.

    ``k`` is an int or a column holding each group's own limit.  When
    ``salt_on`` is given, a hot group is first cut into ``salt_buckets``
    sub-groups by a hash of that column and each keeps its own top k; the
    final per-group window then sees at most ``salt_buckets * k`` rows of any
    group.  This is exact: every row of a group's top k is within the top k
    of its own sub-group.
    """
    limit = k if isinstance(k, Column) else F.lit(k)
    staged = df
    if salt_on is not None and salt_buckets > 1:
        staged = staged.withColumn("_salt", F.pmod(F.xxhash64(salt_on), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
        staged = (staged.withColumn("_r1", F.row_number().over(w1))
                        .where(F.col("_r1") <= limit).drop("_r1", "_salt"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (staged.withColumn(rank_col, F.row_number().over(w2).cast("int"))
                  .where(F.col(rank_col) <= limit))
