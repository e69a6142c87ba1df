"""A blocked Bloom filter that keeps rows without a match out of a join.

The filter is an array of 64-bit blocks.  A key sets and tests four bits of one
block.  It has about four keys for each block and never more than MAX_BLOCKS
blocks, 16 MB with their numbers, so it can always be broadcast.  With more keys
it lets more rows through, and the join that follows still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh.llm.columns import bind

MAX_BLOCKS = 1 << 20


def _bits(key: Column) -> Column:
    """Four of the 64 bits of a block, as a mask."""
    def mask(h: Column) -> Column:
        out = F.lit(0).cast("long")
        for i in range(4):
            bit = F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
            out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        return out
    return bind(F.xxhash64(key, F.lit(1)), mask)


def _probed(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``: whether the key may be among those of ``members``."""
    blocks = min(MAX_BLOCKS, max(16, members.count() // 4))
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    filled = members.groupBy(block.alias("_block")).agg(F.bit_or(_bits(F.col(key))).alias("_bits"))
    hit = bind(_bits(F.col(key)), lambda bits: bits.bitwiseAND(F.col("_bits")) == bits)
    return (rows.withColumn("_block", block).join(F.broadcast(filled), "_block", "left")
            .withColumn("_maybe", F.col(key).isNotNull() & F.coalesce(hit, F.lit(False))).drop("_block", "_bits"))


def possible_matches(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows whose key may be in ``members``; all that are in it are among them."""
    return _probed(rows, members, key).filter("_maybe").drop("_maybe")


def without(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in ``members``.  Only possible matches are shuffled."""
    probed = _probed(rows, members, key)
    doubtful = probed.filter("_maybe").join(members.select(key), key, "left_anti")
    return probed.filter("NOT _maybe").unionByName(doubtful).select(*[F.col(f"`{c}`") for c in rows.columns])
