"""Gapless ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task orders at a time, about.
BLOCK_ROWS = 20_000


def with_rank(df: DataFrame, group: str, key: str, largest: int, name: str = "rank") -> DataFrame:
    """``df`` with each row's rank (from 0, without gaps) within its ``group``.

    A group is dealt into blocks by a hash of ``key``; rows are ordered by ``key`` within
    a block, and a block begins where the blocks before it end. ``largest`` is the row
    count of the largest group: it sets the number of blocks, so no task ever orders a
    whole large group. Rows equal in ``group`` and ``key`` are ranked in no set order.
    """
    blocks = max(1, -(-largest // BLOCK_ROWS))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(group).orderBy("_block")
    sizes = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_size"))
    first = sizes.select(group, "_block", (F.sum("_size").over(before) - F.col("_size")).alias("_first"))
    within = Window.partitionBy(group, "_block").orderBy(key)
    return (
        dealt.withColumn("_within", F.row_number().over(within) - 1)
        .join(first, [group, "_block"])
        .withColumn(name, (F.col("_first") + F.col("_within")).cast("long"))
        .drop("_block", "_within", "_first")
    )
