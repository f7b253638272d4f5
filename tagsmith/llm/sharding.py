"""Shards of nearly equal size from a minimax partition of ordered groups.

Equal texts must share a shard. Their hash puts them into one of ``GROUPS`` ordered groups,
whose sizes are summed by Spark. The smallest capacity for which the groups, taken in
order, fit into the shards is found by binary search with a greedy check; then the
order is cut so that no shard exceeds that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.llm.ranks import with_rank
from tagsmith.session import stored

# Number of ordered groups; bounds what the driver holds, whatever the number of texts.
GROUPS = 1 << 16


def _fill(ends: np.ndarray, start: int, capacity: int) -> int:
    """Where the shard that begins with group ``start`` ends if it takes all it can."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, "right"))


def _fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    """Greedy check: do the groups fit into ``shards`` shards of ``capacity``?"""
    start = 0
    for _ in range(shards):
        start = _fill(ends, start, capacity)
        if start == len(ends):
            return True
    return False


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest possible size of the largest shard when ordered groups stay whole."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    low = max(int(sizes.max(initial=0)), -(-total // shards))
    high = total
    while low < high:
        middle = (low + high) // 2
        if _fits(ends, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard, and the end: no shard above the smallest capacity.

    Within that capacity each cut lies where the sizes that are left divide most evenly, so
    that shards behind an oversized group are not left empty.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.cumsum(sizes, dtype=np.int64)
    back = np.cumsum(sizes[::-1], dtype=np.int64)
    earliest = [len(sizes)]  # by number of shards that follow: the rest from here still fits
    for _ in range(shards - 1):
        earliest.append(len(sizes) - _fill(back, len(sizes) - earliest[-1], capacity))
    cuts = [0]
    for left in range(shards, 1, -1):
        start = cuts[-1]
        before = int(ends[start - 1]) if start else 0
        share = (int(ends[-1]) - before) / left if len(ends) else 0
        even = int(np.searchsorted(ends, before + share - 0.5, "left")) + 1
        if even - 1 > start and abs(ends[even - 2] - before - share) <= abs(ends[min(even, len(ends)) - 1] - before - share):
            even -= 1
        cuts.append(min(max(even, earliest[left - 1], start), _fill(ends, start, capacity)))
    return np.array([*cuts, len(sizes)])


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """A shard (0 to ``shards - 1``) and a slot in it for every row of ``docs``.

    Returns doc_id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard`` and
    ``slot`` (gapless from 0). A null text has no bytes and shares a shard with empty
    ones. Only sizes and counts of the ``GROUPS`` groups reach the driver.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
        ),
        "shard-sizes",
    )
    sizes, counts = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
    for row in rows.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect():
        sizes[row["group"]], counts[row["group"]] = row["size"], row["n"]
    cuts = cut_points(sizes, shards)
    largest = max(int(counts[a:b].sum()) for a, b in zip(cuts[:-1], cuts[1:]))
    shard = sum((F.col("group") >= int(cut)).cast("int") for cut in cuts[1:-1]) if shards > 1 else F.lit(0)
    return with_rank(
        rows.withColumn("shard", F.lit(0) + shard).drop("group"), "shard", "doc_id", largest, "slot"
    )
