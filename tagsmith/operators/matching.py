"""Matching a per-user feature to a family's rules.

Rules are few (a family has tens of tags), so Spark's own size check broadcasts them and the
large side never shuffles: an exact match is a broadcast hash join and a range match is a
broadcast nested-loop join whose cost is linear in users. Where ranges come by the thousand,
:func:`match_many_ranges` finds them by equality instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class MissingRule(RuntimeError):
    """A feature value has no rule and the match was asked to fail on it."""


def match_exact(
    features: DataFrame,
    rules: DataFrame,
    value: str = "value",
    key: str = "user_id",
    on_missing: str = "null",
) -> DataFrame:
    """(user_id, tag_id) for every rule whose text equals the feature value.

    ``on_missing`` decides what a null or unmatched value gives: ``"null"`` one row with a
    null tag, ``"drop"`` no row, ``"error"`` a failed job naming the value. Two rules with
    the same text give two rows. A non-text feature is compared with the rule text cast
    to its type, so a rule that does not parse simply matches nothing.
    """
    vtype = features.schema[value].dataType
    rule = F.col("rule") if isinstance(vtype, StringType) else F.col("rule").try_cast(vtype)
    right = rules.select("tag_id", rule.alias("__rule"))
    how = "inner" if on_missing == "drop" else "left"
    joined = features.join(right, F.col(value) == F.col("__rule"), how)
    tag = F.col("tag_id")
    if on_missing == "error":
        tag = F.when(
            tag.isNull(),
            F.raise_error(F.concat(F.lit("no rule for value "), F.coalesce(F.col(value).cast("string"), F.lit("null")))),
        ).otherwise(tag).cast("bigint")
    return joined.select(F.col(key).alias("user_id"), tag.alias("tag_id"))


def match_range(
    features: DataFrame, bands: DataFrame, value: str = "value", key: str = "user_id"
) -> DataFrame:
    """(user_id, tag_id) for every band with low <= value <= high; unmatched users drop out.

    Overlapping bands give several rows for one user.
    """
    right = bands.select("tag_id", F.col("low").alias("__low"), F.col("high").alias("__high"))
    cond = (F.col(value) >= F.col("__low")) & (F.col(value) <= F.col("__high"))
    return features.join(right, cond, "inner").select(F.col(key).alias("user_id"), "tag_id")


def _aligned_blocks(ranges: DataFrame, low: str, high: str) -> DataFrame:
    """``ranges`` cut into blocks that start at multiples of their own length, a power of two.

    Adds ``__level`` (the power) and ``__block`` (the start divided by the length). A range has
    two blocks of each length at most, and they cover every integer of it once.
    """
    low, high = f"CAST({low} AS bigint)", f"CAST({high} AS bigint)"
    # first and last whole block of a length within the range; halved first, so that nothing overflows
    first = f"if(__level = 0, {low}, -shiftright(-(shiftright({low}, 1) + ({low} & 1)), __level - 1))"
    last = f"if(__level = 0, {high}, shiftright(shiftright({high}, 1) + ({high} & 1), __level - 1) - 1)"
    spread = ranges.withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(63))))
    spread = spread.withColumns({"__first": F.expr(first), "__last": F.expr(last)}).where("__first <= __last")
    # an odd first and an even last block are not half of a longer one within the range
    ends = F.expr("array(if(__first & 1 = 1, __first, null), if(__last & 1 = 0, __last, null))")
    return spread.withColumn("__block", F.explode(ends)).where("__block IS NOT NULL").drop("__first", "__last")


def join_ranges(rows: DataFrame, ranges: DataFrame, value: str, low: str, high: str) -> DataFrame:
    """Each of ``rows`` with every range that holds its ``value``, both bounds included.

    For many ranges: a row looks up the block of each length that holds its value, at most 64,
    in place of being compared with every range. ``value``, ``low`` and ``high`` name integer
    columns; a null in one of them matches nothing, and neither does a range with low > high.
    """
    blocks = _aligned_blocks(ranges, low, high)
    levels = blocks.agg(F.sort_array(F.collect_set("__level"))).first()[0]
    placed = rows.withColumn("__level", F.explode(F.lit(levels).cast("array<int>")))
    placed = placed.withColumn("__block", F.expr(f"shiftright(CAST({value} AS bigint), __level)"))
    return placed.join(blocks, ["__level", "__block"]).drop("__level", "__block")


def match_many_ranges(
    features: DataFrame, bands: DataFrame, value: str = "value", key: str = "user_id"
) -> DataFrame:
    """What :func:`match_range` gives for integer values, for families with hundreds of bands or more."""
    right = bands.select("tag_id", F.col("low").alias("__low"), F.col("high").alias("__high"))
    return join_ranges(features, right, value, "__low", "__high").select(F.col(key).alias("user_id"), "tag_id")


def require_rules(features: DataFrame, rules: DataFrame, value: str = "value") -> None:
    """Fail naming a value (null included) that equals no rule text; reads only distinct values."""
    values = features.select(F.col(value).alias("v")).distinct()
    rule_text = rules.select(F.col("rule").alias("r")).distinct()
    missing = values.join(rule_text, F.col("v") == F.col("r"), "left_anti").limit(1).collect()
    if missing:
        raise MissingRule(f"no rule for value {missing[0]['v']!r}")
