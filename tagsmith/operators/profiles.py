"""Stored profiles: parsing tag text and merging new assignments into it.

The merge is a single shuffle: stored rows and assignment rows are unioned and grouped
by user, which co-groups both sides in one exchange instead of an aggregation followed
by a join. Every user appears once per side at most (assignments are a handful per
family), so no group grows with the data.

Policies:

* ``accumulate`` adds the new tags to the stored set; nothing is removed.
* ``overwrite`` replaces a matched user's tags with the new ones; unmatched users keep theirs.
* ``replace_family`` removes the family's own ids from the stored set, then adds the new
  ones; users holding an old id of the family are rewritten even without a new tag.

A stored text holding a non-integer token is never rewritten under ``accumulate`` or
``replace_family``: the row is kept as it is and flagged ``quarantined``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsmith.functions.tagsets import except_ids, parse_tag_text, tag_text, union_ids

POLICIES = ("accumulate", "overwrite", "replace_family")


def parse_profiles(stored: DataFrame) -> DataFrame:
    """(user_id, tags_id, tag_ids, valid) for every stored row."""
    ids, valid = parse_tag_text(F.col("tags_id"))
    return stored.select("user_id", "tags_id", ids.alias("tag_ids"), valid.alias("valid"))


def normalize_profiles(stored: DataFrame) -> DataFrame:
    """Canonical tag text of every stored row; rows with a non-integer token keep their text."""
    ids, valid = parse_tag_text(F.col("tags_id"))
    return stored.select(
        "user_id",
        F.when(valid, tag_text(ids)).otherwise(F.col("tags_id")).alias("tags_id"),
        "updated_at",
        (~valid).alias("quarantined"),
    )


def new_tag_sets(assignments: DataFrame) -> DataFrame:
    """(user_id, new_tags): each user's non-null new tags, distinct and ascending (maybe empty)."""
    return (
        assignments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("tag_id")).alias("new_tags"))
    )


def merge_store(
    stored: DataFrame,
    assignments: DataFrame,
    policy: str = "accumulate",
    family_tag_ids: list[int] | None = None,
    run_time=None,
    rewrite_holders: bool = True,
) -> DataFrame:
    """The whole store after merging ``assignments`` into ``stored``.

    An assignment is a user_id with one ``tag_id``, or with an array ``tag_ids``; null tags
    count for nothing.

    Under ``replace_family``, ``rewrite_holders`` also rewrites stored users that hold one
    of the family's ids but have no assignment row (their old tag is removed).

    Returns user_id, tags_id, updated_at, touched (the row was rewritten or created),
    quarantined (the stored text is invalid, so the row is left alone) and new_tags.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown merge policy {policy!r}")
    if policy == "replace_family" and family_tag_ids is None:
        raise ValueError("replace_family needs the family's tag ids")
    run_time = F.current_timestamp() if run_time is None else run_time

    null_text = F.lit(None).cast("string")
    null_ts = F.lit(None).cast("timestamp")
    no_tags = F.lit(None).cast("array<bigint>")
    given = F.col("tag_ids") if "tag_ids" in assignments.columns else F.array("tag_id")
    stored_rows = stored.select(
        "user_id",
        F.col("tags_id").alias("s_text"),
        F.col("updated_at").alias("s_updated"),
        F.lit(True).alias("s_present"),
        no_tags.alias("tags"),
        F.lit(False).alias("a_present"),
    )
    assignment_rows = assignments.where(F.col("user_id").isNotNull()).select(
        "user_id",
        null_text.alias("s_text"),
        null_ts.alias("s_updated"),
        F.lit(False).alias("s_present"),
        given.cast("array<bigint>").alias("tags"),
        F.lit(True).alias("a_present"),
    )
    grouped = (
        stored_rows.unionByName(assignment_rows)
        .groupBy("user_id")
        .agg(
            F.max("s_text").alias("s_text"),
            F.max("s_updated").alias("s_updated"),
            F.max("s_present").alias("s_present"),
            F.max("a_present").alias("a_present"),
            F.flatten(F.collect_set("tags")).alias("new_tags"),
        )
        # distinct, without nulls
        .withColumn("new_tags", F.sort_array(F.array_except("new_tags", F.array(F.lit(None).cast("bigint")))))
    )
    ids, valid = parse_tag_text(F.col("s_text"))
    new = F.col("new_tags")
    has_new = F.size(new) > 0
    if policy == "accumulate":
        touched = F.col("a_present")
        merged = union_ids(ids, new)
        blocked = F.col("s_present") & ~valid
    elif policy == "overwrite":
        touched = has_new
        merged = new
        blocked = F.lit(False)
    else:
        family = F.array(*[F.lit(int(t)) for t in family_tag_ids]).cast("array<bigint>")
        holds_family = F.coalesce(F.arrays_overlap(ids, family), F.lit(False))
        touched = F.col("a_present") | holds_family if rewrite_holders else F.col("a_present")
        merged = union_ids(except_ids(ids, family), new)
        blocked = F.col("s_present") & ~valid
    rewrite = touched & ~blocked
    return grouped.select(
        "user_id",
        F.when(rewrite, tag_text(merged)).otherwise(F.col("s_text")).alias("tags_id"),
        F.when(rewrite, run_time).otherwise(F.col("s_updated")).alias("updated_at"),
        rewrite.alias("touched"),
        blocked.alias("quarantined"),
        F.col("s_present").alias("stored"),
        new.alias("new_tags"),
    ).where(F.col("stored") | rewrite)
