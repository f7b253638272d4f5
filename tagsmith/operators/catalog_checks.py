"""Catalog checks: rows that would break or confuse a tagging run, and tag ancestry.

Both work on the catalog as a table. Overlapping ranges are found with window functions
over each family's ranges sorted by their low bound, not by pairing siblings, and
ancestry is resolved by pointer doubling, which needs a number of join rounds that
grows with the logarithm of the tree depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.operators.catalog import RANGE_FAMILIES, _with_range_bounds, decode_descriptors
from tagsmith.session import shared_dir

PROBLEMS = ("bad_descriptor", "bad_range", "overlapping_range", "repeated_rule", "no_rule", "orphan")

# Rounds of pointer doubling between lineage cuts.
ROUNDS_PER_CHECKPOINT = 4


def catalog_problems(catalog: DataFrame, range_families=RANGE_FAMILIES) -> DataFrame:
    """(id, problem) for every catalog row and problem found; retired rows included."""
    bad_descriptor = (
        decode_descriptors(catalog).where(~F.col("valid")).select(F.col("family_id").alias("id"))
    ).withColumn("problem", F.lit("bad_descriptor"))

    ranges = _with_range_bounds(
        catalog.where(F.col("pid").isin(list(range_families))).select("id", "pid", "rule")
    )
    bad_range = ranges.where(~F.col("valid")).select("id", F.lit("bad_range").alias("problem"))

    ordered = Window.partitionBy("pid").orderBy("low", "high", "id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    valid = ranges.where("valid")
    overlapping = (
        valid.select(
            "id",
            "low",
            "high",
            F.max("high").over(before).alias("prev_high"),
            F.lead("low").over(ordered).alias("next_low"),
        )
        .where((F.col("low") <= F.col("prev_high")) | (F.col("next_low") <= F.col("high")))
        .select("id", F.lit("overlapping_range").alias("problem"))
    )

    siblings = Window.partitionBy("pid", "rule")
    repeated = (
        catalog.where(F.col("pid").isNotNull() & F.col("rule").isNotNull())
        .select("id", F.count("*").over(siblings).alias("n"))
        .where(F.col("n") > 1)
        .select("id", F.lit("repeated_rule").alias("problem"))
    )

    no_rule = catalog.where((F.col("level") == 5) & F.col("rule").isNull()).select(
        "id", F.lit("no_rule").alias("problem")
    )

    ids = catalog.select(F.col("id").alias("parent"))
    orphan = (
        catalog.where(F.col("pid").isNotNull())
        .join(ids, F.col("pid") == F.col("parent"), "left_anti")
        .select("id", F.lit("orphan").alias("problem"))
    )

    out = bad_descriptor
    for part in (bad_range, overlapping, repeated, no_rule, orphan):
        out = out.unionByName(part)
    return out.distinct()


def hierarchy_paths(catalog: DataFrame) -> DataFrame:
    """Ancestry of every catalog row, root first: (id, root_id, depth, path_ids, path_names).

    Each row keeps the ids and names from itself up to (not including) its current
    pointer. Every round joins each open row with the state of the row it points to,
    doubling the covered distance. A pointer to a missing id, or two segments that share
    an id (a loop), marks the row broken; broken rows get null paths.
    """
    shared_dir(catalog.sparkSession)
    state = catalog.select(
        "id",
        F.col("pid").alias("nxt"),
        F.array("id").alias("ids_up"),
        F.array("name").alias("names_up"),
        F.when(F.col("pid").isNull(), "done").otherwise("open").alias("status"),
    )
    rounds = 0
    while state.where(F.col("status") == "open").limit(1).count() > 0:
        p = state.select(
            F.col("id").alias("p_id"),
            F.col("nxt").alias("p_nxt"),
            F.col("ids_up").alias("p_ids"),
            F.col("names_up").alias("p_names"),
            F.col("status").alias("p_status"),
        )
        joined = state.join(
            p, (F.col("status") == "open") & (F.col("nxt") == F.col("p_id")), "left"
        )
        is_open = F.col("status") == "open"
        missing = is_open & F.col("p_id").isNull()
        loop = is_open & F.arrays_overlap(F.col("ids_up"), F.col("p_ids"))
        status = (
            F.when(~is_open, F.col("status"))
            .when(missing | loop, "broken")
            .otherwise(F.col("p_status"))
        )
        extend = is_open & ~missing & ~loop
        state = joined.select(
            "id",
            F.when(extend, F.col("p_nxt")).otherwise(F.col("nxt")).alias("nxt"),
            F.when(extend, F.concat("ids_up", "p_ids")).otherwise(F.col("ids_up")).alias("ids_up"),
            F.when(extend, F.concat("names_up", "p_names")).otherwise(F.col("names_up")).alias("names_up"),
            status.alias("status"),
        )
        rounds += 1
        if rounds % ROUNDS_PER_CHECKPOINT == 0:
            state = state.checkpoint(eager=True)
    done = F.col("status") == "done"
    path = F.reverse("ids_up")
    return state.select(
        "id",
        F.when(done, F.get(path, 0)).alias("root_id"),
        F.when(done, F.size("ids_up")).cast("int").alias("depth"),
        F.when(done, path).alias("path_ids"),
        F.when(done, F.array_join(F.reverse("names_up"), " / ")).alias("path_names"),
    )
