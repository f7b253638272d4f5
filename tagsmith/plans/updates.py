"""Daily updates of the stored profiles that retag only the users something changed for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.dates import as_of_date, days_since, epoch_local_date
from tagsmith.operators.catalog import family_rules, integer_bands
from tagsmith.operators.profiles import merge_store
from tagsmith.plans.history import RECENCY_FAMILY
from tagsmith.plans.models import DEFAULT_TZ, STANDARD_FAMILY_IDS, standard_families
from tagsmith.plans.runs import family_assignments
from tagsmith.session import stored
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.profile_store import ProfileStore
from tagsmith.sources.tables import read_catalog, read_members, read_orders


def is_new(modified: str, last_run) -> Column:
    """Whether a row changed on the day of ``last_run`` or later; one without a time may have."""
    return F.coalesce(F.col(modified) >= F.to_timestamp(as_of_date(last_run)), F.lit(True))


def users_to_retag(members: DataFrame, orders: DataFrame, catalog: DataFrame, last_run, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """(user_id) of those with new member or order rows, or in another recency band than at the last run.

    The bands that hold a member's days at either date are compared, so that overlapping
    bands count as well. Orders are read once, and only three of their columns.
    """
    changed = members.where(is_new("modified", last_run)).select(F.col("id").alias("user_id"))
    has_new = F.max(is_new("modified", last_run)).alias("has_new")
    buyers = orders.where("memberid IS NOT NULL").groupBy(F.col("memberid").alias("user_id")).agg(F.max("finishtime").alias("latest"), has_new)
    buyers = stored(buyers.select("user_id", "has_new", epoch_local_date(F.col("latest"), tz).alias("day")), "latest-orders")

    def within(date) -> Column:
        return days_since(date, F.col("day")).between(F.col("low"), F.col("high"))

    bands = integer_bands(family_rules(catalog, RECENCY_FAMILY))
    moved = buyers.select("day").distinct().join(bands, within(last_run) != within(as_of)).select("day").distinct()
    due = buyers.where("has_new").select("user_id").union(buyers.join(moved, "day", "left_semi").select("user_id"))
    return changed.union(due).where("user_id IS NOT NULL").distinct()


def retag_changed(spark: SparkSession, root: str, store: ProfileStore, last_run, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bring ``store``, last written by a run of all families at ``last_run``, to ``as_of``.

    Only the users of :func:`users_to_retag` are tagged and merged; the store then equals one
    that a run over all users leaves. Returns the rows that changed (user_id, tags_id).
    """
    catalog, before = read_catalog(spark, root), store.read()
    users = stored(users_to_retag(read_members(spark, root), read_orders(spark, root), catalog, last_run, as_of, tz), "changed-users")

    def of_users(descriptor, rows: DataFrame) -> DataFrame:
        key = descriptor.select_fields[0]
        return rows.join(users.withColumnRenamed("user_id", key), key, "left_semi")

    families = standard_families(as_of, tz)
    assignments = family_assignments(catalog, [families[f] for f in STANDARD_FAMILY_IDS], SourceResolver(spark, root, of_users))
    merged = merge_store(before.join(users, "user_id", "left_semi"), assignments).where("touched")
    old = before.select("user_id", F.col("tags_id").alias("old_tags"), F.lit(True).alias("known"))
    differs = F.col("known").isNull() | ~F.col("tags_id").eqNullSafe(F.col("old_tags"))
    changed = stored(merged.join(old, "user_id", "left").where(differs).select("user_id", "tags_id"), "changed-profiles")
    if not changed.isEmpty():
        store.upsert(changed)
    return changed
