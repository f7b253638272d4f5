"""Profile jobs: reading, normalising and upserting stored profiles, merges and family runs.

Every job that writes takes a store folder (by default a fresh folder under the shared
``spark.checkpoint.dir``) seeded by the stored snapshot, writes a new version there and
returns what it wrote, read back. The snapshot it reads is never written to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.tagsets import parse_tag_text, tag_text
from tagsmith.operators.catalog import CatalogError, family_tag_ids
from tagsmith.operators.profiles import merge_store, new_tag_sets, normalize_profiles, parse_profiles
from tagsmith.plans.models import DEFAULT_TZ, STANDARD_FAMILY_IDS, Family, standard_families
from tagsmith.plans.runs import RunResult, run_families
from tagsmith.plans.tag_jobs import DEFAULT_AS_OF, assignments_of
from tagsmith.schemas import PROFILE_STORE
from tagsmith.session import new_work_dir
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.profile_store import IndexProfileStore, ProfileStore
from tagsmith.sources.versioned import VersionedFolder
from tagsmith.sources.tables import read_catalog, read_members, read_stored_profiles, read_table, table_path


def open_store(spark: SparkSession, root: str, store_root: str | None = None, seeded: bool = True) -> ProfileStore:
    """A profile store folder seeded by ``<root>/profile_store.parquet`` (missing counts as empty)."""
    seed = table_path(root, "profile_store") if seeded else None
    return ProfileStore(spark, store_root or new_work_dir(spark, "profile_store"), seed)


def profile_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored profiles with their tag text parsed into a sorted id set and a validity flag."""
    return parse_profiles(read_stored_profiles(spark, root)).select("user_id", "tag_ids", "valid")


def gender_stand_in_update(members: DataFrame) -> DataFrame:
    """An update of the store built from members: tag 5 for gender '1', 6 for '2', else null."""
    tags = F.when(F.col("gender") == "1", "5").when(F.col("gender") == "2", "6")
    return members.select(F.col("id").alias("user_id"), tags.alias("tags_id"))


def profile_upsert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Upsert a table of new profile rows into the store by user; returns the store after it."""
    store = open_store(spark, root, store_root)
    path = store.upsert(gender_stand_in_update(read_members(spark, root)))
    return spark.read.schema(PROFILE_STORE).parquet(path).select("user_id", "tags_id")


def profile_store_normalize(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rewrite every stored tag text in canonical form into a new store version, in one write.

    Rows with a non-integer token keep their text and are flagged ``quarantined`` in the
    version written.
    """
    store = open_store(spark, root, store_root)
    path = store.write(normalize_profiles(store.read()), keep_flags=True)
    return spark.read.schema(PROFILE_STORE).parquet(path).select("user_id", "tags_id")


def live_tags(*catalogs: DataFrame) -> DataFrame:
    """One row with the ids of all tags (level 5) that are not retired; a null state is no retirement."""
    parts = [c.where("level = 5 AND coalesce(state, 1) != 0").select("id") for c in catalogs]
    return reduce(DataFrame.union, parts).agg(F.collect_set("id").alias("ids"))


def retired_tag_sweep(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Take tags that were retired or no longer exist out of the store; returns the store after it.

    Merges only add tags, so these would stay forever. Rows without such a tag keep their text,
    and so do rows with a non-integer token, which are flagged ``quarantined`` in the version
    written.
    """
    live = live_tags(read_table(spark, root, "tag_catalog"), read_table(spark, root, "value_catalog")).scalar()
    store = open_store(spark, root, store_root)
    ids, valid = parse_tag_text(F.col("tags_id"))
    stale = valid & (F.size(F.array_except(ids, live)) > 0)
    swept = store.read().select(
        "user_id",
        F.when(stale, tag_text(F.array_intersect(ids, live))).otherwise(F.col("tags_id")).alias("tags_id"),
        F.when(stale, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
        (~valid).alias("quarantined"),
    )
    return store.read_version(store.write_merged(swept)).select("user_id", "tags_id")


def _recency(spark, root, as_of, tz) -> DataFrame:
    return assignments_of(spark, root, [23], as_of, tz).select("user_id", "tag_id")


def _quarantine(spark: SparkSession, root: str, quarantine_root: str | None) -> None:
    """Write the stored rows whose tag text holds a non-integer token to a quarantine folder."""
    unreadable = parse_profiles(read_stored_profiles(spark, root)).where("not valid")
    folder = VersionedFolder(spark, quarantine_root or new_work_dir(spark, "profile_quarantine"))
    folder.write(unreadable.select("user_id", "tags_id"))


def profile_merge_accumulate(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ, quarantine_root: str | None = None
) -> DataFrame:
    """Recency tags added to each user's stored set: one row per user with a new tag.

    Stored rows with a non-integer token are left alone and written to a quarantine folder.
    """
    _quarantine(spark, root, quarantine_root)
    merged = merge_store(read_stored_profiles(spark, root), _recency(spark, root, as_of, tz), "accumulate")
    return merged.where(F.col("touched") & (F.size("new_tags") > 0)).select("user_id", "tags_id")


def profile_merge_overwrite(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each user's new recency tags alone, replacing whatever was stored."""
    new = new_tag_sets(_recency(spark, root, as_of, tz))
    return new.where(F.size("new_tags") > 0).select("user_id", tag_text("new_tags").alias("tags_id"))


def profile_merge_replace_family(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    family_id: int = 23,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Stored tags minus the family's ids plus its new tags, for users the family touches.

    Stored rows with a non-integer token are left alone and written to a quarantine folder.
    """
    _quarantine(spark, root, quarantine_root)
    catalog = read_catalog(spark, root)
    assignments = assignments_of(spark, root, [family_id], as_of, tz).select("user_id", "tag_id")
    merged = merge_store(
        read_stored_profiles(spark, root),
        assignments,
        "replace_family",
        family_tag_ids(catalog, [family_id]),
    )
    return merged.where("touched").select("user_id", "tags_id")


def run_into_store(
    spark: SparkSession,
    root: str,
    family_ids,
    policy: str = "accumulate",
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    store_root: str | None = None,
    seeded: bool = True,
    catalog: DataFrame | None = None,
    families: dict[int, Family] | None = None,
    resolver: SourceResolver | None = None,
    store: ProfileStore | IndexProfileStore | None = None,
) -> RunResult:
    """Run the given families into a profile store folder and return where the run wrote.

    By default the catalog and the sources are read from the snapshots in ``root``; pass a
    ``catalog`` (for example read over JDBC) or a ``resolver`` without a snapshot folder to
    read the live catalog and indexes instead, and a ``store`` (such as an
    :class:`IndexProfileStore`) to write somewhere else than a store folder.
    """
    families = families or standard_families(as_of, tz)
    chosen = [families[int(f)] for f in family_ids]
    store = store or open_store(spark, root, store_root, seeded)
    catalog = catalog if catalog is not None else read_catalog(spark, root)
    resolver = resolver or SourceResolver(spark, root)
    return run_families(spark, catalog, chosen, resolver, store, policy)


def _run(spark, root, family_ids, **kw) -> DataFrame:
    return run_into_store(spark, root, family_ids, **kw).read_store(spark)


def gender_tag_run(spark: SparkSession, root: str) -> DataFrame:
    """Gender family run into the stored profiles (accumulate merge); returns the store after it."""
    return _run(spark, root, [4])


def job_tag_run(spark: SparkSession, root: str) -> DataFrame:
    """Occupation family run into the stored profiles (accumulate merge); returns the store after it."""
    return _run(spark, root, [7])


def marriage_tag_run(spark: SparkSession, root: str) -> DataFrame:
    """Marital-status family run into the stored profiles; returns the store after it."""
    return _run(spark, root, [65])


def politics_tag_run(spark: SparkSession, root: str) -> DataFrame:
    """Political-status family run into the stored profiles; returns the store after it."""
    return _run(spark, root, [61])


def age_band_tag_run(spark: SparkSession, root: str) -> DataFrame:
    """Age-band family run into the stored profiles (accumulate merge); returns the store after it."""
    return _run(spark, root, [14])


def recency_tag_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Purchase-recency family run into the stored profiles; old recency tags stay. Returns the store."""
    return _run(spark, root, [23], as_of=as_of, tz=tz)


def payment_tag_run(spark: SparkSession, root: str) -> DataFrame:
    """Payment-method family run into the stored profiles; returns the store after it."""
    return _run(spark, root, [29])


def all_families_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """All seven modeled families merged once into the stored profiles and written once."""
    return _run(spark, root, STANDARD_FAMILY_IDS, as_of=as_of, tz=tz)


def first_run_profiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> DataFrame:
    """All seven families into a store that does not exist yet."""
    return _run(spark, root, STANDARD_FAMILY_IDS, as_of=as_of, tz=tz, seeded=False)


def _standalone_catalog(spark: SparkSession, root: str, family_id: int) -> DataFrame:
    """The whole catalog table narrowed to one family and its children, as standalone jobs read it."""
    catalog = read_catalog(spark, root)
    own = catalog.where(F.col("id") == family_id).count()
    if own != 1:
        raise CatalogError(f"family {family_id}: expected exactly one row with its id, found {own}")
    return catalog.where((F.col("id") == family_id) | (F.col("pid") == family_id))


def gender_standalone_run(spark: SparkSession, root: str) -> DataFrame:
    """The gender run driven by the whole catalog table narrowed to family 4 and its children."""
    return _run(spark, root, [4], catalog=_standalone_catalog(spark, root, 4))


def age_band_overwrite_run(spark: SparkSession, root: str) -> DataFrame:
    """Age bands replacing each matched member's stored tags, with no merge."""
    return _run(spark, root, [14], policy="overwrite", catalog=_standalone_catalog(spark, root, 14))
