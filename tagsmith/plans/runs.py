"""Family runs: catalog -> descriptor -> source -> model -> merge with stored profiles -> write.

All requested families are computed in one plan: their assignments are unioned, merged
once with the stored profiles and written once as a new store version. Running families
one by one instead would read and rewrite the whole store once per family, and two
concurrent runs could lose each other's tags.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.catalog import Descriptor, family_descriptors, family_rules, family_tag_ids
from tagsmith.operators.profiles import merge_store
from tagsmith.plans.fusion import fused_assignments, fused_tag_sets
from tagsmith.plans.models import Family
from tagsmith.schemas import FLAGGED_STORE, PROFILE_STORE
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.profile_store import IndexProfileStore, ProfileStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    store_path: str
    # store versions an earlier run began but never committed; they were neither read nor reused
    abandoned: tuple[str, ...] = ()
    store: object = None

    def read_store(self, spark: SparkSession) -> DataFrame:
        if self.store is not None:
            return self.store.read_version(self.store_path).select("user_id", "tags_id")
        return spark.read.schema(PROFILE_STORE).parquet(self.store_path).select("user_id", "tags_id")

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Stored rows the run left unchanged because their tag text holds a non-integer token."""
        if isinstance(self.store, IndexProfileStore):
            return self.store.read_quarantine()
        flagged = spark.read.schema(FLAGGED_STORE).parquet(self.store_path)
        return flagged.where("quarantined").select(*PROFILE_STORE.fieldNames())


def _tagged(family_id: int, assignments: DataFrame) -> DataFrame:
    return assignments.select(
        F.lit(family_id).cast("bigint").alias("family_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("tag_id").cast("bigint").alias("tag_id"),
    )


def _planned(
    catalog: DataFrame,
    families: list[Family],
    resolver: SourceResolver,
    descriptors: dict[int, Descriptor] | None,
    fuse: Callable[..., DataFrame | None],
    single: Callable[[int, DataFrame], DataFrame],
) -> DataFrame:
    """The union of what ``fuse`` gives for families of one source and ``single`` for one family's assignments."""
    if descriptors is None:
        descriptors = family_descriptors(catalog, [f.family_id for f in families])
    groups: dict[tuple, list[Family]] = {}
    for fam in families:
        d = descriptors[fam.family_id]
        groups.setdefault(((d.in_type or "").lower(), d.es_nodes, d.es_index, d.select_fields[0]), []).append(fam)

    parts = []
    for fams in groups.values():
        fused = fuse(catalog, fams, descriptors, resolver) if len(fams) > 1 else None
        if fused is not None:
            parts.append(fused)
            continue
        for fam in fams:
            source = resolver.read(descriptors[fam.family_id], fam.extra_fields)
            parts.append(single(fam.family_id, fam.model(source, family_rules(catalog, fam.family_id))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def family_assignments(
    catalog: DataFrame,
    families: list[Family],
    resolver: SourceResolver,
    descriptors: dict[int, Descriptor] | None = None,
) -> DataFrame:
    """(family_id, user_id, tag_id) of all ``families``.

    Sources come from the families' catalog descriptors unless ``descriptors`` are given.
    Every descriptor is decoded and checked before any source is read, so a bad catalog
    fails the run before it costs anything. Families reading the same source with the same
    key are planned together (see :mod:`tagsmith.plans.fusion`).
    """
    return _planned(catalog, families, resolver, descriptors, fused_assignments, _tagged)


def family_tag_sets(
    catalog: DataFrame,
    families: list[Family],
    resolver: SourceResolver,
    descriptors: dict[int, Descriptor] | None = None,
) -> DataFrame:
    """(user_id, tag_ids): the same assignments for a merge, which need not know the families.

    A user has about one row for each source.
    """

    def single(family_id: int, assignments: DataFrame) -> DataFrame:
        return _tagged(family_id, assignments).select("user_id", F.array("tag_id").alias("tag_ids"))

    return _planned(catalog, families, resolver, descriptors, fused_tag_sets, single)


def run_families(
    spark: SparkSession,
    catalog: DataFrame,
    families: list[Family],
    resolver: SourceResolver,
    store: ProfileStore | IndexProfileStore,
    policy: str = "accumulate",
) -> RunResult:
    """Run ``families`` end to end and write the merged store as a new version, in one write.

    Stored rows that the merge had to leave alone because of a non-integer token are kept
    as they are and flagged ``quarantined`` in the version written (see
    :meth:`RunResult.read_quarantine`).
    """
    abandoned = tuple(store.unfinished())
    if abandoned:
        log.warning("earlier run left uncommitted store versions %s; redoing from the last committed one", abandoned)
    assignments = family_tag_sets(catalog, families, resolver)
    replaced = family_tag_ids(catalog, [f.family_id for f in families]) if policy == "replace_family" else None
    merged = merge_store(store.read(), assignments, policy, replaced)
    store_path = store.write_merged(merged)
    return RunResult(store_path, abandoned, store)


def run_by_cluster(
    spark: SparkSession,
    catalog: DataFrame,
    families: list[Family],
    resolver: SourceResolver,
    open_store: Callable[[str], IndexProfileStore],
    policy: str = "accumulate",
) -> dict[str, RunResult]:
    """Run each family into the profile store on the cluster that its descriptor names.

    ``open_store`` gives the store for a descriptor's nodes. All descriptors are checked
    before anything is written. Returns the result of each cluster by its nodes.
    """
    descriptors = family_descriptors(catalog, [f.family_id for f in families])
    clusters: dict[str, list[Family]] = {}
    for family in families:
        clusters.setdefault(descriptors[family.family_id].es_nodes, []).append(family)
    return {
        nodes: run_families(spark, catalog, own, resolver, open_store(nodes), policy) for nodes, own in clusters.items()
    }
