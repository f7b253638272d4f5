"""Families planned together give the same assignments as each family run on its own."""

import pytest

from tagsmith.plans.fusion import count_tagged, feature_rows, fused_tag_sets
from tagsmith.plans.models import STANDARD_FAMILY_IDS, default_descriptor, standard_families
from tagsmith.plans.runs import family_assignments, family_tag_sets
from tagsmith.plans.tag_jobs import assignments_of
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.tables import read_catalog


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fused_equals_one_family_at_a_time(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fused = assignments_of(spark, root, STANDARD_FAMILY_IDS)
    single = None
    for f in STANDARD_FAMILY_IDS:
        part = assignments_of(spark, root, [f])
        single = part if single is None else single.unionByName(part)
    assert _rows(fused) == _rows(single)


def test_families_are_fused_per_source(spark, data_dir):
    families = standard_families("2022-12-21")
    descriptors = {f: default_descriptor(f) for f in STANDARD_FAMILY_IDS}
    resolver = SourceResolver(spark, f"{data_dir}/sf0.001")
    members = [families[f] for f in (4, 7, 14, 61, 65)]
    orders = [families[f] for f in (23, 29)]
    assert feature_rows(members, descriptors, resolver) is not None
    assert feature_rows(orders, descriptors, resolver) is not None
    assert feature_rows(members + orders, descriptors, resolver) is None


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(assignments_of(spark, root, STANDARD_FAMILY_IDS))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(assignments_of(spark, root, STANDARD_FAMILY_IDS))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


MEMBER_FAMILIES, ORDER_FAMILIES = (4, 7, 14, 61, 65), (23, 29)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("ids", [STANDARD_FAMILY_IDS, MEMBER_FAMILIES, (14,), (23,)])
def test_tag_sets_hold_every_assignment(spark, data_dir, folder, ids):
    root = f"{data_dir}/{folder}"
    catalog, resolver = read_catalog(spark, root), SourceResolver(spark, root)
    families = [standard_families("2022-12-21")[f] for f in ids]
    descriptors = {f: default_descriptor(f) for f in ids}

    def by_user(rows):
        found = {}
        for user, tags in rows:
            found.setdefault(user, set()).update(t for t in tags if t is not None)
        return found

    sets = family_tag_sets(catalog, families, resolver, descriptors).collect()
    single = family_assignments(catalog, families, resolver, descriptors).select("user_id", "tag_id").collect()
    assert by_user(sets) == by_user((user, [tag]) for user, tag in single)


def test_repeated_and_overlapping_rules_give_all_their_tags(spark, scratch):
    members = [(1, "m", "1990-05-01"), (2, "f", None), (3, None, "1970-01-01"), (None, "m", "1990-05-01")]
    spark.createDataFrame(members, "id long, gender string, birthday string").write.parquet(f"{scratch}/members.parquet")
    rules = [(5, "m", 4), (6, "m", 4), (7, None, 4), (8, "19900101-19991231", 14), (9, "19850101-19901231", 14)]
    catalog = spark.createDataFrame(rules, "id long, rule string, pid long")
    families = [standard_families()[f] for f in (4, 14)]
    descriptors = {f: default_descriptor(f) for f in (4, 14)}
    resolver = SourceResolver(spark, scratch)
    found = {}
    for user, tags in fused_tag_sets(catalog, families, descriptors, resolver).collect():
        found.setdefault(user, set()).update(tags)
    assert found == {1: {5, 6, 8, 9}, 2: {None}, 3: {None}, None: {5, 6, 8, 9}}
    ages = fused_tag_sets(catalog, families[1:], descriptors, resolver).collect()
    assert sorted(r.tag_ids[0] for r in ages if r.user_id) == [8, 9]
    counts = count_tagged(catalog, families, feature_rows(families, descriptors, resolver))
    assert _rows(counts) == [(4, 4, 2), (14, 4, 2)]
