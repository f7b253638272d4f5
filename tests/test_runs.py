"""Whole runs into a store folder: repeatability, quarantine and refusals."""

import pytest
from pyspark.sql import functions as F

from tagsmith.operators.catalog import CatalogError
from tagsmith.operators.profiles import parse_profiles
from tagsmith.plans.models import ExactModel, Family, standard_families
from tagsmith.plans.profile_jobs import run_into_store
from tagsmith.plans.runs import run_by_cluster
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.profile_store import IndexProfileStore, ProfileStore
from tagsmith.sources.tables import read_catalog, read_members, read_stored_profiles


def _rows(df):
    return sorted(tuple(r) for r in df.select("user_id", "tags_id").collect())


def test_running_twice_gives_the_same_store(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    store_root = f"{scratch}/store"
    first = run_into_store(spark, root, [4, 23, 29], store_root=store_root)
    second = run_into_store(spark, root, [4, 23, 29], store_root=store_root)
    assert first.store_path != second.store_path
    assert _rows(first.read_store(spark)) == _rows(second.read_store(spark))
    assert ProfileStore(spark, store_root).current_path() == second.store_path


def test_quarantine_holds_every_invalid_stored_row(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    result = run_into_store(spark, root, [4], store_root=f"{scratch}/store")
    quarantined = result.read_quarantine(spark)
    stored = parse_profiles(read_stored_profiles(spark, root))
    expected = stored.where(~F.col("valid"))
    assert _rows(quarantined) == _rows(expected)
    after = {r["user_id"]: r["tags_id"] for r in result.read_store(spark).collect()}
    assert all(after[r["user_id"]] == r["tags_id"] for r in expected.collect())


def test_missing_store_counts_as_empty(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    result = run_into_store(spark, root, [65], store_root=f"{scratch}/store", seeded=False)
    members = read_members(spark, root).count()
    assert result.read_store(spark).count() == members


@pytest.mark.parametrize("family", [80, 90])
def test_a_family_without_a_valid_descriptor_fails_before_writing(spark, data_dir, scratch, family):
    root = f"{data_dir}/sf0.001"
    store_root = f"{scratch}/store"
    with pytest.raises(CatalogError):
        run_into_store(spark, root, [family], store_root=store_root, families={family: Family(family, "x", ExactModel())})
    assert ProfileStore(spark, store_root).versions.versions() == []


class FakeIndex:
    """An in-memory stand-in for a document index: reads what was upserted, by user."""

    def __init__(self, spark, docs):
        self.spark = spark
        self.docs = dict(docs)
        self.sent = 0

    def read(self, spark, nodes, index, fields, schema):
        self.fields = fields
        return spark.createDataFrame([(u, t, None) for u, t in self.docs.items()], schema)

    def upsert(self, df, nodes, index, key):
        rows = df.collect()
        self.sent += len(rows)
        for r in rows:
            self.docs[r[key]] = r[1]


def test_index_store_receives_only_rewritten_documents(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    stored = {r["user_id"]: r["tags_id"] for r in read_stored_profiles(spark, root).collect()}
    fake = FakeIndex(spark, stored)
    store = IndexProfileStore(spark, "h:9200", "profiles", reader=fake.read, writer=fake.upsert)
    run = run_into_store(spark, root, [23], store=store)
    folder = run_into_store(spark, root, [23], store_root=f"{scratch}/store")
    assert fake.docs == {r["user_id"]: r["tags_id"] for r in folder.read_store(spark).collect()}
    assert 0 < fake.sent < len(fake.docs)
    assert _rows(run.read_quarantine(spark)) == _rows(folder.read_quarantine(spark))


def test_families_run_on_the_cluster_and_fields_they_name(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    catalog = read_catalog(spark, root).where("id IN (4, 65) OR pid IN (4, 65)")
    catalog = catalog.withColumn("rule", F.when(F.col("id") == 65, F.regexp_replace("rule", "esNodes=[^#]*", "esNodes=other:1")).otherwise(F.col("rule")))
    clusters = {}

    def open_store(nodes):
        fake = clusters[nodes] = FakeIndex(spark, {1: "999"})
        names = {"user_id": "userId", "tags_id": "tagsId"}
        return IndexProfileStore(spark, nodes, "profiles", reader=fake.read, writer=fake.upsert, fields=names)

    families = [standard_families()[f] for f in (4, 65)]
    results = run_by_cluster(spark, catalog, families, SourceResolver(spark, root), open_store)
    assert len(clusters) == 2 and set(results) == set(clusters) and "other:1" in clusters
    tags = {nodes: {t for text in fake.docs.values() for t in (text or "").split(",")} for nodes, fake in clusters.items()}
    assert tags.pop("other:1") - {"", "999"} == {"66", "67", "68"} and tags.popitem()[1] - {"", "999"} == {"5", "6"}
    assert all(fake.fields == ["userId", "tagsId", "updated_at"] for fake in clusters.values())
