"""Merge policies, upserts and store versions on small profiles built here."""

import pytest
from pyspark.sql import functions as F

from tagsmith.operators.profiles import merge_store
from tagsmith.schemas import PROFILE_STORE
from tagsmith.sources.profile_store import DuplicateKeys, ProfileStore
from tagsmith.sources.versioned import VersionedFolder

RECENCY_IDS = [24, 25, 26, 27, 28]


def _stored(spark, rows):
    return spark.createDataFrame([(u, t, None) for u, t in rows], PROFILE_STORE)


def _assign(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, tag_id bigint")


def _result(df):
    return {r["user_id"]: r["tags_id"] for r in df.select("user_id", "tags_id").collect()}


def test_accumulate_edge_cases(spark):
    stored = _stored(spark, [(1, "1,10,20"), (2, None), (3, ""), (5, "5,x"), (6, "7"), (7, "5")])
    new = _assign(spark, [(1, 5), (2, 5), (3, 5), (4, 5), (5, 6), (7, None), (8, None)])
    got = _result(merge_store(stored, new, "accumulate"))
    assert got == {1: "1,5,10,20", 2: "5", 3: "5", 4: "5", 5: "5,x", 6: "7", 7: "5", 8: None}
    flags = {r["user_id"]: r["quarantined"] for r in merge_store(stored, new, "accumulate").collect()}
    assert flags[5] is True and flags[1] is False and flags[6] is False


def test_policies_on_one_stored_profile(spark):
    stored = _stored(spark, [(1, "5,24"), (2, "5,25"), (3, "9")])
    new = _assign(spark, [(1, 26)])
    assert _result(merge_store(stored, new, "accumulate"))[1] == "5,24,26"
    assert _result(merge_store(stored, new, "overwrite")) == {1: "26", 2: "5,25", 3: "9"}
    replaced = _result(merge_store(stored, new, "replace_family", RECENCY_IDS))
    assert replaced == {1: "5,26", 2: "5", 3: "9"}
    kept = _result(merge_store(stored, new, "replace_family", RECENCY_IDS, rewrite_holders=False))
    assert kept == {1: "5,26", 2: "5,25", 3: "9"}


def test_overlapping_bands_give_one_profile_row(spark):
    got = merge_store(_stored(spark, []), _assign(spark, [(1, 24), (1, 25)]), "accumulate").collect()
    assert [(r["user_id"], r["tags_id"]) for r in got] == [(1, "24,25")]


def test_accumulate_is_idempotent_and_order_free(spark):
    stored = _stored(spark, [(1, "5, 24,5,"), (2, "vip"), (3, None), (9, "1")])
    a = _assign(spark, [(1, 26), (2, 5), (3, 66), (4, 30), (1, 11)])
    b = _assign(spark, [(1, 11), (3, 66), (4, 30), (1, 26), (2, 5)]).repartition(3)
    once = merge_store(stored, a, "accumulate").select(*PROFILE_STORE.fieldNames())
    twice = merge_store(once, a, "accumulate")
    assert _result(once) == _result(twice) == _result(merge_store(stored, b, "accumulate"))
    by_family = merge_store(merge_store(stored, a.where("tag_id < 20"), "accumulate").select(*PROFILE_STORE.fieldNames()),
                            a.where("tag_id >= 20"), "accumulate")
    assert _result(by_family) == _result(once)


def test_store_upsert_keeps_absent_users_and_rejects_bad_keys(spark, scratch):
    seed = f"{scratch}/seed"
    _stored(spark, [(1, "5"), (2, "dirty, text")]).write.parquet(seed)
    store = ProfileStore(spark, f"{scratch}/store", seed)
    updates = spark.createDataFrame([(1, "6"), (3, None)], "user_id bigint, tags_id string")
    store.upsert(updates)
    assert _result(store.read()) == {1: "6", 2: "dirty, text", 3: None}
    store.upsert(updates)
    assert _result(store.read()) == {1: "6", 2: "dirty, text", 3: None}
    with pytest.raises(DuplicateKeys):
        store.upsert(spark.createDataFrame([(1, "6"), (1, "7")], "user_id bigint, tags_id string"))
    with pytest.raises(DuplicateKeys):
        store.upsert(spark.createDataFrame([(None, "6")], "user_id bigint, tags_id string"))


def test_store_refuses_to_write_over_its_seed(spark, scratch):
    seed = f"{scratch}/seed"
    _stored(spark, [(1, "5")]).write.parquet(seed)
    with pytest.raises(ValueError):
        ProfileStore(spark, seed, seed)


def test_missing_store_reads_as_empty(spark, scratch):
    store = ProfileStore(spark, f"{scratch}/none", f"{scratch}/also-none")
    assert store.read().count() == 0


def test_uncommitted_versions_are_never_read(spark, scratch):
    folder = VersionedFolder(spark, f"{scratch}/v")
    first = folder.write(spark.range(3))
    partial = folder.begin()
    spark.range(100).write.parquet(partial)
    assert folder.latest() == first and folder.unfinished() == [partial]
    third = folder.write(spark.range(5))
    assert folder.latest() == third and third > partial
    assert spark.read.parquet(folder.latest()).count() == 5
