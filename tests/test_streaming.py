"""Order streams in several batches with a stop and restart equal the batch jobs."""

from pyspark.sql import functions as F

from tagsmith.operators.catalog import integer_bands
from tagsmith.operators.features import days_since_latest, top_payment
from tagsmith.operators.matching import match_range
from tagsmith.schemas import SHOP_ORDERS, TAG_CATALOG
from tagsmith.sources.profile_store import ProfileStore
from tagsmith.streaming.orders import (
    FeatureLog,
    compact_feature_log,
    payment_tags_from_features,
    recency_tags_from_features,
    store_with_stream_tags,
    stream_orders_into_features,
)

DAY = 86400
AS_OF = "2022-12-21"
BASE = 1671580800  # 2022-12-21 00:00:00 UTC


def _catalog(spark):
    rows = [(23, "recency", "d", 4, None), (24, "7d", "0-7", 5, 23), (25, "14d", "8-14", 5, 23),
            (26, "30d", "15-30", 5, 23), (29, "pay", "d", 4, None), (30, "alipay", "alipay", 5, 29),
            (31, "weixin", "weixin", 5, 29)]
    full = [(i, n, "e-commerce", r, None, lvl, p, None, None, 1, None) for i, n, r, lvl, p in rows]
    return spark.createDataFrame(full, TAG_CATALOG)


def _orders(spark, rows):
    full = [(i, f"sn{i}", m, "p", c, c, 1.0, 3, t, None, None) for i, (m, c, t) in enumerate(rows)]
    return spark.createDataFrame(full, SHOP_ORDERS)


# order rows made up for the test: member 1 pays mostly by weixin and gets a late row,
# member 2 ties, member 3 only has null codes and times, member 38 is a hot key
BATCHES = [
    [(1, "alipay", BASE - 20 * DAY), (1, "weixin", BASE - 3 * DAY), (2, "alipay", BASE - 10 * DAY)],
    [(1, "weixin", BASE - 40 * DAY), (2, "weixin", BASE - 9 * DAY), (3, None, None), (None, "cod", BASE)],
    [(38, "alipay", BASE - DAY)] * 50 + [(38, "weixin ", BASE - 2 * DAY)] * 3,
    [(1, "alipay", BASE - 1 * DAY), (2, "alipay", BASE - 30 * DAY), (2, "weixin", BASE - 30 * DAY)],
]


def test_stream_with_restart_equals_batch(spark, scratch):
    source = f"{scratch}/orders"
    work = f"{scratch}/work"
    catalog = _catalog(spark)
    seed = f"{scratch}/seed"
    spark.createDataFrame(
        [(1, "24,5", None), (2, "vip", None), (9, "30", None)], "user_id bigint, tags_id string, updated_at timestamp"
    ).write.parquet(seed)
    store = ProfileStore(spark, f"{scratch}/store", seed)
    for i, rows in enumerate(BATCHES[:2]):
        _orders(spark, rows).coalesce(1).write.parquet(f"{source}/part{i}")
    stream_orders_into_features(spark, f"{source}/*", work, max_files_per_trigger=1)
    for i, rows in enumerate(BATCHES[2:], start=2):
        _orders(spark, rows).coalesce(1).write.parquet(f"{source}/part{i}")
    log = stream_orders_into_features(spark, f"{source}/*", work, max_files_per_trigger=1)
    assert len([v for v in log.folder.versions() if v.committed]) == len(BATCHES)

    every = _orders(spark, [r for b in BATCHES for r in b])
    features = log.latest()
    recency = {tuple(r) for r in recency_tags_from_features(features, catalog, AS_OF, "UTC").collect()}
    days = days_since_latest(every, AS_OF).select(F.col("memberid").alias("user_id"), F.col("days").alias("value"))
    expected = {tuple(r) for r in match_range(days.where("value is not null"), integer_bands(
        catalog.where("pid = 23").select(F.col("id").alias("tag_id"), "rule"))).collect()}
    assert recency == expected == {(1, 24), (2, 25), (38, 24)}

    payment = {tuple(r) for r in payment_tags_from_features(features, catalog).collect()}
    assert payment == {(1, 30), (2, 30), (3, None), (38, 30)}
    assert {r["memberid"]: r["paymentcode"] for r in top_payment(every).collect()}[2] == "alipay"

    final = {r["user_id"]: r["tags_id"] for r in store_with_stream_tags(store, features, catalog, AS_OF, "UTC").collect()}
    path = store.write_merged(store_with_stream_tags(store, features, catalog, AS_OF, "UTC"))
    assert {r["user_id"]: r["tags_id"] for r in store.read_version(path).collect()} == final
    assert final == {1: "5,24,30", 2: "vip", 3: None, 9: "30", 38: "24,30"}

    folded = compact_feature_log(log)
    assert folded is not None
    assert sorted(map(tuple, log.latest().collect())) == sorted(map(tuple, features.collect()))

    # more orders after the fold: the next batch must be applied, not mistaken for the fold
    # (made-up row: member 2 pays by weixin three more times, member 3 finishes an order)
    _orders(spark, [(2, "weixin", BASE - DAY)] * 3 + [(3, None, BASE - 5 * DAY)]).coalesce(1).write.parquet(f"{source}/part9")
    log = stream_orders_into_features(spark, f"{source}/*", work, max_files_per_trigger=1)
    after = {r["memberid"]: (r["latest_finishtime"], r["top_code"]) for r in log.latest().collect()}
    assert after[2] == (BASE - DAY, "weixin") and after[3] == (BASE - 5 * DAY, None)
    assert after[1] == (BASE - DAY, "alipay")


def test_long_logs_are_folded_by_the_stream(spark, scratch):
    source = f"{scratch}/orders"
    for i, rows in enumerate(BATCHES):
        _orders(spark, rows).coalesce(1).write.parquet(f"{source}/part{i}")
    log = stream_orders_into_features(spark, f"{source}/*", f"{scratch}/work", max_files_per_trigger=1, fold_after=2)
    assert [v for v in log.folds.versions() if v.committed]
    every = _orders(spark, [r for b in BATCHES for r in b])
    latest = {r["memberid"]: r["latest_finishtime"] for r in log.latest().collect()}
    expected = {r["memberid"]: r["m"] for r in every.where("memberid is not null").groupBy("memberid").agg(F.max("finishtime").alias("m")).collect()}
    assert latest == expected


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    log = FeatureLog(spark, f"{scratch}/log")
    batch = spark.createDataFrame([(1, 10, "a")], "memberid bigint, latest_finishtime bigint, top_code string")
    log(batch, 0)
    log(batch.withColumn("top_code", F.lit("b")), 0)
    assert [tuple(r) for r in log.latest().collect()] == [(1, 10, "a")]


def test_an_order_table_stored_as_a_folder_is_streamed_whole(spark, data_dir, scratch):
    from tagsmith.plans.tag_jobs import tag_payment, tag_recency
    from tagsmith.streaming.jobs import payment_tags_stream, recency_tags_stream

    for table in ("tag_catalog", "shop_orders"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        rows.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for stream, batch in ((recency_tags_stream, tag_recency), (payment_tags_stream, tag_payment)):
        got = {tuple(r) for r in stream(spark, scratch).collect()}
        assert got == {tuple(r) for r in batch(spark, scratch).collect()} and got


def test_each_batch_reaches_the_store_and_a_stopped_stream_goes_on(spark, scratch):
    from tagsmith.streaming.jobs import profile_stream_upsert

    _catalog(spark).write.parquet(f"{scratch}/tag_catalog.parquet")
    seed = [(1, "24,5", None), (2, "vip", None), (9, "30", None)]
    spark.createDataFrame(seed, "user_id bigint, tags_id string, updated_at timestamp").write.parquet(
        f"{scratch}/profile_store.parquet"
    )
    expected = [
        {1: "5,24,30", 2: "vip", 9: "30"},
        {1: "5,24,31", 2: "vip", 3: None, 9: "30"},  # member 1 has paid by weixin twice by now
        {1: "5,24,31", 2: "vip", 3: None, 9: "30", 38: "24,30"},
        {1: "5,24,30", 2: "vip", 3: None, 9: "30", 38: "24,30"},
    ]
    for i, (rows, want) in enumerate(zip(BATCHES, expected)):
        _orders(spark, rows).coalesce(1).write.parquet(f"{scratch}/orders/part{i}")
        store = profile_stream_upsert(spark, scratch, AS_OF, source=f"{scratch}/orders/*", work_root=f"{scratch}/work")
        assert {r["user_id"]: r["tags_id"] for r in store.collect()} == want
