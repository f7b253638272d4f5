"""Order streams: per-member features kept current by a stateful streaming aggregation.

One streaming aggregation keyed by member keeps what the recency and payment families
need: the latest finish time (``max``) and the most used payment code (``mode``, ties to
the smallest code, nulls ignored). Both buffers are combined map-side within each
micro-batch, so a member holding a large share of the orders costs one partial row per
task, and the state store holds one small entry per member. Rows count whatever their
arrival time, so no watermark drops late rows.

Each micro-batch emits only the members it changed (update mode). ``foreachBatch``
appends them to a feature log as version ``batch_id + 1`` of a versioned folder: a
replayed batch finds its version committed and does nothing, and a batch cut short leaves
an uncommitted folder that readers ignore. The work per batch is proportional to the
members it touched, never to the whole table. Readers take, per member, the row of the
highest committed version; ``compact_feature_log`` folds the log into one version when it
has grown.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagsmith.operators.catalog import family_rules, family_tag_ids
from tagsmith.operators.profiles import merge_store
from tagsmith.plans.models import PreferenceModel, RecencyModel
from tagsmith.schemas import SHOP_ORDERS
from tagsmith.sources.profile_store import IndexProfileStore, ProfileStore
from tagsmith.sources.versioned import VersionedFolder

MEMBER_FEATURES = StructType(
    [
        StructField("memberid", LongType()),
        StructField("latest_finishtime", LongType()),
        StructField("top_code", StringType()),
        StructField("seq", LongType()),
    ]
)

# Batches the feature log may gather before a stream run folds it.
DEFAULT_FOLD_AFTER = 64

RECENCY_FAMILY = 23
PAYMENT_FAMILY = 29


def order_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order rows read as a stream of the Parquet files under ``source``, with the declared
    schema, oldest file first."""
    reader = spark.readStream.schema(SHOP_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def member_features(orders: DataFrame) -> DataFrame:
    """(memberid, latest_finishtime, top_code) per non-null member, as a streaming aggregate."""
    return (
        orders.where(F.col("memberid").isNotNull())
        .groupBy("memberid")
        .agg(
            F.max("finishtime").alias("latest_finishtime"),
            F.mode(F.col("paymentcode"), deterministic=True).alias("top_code"),
        )
    )


class FeatureLog:
    """Append-only log of member features, one committed version per micro-batch.

    ``<root>/batches`` holds version ``batch_id + 1`` of every micro-batch. ``<root>/compacted``
    holds folds of the log: a fold numbered ``n`` holds each member's newest row over batches
    ``1..n``, so readers combine the newest fold with the batches after it. Folds never
    share numbers with batches, so a batch written after a fold is never mistaken for one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, f"{root}/batches")
        self.folds = VersionedFolder(spark, f"{root}/compacted")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seq = batch_id + 1
        if self.folder.committed(seq) is not None:
            return
        rows = batch.select("memberid", "latest_finishtime", "top_code", F.lit(seq).cast("bigint").alias("seq"))
        self.folder.write(rows, seq=seq)

    def _sources(self) -> tuple[int, list[str]]:
        """(batches covered by the newest fold, paths to read: that fold and later batches)."""
        folds = [v for v in self.folds.versions() if v.committed]
        covered, paths = (folds[-1].seq, [folds[-1].path]) if folds else (0, [])
        by_seq = {}
        for v in self.folder.versions():
            if v.committed and v.seq > covered:
                by_seq.setdefault(v.seq, v.path)
        return covered, paths + [by_seq[s] for s in sorted(by_seq)]

    def latest(self) -> DataFrame:
        """(memberid, latest_finishtime, top_code): each member's row from its newest version."""
        _, paths = self._sources()
        if not paths:
            return self.spark.createDataFrame([], MEMBER_FEATURES).drop("seq")
        rows = self.spark.read.schema(MEMBER_FEATURES).parquet(*paths)
        newest = F.max(F.struct("seq", "latest_finishtime", "top_code")).alias("r")
        return rows.groupBy("memberid").agg(newest).select(
            "memberid", "r.latest_finishtime", "r.top_code"
        )


def compact_feature_log(log: FeatureLog) -> str | None:
    """Fold the log into one version covering every committed batch; returns its path.

    Readers see the same features before and after; the stream keeps appending batches
    after the fold. Nothing is deleted; folded batches stay for retention.
    """
    covered, paths = log._sources()
    newest = max((v.seq for v in log.folder.versions() if v.committed), default=0)
    if newest <= covered or len(paths) < 2:
        return None
    folded = log.latest().withColumn("seq", F.lit(newest).cast("bigint"))
    return log.folds.write(folded, seq=newest)


def recency_tags_from_features(features: DataFrame, catalog: DataFrame, as_of, tz: str) -> DataFrame:
    """Recency tags from member features: days since each member's latest finish, banded."""
    latest = features.select(F.col("memberid").alias("user_id"), F.col("latest_finishtime").alias("latest"))
    return RecencyModel(as_of, tz).match(latest, family_rules(catalog, RECENCY_FAMILY))


def payment_tags_from_features(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Payment tags from member features: each member's top code matched to the rules."""
    top = features.select(F.col("memberid").alias("user_id"), F.col("top_code").alias("value"))
    return PreferenceModel().match(top, family_rules(catalog, PAYMENT_FAMILY))


def store_with_stream_tags(
    store: ProfileStore | IndexProfileStore, features: DataFrame, catalog: DataFrame, as_of, tz: str
) -> DataFrame:
    """The store with every streamed member's recency and payment tags replaced.

    A streamed member's row becomes its stored tags minus the two families' ids plus its
    current tags; stored rows with a non-integer token and members never streamed keep
    their row. One merge (a single shuffle by user) applies all ``features``; the result keeps
    the merge's ``touched`` and ``quarantined`` flags for the store's ``write_merged``.
    """
    family_ids = family_tag_ids(catalog, [RECENCY_FAMILY, PAYMENT_FAMILY])
    presence = features.select(F.col("memberid").alias("user_id"), F.lit(None).cast("bigint").alias("tag_id"))
    tags = (
        recency_tags_from_features(features, catalog, as_of, tz)
        .unionByName(payment_tags_from_features(features, catalog))
        .unionByName(presence)
    )
    return merge_store(store.read(), tags, "replace_family", family_ids, rewrite_holders=False)


def stream_member_features(
    spark: SparkSession,
    source: str,
    work_root: str,
    sink: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream every order file available under ``source``, then stop.

    ``sink`` gets the current features of the members that each micro-batch touched.
    """
    features = member_features(order_stream(spark, source, max_files_per_trigger))
    query = (
        features.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{work_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_orders_into_features(
    spark: SparkSession,
    source: str,
    work_root: str,
    max_files_per_trigger: int | None = None,
    fold_after: int | None = DEFAULT_FOLD_AFTER,
) -> FeatureLog:
    """Stream every order file available under ``source`` into the feature log, then stop.

    ``work_root`` holds the checkpoint and the log; calling again with the same
    ``work_root`` resumes where the previous call stopped. Once ``fold_after`` batches have
    accumulated since the last fold, the log is folded so reads stay bounded.
    """
    log = FeatureLog(spark, f"{work_root}/features")
    stream_member_features(spark, source, work_root, log, max_files_per_trigger)
    if fold_after is not None:
        _, paths = log._sources()
        if len(paths) > fold_after:
            compact_feature_log(log)
    return log
