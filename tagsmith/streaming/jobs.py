"""Streaming jobs over the order table: recency and payment tags, and profile upserts.

Each job streams the order files under ``source`` (by default the order table itself) to
the end of what is available, then returns the tags computed from the member features the
stream logged. Calling a job again with the same ``work_root`` resumes from its checkpoint
and only reads files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.plans.models import DEFAULT_TZ
from tagsmith.plans.profile_jobs import open_store
from tagsmith.plans.tag_jobs import DEFAULT_AS_OF
from tagsmith.session import new_work_dir
from tagsmith.sources.profile_store import IndexProfileStore, ProfileStore
from tagsmith.sources.tables import read_catalog, table_path
from tagsmith.streaming.orders import (
    FeatureLog,
    payment_tags_from_features,
    recency_tags_from_features,
    store_with_stream_tags,
    stream_member_features,
    stream_orders_into_features,
)


def order_files(root: str) -> str:
    # The braces make the order table a pattern, which a stream reads as one file or as a folder.
    return f"{root.rstrip('/')}/{{{table_path('', 'shop_orders').lstrip('/')}}}"


def _stream(spark, root, source, work_root, max_files_per_trigger) -> FeatureLog:
    return stream_orders_into_features(
        spark, source or order_files(root), work_root or new_work_dir(spark, "order_stream"), max_files_per_trigger
    )


def recency_tags_stream(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    source: str | None = None,
    work_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Recency tags kept current by streaming the orders; late rows count like any other."""
    log = _stream(spark, root, source, work_root, max_files_per_trigger)
    return recency_tags_from_features(log.latest(), read_catalog(spark, root), as_of, tz)


def payment_tags_stream(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    work_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Payment-method tags kept current by streaming the orders."""
    log = _stream(spark, root, source, work_root, max_files_per_trigger)
    return payment_tags_from_features(log.latest(), read_catalog(spark, root))


def profile_stream_upsert(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    source: str | None = None,
    work_root: str | None = None,
    store_root: str | None = None,
    max_files_per_trigger: int | None = None,
    store: ProfileStore | IndexProfileStore | None = None,
) -> DataFrame:
    """Upsert the recency and payment tags of each batch's members into the store, while orders stream in.

    Every batch writes one store version, or one upsert into an index store, from the current
    features of its members. A batch that runs again after a stop sets the same tags again.
    """
    work_root = work_root or new_work_dir(spark, "order_stream")
    store = store or open_store(spark, root, store_root or f"{work_root}/store")
    catalog = read_catalog(spark, root)

    def upsert(features: DataFrame, batch_id: int) -> None:
        features.persist()
        store.write_merged(store_with_stream_tags(store, features, catalog, as_of, tz))
        features.unpersist()

    stream_member_features(spark, source or order_files(root), work_root, upsert, max_files_per_trigger)
    return store.read().select("user_id", "tags_id")
