"""The profile store: one row per user holding a comma-joined tag text.

Offline the store is a versioned folder of Parquet files (see :mod:`tagsmith.sources.versioned`),
optionally seeded by an earlier snapshot; online it is a document index written by upsert
(see :mod:`tagsmith.sources.documents`). Every write produces a new version, so a run never
overwrites the data it is reading.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tagsmith.schemas import FLAGGED_STORE, PROFILE_STORE
from tagsmith.session import new_work_dir, path_exists, same_path
from tagsmith.sources.versioned import VersionedFolder

KEY = "user_id"


class DuplicateKeys(ValueError):
    """An update holds a null or repeated key."""


class ProfileStore:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)
        self.seed = seed
        if seed is not None and same_path(spark, seed, root):
            raise ValueError("the store folder must differ from the seed snapshot it reads")

    @property
    def root(self) -> str:
        return self.versions.root

    def current_path(self) -> str | None:
        latest = self.versions.latest()
        if latest is not None:
            return latest
        if self.seed is not None and path_exists(self.spark, self.seed):
            return self.seed
        return None

    def read(self) -> DataFrame:
        """The current store; an empty table when nothing was ever written."""
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], PROFILE_STORE)
        return self.spark.read.schema(PROFILE_STORE).parquet(path)

    def write(self, store: DataFrame, seq: int | None = None, keep_flags: bool = False) -> str:
        """Write a complete new store as the next version (or version ``seq``); returns its path.

        With ``keep_flags`` the ``quarantined`` column is written too; readers of the store
        only ever select the profile columns.
        """
        path = self.versions.begin(seq)
        if self.seed is not None and same_path(self.spark, path, self.seed):
            raise ValueError("refusing to write over the seed snapshot")
        columns = FLAGGED_STORE.fieldNames() if keep_flags else PROFILE_STORE.fieldNames()
        store.select(*columns).write.mode("errorifexists").parquet(path)
        self.versions.commit(path)
        return path

    def unfinished(self) -> list[str]:
        """Versions an earlier run began but never committed."""
        return self.versions.unfinished()

    def write_merged(self, merged: DataFrame) -> str:
        """Write a run's merged store (with its ``quarantined`` flags) as the next version."""
        return self.write(merged, keep_flags=True)

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.schema(PROFILE_STORE).parquet(path)

    def upsert(self, updates: DataFrame) -> str:
        """Insert or replace rows of ``updates`` by user; every other stored row is kept.

        ``updates`` needs ``user_id`` and ``tags_id``; its keys must be non-null and unique.
        """
        check_unique_keys(updates, KEY)
        rows = updates.select(
            KEY,
            "tags_id",
            (F.col("updated_at") if "updated_at" in updates.columns else F.current_timestamp()).alias(
                "updated_at"
            ),
        )
        kept = self.read().join(rows.select(KEY), KEY, "left_anti")
        return self.write(kept.unionByName(rows))


class IndexProfileStore:
    """Profiles kept in a document index, keyed by user.

    A run sends only the documents it rewrote, as an upsert by user; every other document
    stays untouched, as does every field besides the user and the tags. Rows held back because
    of a non-integer token are not sent but written to a quarantine folder. ``fields`` has the
    index's own names of the columns ``user_id``, ``tags_id`` and ``updated_at``, where they
    differ. ``reader`` and ``writer`` default to the Elasticsearch connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        nodes: str,
        index: str,
        reader=None,
        writer=None,
        fields: Mapping[str, str] | None = None,
        quarantine_root: str | None = None,
    ):
        from tagsmith.sources.documents import read_index, upsert_index

        self.spark = spark
        self.nodes = nodes
        self.index = index
        self.reader = reader or read_index
        self.writer = writer or upsert_index
        self.names = {name: (fields or {}).get(name, name) for name in PROFILE_STORE.fieldNames()}
        self.quarantine = VersionedFolder(spark, quarantine_root or new_work_dir(spark, "profile_quarantine"))

    def unfinished(self) -> list[str]:
        # an interrupted upsert left some documents written; redoing it is harmless
        return []

    def read(self) -> DataFrame:
        schema = StructType([StructField(self.names[f.name], f.dataType) for f in PROFILE_STORE])
        found = self.reader(self.spark, self.nodes, self.index, list(self.names.values()), schema)
        return found.select(*[F.col(own).alias(name) for name, own in self.names.items()])

    def read_version(self, path: str) -> DataFrame:
        return self.read()

    def read_quarantine(self) -> DataFrame:
        """Stored rows that the last run left alone because of a non-integer token."""
        return self.spark.read.schema(PROFILE_STORE).parquet(self.quarantine.latest())

    def write_merged(self, merged: DataFrame) -> str:
        self.quarantine.write(merged.where("quarantined").select(*PROFILE_STORE.fieldNames()))
        sent = [F.col(name).alias(self.names[name]) for name in (KEY, "tags_id")]
        self.writer(merged.where("touched").select(*sent), self.nodes, self.index, self.names[KEY])
        return f"{self.nodes}/{self.index}"


def check_unique_keys(df: DataFrame, key: str) -> None:
    """Fail when ``key`` is null or repeated in ``df`` (one aggregation over the keys)."""
    stats = (
        df.groupBy(key)
        .count()
        .agg(
            F.sum(F.when(F.col(key).isNull(), F.col("count")).otherwise(0)).alias("nulls"),
            F.sum(F.when(F.col(key).isNotNull() & (F.col("count") > 1), 1).otherwise(0)).alias("repeats"),
        )
        .collect()[0]
    )
    if (stats["nulls"] or 0) > 0:
        raise DuplicateKeys(f"{stats['nulls']} update rows have a null {key}")
    if (stats["repeats"] or 0) > 0:
        raise DuplicateKeys(f"{stats['repeats']} {key} values appear more than once in the update")
