"""Versioned folders: how a keyed store or a backup table is replaced without deleting anything.

A versioned folder holds one sub-folder per written version, ``v<seq>-<token>``. A
version counts only once its ``_COMMITTED`` marker exists, which is written after every
data file has been committed by Spark. Readers take the committed version with the
highest sequence number. A writer always starts a new sequence number above every
existing folder, committed or not, so a run that stopped halfway leaves an uncommitted
folder that no reader ever sees and that the next run never reads as its input.
Old versions stay in place for time travel and are removed by retention outside a run.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagsmith.session import _fs_and_path, list_dir

COMMIT_MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v(\d{10})-([0-9a-f]+)$")


@dataclass(frozen=True)
class Version:
    seq: int
    path: str
    committed: bool


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed_names(self) -> set[str]:
        """Names of the version folders holding a commit marker, from one glob listing."""
        fs, pattern = _fs_and_path(self.spark, f"{self.root}/v*/{COMMIT_MARKER}")
        statuses = fs.globStatus(pattern)
        if statuses is None:
            return set()
        return {str(s.getPath().getParent().getName()) for s in statuses}

    def versions(self) -> list[Version]:
        """Every version folder, oldest first, from two listings whatever their number."""
        committed = self._committed_names()
        found = []
        for name in list_dir(self.spark, self.root):
            m = _VERSION.match(name)
            if m:
                found.append(Version(int(m.group(1)), f"{self.root}/{name}", name in committed))
        return sorted(found, key=lambda v: (v.seq, v.path))

    def latest(self) -> str | None:
        """Path of the newest committed version, or None when nothing was committed."""
        committed = [v for v in self.versions() if v.committed]
        return committed[-1].path if committed else None

    def unfinished(self) -> list[str]:
        """Versions newer than the latest committed one that were never committed."""
        versions = self.versions()
        last = max((v.seq for v in versions if v.committed), default=-1)
        return [v.path for v in versions if not v.committed and v.seq > last]

    def begin(self, seq: int | None = None) -> str:
        """Path for a new version, numbered above every existing folder unless ``seq`` is given."""
        if seq is None:
            seq = max((v.seq for v in self.versions()), default=0) + 1
        return f"{self.root}/v{seq:010d}-{uuid.uuid4().hex[:12]}"

    def committed(self, seq: int) -> str | None:
        """Path of a committed version numbered ``seq``, if any."""
        for v in self.versions():
            if v.seq == seq and v.committed:
                return v.path
        return None

    def commit(self, path: str) -> None:
        fs, hpath = _fs_and_path(self.spark, f"{path}/{COMMIT_MARKER}")
        fs.create(hpath, False).close()

    def write(self, df: DataFrame, partitions: int | None = None, seq: int | None = None) -> str:
        """Write ``df`` as a new committed version and return its path."""
        path = self.begin(seq)
        out = df.repartition(partitions) if partitions else df
        out.write.mode("errorifexists").parquet(path)
        self.commit(path)
        return path


def upsert_by_key(folder: VersionedFolder, updates: DataFrame, key: str) -> str:
    """Write a new version holding every current row whose key is not in ``updates``, plus
    ``updates``; the first version is ``updates`` alone. Returns the version written."""
    latest = folder.latest()
    if latest is None:
        return folder.write(updates)
    current = folder.spark.read.schema(updates.schema).parquet(latest)
    kept = current.join(updates.select(key), key, "left_anti")
    return folder.write(kept.unionByName(updates))
