"""Resolving a family's source descriptor to the DataFrame it names.

``inType`` picks the reader: ``Elasticsearch`` reads the index ``esIndex`` on ``esNodes``
(or, when a snapshot folder is configured, its Parquet snapshot ``<folder>/<esIndex>.parquet``),
``table`` reads a catalog table or view, and a file format name (``parquet``, ``orc``,
``json``, ``csv``) reads ``esIndex`` as a path. Only the descriptor's ``selectFields`` are
kept, in the order written, so the scan reads just those columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagsmith.operators.catalog import Descriptor
from tagsmith.schemas import TABLE_SCHEMAS
from tagsmith.sources.documents import read_index
from tagsmith.sources.tables import read_table

FILE_FORMATS = ("parquet", "orc", "json", "csv")


class SourceError(ValueError):
    """A descriptor names a source or field that cannot be read."""


class SourceResolver:
    """Reads the sources that descriptors name; ``keep`` may narrow each one, given its descriptor and rows."""

    def __init__(
        self,
        spark: SparkSession,
        snapshot_root: str | None = None,
        keep: Callable[[Descriptor, DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.snapshot_root = snapshot_root
        self.keep = keep or (lambda descriptor, rows: rows)

    def read(self, d: Descriptor, extra_fields=()) -> DataFrame:
        """The descriptor's fields of its source, in order, then ``extra_fields`` not already listed."""
        fields = list(d.select_fields)
        if not fields or any(not f for f in fields):
            raise SourceError(f"family {d.family_id}: empty field in selectFields")
        kind = (d.in_type or "").strip().lower()
        if kind == "elasticsearch":
            if self.snapshot_root is not None:
                df = read_table(self.spark, self.snapshot_root, d.es_index)
            else:
                df = read_index(self.spark, d.es_nodes, d.es_index, fields, TABLE_SCHEMAS.get(d.es_index))
        elif kind == "table":
            df = self.spark.table(d.es_index)
        elif kind in FILE_FORMATS:
            df = self.spark.read.format(kind).load(d.es_index)
        else:
            raise SourceError(f"family {d.family_id}: unknown inType {d.in_type!r}")
        fields += [f for f in extra_fields if f not in fields]
        missing = [f for f in fields if f not in df.columns]
        if missing:
            raise SourceError(f"family {d.family_id}: {d.es_index} has no field {', '.join(missing)}")
        return self.keep(d, df).select(*fields)
