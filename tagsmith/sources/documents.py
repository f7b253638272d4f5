"""Document indexes (Elasticsearch) and their offline Parquet snapshots.

Production reads and upserts go through the Elasticsearch Spark connector, which must be
on the classpath. The same jobs run offline against a folder holding one Parquet
snapshot per index, which is how they are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ES_FORMAT = "org.elasticsearch.spark.sql"


def index_read_options(nodes: str, index: str, fields: list[str] | None = None) -> dict[str, str]:
    # several nodes name their ports themselves
    host, _, port = (nodes, "", "") if "," in nodes else nodes.partition(":")
    options = {
        "es.nodes": host,
        "es.resource": index,
        "es.nodes.wan.only": "true",
        # a store that was never written reads as empty
        "es.index.read.missing.as.empty": "true",
    }
    if port:
        options["es.port"] = port
    if fields:
        options["es.read.field.include"] = ",".join(fields)
    return options


def index_upsert_options(nodes: str, index: str, key: str) -> dict[str, str]:
    options = index_read_options(nodes, index)
    options.update({"es.write.operation": "upsert", "es.mapping.id": key})
    return options


def read_index(
    spark: SparkSession,
    nodes: str,
    index: str,
    fields: list[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read an index through the connector, keeping only ``fields`` when given."""
    reader = spark.read.format(ES_FORMAT).options(**index_read_options(nodes, index, fields))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    return df.select(*fields) if fields else df


def upsert_index(df: DataFrame, nodes: str, index: str, key: str) -> None:
    """Insert or update documents by ``key``; documents not in ``df`` are left alone."""
    df.write.format(ES_FORMAT).options(**index_upsert_options(nodes, index, key)).mode("append").save()
