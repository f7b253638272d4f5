"""Reading the engine's tables from a folder of Parquet snapshots with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagsmith.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_catalog")


def read_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "members")


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def read_stored_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_store")
