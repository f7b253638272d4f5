"""Relational tables over JDBC: partitioned whole-table reads, pushed-down queries, backups.

The driver jar of the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table; with a numeric ``partition_column`` the read is split into
    ``num_partitions`` range queries that run in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Have the database evaluate ``query`` and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def overwrite_jdbc_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str], truncate: bool = True
) -> None:
    """Replace the rows of ``table`` with ``df``; with ``truncate`` the table definition is kept."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true" if truncate else "false")
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
