"""Catalog jobs: reading, decoding, checking and backing up the tag catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.operators import catalog as cat
from tagsmith.operators.catalog_checks import catalog_problems, hierarchy_paths
from tagsmith.schemas import TAG_CATALOG
from tagsmith.session import new_work_dir
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.jdbc import overwrite_jdbc_table
from tagsmith.sources.tables import read_catalog
from tagsmith.sources.versioned import VersionedFolder


def catalog_full_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog, read with its declared schema."""
    return read_catalog(spark, root)


def catalog_subtree(spark: SparkSession, root: str, family_id: int = 14) -> DataFrame:
    """A family's own row and direct children, as the source query of a family run."""
    return cat.subtree(read_catalog(spark, root), family_id)


def catalog_family_rule(spark: SparkSession, root: str) -> DataFrame:
    """Every family's descriptor rule as stored: the level-4 rows, retired ones included."""
    return cat.family_rule(read_catalog(spark, root))


def catalog_rules(spark: SparkSession, root: str) -> DataFrame:
    """The tag rules of every family: each family's direct children with their rule text."""
    return cat.all_family_rules(read_catalog(spark, root))


def decode_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Every family's descriptor decoded into its five source fields, with unusable ones flagged."""
    return cat.decode_descriptors(read_catalog(spark, root))


def decode_ranges(spark: SparkSession, root: str, families=cat.RANGE_FAMILIES) -> DataFrame:
    """Integer bounds of the 'low-high' rules of the range families; malformed rules flagged invalid."""
    return cat.decode_ranges(read_catalog(spark, root), families)


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that would break or confuse a tagging run, one row per problem found."""
    return catalog_problems(read_catalog(spark, root))


def tag_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row's ancestry, root first; null when its chain is broken or loops."""
    return hierarchy_paths(read_catalog(spark, root))


def descriptor_scan(spark: SparkSession, root: str, family_id: int = 29) -> DataFrame:
    """The rows and fields of the table a family's descriptor names; fails on a bad descriptor."""
    catalog = read_catalog(spark, root)
    descriptor = cat.family_descriptors(catalog, [family_id])[family_id]
    return SourceResolver(spark, root).read(descriptor)


def backup_table(df: DataFrame, backup_root: str) -> str:
    """Replace the contents of a backup table with ``df``; returns the version written."""
    return VersionedFolder(df.sparkSession, backup_root).write(df)


def backup_catalog_to_database(
    spark: SparkSession, root: str, url: str, table: str, properties: dict[str, str], writer=overwrite_jdbc_table
) -> None:
    """Replace the rows of a relational backup table with the whole catalog; its definition is kept."""
    writer(read_catalog(spark, root), url, table, properties)


def catalog_table_backup(spark: SparkSession, root: str, backup_root: str | None = None) -> DataFrame:
    """Copy the whole catalog into a backup table, replacing what it held; returns the backup."""
    backup_root = backup_root or new_work_dir(spark, "catalog_backup")
    path = backup_table(read_catalog(spark, root), backup_root)
    return spark.read.schema(TAG_CATALOG).parquet(path)
