"""Copies and backups: keyed index copy, catalog backup, order quarantine."""

from tagsmith.plans import catalog_jobs
from tagsmith.sources.tables import read_catalog
from tagsmith.sources.versioned import VersionedFolder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_backup_replaces_and_is_repeatable(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    backup = f"{scratch}/catalog"
    VersionedFolder(spark, backup).write(spark.range(3).withColumnRenamed("id", "junk"))
    first = catalog_jobs.catalog_table_backup(spark, root, backup)
    second = catalog_jobs.catalog_table_backup(spark, root, backup)
    source = read_catalog(spark, root)
    assert first.schema == source.schema
    assert _rows(first) == _rows(second) == _rows(source)
