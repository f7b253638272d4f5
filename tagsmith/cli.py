"""Command-line entry: run one modeled tag family end to end into a profile store.

    python -m tagsmith.cli --family 23 --tables /data/shop --store /shared/profiles \\
        [--as-of 2022-12-21|today] [--tz UTC] [--no-seed] [--live-indexes] \\
        [--store-index [HOST:PORT/]INDEX --store-fields user_id=userId,tags_id=tagsId] \\
        [--catalog-jdbc-url URL --catalog-table NAME --jdbc-user USER --jdbc-password-env VAR \\
         --catalog-ranges LOW:HIGH:PARTS]

A profile index without a host lies on the cluster that the family's descriptor names. From a
database only the family's own catalog rows are read, by a query that the database evaluates;
with ``--catalog-ranges`` the whole table is read instead, in parallel ranges of its ids.

The family id is checked before anything is read or written. The exit status is 0 on
success and 1 on failure; the path of the written store version is printed on success.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.operators.catalog import family_descriptors
from tagsmith.plans.models import DEFAULT_TZ, STANDARD_FAMILY_IDS
from tagsmith.plans.profile_jobs import run_into_store
from tagsmith.plans.tag_jobs import DEFAULT_AS_OF
from tagsmith.schemas import PROFILE_STORE, TAG_CATALOG
from tagsmith.session import new_work_dir, stored
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.sources.jdbc import read_jdbc_query, read_jdbc_table
from tagsmith.sources.profile_store import IndexProfileStore, ProfileStore
from tagsmith.sources.tables import read_catalog


class UnknownFamily(ValueError):
    """The requested family is not one of the modeled families."""


def run_entry(
    spark: SparkSession,
    tables: str,
    family_id: int,
    as_of=DEFAULT_AS_OF,
    tz: str = DEFAULT_TZ,
    store_root: str | None = None,
    seeded: bool = True,
    catalog: DataFrame | None = None,
    live_indexes: bool = False,
    store_index: str | None = None,
    store_fields: Mapping[str, str] | None = None,
) -> str:
    """Run one family into the store folder or profile index; returns the path of the version written.

    ``store_index`` is ``host:port/index``, or an index on the cluster that the family's
    descriptor names; ``store_fields`` has the index's own names of the store's columns.
    """
    if int(family_id) not in STANDARD_FAMILY_IDS:
        raise UnknownFamily(f"family {family_id} is not a modeled family {STANDARD_FAMILY_IDS}")
    resolver = SourceResolver(spark, None if live_indexes else tables)
    store = None
    if store_index:
        nodes, _, index = store_index.rpartition("/")
        if not nodes:
            rows = read_catalog(spark, tables) if catalog is None else catalog
            nodes = family_descriptors(rows, [family_id])[int(family_id)].es_nodes
        store = IndexProfileStore(spark, nodes, index, fields=store_fields)
    result = run_into_store(
        spark, tables, [int(family_id)], as_of=as_of, tz=tz, store_root=store_root, seeded=seeded,
        catalog=catalog, resolver=resolver, store=store,
    )
    return result.store_path


def catalog_over_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None,
    password_env: str | None,
    family_id: int,
    ranges: tuple[int, int, int] | None = None,
) -> DataFrame:
    """The catalog rows that a run of one family needs, in the declared column order and types.

    The database selects the family's row and its children. With ``ranges`` (lowest id, highest
    id, parts) the whole table is read in parallel ranges.
    """
    props = {}
    if user:
        props["user"] = user
    if password_env:
        props["password"] = os.environ[password_env]
    if ranges:
        raw = read_jdbc_table(spark, url, table, props, "id", *ranges)
    else:
        columns = ", ".join(TAG_CATALOG.fieldNames())
        family = int(family_id)
        raw = read_jdbc_query(spark, url, f"SELECT {columns} FROM {table} WHERE id = {family} OR pid = {family}", props)
    return stored(raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TAG_CATALOG.fields]), "catalog")


def tag_run_entry(spark: SparkSession, root: str, family_id: int = 4, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The command-line run of one family into a fresh store folder; returns the store after it."""
    store_root = new_work_dir(spark, "profile_store")
    run_entry(spark, root, family_id, as_of, store_root=store_root)
    return ProfileStore(spark, store_root).read().select("user_id", "tags_id")


def _field_names(text: str) -> dict[str, str]:
    names = dict(pair.split("=", 1) for pair in text.split(","))
    if unknown := set(names) - set(PROFILE_STORE.fieldNames()):
        raise ValueError(f"no such columns: {unknown}")
    return names


def _ranges(text: str) -> tuple[int, int, int]:
    low, high, parts = map(int, text.split(":"))
    return low, high, parts


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tagsmith", description="Run one tag family into a profile store.")
    p.add_argument("--family", type=int, required=True, help="family id, one of %s" % (STANDARD_FAMILY_IDS,))
    p.add_argument("--tables", required=True, help="folder holding the catalog, member, order and profile tables")
    p.add_argument("--store", help="profile store folder (default: a new folder under spark.checkpoint.dir)")
    p.add_argument("--as-of", default=DEFAULT_AS_OF, help="run date, yyyy-MM-dd, or 'today'")
    p.add_argument("--tz", default=DEFAULT_TZ, help="time zone of order dates")
    p.add_argument("--no-seed", action="store_true", help="do not seed an empty store from the stored snapshot")
    p.add_argument("--live-indexes", action="store_true", help="read sources through the index connector, not snapshots")
    p.add_argument("--store-index", help="upsert profiles into this index, [host:port/]index, instead of a folder")
    p.add_argument("--store-fields", type=_field_names, help="the index's own field names, as user_id=NAME,tags_id=NAME")
    p.add_argument("--catalog-jdbc-url", help="read the catalog from this JDBC database instead of the tables folder")
    p.add_argument("--catalog-table", default="tag_catalog", help="catalog table name for --catalog-jdbc-url")
    p.add_argument("--catalog-ranges", type=_ranges, help="read the whole catalog table by ranges of ids, as LOW:HIGH:PARTS")
    p.add_argument("--jdbc-user", help="database user for --catalog-jdbc-url")
    p.add_argument("--jdbc-password-env", help="name of the environment variable holding the database password")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the family and return the exit status (0 success, 1 failure)."""
    args = _parser().parse_args(argv)
    if args.family not in STANDARD_FAMILY_IDS:
        print(f"error: family {args.family} is not a modeled family {STANDARD_FAMILY_IDS}", file=sys.stderr)
        return 1
    spark = spark or SparkSession.builder.appName(f"tagsmith-family-{args.family}").getOrCreate()
    try:
        catalog = None
        if args.catalog_jdbc_url:
            catalog = catalog_over_jdbc(
                spark, args.catalog_jdbc_url, args.catalog_table, args.jdbc_user, args.jdbc_password_env,
                args.family, args.catalog_ranges,
            )
        as_of = None if args.as_of == "today" else args.as_of
        path = run_entry(
            spark, args.tables, args.family, as_of, args.tz, args.store, not args.no_seed,
            catalog=catalog, live_indexes=args.live_indexes, store_index=args.store_index,
            store_fields=args.store_fields,
        )
    except Exception as ex:
        print(f"error: {type(ex).__name__}: {ex}", file=sys.stderr)
        return 1
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
