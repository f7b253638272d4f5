"""Connector settings that can be checked without a live index or database."""

import pytest

from tagsmith import cli
from tagsmith.operators.catalog import Descriptor
from tagsmith.plans import catalog_jobs
from tagsmith.sources.descriptor import SourceError, SourceResolver
from tagsmith.sources.documents import index_read_options, index_upsert_options
from tagsmith.sources.jdbc import read_jdbc_table


def test_index_options_name_nodes_port_fields_and_key():
    read = index_read_options("es-node-1.shop.invalid:9200", "members", ["id", "gender"])
    assert read == {
        "es.nodes": "es-node-1.shop.invalid",
        "es.port": "9200",
        "es.resource": "members",
        "es.nodes.wan.only": "true",
        "es.index.read.missing.as.empty": "true",
        "es.read.field.include": "id,gender",
    }
    upsert = index_upsert_options("es-node-1.shop.invalid:9200", "profiles", "user_id")
    assert upsert["es.write.operation"] == "upsert" and upsert["es.mapping.id"] == "user_id"


def test_partitioned_jdbc_read_needs_all_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none://host/db", "tag_catalog", {}, partition_column="id", num_partitions=4)


def test_descriptor_resolution_reads_only_the_named_fields(spark, data_dir):
    resolver = SourceResolver(spark, f"{data_dir}/sf0.001")
    d = Descriptor(29, "Elasticsearch", "h:9200", "shop_orders", "_doc", ("memberid", "paymentcode"))
    assert resolver.read(d).columns == ["memberid", "paymentcode"]
    with pytest.raises(SourceError):
        resolver.read(Descriptor(29, "Elasticsearch", "h:9200", "shop_orders", "_doc", ("memberid", "nope")))
    with pytest.raises(SourceError):
        resolver.read(Descriptor(29, "Mongo", "h", "shop_orders", "_doc", ("memberid", "paymentcode")))
    parquet = Descriptor(4, "parquet", "", f"{data_dir}/sf0.001/members.parquet", "", ("id", "gender"))
    assert resolver.read(parquet).columns == ["id", "gender"]


def test_several_nodes_are_passed_on_whole():
    options = index_read_options("h1:9200,h2:9201", "members")
    assert options["es.nodes"] == "h1:9200,h2:9201" and "es.port" not in options


class StandInDatabase:
    """Takes the place of ``spark.read``: keeps the options it is given and returns a fixed table."""

    def __init__(self, table):
        self.table, self.options = table, {}

    @property
    def read(self):
        return self

    def format(self, name):
        assert name == "jdbc"
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.table


def test_the_database_selects_the_family(spark, data_dir, monkeypatch):
    monkeypatch.setenv("SHOP_DB_PASSWORD", "made-up")  # no real credential
    database = StandInDatabase(spark.read.parquet(f"{data_dir}/sf0.001/tag_catalog.parquet").where("id = 4 OR pid = 4"))
    found = cli.catalog_over_jdbc(database, "jdbc:none://host/db", "tags", "shop", "SHOP_DB_PASSWORD", 4)
    assert database.options["query"].endswith("FROM tags WHERE id = 4 OR pid = 4") and "dbtable" not in database.options
    assert (database.options["user"], database.options["password"]) == ("shop", "made-up")
    assert cli.run_entry(spark, f"{data_dir}/sf0.001", 4, catalog=found)


def test_a_whole_catalog_is_read_in_ranges(spark, data_dir):
    database = StandInDatabase(spark.read.parquet(f"{data_dir}/sf0.001/tag_catalog.parquet"))
    ranges = cli._parser().parse_args(["--family", "4", "--tables", "t", "--catalog-ranges", "1:99:3"]).catalog_ranges
    assert cli.catalog_over_jdbc(database, "jdbc:none://host/db", "tags", None, None, 4, ranges).count() == 57
    kept = {name: database.options[name] for name in ("dbtable", "partitionColumn", "lowerBound", "upperBound", "numPartitions")}
    assert list(kept.values()) == ["tags", "id", "1", "99", "3"]


def test_profiles_go_to_the_cluster_of_the_descriptor_under_its_field_names(spark, data_dir, monkeypatch):
    root, opened, sent = f"{data_dir}/sf0.001", [], []
    descriptor = catalog_jobs.decode_descriptors(spark, root).where("family_id = 4").first()

    def read(spark, nodes, index, fields, schema):
        opened.append((nodes, index, fields))
        return spark.createDataFrame([], schema)

    monkeypatch.setattr("tagsmith.sources.documents.read_index", read)
    monkeypatch.setattr("tagsmith.sources.documents.upsert_index", lambda df, *target: sent.append((df.columns, target)))
    names = ["--store-index", "profiles", "--store-fields", "user_id=userId,tags_id=tagsId"]
    assert cli.main(["--family", "4", "--tables", root, *names], spark=spark) == 0
    assert opened[0] == (descriptor.es_nodes, "profiles", ["userId", "tagsId", "updated_at"])
    assert sent == [(["userId", "tagsId"], (descriptor.es_nodes, "profiles", "userId"))]
