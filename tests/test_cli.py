"""The command-line entry point."""

from tagsmith import cli
from tagsmith.sources.profile_store import ProfileStore


def test_unknown_family_fails_before_writing(spark, data_dir, scratch):
    code = cli.main(["--family", "70", "--tables", f"{data_dir}/sf0.001", "--store", f"{scratch}/s"], spark=spark)
    assert code == 1
    assert ProfileStore(spark, f"{scratch}/s").versions.versions() == []


def test_known_family_writes_a_version(spark, data_dir, scratch, capsys):
    code = cli.main(["--family", "65", "--tables", f"{data_dir}/sf0.001", "--store", f"{scratch}/s"], spark=spark)
    assert code == 0
    store = ProfileStore(spark, f"{scratch}/s")
    assert store.versions.latest() is not None
    assert capsys.readouterr().out.strip() == store.versions.latest()
    assert store.read().where("tags_id is not null").count() > 0


def test_live_indexes_need_the_index_connector(spark, data_dir, scratch):
    # without the connector on the classpath a live read fails, and the exit status says so
    code = cli.main(
        ["--family", "4", "--tables", f"{data_dir}/sf0.001", "--store", f"{scratch}/s", "--live-indexes"], spark=spark
    )
    assert code == 1
    assert ProfileStore(spark, f"{scratch}/s").versions.versions() == []
