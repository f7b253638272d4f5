"""Connected components of small graphs."""

from tagsmith.operators.components import components


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(8, 7), (7, 7), (8, 9)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}
