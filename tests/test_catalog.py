"""Descriptor decoding, range decoding, catalog checks and ancestry on catalogs built here."""

import pytest

from tagsmith.operators.catalog import CatalogError, decode_descriptors, decode_ranges, family_descriptors
from tagsmith.operators.catalog_checks import catalog_problems, hierarchy_paths
from tagsmith.schemas import TAG_CATALOG

GOOD = "inType=Elasticsearch##esNodes=h:9200##esIndex=members##esType=_doc##selectFields=id, gender"


def _catalog(spark, rows):
    """rows: (id, name, rule, level, pid)"""
    full = [(i, n, "e-commerce", r, None, lvl, p, None, None, 1, None) for i, n, r, lvl, p in rows]
    return spark.createDataFrame(full, TAG_CATALOG)


def test_descriptor_fields_and_errors(spark):
    cat = _catalog(
        spark,
        [
            (4, "a", GOOD, 4, None),
            (5, "b", GOOD + "##note=a=b", 4, None),
            (6, "c", "inType=x##esNodes=h##esIndex=i##esIndex=j##esType", 4, None),
            (7, "d", None, 4, None),
            (8, "e", GOOD.replace("esType=_doc", "esType=a=b"), 4, None),
        ],
    )
    rows = {r["family_id"]: r for r in decode_descriptors(cat).collect()}
    assert rows[4]["valid"] and rows[4]["es_index"] == "members"
    assert rows[4]["select_fields"] == ["id", "gender"]
    assert rows[8]["valid"] and rows[8]["es_type"] == "a=b"
    for f in (5, 6, 7):
        assert not rows[f]["valid"] and rows[f]["error"] and rows[f]["in_type"] is None
    assert "unknown key" in rows[5]["error"]
    assert "repeated key" in rows[6]["error"] and "missing key" in rows[6]["error"]


def test_family_row_must_exist_once_and_be_valid(spark):
    cat = _catalog(spark, [(4, "a", GOOD, 4, None), (5, "b", None, 4, None)])
    assert family_descriptors(cat, [4])[4].es_index == "members"
    with pytest.raises(CatalogError):
        family_descriptors(cat, [5])
    with pytest.raises(CatalogError):
        family_descriptors(cat, [9])


def test_range_decoding(spark):
    rules = ["0-7", " 8 - 14 ", "0007-0010", "7", "-5-10", "9-3", "abc", None, "1-2-3", "3000-"]
    cat = _catalog(spark, [(23, "f", GOOD, 4, None)] + [(100 + i, "t", r, 5, 23) for i, r in enumerate(rules)])
    got = {r["tag_id"]: (r["low"], r["high"], r["valid"]) for r in decode_ranges(cat, [23]).collect()}
    assert got[100] == (0, 7, True) and got[101] == (8, 14, True) and got[102] == (7, 10, True)
    assert all(got[100 + i] == (None, None, False) for i in range(3, len(rules)))


def test_catalog_problems(spark):
    cat = _catalog(
        spark,
        [
            (1, "root", None, 1, None),
            (70, "amount", GOOD, 4, 1),
            (71, "a", "0-999", 5, 70),
            (72, "b", "1000-2999", 5, 70),
            (73, "c", "3000-", 5, 70),
            (76, "d", "2500-4999", 5, 70),
            (90, "channel", GOOD + "##x=1", 4, 1),
            (91, "app", "app", 5, 90),
            (93, "app2", "app", 5, 90),
            (94, "none", None, 5, 90),
            (95, "lost", "x", 5, 404),
        ],
    )
    got = {(r["id"], r["problem"]) for r in catalog_problems(cat, [70]).collect()}
    assert got == {
        (73, "bad_range"),
        (72, "overlapping_range"),
        (76, "overlapping_range"),
        (90, "bad_descriptor"),
        (91, "repeated_rule"),
        (93, "repeated_rule"),
        (94, "no_rule"),
        (95, "orphan"),
    }


def test_hierarchy_paths_resolve_deep_chains_and_flag_breaks(spark):
    chain = [(1, "n1", None, 1, None)] + [(i, f"n{i}", None, 2, i - 1) for i in range(2, 40)]
    broken = [(100, "a", None, 1, 404), (101, "b", None, 1, 100), (200, "x", None, 1, 201), (201, "y", None, 1, 200)]
    rows = {r["id"]: r for r in hierarchy_paths(_catalog(spark, chain + broken)).collect()}
    assert rows[1]["path_ids"] == [1] and rows[1]["depth"] == 1 and rows[1]["root_id"] == 1
    assert rows[39]["path_ids"] == list(range(1, 40)) and rows[39]["depth"] == 39
    assert rows[3]["path_names"] == "n1 / n2 / n3"
    for i in (100, 101, 200, 201):
        assert rows[i]["path_ids"] is None and rows[i]["root_id"] is None and rows[i]["depth"] is None
