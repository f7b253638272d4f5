"""Jobs without reference SQL, checked against brute-force versions or properties."""

from tagsmith.plans import catalog_jobs
from tagsmith.sources.tables import read_catalog

KEYS = ["inType", "esNodes", "esIndex", "esType", "selectFields"]


def _decode_by_hand(rule):
    if rule is None:
        return None
    pieces = rule.split("##")
    if any("=" not in p for p in pieces):
        return None
    pairs = [p.split("=", 1) for p in pieces]
    keys = [k for k, _ in pairs]
    if sorted(keys) != sorted(KEYS) or len(set(keys)) != 5:
        return None
    values = dict(pairs)
    return (values["inType"], values["esNodes"], values["esIndex"], values["esType"],
            [f.strip() for f in values["selectFields"].split(",")])


def test_descriptors_match_a_hand_decoder(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        got = {r["family_id"]: r for r in catalog_jobs.decode_descriptors(spark, root).collect()}
        families = read_catalog(spark, root).where("level = 4").select("id", "rule").collect()
        assert set(got) == {r["id"] for r in families}
        for r in families:
            expected = _decode_by_hand(r["rule"])
            row = got[r["id"]]
            assert row["valid"] == (expected is not None)
            if expected is None:
                assert row["error"] and row["in_type"] is None and row["select_fields"] is None
            else:
                assert (row["in_type"], row["es_nodes"], row["es_index"], row["es_type"], row["select_fields"]) == expected
                assert row["error"] is None
