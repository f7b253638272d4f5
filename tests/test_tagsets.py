"""Tag text parsing, canonical form and set union."""

from pyspark.sql import functions as F

from tagsmith.functions.tagsets import parse_tag_text, tag_text, union_ids


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ids, valid = parse_tag_text(F.col("t"))
    return [(r["ids"], r["valid"]) for r in df.select("i", ids.alias("ids"), valid.alias("valid")).orderBy("i").collect()]


def test_parse_trims_sorts_and_dedupes(spark):
    got = _parse(spark, ["5, 24,5,", "33, 16, 27", "9,", "1,10,20"])
    assert got == [([5, 24], True), ([16, 27, 33], True), ([9], True), ([1, 10, 20], True)]


def test_parse_empty_and_null_give_no_ids_but_valid(spark):
    assert _parse(spark, [None, "", " , ,"]) == [(None, True), (None, True), (None, True)]


def test_non_integer_or_overflowing_token_is_invalid(spark):
    got = _parse(spark, ["5,vip", "5,x", "-5", "99999999999999999999999"])
    assert all(valid is False and ids is None for ids, valid in got)


def test_unknown_ids_are_kept(spark):
    assert _parse(spark, ["999, 5"]) == [([5, 999], True)]


def test_canonical_text_and_union(spark):
    df = spark.createDataFrame(
        [([1, 10, 20], [5]), (None, [5]), ([5], None), (None, None), ([1, 10, 20], [10])],
        "a array<bigint>, b array<bigint>",
    )
    rows = df.select(tag_text(union_ids("a", "b")).alias("t")).collect()
    assert [r["t"] for r in rows] == ["1,5,10,20", "5", "5", None, "1,10,20"]
