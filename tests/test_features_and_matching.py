"""Features and matchers on small tables built here, with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tagsmith.functions.dates import epoch_local_date, epoch_local_text
from tagsmith.functions.text import code_point_length, plus_one, upper_with_suffix
from tagsmith.operators.catalog import integer_bands
from tagsmith.operators.features import (
    days_since_latest,
    payment_counts,
    rank_payment_codes,
    top_payment,
    top_payment_code,
)
from tagsmith.operators.matching import MissingRule, match_exact, match_many_ranges, match_range, require_rules
from tagsmith.plans.models import date_band_model, exact_model

RECENCY_RULES = [(24, "0-7"), (25, "8-14"), (26, "15-30"), (27, "31-60"), (28, "61-900")]


def _rules(spark, rows):
    return spark.createDataFrame(rows, "tag_id bigint, rule string")


def test_recency_demo_latest_and_days(spark):
    # the five-row recency demo: member 1 has three orders, 2 and 3 one each
    rows = [(1, "2022-11-20"), (1, "2022-12-02"), (1, "2022-12-10"), (2, "2022-11-25"), (3, "2022-11-25")]
    orders = spark.createDataFrame(rows, "memberid bigint, d string").select(
        "memberid", F.unix_timestamp(F.to_timestamp("d"), "yyyy-MM-dd").alias("finishtime")
    )
    days = days_since_latest(orders, "2022-12-20").select("memberid", "days")
    assert sorted(map(tuple, days.collect())) == [(1, 10), (2, 25), (3, 25)]
    feats = days.select(F.col("memberid").alias("user_id"), F.col("days").alias("value"))
    tags = match_range(feats, integer_bands(_rules(spark, RECENCY_RULES)))
    assert sorted(map(tuple, tags.collect())) == [(1, 25), (2, 26), (3, 26)]


def test_range_bounds_inclusive_and_out_of_range(spark):
    feats = spark.createDataFrame(
        [(1, 0), (2, 7), (3, 8), (4, 9), (5, 900), (6, -1), (7, 901), (8, None)], "user_id bigint, value int"
    )
    tags = match_range(feats, integer_bands(_rules(spark, RECENCY_RULES)))
    assert sorted(map(tuple, tags.collect())) == [(1, 24), (2, 24), (3, 25), (4, 25), (5, 28)]


def test_malformed_ranges_match_nothing(spark):
    bands = integer_bands(_rules(spark, [(1, "7"), (2, "-5-10"), (3, "9-3"), (4, "abc"), (5, None), (6, " 3 - 4 ")]))
    assert [tuple(r) for r in bands.collect()] == [(6, 3, 4)]


def test_overlapping_bands_give_every_match(spark):
    feats = spark.createDataFrame([(1, 7)], "user_id bigint, value int")
    tags = match_range(feats, integer_bands(_rules(spark, [(1, "0-7"), (2, "7-14")])))
    assert sorted(map(tuple, tags.collect())) == [(1, 1), (1, 2)]


def test_many_overlapping_bands_match_as_comparing_each_does(spark):
    draw = random.Random(5)
    starts = [draw.randint(-50_000, 50_000) for _ in range(10_000)]
    bands = spark.createDataFrame(
        [(i, low, low + draw.choice((-1, 0, 1, 30, 5_000))) for i, low in enumerate(starts)], "tag_id bigint, low bigint, high bigint"
    )
    feats = spark.createDataFrame([(i, draw.randint(-60_000, 60_000)) for i in range(500)], "user_id bigint, value int")
    found, expected = (sorted(map(tuple, match(feats, bands).collect())) for match in (match_many_ranges, match_range))
    assert found == expected and len(found) > 10_000


def test_many_ranges_reach_the_ends_of_the_numbers(spark):
    least, most = -(1 << 63), (1 << 63) - 1
    edges = (None, least, least + 1, -1, 0, 1, most - 1, most)
    feats = spark.createDataFrame(list(enumerate(edges)), "user_id bigint, value bigint")
    pairs = [(low, high) for low in edges for high in edges]
    bands = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "tag_id bigint, low bigint, high bigint")
    found, expected = (sorted(map(tuple, match(feats, bands).collect())) for match in (match_many_ranges, match_range))
    assert found == expected
    assert match_many_ranges(feats, bands.limit(0)).count() == match_many_ranges(feats.limit(0), bands).count() == 0


def test_exact_match_null_unknown_and_repeated_rules(spark):
    users = spark.createDataFrame(
        [(1, "1"), (2, " 1"), (3, None), (4, "9"), (5, "2")], "id bigint, gender string"
    )
    rules = _rules(spark, [(5, "1"), (6, "2"), (7, "2")])
    got = sorted(map(tuple, exact_model()(users, rules).collect()), key=lambda r: (r[0], r[1] or 0))
    assert got == [(1, 5), (2, None), (3, None), (4, None), (5, 6), (5, 7)]


def test_exact_match_casts_rules_to_a_numeric_feature(spark):
    feats = spark.createDataFrame([(1, 1)], "user_id bigint, value int")
    tags = match_exact(feats, _rules(spark, [(10, "1"), (11, "x")]))
    assert [tuple(r) for r in tags.collect()] == [(1, 10)]


def test_date_bands_compare_birth_keys_as_text(spark):
    users = spark.createDataFrame(
        [(1, "1987-03-05 00:00:00"), (2, "1987-03-05"), (3, "1959-12-31T08:00:00.000Z"),
         (4, "0000-00-00 00:00:00"), (5, ""), (6, None), (7, "2091-01-01")],
        "id bigint, birthday string",
    )
    rules = _rules(spark, [(15, "19500101-19591231"), (18, "19800101-19891231")])
    got = sorted(map(tuple, date_band_model()(users, rules).collect()))
    assert got == [(1, 18), (2, 18), (3, 15)]


def test_top_code_ties_nulls_and_case(spark):
    rows = [(123, "alipay")] * 7 + [(123, "weixin")] * 2 + [(123, "cod")] + [(123, "chinapay")]
    rows += [(124, "weixin")] * 2 + [(124, "alipay")] * 2
    rows += [(125, None), (125, None), (125, "cod")]
    rows += [(126, None), (126, None)]
    rows += [(127, "Alipay"), (127, "ALIPAY"), (127, "weixin "), (127, "weixin ")]
    rows += [(None, "cod")]
    orders = spark.createDataFrame(rows, "memberid bigint, paymentcode string")
    expected = {123: ("alipay", 7), 124: ("alipay", 2), 125: ("cod", 1), 126: (None, 0), 127: ("weixin ", 2)}
    top = {r["memberid"]: (r["paymentcode"], r["paycount"]) for r in top_payment(orders).collect()}
    assert top == expected
    mode = {r["memberid"]: r["paymentcode"] for r in top_payment_code(orders).collect()}
    assert mode == {k: v[0] for k, v in expected.items()}
    ranked = rank_payment_codes(payment_counts(orders)).where("memberid = 125").orderBy("rn").collect()
    assert [(r["paymentcode"], r["paycount"], r["rn"]) for r in ranked] == [("cod", 1, 1), (None, 0, 2)]


def test_missing_rule_fails_when_asked(spark):
    feats = spark.createDataFrame([(1, "alipay"), (2, None)], "user_id bigint, value string")
    rules = _rules(spark, [(30, "alipay")])
    with pytest.raises(MissingRule):
        require_rules(feats, rules)
    with pytest.raises(Exception):
        match_exact(feats, rules, on_missing="error").collect()
    ok = spark.createDataFrame([(1, "alipay")], "user_id bigint, value string")
    require_rules(ok, rules)


def test_epoch_dates_and_text_follow_the_zone(spark):
    df = spark.createDataFrame([(1670695200,), (0,), (None,)], "t bigint")
    got = df.select(
        epoch_local_date("t", "UTC").alias("d_utc"),
        epoch_local_date("t", "Asia/Shanghai").alias("d_sh"),
        epoch_local_text("t", "UTC").alias("x_utc"),
        epoch_local_text("t", "Asia/Shanghai").alias("x_sh"),
    ).collect()
    assert str(got[0]["d_utc"]) == "2022-12-10" and str(got[0]["d_sh"]) == "2022-12-11"
    assert got[0]["x_utc"] == "2022-12-10 18:00:00" and got[0]["x_sh"] == "2022-12-11 02:00:00"
    assert got[1]["x_utc"] == "1970-01-01 00:00:00"
    assert got[2]["d_utc"] is None and got[2]["x_utc"] is None


def test_dates_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(1670695200,)], "t bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(epoch_local_date("t", "UTC").alias("d"), epoch_local_text("t", "UTC").alias("x")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert str(got["d"]) == "2022-12-10" and got["x"] == "2022-12-10 18:00:00"


def test_name_features(spark):
    df = spark.createDataFrame(
        [(1, "JackMa"), (2, "JayChou"), (3, "Peter"), (4, "straße"), (5, "李雷 "), (6, None)],
        "id bigint, name string",
    )
    got = df.select(
        "id", plus_one("id").alias("p"), upper_with_suffix("name").alias("u"), code_point_length("name").alias("n")
    ).orderBy("id").collect()
    assert [(r["p"], r["u"], r["n"]) for r in got] == [
        (2, "JACKMA family", 6),
        (3, "JAYCHOU family", 7),
        (4, "PETER family", 5),
        (5, "STRASSE family", 6),
        (6, "李雷  family", 3),
        (7, None, None),
    ]


def test_very_late_times_keep_their_days(spark):
    # made-up finish times: milliseconds stored as seconds, and values that no timestamp holds
    df = spark.createDataFrame([(1670695200000,), (10**15,), (-(10**15),)], "t bigint")
    days = F.datediff(F.lit("2022-12-21").cast("date"), epoch_local_date("t"))
    got = df.select(days.alias("days"), epoch_local_text("t").alias("text")).collect()
    assert got[0]["days"] == 19347 - 1670695200000 // 86400
    assert got[0]["text"].endswith(":00:00")
    assert all(r["days"] is None and r["text"] is None for r in got[1:])
