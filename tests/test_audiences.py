"""Audience, buyer and update jobs against plain Python versions over the smallest tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagsmith.plans import buyers, profile_jobs, updates
from tagsmith.plans.models import STANDARD_FAMILY_IDS
from tagsmith.sources.descriptor import SourceResolver
from tagsmith.streaming import recency_days

FOLDERS = ("sf0.001", "odd")
AS_OF = dt.date(2022, 12, 21)


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def day_of(seconds):
    return dt.date(1970, 1, 1) + dt.timedelta(days=seconds // 86400)


def integers(text):
    """Distinct tag ids of a stored text; None if a token is no integer."""
    tokens = [t.strip(" ") for t in (text or "").split(",") if t.strip(" ")]
    return set(map(int, tokens)) if all(t.isascii() and t.isdigit() for t in tokens) else None


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=str)


def close(found, expected):
    assert len(found) == len(expected)
    for a, b in zip(found, sorted(expected, key=str)):
        assert a == pytest.approx(b) if all(isinstance(x, (int, float)) for x in a) else all(
            x == pytest.approx(y) if isinstance(y, float) else x == y for x, y in zip(a, b)
        )


def test_overdue_equals_measuring_every_gap(spark, root):
    days = defaultdict(set)
    for r in table(root, "shop_orders"):
        if r["memberid"] is not None and (r["finishtime"] or 0) > 0 and day_of(r["finishtime"]) <= AS_OF:
            days[r["memberid"]].add(day_of(r["finishtime"]))
    expected = []
    for member, found in days.items():
        found = sorted(found)
        gaps, silent = [(b - a).days for a, b in zip(found, found[1:])], (AS_OF - found[-1]).days
        chance = (1 + sum(gap >= silent for gap in gaps)) / (1 + len(gaps))
        expected.append((member, found[-1], silent, len(gaps), chance, chance <= 0.1))
    close(rows(buyers.overdue_buyers(spark, root)), expected)


def test_reach_is_near_the_exact_counts(spark, root):
    months = defaultdict(set)
    for r in table(root, "shop_orders"):
        if r["memberid"] is not None and r["finishtime"] is not None:
            months[day_of(r["finishtime"]).replace(day=1)].add(r["memberid"])
    found = {(r.from_month, r.to_month): r for r in buyers.reach_by_period(spark, root).collect()}
    every = sorted({month for month, _ in found})
    assert len(every) == 43 and len(found) == 43 * 44 // 2
    for (first, last), row in found.items():
        now = set().union(*(months[m] for m in every if first <= m <= last))
        before = set().union(*(months[m] for m in every if m < first))
        assert abs(row.buyers - len(now)) <= 0.05 * len(now)
        assert abs(row.returning - len(now & before)) <= 0.05 * len(now | before) and row.returning >= 0


def test_genders_follow_from_products_that_only_one_buys(spark, root, tmp_path):
    # members and orders made up here: each gender has products of its own
    members = [(i, "1" if i % 3 else "2") if i % 7 else (i, None) for i in range(1, 700)]
    orders = [(i, f"{'men' if i % 3 else 'women'}-{i % 4}") for i, _ in members]
    spark.createDataFrame(members, "id long, gender string").write.parquet(f"{tmp_path}/members.parquet")
    spark.createDataFrame(orders, "memberid long, productname string").write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.read.parquet(f"{root}/tag_catalog.parquet").write.parquet(f"{tmp_path}/tag_catalog.parquet")
    found = buyers.gender_from_purchases(spark, str(tmp_path)).collect()
    assert {r.user_id for r in found} == {i for i, gender in members if gender is None or i % 5 == 0}
    assert all(r.held_out == (r.user_id % 7 != 0) and 0.5 <= r.confidence <= 1 for r in found)
    assert sum(r.tag_id == (5 if r.user_id % 3 else 6) for r in found) >= 0.95 * len(found)


def test_unclear_purchases_fall_back_on_the_commonest_gender(spark, root):
    gender = {r["id"]: r["gender"] for r in table(root, "members")}
    learned = Counter(g for i, g in gender.items() if g in ("1", "2") and i % 5)
    held = [r for r in buyers.gender_from_purchases(spark, root).collect() if r.held_out]
    right = sum({"1": 5, "2": 6}[gender[r.user_id]] == r.tag_id for r in held)
    always = sum(gender[r.user_id] == max(learned, key=learned.get) for r in held)
    assert held and right >= always - (0.02 + 2 / math.sqrt(len(held))) * len(held)


def test_update_of_changed_users_leaves_the_store_as_a_whole_run_does(spark, data_dir, scratch):
    root, last_run = f"{data_dir}/sf0.001", "2022-12-14"
    arrived = SourceResolver(spark, root, lambda descriptor, found: found.where(~updates.is_new("modified", last_run)))
    stores = [profile_jobs.open_store(spark, root, f"{scratch}/{name}") for name in "ab"]
    for store in stores:
        profile_jobs.run_into_store(spark, root, STANDARD_FAMILY_IDS, as_of=last_run, resolver=arrived, store=store)
    before = {r.user_id: r.tags_id for r in stores[0].read().collect()}
    changed = {r.user_id: r.tags_id for r in updates.retag_changed(spark, root, stores[0], last_run, "2022-12-21").collect()}
    profile_jobs.run_into_store(spark, root, STANDARD_FAMILY_IDS, as_of="2022-12-21", store=stores[1])
    after, whole = ({r.user_id: r.tags_id for r in store.read().collect()} for store in stores)
    assert after == whole == before | changed
    assert changed and all(user not in before or before[user] != tags for user, tags in changed.items())
    assert updates.retag_changed(spark, root, stores[0], last_run, "2022-12-21").count() == 0


def test_held_days_equal_asking_every_day(spark, root):
    bands = [(r["id"], *map(int, r["rule"].split("-"))) for r in table(root, "tag_catalog") if r["pid"] == 23]
    days = defaultdict(set)
    for r in table(root, "shop_orders"):
        if r["memberid"] is not None and r["finishtime"] is not None:
            days[r["memberid"]].add(day_of(r["finishtime"]))
    chosen = sorted(days)[:25]
    expected = []
    for member in chosen:
        for tag, low, high in bands:
            start, latest = None, None
            day = min(days[member])
            while day <= AS_OF + dt.timedelta(days=1):
                latest = day if day in days[member] else latest
                holds = day <= AS_OF and low <= (day - latest).days <= high
                if holds and start is None:
                    start = day
                if not holds and start is not None:
                    expected.append((member, tag, start, day - dt.timedelta(days=1)))
                    start = None
                day += dt.timedelta(days=1)
    found = recency_days.recency_tags_expiring(spark, root).where(F.col("user_id").isin(chosen))
    assert rows(found) == sorted(expected, key=str)


def test_days_pass_without_new_orders_and_after_a_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    files, work = f"{scratch}/orders", f"{scratch}/work"
    orders.where("id % 3 = 0").repartition(3).write.parquet(files)
    recency_days.recency_tags_expiring(spark, root, source=files, work_root=work, max_files_per_trigger=1)
    orders.where("id % 3 != 0").repartition(2).write.mode("append").parquet(files)
    for as_of in ("2022-12-21", "2023-02-01"):
        streamed = recency_days.recency_tags_expiring(spark, root, as_of, files, work, max_files_per_trigger=1)
        assert rows(streamed) == rows(recency_days.recency_tags_expiring(spark, root, as_of))
