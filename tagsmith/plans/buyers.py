"""Jobs about buyers: who is overdue, how many any span of months reached, and unstated genders."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.dates import as_of_date, days_since, epoch_local_date
from tagsmith.operators.catalog import family_rules
from tagsmith.plans.tag_jobs import DEFAULT_AS_OF
from tagsmith.session import stored
from tagsmith.sources.tables import read_catalog, read_members, read_orders

log = logging.getLogger(__name__)

# Base-2 logarithm of the buyers that a month's sketch holds; the error is about 0.8 percent.
SKETCH_SIZE = 14

GENDER_FAMILY = 4
# How far the evidence of purchases may be trusted; the best one is found on learned buyers.
TRUST = (0.0, 0.05, 0.1, 0.2, 0.4, 0.7, 1.0)


def overdue_buyers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, limit: float = 0.1) -> DataFrame:
    """How unusual each buyer's silence is by its own rhythm, to win back those who are overdue.

    ``chance`` is the share of a member's gaps between purchase days, the one still open
    included, that lasted at least as long as the silence does now.
    """
    day = epoch_local_date(F.col("finishtime"), "UTC")
    bought = read_orders(spark, root).where("memberid IS NOT NULL AND finishtime > 0")
    bought = bought.select(F.col("memberid").alias("user_id"), F.unix_date(day).alias("day")).where(day <= as_of_date(as_of))
    days = bought.groupBy("user_id").agg(F.sort_array(F.collect_set("day")).alias("days"))  # one entry a day at most
    gaps = F.zip_with(F.slice("days", 2, F.size("days")), F.slice("days", 1, F.size("days") - 1), lambda b, a: b - a)
    last = F.date_from_unix_date(F.array_max("days"))
    silent = days.select("user_id", last.alias("last_day"), days_since(as_of, last).alias("silent_days"), gaps.alias("gaps"))
    as_long = F.size(F.filter("gaps", lambda gap: gap >= F.col("silent_days")))
    chance = (1 + as_long) / (1 + F.size("gaps"))
    return silent.select(
        "user_id", "last_day", "silent_days", F.size("gaps").cast("long").alias("gaps"), chance.alias("chance"), (chance <= limit).alias("overdue")
    )


def monthly_reach(orders: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """(month, buyers): a mergeable sketch of each month's distinct buyers, empty ones included."""
    first, last = (F.to_date(F.lit(f"{month}-01")) for month in (first_month, last_month))
    month = F.trunc(epoch_local_date(F.col("finishtime"), "UTC"), "month")
    bought = orders.select(month.alias("month"), "memberid").where(F.col("month").between(first, last))
    every = orders.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"), F.lit(None).cast("long").alias("memberid")
    )
    return bought.unionByName(every).groupBy("month").agg(F.theta_sketch_agg("memberid", SKETCH_SIZE).alias("buyers"))


def reach_of_spans(monthly: DataFrame) -> DataFrame:
    """Buyers of every span of months, and how many of them had bought before it, from :func:`monthly_reach` alone."""
    months = F.sort_array(F.collect_list(F.struct("month", "buyers")))
    every = monthly.agg(months.alias("months")).select("months", F.posexplode("months").alias("at", "first"))  # one row a month

    def union(a: Column, b: Column) -> Column:
        return F.theta_union(a, b, SKETCH_SIZE)

    nothing = F.theta_difference(F.col("first.buyers"), F.col("first.buyers"))
    before = F.aggregate(F.slice("months", 1, F.col("at")), nothing, lambda seen, month: union(seen, month["buyers"]))
    spans = F.aggregate(
        F.slice("months", F.col("at") + 1, F.size("months")),
        F.array().cast("array<struct<month:date,buyers:binary>>"),
        lambda done, month: F.concat(
            done,
            F.array(
                F.struct(
                    month["month"].alias("month"),
                    union(F.coalesce(F.try_element_at(done, F.lit(-1))["buyers"], nothing), month["buyers"]).alias("buyers"),
                )
            ),
        ),
    )
    spread = every.repartition("at").select(F.col("first.month").alias("from_month"), before.alias("before"), F.explode(spans).alias("span"))
    return spread.select(
        "from_month",
        F.col("span.month").alias("to_month"),
        F.theta_sketch_estimate("span.buyers").cast("double").alias("buyers"),
        F.theta_sketch_estimate(F.theta_intersection("span.buyers", "before")).cast("double").alias("returning"),
    )


def reach_by_period(spark: SparkSession, root: str, first_month: str = "2019-06", last_month: str = "2022-12") -> DataFrame:
    """Distinct buyers in every span of months, and those among them who had bought before.

    Orders are read once, for one stored sketch a month; both figures are estimates.
    """
    return reach_of_spans(stored(monthly_reach(read_orders(spark, root), first_month, last_month), "monthly-reach"))


def _evidence(bought: DataFrame, learned: DataFrame) -> DataFrame:
    """(user_id, evidence): how much more a buyer's products speak for men than for women.

    The sum of the log-odds of each distinct product, counted over the ``learned`` buyers
    (user_id, is_male). Half a buyer of either gender is added to every product.
    """
    men, women = learned.agg(F.count_if("is_male"), F.count_if(~F.col("is_male"))).first()
    by_product = bought.join(learned, "user_id").groupBy("productname").agg(
        F.count_if("is_male").alias("m"), F.count_if(~F.col("is_male")).alias("w")
    )
    odds = F.log((F.col("m") + 0.5) / (men + 1)) - F.log((F.col("w") + 0.5) / (women + 1))
    weights = by_product.select("productname", odds.alias("odds"))
    return bought.join(weights, "productname").groupBy("user_id").agg(F.sum("odds").alias("evidence"))


def gender_from_purchases(spark: SparkSession, root: str, family_id: int = GENDER_FAMILY) -> DataFrame:
    """Gender tags predicted from products bought, for buyers who never stated theirs.

    Every fifth member with a stated gender is held out: predicted like the others, so that
    the logged share of right answers tells how far to trust them. Stated genders are never
    replaced. How much the products count for is chosen on a quarter of the learned buyers, by
    the predictions that the others give for them.
    """
    known = F.coalesce(F.col("gender").isin("1", "2"), F.lit(False))
    members = read_members(spark, root).select(F.col("id").alias("user_id"), known.alias("known"), (F.col("gender") == "1").alias("is_male"))
    orders = read_orders(spark, root).where("productname IS NOT NULL AND memberid IS NOT NULL")
    bought = stored(orders.select(F.col("memberid").alias("user_id"), "productname").distinct(), "products-bought")
    buyers = stored(members.join(bought.select("user_id").distinct(), "user_id"), "buyers")
    learned = buyers.where("known AND user_id % 5 != 0").select("user_id", "is_male")
    men, women = learned.agg(F.count_if("is_male"), F.count_if(~F.col("is_male"))).first()
    prior = F.log(F.lit((men + 1) / (women + 1)))

    def chance_of_man(trust: float) -> Column:
        return 1 / (1 + F.exp(-(prior + trust * F.coalesce("evidence", F.lit(0.0)))))

    tried = F.pmod(F.xxhash64("user_id"), F.lit(4)) == 0
    judged = learned.where(tried).join(_evidence(bought, learned.where(~tried)), "user_id", "left")

    def surprise(trust: float) -> Column:
        p = F.when(F.col("is_male"), chance_of_man(trust)).otherwise(1 - chance_of_man(trust))
        return F.coalesce(F.avg(-F.log(F.greatest(p, F.lit(1e-9)))), F.lit(0.0))

    surprises = judged.agg(*[surprise(trust) for trust in TRUST]).first()
    trust = TRUST[min(range(len(TRUST)), key=lambda i: surprises[i])]

    asked = buyers.where("NOT known OR user_id % 5 = 0").join(_evidence(bought, learned), "user_id", "left")
    is_man = chance_of_man(trust)
    predicted = stored(
        asked.where(F.lit(men + women > 0)).select(
            "user_id",
            F.col("known").alias("held_out"),
            F.when(is_man >= 0.5, "1").otherwise("2").alias("predicted"),
            F.greatest(is_man, 1 - is_man).alias("confidence"),
            F.when(F.col("known"), F.col("is_male") == (is_man >= 0.5)).alias("right"),
        ),
        "predicted-genders",
    )
    n, right = predicted.where("held_out").agg(F.count(F.lit(1)), F.count_if("right")).first()
    log.info("gender predicted right for %d of %d held-out buyers", right, n)
    tags = family_rules(read_catalog(spark, root), family_id).groupBy(F.col("rule").alias("predicted")).agg(F.min("tag_id").alias("tag_id"))
    return predicted.join(tags, "predicted", "left").select("user_id", "held_out", "tag_id", "confidence")
