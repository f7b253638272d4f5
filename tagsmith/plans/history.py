"""Jobs over time: purchase recency at every month's end, and the stored tags of every version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.functions.dates import epoch_local_date
from tagsmith.functions.tagsets import tag_tokens
from tagsmith.operators.catalog import family_rules, integer_bands
from tagsmith.sources.tables import read_orders, read_table

RECENCY_FAMILY = 23
FIRST_MONTH, LAST_MONTH = "2019-06", "2022-11"


def latest_by_month(orders: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """(month_end, latest, members): buyers by the date of their latest finish up to each month's end.

    Each member has one row for every month with a finish; it holds until the next such
    month. Rows are counted before they are repeated for the months they hold.
    """
    first, last = (F.to_date(F.lit(f"{month}-01")) for month in (first_month, last_month))
    day = epoch_local_date(F.col("finishtime"), "UTC")
    finished = orders.select("memberid", day.alias("day")).where(
        F.col("memberid").isNotNull() & (F.col("day") <= F.last_day(last))
    )
    monthly = finished.groupBy("memberid", F.greatest(F.trunc("day", "month"), first).alias("month")).agg(
        F.max("day").alias("latest")
    )
    following = F.lead("month").over(Window.partitionBy("memberid").orderBy("month"))
    held = monthly.withColumn("until", F.coalesce(F.add_months(following, -1), last))
    counted = held.groupBy("month", "until", "latest").agg(F.count(F.lit(1)).alias("members"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return (
        counted.select(months.alias("month"), "latest", "members")
        .groupBy(F.last_day("month").alias("month_end"), "latest")
        .agg(F.sum("members").alias("members"))
    )


def recency_band_trend(
    spark: SparkSession, root: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH
) -> DataFrame:
    """Number of buyers in each purchase-recency band at the end of every month.

    An order counts from the day it finished, however late it was delivered. Bands without
    a buyer have no row.
    """
    buyers = latest_by_month(read_orders(spark, root), first_month, last_month)
    bands = integer_bands(family_rules(read_table(spark, root, "tag_catalog"), RECENCY_FAMILY))
    days = F.datediff("month_end", "latest")
    return (
        buyers.join(bands, days.between(F.col("low"), F.col("high")))
        .groupBy("month_end", "tag_id")
        .agg(F.sum("members").alias("members"))
    )


def stored_tag_history(spark: SparkSession, root: str) -> DataFrame:
    """Each user's tags in every committed store version, with those added and dropped since the last.

    A user who left has one more row, in the first version without them. Tokens that are no
    integers are ignored. Every stored row is sent to its own version and to the next, where
    both meet in one grouping.
    """
    runs = read_table(spark, root, "profile_runs").where("committed_at IS NOT NULL")
    following = F.lead("version").over(Window.orderBy("version"))  # one row per run
    runs = runs.select("version", following.alias("next"))
    ids = F.array_compact(tag_tokens("tags_id").try_cast("array<bigint>"))
    stored = read_table(spark, root, "profile_versions").join(runs, "version").select("version", "next", "user_id", ids.alias("ids"))
    places = F.array(
        F.struct(F.col("version").alias("version"), F.col("ids").alias("now"), F.lit(None).cast("array<bigint>").alias("before")),
        F.struct(F.col("next").alias("version"), F.lit(None).cast("array<bigint>").alias("now"), F.col("ids").alias("before")),
    )
    met = (
        stored.select("user_id", F.explode(places).alias("place"))
        .select("user_id", "place.*")
        .where("version IS NOT NULL")
        .groupBy("version", "user_id")
        .agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("now", "before")])
    )

    def tags(ids):
        return F.when(F.size(ids) > 0, F.sort_array(ids))

    return met.select(
        "version",
        "user_id",
        tags(F.col("now")).alias("tag_ids"),
        tags(F.array_except("now", "before")).alias("added"),
        tags(F.array_except("before", "now")).alias("dropped"),
    )
