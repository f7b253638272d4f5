"""Feature jobs: the per-member values the tag models are built from, exposed on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.functions.dates import birth_key, epoch_local_text
from tagsmith.functions.text import code_point_length, plus_one, upper_with_suffix
from tagsmith.operators.features import (
    days_since_latest,
    latest_per_member,
    payment_counts,
    rank_payment_codes,
    top_payment,
)
from tagsmith.plans.models import DEFAULT_TZ
from tagsmith.plans.tag_jobs import DEFAULT_AS_OF
from tagsmith.sources.tables import read_members, read_orders

# View name under which the order table is exposed to SQL.
ORDERS_VIEW = "shop_orders"

# Top payment code per member, written in SQL over the order view.
TOP_PAYMENT_SQL = """
SELECT memberid,
       min_by(paymentcode, struct(-paycount, paymentcode IS NULL, paymentcode)) AS paymentcode,
       max(paycount) AS paycount
FROM (
  SELECT memberid, paymentcode, count(paymentcode) AS paycount
  FROM {view}
  WHERE memberid IS NOT NULL
  GROUP BY memberid, paymentcode
) AS counts
GROUP BY memberid
"""


def latest_order_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Latest finish time (epoch seconds) of each member over all delivered order rows."""
    return latest_per_member(read_orders(spark, root))


def days_since_last_order(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Date of each member's latest finish in ``tz`` and the whole days from it to the run date."""
    return days_since_latest(read_orders(spark, root), as_of, tz)


def payment_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per member and exact payment code; the null code forms a pair with count 0."""
    return payment_counts(read_orders(spark, root))


def payment_code_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each member's payment codes numbered by falling count, ties by code, null code last."""
    return rank_payment_codes(payment_counts(read_orders(spark, root)))


def top_payment_code(spark: SparkSession, root: str) -> DataFrame:
    """Each member's most used payment code with its count; ties go to the smallest code."""
    return top_payment(read_orders(spark, root))


def top_payment_sql(spark: SparkSession, root: str, view: str = ORDERS_VIEW) -> DataFrame:
    """Top payment code per member, with the orders registered as a temporary view."""
    read_orders(spark, root).createOrReplaceTempView(view)
    return spark.sql(TOP_PAYMENT_SQL.format(view=view))


def birthday_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Each member's birth key: the birthday's first ten characters without '-'."""
    return read_members(spark, root).select(
        F.col("id").alias("user_id"), birth_key("birthday").alias("birth_key")
    )


def finishtime_local_text(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each order row's finish time rendered as 'yyyy-MM-dd HH:mm:ss' in ``tz``."""
    return read_orders(spark, root).select(
        "id", "finishtime", epoch_local_text(F.col("finishtime"), tz).alias("finish_text")
    )


def name_udf_features(spark: SparkSession, root: str) -> DataFrame:
    """Name and id features that custom scalar functions used to compute, as built-ins."""
    return read_members(spark, root).select(
        "id",
        plus_one("id").alias("id_plus_one"),
        upper_with_suffix("username").alias("name_family"),
        code_point_length("username").alias("name_length"),
    )
