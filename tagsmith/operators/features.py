"""Per-user features derived from source rows: birth keys, latest order, payment preference.

Every aggregation keys on the member and carries only the columns it needs, so Spark
combines map-side before the shuffle; a member with a large share of all orders is
reduced to one partial row per task before anything is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.functions.dates import birth_key, days_since, epoch_local_date


def birth_keys(users: DataFrame, key: str = "id", birthday: str = "birthday") -> DataFrame:
    """(user_id, birth_key): birthday's first ten characters without '-'."""
    return users.select(F.col(key).alias("user_id"), birth_key(birthday).alias("birth_key"))


def latest_per_member(
    orders: DataFrame, key: str = "memberid", time: str = "finishtime"
) -> DataFrame:
    """(memberid, latest_finishtime): the largest non-null time per non-null member."""
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("memberid"))
        .agg(F.max(time).alias("latest_finishtime"))
    )


def days_since_latest(
    orders: DataFrame,
    as_of=None,
    tz: str = "UTC",
    key: str = "memberid",
    time: str = "finishtime",
) -> DataFrame:
    """(memberid, last_date, days): the local date of each member's latest time and the
    whole days from it to the run date."""
    latest = latest_per_member(orders, key, time)
    last_date = epoch_local_date(F.col("latest_finishtime"), tz)
    return latest.select(
        "memberid",
        last_date.alias("last_date"),
        days_since(as_of, last_date).alias("days"),
    )


def payment_counts(
    orders: DataFrame, key: str = "memberid", code: str = "paymentcode"
) -> DataFrame:
    """(memberid, paymentcode, paycount) per non-null member and exact code.

    Codes are compared as written; the null code forms its own group with count 0.
    """
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("memberid"), F.col(code).alias("paymentcode"))
        .agg(F.count(code).alias("paycount"))
    )


def rank_payment_codes(counts: DataFrame) -> DataFrame:
    """Number each member's codes 1, 2, ... by falling count, ties by code, null code last."""
    order = Window.partitionBy("memberid").orderBy(
        F.col("paycount").desc(), F.col("paymentcode").asc_nulls_last()
    )
    return counts.withColumn("rn", F.row_number().over(order))


def top_from_counts(counts: DataFrame) -> DataFrame:
    """(memberid, paymentcode, paycount) of each member's top code.

    The minimum of (-count, code is null, code) picks the highest count, then a non-null
    code over the null one, then the smallest code; it is an ordinary aggregate with a
    map-side partial, so no window or sort per member is needed.
    """
    best = F.min(
        F.struct(
            (-F.col("paycount")).alias("neg"),
            F.col("paymentcode").isNull().alias("is_null"),
            F.col("paymentcode").alias("code"),
        )
    )
    return (
        counts.groupBy("memberid")
        .agg(best.alias("b"))
        .select("memberid", F.col("b.code").alias("paymentcode"), (-F.col("b.neg")).alias("paycount"))
    )


def top_payment(orders: DataFrame, key: str = "memberid", code: str = "paymentcode") -> DataFrame:
    """Each member's most used code with its count."""
    return top_from_counts(payment_counts(orders, key, code))


def top_payment_code(orders: DataFrame, key: str = "memberid", code: str = "paymentcode") -> DataFrame:
    """(memberid, paymentcode) of each member's most used code, in one shuffle.

    ``mode`` keeps a small map of code counts per member, merged map-side; with
    ``deterministic`` ties go to the smallest code, and nulls are ignored, so the code is
    null only when the member has no non-null code.
    """
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("memberid"))
        .agg(F.mode(F.col(code), deterministic=True).alias("paymentcode"))
    )
