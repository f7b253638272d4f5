"""Recency tags that expire: which members held which band on which days, from streamed orders.

A member moves to the next band, and out of the last, as days pass, without any new row. The
stream therefore only keeps the days on which each member finished an order, and the days of
every band follow from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagsmith.functions.dates import as_of_date, epoch_local_date
from tagsmith.operators.catalog import family_rules, integer_bands
from tagsmith.plans.history import RECENCY_FAMILY
from tagsmith.plans.tag_jobs import DEFAULT_AS_OF
from tagsmith.session import new_work_dir
from tagsmith.sources.tables import read_catalog
from tagsmith.streaming.jobs import order_files
from tagsmith.streaming.orders import order_stream


def stream_finish_days(spark: SparkSession, source: str, work_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(user_id, day) of all orders streamed so far, in ``work_root``; resumes from its checkpoint.

    A batch that runs again after a stop adds its rows once. Rows may repeat.
    """
    days = f"{work_root}/finish-days"
    orders = order_stream(spark, source, max_files_per_trigger).where("memberid IS NOT NULL")
    found = orders.select(F.col("memberid").alias("user_id"), epoch_local_date(F.col("finishtime"), "UTC").alias("day"))
    writer = found.where("day IS NOT NULL").writeStream.format("parquet").option("path", days)
    writer.option("checkpointLocation", f"{work_root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(found.schema).parquet(days)


def held_days(finish_days: DataFrame, bands: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(user_id, tag_id, from_day, to_day): each unbroken run of days in a band, up to ``as_of``.

    ``bands`` (tag_id, low, high) count days since the latest finish. Each finish holds until the
    day before the next one; runs that follow each other without a gap are one.
    """
    last = as_of_date(as_of)
    days = finish_days.where(F.col("day") <= last).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))  # a row a day at most
    spans = days.withColumn("until", F.coalesce(F.date_sub(following, 1), last)).withColumn("length", F.datediff("until", "day"))
    bands = bands.where("high >= 0").select("tag_id", F.greatest("low", F.lit(0)).alias("low"), "high")
    met = spans.join(F.broadcast(bands), F.col("length") >= F.col("low")).select(
        "user_id",
        "tag_id",
        F.date_add("day", F.col("low").cast("int")).alias("start"),
        F.date_add("day", F.least("length", "high").cast("int")).alias("end"),
    )
    order = Window.partitionBy("user_id", "tag_id").orderBy("start")
    begins = F.coalesce(F.datediff("start", F.lag("end").over(order)) > 1, F.lit(True))
    runs = met.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    held = runs.groupBy("user_id", "tag_id", "run").agg(F.min("start").alias("from_day"), F.max("end").alias("to_day"))
    return held.select("user_id", "tag_id", "from_day", "to_day")


def recency_tags_expiring(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    source: str | None = None,
    work_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every member's purchase-recency tags with the days they were held, while orders stream in.

    Calling it again with the same ``work_root`` reads only orders that arrived since, and with a
    later ``as_of`` moves members on without any.
    """
    work_root = work_root or new_work_dir(spark, "recency_days")
    days = stream_finish_days(spark, source or order_files(root), work_root, max_files_per_trigger)
    return held_days(days, integer_bands(family_rules(read_catalog(spark, root), RECENCY_FAMILY)), as_of)
