"""Labelled rows: folds, training samples for the classifiers, and marks on documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagsmith.session import stored

# Bitmaps of 4 KB that are sent to every task, at most.
MOST_BITMAPS = 8_192


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds - 1``, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> pa.Table:
    """At most ``rows`` labelled documents (``text``, ``label``) in hash order of their ids.

    ``labels`` holds doc_id and the 0/1 column ``label``; ``usable`` is a condition on
    doc_id that keeps held-out rows away from training. Only the sample's ids are sent to
    the executors and only its texts come back, so ``rows`` bounds both.
    """
    chosen = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    return table.sort_by("doc_id").select(["text", "label"]).combine_chunks()


def with_mark(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` with the boolean ``name``: whether the whole number ``doc_id`` is among ``ids`` (doc_id).

    The ids become bitmaps of 32,768 neighbouring numbers each, so the texts stay where they
    are. Ids too scattered for that are joined to the documents instead.
    """
    ids = ids.select("doc_id").where("doc_id IS NOT NULL")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("_bits")
    bitmaps = stored(ids.groupBy(F.bitmap_bucket_number("doc_id").alias("_bucket")).agg(bits), "id-bitmaps")
    if bitmaps.count() > MOST_BITMAPS:
        marked = docs.join(ids.distinct().withColumn(name, F.lit(True)).hint("merge"), "doc_id", "left")
        return marked.withColumn(name, F.coalesce(name, F.lit(False)))
    position = F.bitmap_bit_position("doc_id")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, cast(bitmap_bit_position(doc_id) % 8 AS int)) & 1 = 1")
    found = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number("doc_id") == F.col("_bucket"), "left")
    return found.withColumn("_byte", byte).withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bits", "_byte")
