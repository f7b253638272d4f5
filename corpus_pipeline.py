"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that are left and the folder of tables, and its
result is written before the next one starts, so a stopped run loses one stage at most.

Every stage reads whole texts, however long, and treats a null text as an empty one. Other
columns pass through as they are, nulls included, and no documents give no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagsmith.llm import packing, queries, repetition, sketch_dedup, toxicity
from tagsmith.session import stored
from tagsmith.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the repetition rules keep; null and empty texts are too short and go."""
    return docs.where(repetition.repetition()("text")["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; null and empty texts stay."""
    return docs.where(toxicity.toxicity_score(queries.toxicity_model(spark, sf_dir))("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (overlap of 0.8 or more).

    Documents without words and rows with a null doc_id belong to no group and stay. Rows
    that repeat a doc_id stay or go together.
    """
    copies = sketch_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
