"""The corpus jobs over a folder of tables, with their production settings.

Each takes the session and the folder that holds ``documents`` (doc_id, text), ``labels``
(doc_id, quality, toxic) or ``pages`` (page_id, url) and covers every row.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagsmith.llm import (
    bpe_automaton,
    language_model,
    lexical_search,
    packing,
    repetition,
    secret_scan,
    sharding,
    sketch_dedup,
    subword_classifier,
    toxicity,
    url_templates,
    vector_codes,
    winnowing,
)
from tagsmith.llm.labelled import fold, training_sample, with_mark
from tagsmith.llm.url_templates import UrlRule
from tagsmith.session import stored
from tagsmith.sources.tables import read_table

# Labelled documents that a classifier is trained on, at most.
QUALITY_ROWS = 4_000
TOXICITY_ROWS = 6_000

SHARDS = 24
NEAR_DUPLICATE_PERCENT = 85

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def likeness_to_good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-entropy difference of every document between documents labelled good and all.

    Low values of ``difference`` read like the good ones.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    good = read_table(spark, tables, "labels").where("quality = 1")
    return language_model.cross_entropy_difference(with_mark(docs, good, "in_target"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return sketch_dedup.near_duplicates(read_table(spark, tables, "documents"), NEAR_DUPLICATE_PERCENT)


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    sharded = sharding.assign_shards(read_table(spark, tables, "documents"), SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_model(spark: SparkSession, tables: str) -> subword_classifier.MarginModel:
    """The quality classifier, trained outside the held-out third."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    sample = training_sample(docs, labels, "quality", fold(F.col("doc_id"), 3) != 1, QUALITY_ROWS)
    return subword_classifier.train(*sample_columns(sample))


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.SparseModel:
    """The toxicity model, trained outside the held-out fifth."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    sample = training_sample(docs, labels, "toxic", fold(F.col("doc_id"), 5) != 0, TOXICITY_ROWS)
    return toxicity.train(*sample_columns(sample))


def sample_columns(sample):
    """Texts and labels of a training sample as arrays."""
    return sample.column("text").combine_chunks(), sample.column("label").to_numpy()


def _scored(docs: DataFrame, held_out, score) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those kept away from training."""
    score = subword_classifier.quality_score(quality_model(spark, tables))
    return _scored(read_table(spark, tables, "documents"), fold(F.col("doc_id"), 3) == 1, score("text"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those kept away from training."""
    score = toxicity.toxicity_score(toxicity_model(spark, tables))
    return _scored(read_table(spark, tables, "documents"), fold(F.col("doc_id"), 5) == 0, score("text"))


def fingerprints_under_edits(spark: SparkSession, tables: str) -> DataFrame:
    """How well each document's fingerprint finds the document again after half of it changed.

    The fingerprints themselves are given as digests.
    """
    found = winnowing.compare_with_next(read_table(spark, tables, "documents"))

    def digest(name: str):
        return F.sha2(F.array_join(F.col(name).cast("array<string>"), ","), 256)

    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        digest("fingerprint").alias("fingerprint"),
        digest("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), vocabulary("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page URL, by the fixed rules or the host's path templates.

    A page carries the labels of the document with its number; bad or toxic ones are unwanted.
    """
    labels = read_table(spark, tables, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    )
    return url_templates.judge_urls(read_table(spark, tables, "pages"), labels, URL_RULES)


def repetition_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", repetition.repetition()("text").alias("found")).select("doc_id", "found.*")


def tokenizer_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe_automaton.round_trip_digests(read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"))


def vector_codes_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """A 16-byte code for every usable vector of ``embeddings``, with its error and its label's.

    ``codebooks_sha256`` identifies the codebooks that decode it.
    """
    vectors = vector_codes.usable_vectors(read_table(spark, tables, "embeddings"))
    coded = stored(vector_codes.compress(vectors), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that rank highest for the text of each ``benchmark`` item."""
    docs, items = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    return lexical_search.rank_documents(docs, items, "item_id")


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds secrets: counts by kind and all places as ``kind:start:end``."""
    found = secret_scan.find_secrets(read_table(spark, tables, "documents"))
    base = ("assign", "access", "hex")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(secrets):
        places = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(places, ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
