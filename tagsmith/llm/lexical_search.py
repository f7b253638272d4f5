"""Ranked lexical search: the best documents for each query text, without an index of the documents.

The terms of all queries make one automaton that is sent to every task. Each document's text
runs through it once, which counts the terms it holds; a guard before and after every term
lets only whole words match. Counts over all documents then weigh the terms, and every task
keeps its best documents for each query, so only those meet in the end.

A term is a longest run of ASCII letters, digits and other non-ASCII characters; A-Z count as
a-z. All sums are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.textbatch import text_slices
from tagsmith.session import stored

# Queries that share an automaton: at most so many, with so many terms between them.
BLOCK_QUERIES = 500
BLOCK_TERMS = 20_000

_SCORED_TOGETHER = 256
_GUARD = b"\0"
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 0
    for byte in range(256)
)


@dataclass(frozen=True)
class QueryBlock:
    """Some of the queries: their ids, and how often each holds each of the ``terms``."""

    ids: list
    terms: list[bytes]
    occurrences: np.ndarray


def folded(text: str | None) -> bytes:
    """The UTF-8 bytes of a text with A-Z as a-z and every byte outside a term as the guard."""
    return (text or "").encode().translate(_FOLD)


def query_blocks(queries: DataFrame, key: str) -> Iterator[QueryBlock]:
    """The queries (``key``, ``text``) in blocks of bounded size, read one partition at a time."""

    def block(ids: list, texts: list[list[bytes]]) -> QueryBlock:
        terms = sorted(set(chain.from_iterable(texts)))
        number = {term: i for i, term in enumerate(terms)}
        occurrences = np.zeros((len(terms), len(ids)), np.int64)
        for query, text in enumerate(texts):
            np.add.at(occurrences[:, query], [number[term] for term in text], 1)
        return QueryBlock(ids, terms, occurrences)

    ids, texts, size = [], [], 0
    for row in queries.select(key, "text").toLocalIterator():
        found = [term for term in folded(row["text"]).split(_GUARD) if term]
        if ids and (len(ids) == BLOCK_QUERIES or size + len(found) > BLOCK_TERMS):
            yield block(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row[key])
        texts.append(found)
        size += len(found)
    if ids:
        yield block(ids, texts)


def _automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds the terms between two guards; every byte stands for one character."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word((_GUARD + term + _GUARD).decode("latin-1"), number)
    automaton.make_automaton()
    return automaton


def term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, ``n_terms`` (all terms of the text), and the numbers and counts of those in ``terms``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(terms) if terms else None
        for batch in batches:
            for part in text_slices(batch):
                texts = [folded(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([len(text) + 1 for text in texts])
                together = _GUARD + _GUARD.join(texts) + _GUARD
                inside = np.frombuffer(together, np.uint8) > 0
                starts = np.flatnonzero(inside[1:] & ~inside[:-1])
                n_terms = np.diff(np.searchsorted(starts, ends), prepend=0)
                matches = automaton.iter(together.decode("latin-1")) if automaton else ()
                found = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2)
                # a match ends on the guard behind its term
                text = np.searchsorted(ends, found[:, 0] - 1, "left")
                held, counts = np.unique(text * max(len(terms), 1) + found[:, 1], return_counts=True)
                text, term = np.divmod(held, max(len(terms), 1))
                offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(n_terms),
                        pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    ],
                    ["doc_id", "n_terms", "terms", "counts"],
                )

    schema = f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def term_weights(n_docs: int, held_by: np.ndarray) -> np.ndarray:
    """The weight of terms that ``held_by`` of ``n_docs`` documents hold, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)


def _best(counted: DataFrame, queries: QueryBlock, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Each task's ``top`` documents for every query: query (its place in the block), doc_id, score."""
    width = len(queries.ids)
    largest = int((weights[:, None] * queries.occurrences).sum(axis=0).max(initial=0)) * 1_000_000
    # sums below 2^53 are exact in doubles, whose matrix product is much faster
    exact = np.float64 if largest < 1 << 53 else np.int64
    occurrences = queries.occurrences.astype(exact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_ids = np.zeros((0, width), np.int64)
        best = np.zeros((0, width), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _SCORED_TOGETHER):
                part = batch.slice(start, _SCORED_TOGETHER)
                term, count = (part.column(name).flatten().to_numpy() for name in ("terms", "counts"))
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                length = 100 - 25 + 25 * part.column("n_terms").to_numpy() * n_docs // n_terms
                count = count.astype(np.int64)
                value = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[row]))
                held, place = np.unique(term, return_inverse=True)
                values = np.zeros((part.num_rows, len(held)), exact)
                values[row, place] = value
                scores = np.concatenate([best, (values @ occurrences[held]).astype(np.int64)])
                ids = np.repeat(part.column("doc_id").to_numpy()[:, None], width, axis=1)
                ids = np.concatenate([best_ids, ids])
                order = np.lexsort((ids, -scores), axis=0)[:top]
                best, best_ids = np.take_along_axis(scores, order, 0), np.take_along_axis(ids, order, 0)
        place, query = np.nonzero(best > 0)
        columns = [query, best_ids[place, query], best[place, query]]
        yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in columns], ["query", "doc_id", "score"])

    return counted.where("size(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, key: str, top: int = 20) -> DataFrame:
    """The ``top`` documents for each query, as ``key``, rank, doc_id and score.

    ``docs`` has doc_id (integers) and text, ``queries`` has ``key`` and text; other columns
    are ignored. A term weighs more the fewer documents hold it, repeats count less and less,
    and long documents need more of them. Equal scores are ranked by ascending doc_id; only
    scores above zero are ranked. Every row of ``queries`` is ranked on its own, also when
    its key repeats. Null and empty texts have no terms: such a query has no result, such
    documents count nowhere. Documents with a null id count in the weights but are never ranked.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = queries.schema[key].dataType
    ranked = docs.sparkSession.createDataFrame([], f"{key} {kind.simpleString()}, rank int, doc_id long, score long")
    for block in query_blocks(queries, key):
        counted = stored(term_counts(docs, block.terms), "query-terms")
        total = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held_by = np.zeros(len(block.terms), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held_by[term] = df
        best = _best(counted, block, term_weights(total[0], held_by), total[0], total[1], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranks = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        keys = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), f"query long, {key} {kind.simpleString()}")
        ranks = stored(ranks.join(F.broadcast(keys), "query").select(key, "rank", "doc_id", "score"), "ranked")
        ranked = ranked.unionAll(ranks)
    return ranked
