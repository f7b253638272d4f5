"""Cross-entropy difference: how much more a document resembles a target corpus than the rest.

Two models with one vocabulary and the same smoothing are counted, one on the target
documents and one on all documents (the background). The vocabulary is every word and every
pair of neighbouring words of the corpus. A model gives such an n-gram the share that it has
in the model's documents, and a word's loss is the mean of its own and its pair's. Background
counts are scaled to the mass of the target, so that smoothing weighs the same in both, and a
document's own words are taken out of the counts that it is scored by. Its score is its loss
per word under the target model minus that under the background model; low scores look like
the target.

N-grams meet the documents that hold them in one shuffle, where they are counted and scored
at once, so what is gathered grows with the corpus and no task or driver needs a whole model.
A document starts from the loss of n-grams that no other document holds, so of that shuffle
only n-grams that others hold too go on to the sum of each document.
Frequent n-grams would make large groups there. They are counted before it, and every task
gets their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagsmith.llm.textbatch import find_words, hash_spans, mix, text_slices, utf8

# Added to every scaled count, in observations.
PRIOR = 0.5
# N-grams that are counted before the shuffle, and the documents, about, that they are found in.
FREQUENT = 400_000
SAMPLE_DOCUMENTS = 20_000

MODELS = ("target", "background")


def _ngrams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of every pair of a word with the one before it, and their texts.

    The first word of a text makes a pair with nothing, so there are as many pairs as words.
    """
    data, offsets = utf8(part.column("text"))
    words = find_words(data, offsets)
    word = hash_spans(data, words.start, words.end)
    before = np.zeros_like(word)
    before[1:] = word[:-1]
    sizes = np.diff(words.bounds)
    before[words.bounds[:-1][sizes > 0]] = 0
    text = np.repeat(np.arange(part.num_rows), sizes)
    return np.concatenate([word, mix(mix(before + np.uint64(1)) ^ word)]).view(np.int64), np.concatenate([text, text])


def _counted_by_text(ngram: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams: the n-gram, its text and its count there."""
    _, first, counts = np.unique(mix(ngram.view(np.uint64) ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
    order = np.argsort(first)
    return ngram[first[order]], text[first[order]], counts[order]


def _in_target(part: pa.RecordBatch) -> np.ndarray:
    return part.column("in_target").fill_null(False).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class FrequentNgrams:
    """Sorted n-grams, and their counts in the target and in all documents."""

    ngrams: np.ndarray
    target: np.ndarray
    background: np.ndarray

    def places(self, ngram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each n-gram stands, and whether it is there at all."""
        if not len(self.ngrams):
            return np.zeros(len(ngram), np.int64), np.zeros(len(ngram), bool)
        place = np.minimum(np.searchsorted(self.ngrams, ngram), len(self.ngrams) - 1)
        return place, self.ngrams[place] == ngram


def frequent_ngrams(docs: DataFrame, most: int = FREQUENT) -> FrequentNgrams:
    """The n-grams that are most frequent in a sample of the documents, counted in all of them.

    Which ones they are decides only where they are counted, not any result.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ngram, counts = np.unique(_ngrams(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(ngram), pa.array(counts)], ["ngram", "n"])

    share = max(1, docs.count() // SAMPLE_DOCUMENTS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text").mapInArrow(found, "ngram long, n long")
    top = sample.groupBy("ngram").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "ngram").limit(most)
    ngrams = np.sort(top.select("ngram").toArrow().column("ngram").to_numpy())
    nothing = np.zeros(len(ngrams), np.int64)
    chosen = FrequentNgrams(ngrams, nothing, nothing)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(ngrams)), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                ngram, text = _ngrams(part)
                place, there = chosen.places(ngram)
                counts[0] += np.bincount(place[there & _in_target(part)[text]], minlength=len(ngrams))
                counts[1] += np.bincount(place[there], minlength=len(ngrams))
        held = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(held), *[pa.array(c[held]) for c in counts]], ["place", *MODELS])

    if not len(ngrams):
        return chosen
    counts = docs.select("text", "in_target").mapInArrow(counted, "place long, target long, background long")
    total = counts.groupBy("place").agg(*[F.sum(name).alias(name) for name in MODELS]).toArrow().sort_by("place")
    return FrequentNgrams(ngrams, *[total.column(name).to_numpy() for name in MODELS])


def corpus_sizes(docs: DataFrame) -> dict[str, int]:
    """The number of words of the target and of all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, chosen = 0, 0
        for batch in batches:
            for part in text_slices(batch):
                sizes = np.diff(find_words(*utf8(part.column("text"))).bounds)
                words, chosen = words + int(sizes.sum()), chosen + int(sizes[_in_target(part)].sum())
        yield pa.RecordBatch.from_arrays([pa.array([chosen]), pa.array([words])], MODELS)

    counted = docs.select("text", "in_target").mapInArrow(run, "target long, background long")
    return counted.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MODELS]).first().asDict()


def cross_entropy_difference(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score every whole text of ``docs``: doc_id (unique), text, and the boolean ``in_target`` (null: false).

    Returns doc_id, ``n_tokens`` (words), the losses per word ``target_loss`` and
    ``background_loss`` in nats, and their ``difference``. A text without words, or a null
    one, has zero for the losses. Rows that share an id, or have none, are scored as one
    text. ``frequent`` bounds the n-grams that are counted ahead.
    """
    docs = docs.select("doc_id", "text", "in_target")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sizes, ahead = corpus_sizes(docs), frequent_ngrams(docs, frequent)
    mass = max(sizes["target"], 1)
    scale = {"target": 1.0, "background": sizes["target"] / max(sizes["background"], 1)}
    constant = float(np.log(mass * (1 + PRIOR)))
    unseen = constant - float(np.log(PRIOR))

    def known_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ngram, text = _ngrams(part)
                n_tokens = np.bincount(text, minlength=part.num_rows) // 2
                ngram, text, n = _counted_by_text(ngram, text)
                place, there = ahead.places(ngram)
                others = unseen * np.bincount(text[~there], n[~there], part.num_rows)
                place, text, n = place[there], text[there], n[there]
                own = {"target": n * _in_target(part)[text], "background": n}
                losses = []
                for name in MODELS:
                    count = getattr(ahead, name)[place] - own[name]
                    loss = n * (constant - np.log(scale[name] * count + PRIOR))
                    losses.append(np.bincount(text, loss, part.num_rows) + others)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_tokens), *map(pa.array, losses)], ["doc_id", "n_tokens", *MODELS])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ngram, text = _ngrams(part)
                ngram, text, n = _counted_by_text(ngram, text)
                others = ~ahead.places(ngram)[1]
                ngram, text, n = ngram[others], text[others], n[others]
                # one number for the count and the mark keeps the shuffled rows short
                columns = [pa.array(ngram), part.column("doc_id").take(pa.array(text)), pa.array(2 * n + _in_target(part)[text])]
                yield pa.RecordBatch.from_arrays(columns, ["ngram", "doc_id", "held"])

    n = F.shiftright("held", 1)
    own = {"target": n * (F.col("held") % 2), "background": n}

    def elsewhere(name: str) -> Column:
        return F.sum(own[name]).over(Window.partitionBy("ngram")) - own[name]

    def correction(name: str) -> Column:
        return n * (F.lit(float(np.log(PRIOR))) - F.log(F.col(f"{name}_elsewhere") * scale[name] + PRIOR))

    known = docs.mapInArrow(known_at_once, f"doc_id {kind}, n_tokens long, target double, background double")
    met = docs.mapInArrow(rare, f"ngram long, doc_id {kind}, held long")
    met = met.select("doc_id", "held", *[elsewhere(name).alias(f"{name}_elsewhere") for name in MODELS]).where("background_elsewhere > 0")
    met = met.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), *[correction(name).alias(name) for name in MODELS])
    # summed apart first: the rows of rare n-grams are many for each document
    both = known.unionAll(met.groupBy("doc_id").agg(*[F.sum(name).alias(name) for name in ("n_tokens", *MODELS)]))
    n_ngrams = F.greatest(2 * F.sum("n_tokens"), F.lit(1))
    scored = both.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), *[(F.sum(name) / n_ngrams).alias(f"{name}_loss") for name in MODELS]
    )
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
