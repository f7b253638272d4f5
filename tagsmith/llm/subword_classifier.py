"""Quality scores from learned vectors of hashed words and character n-grams.

Every word and every character n-gram of a text has a learned vector; their average goes
through a linear layer and a softmax. Vectors and layer are trained together by stochastic
gradient descent. Since nothing but the average and a linear layer follows the vectors, a
trained model reduces to one number per feature, the vector's contribution to the margin
between the two classes, and that table is what scoring sends to the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tagsmith.llm.textbatch import WHITESPACE, find_words, hash_spans, mix, per_text, sliced, utf8

# Number of vectors; also bounds what is sent to the executors.
FEATURE_BITS = 18
GRAM_LENGTHS = (3, 4)

_REPEAT = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class SgdSettings:
    """Vector size, learning rate (falls to zero over the passes) and passes over the sample."""

    size: int = 10
    rate: float = 0.5
    passes: int = 8


@dataclass(frozen=True)
class MarginModel:
    """Contribution of each feature to the log-odds of label 1, and their offset."""

    margins: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the bounds of each text's features.

    Features are the words, as written, all runs of 3 and 4 bytes that hold at most the
    white space before or after a word, and one for every word that repeats the one before.
    """
    data, offsets = utf8(texts)
    words = find_words(data, offsets)
    single = hash_spans(data, words.start, words.end)
    again = np.flatnonzero(single[1:] == single[:-1]) + 1
    again = again[np.searchsorted(words.bounds, again, "right") == np.searchsorted(words.bounds, again - 1, "right")]
    found = [single, np.full(len(again), _REPEAT)]
    at = [words.start, words.start[again]]
    space = WHITESPACE[data]
    wide = data.astype(np.uint64)
    wide[space] = 32
    for n in GRAM_LENGTHS:
        size = max(len(data) - n + 1, 0)
        gram = np.full(size, n, np.uint64)
        valid = np.ones(size, bool)
        for i in range(n):
            gram = gram << np.uint64(8) | wide[i : i + size]
            if 0 < i < n - 1:
                valid &= ~space[i : i + size]
        ends = offsets[1:-1]
        for i in range(1, n):  # none across the end of a text
            valid[ends[(ends >= i) & (ends - i < size)] - i] = False
        start = np.flatnonzero(valid)
        found.append(mix(gram[start]))
        at.append(start)
    at = np.concatenate(at)
    order = np.argsort(at, kind="stable")
    numbers = (np.concatenate(found)[order] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return numbers, np.searchsorted(at[order], offsets)


def train(texts: pa.Array, labels: np.ndarray, settings: SgdSettings = SgdSettings()) -> MarginModel:
    """Fit vectors and softmax layer to texts with 0/1 labels."""
    rows = []
    for part in sliced(texts):
        found, bounds = text_features(part)
        for a, b in zip(bounds[:-1], bounds[1:]):
            at, count = np.unique(found[a:b], return_counts=True)
            rows.append((at.astype(np.int32), (count / max(1, b - a)).astype(np.float32)))
    random = np.random.default_rng(11)
    vectors = random.uniform(-1, 1, (1 << FEATURE_BITS, settings.size)) / settings.size
    layer = np.zeros((settings.size, 2))
    bias = np.zeros(2)
    steps, step = max(1, settings.passes * len(rows)), 0
    for _ in range(settings.passes):
        for i in random.permutation(len(rows)):
            rate = settings.rate * (1 - step / steps)
            step += 1
            at, share = rows[i]
            mean = share @ vectors[at]
            out = mean @ layer + bias
            p = np.exp(out - out.max())
            p /= p.sum()
            p[int(labels[i])] -= 1
            back = layer @ p
            layer -= rate * np.outer(mean, p)
            bias -= rate * p
            vectors[at] -= rate * share[:, None] * back
    return MarginModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def scores(texts: pa.Array, model: MarginModel) -> np.ndarray:
    """Probability of label 1 for each text."""
    found, bounds = text_features(texts)
    sums = np.zeros(len(found) + 1)
    np.cumsum(model.margins[found], out=sums[1:])
    count = np.diff(bounds)
    margin = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(count, 1) + model.bias
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def quality_score(model: MarginModel) -> Callable[[str], Column]:
    """A column function: the probability that a text, taken whole, is of good quality.

    A null or empty text gets the score of the offset alone.
    """
    return per_text(lambda texts: pa.array(scores(texts, model)), "double")
