"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained by follow-the-regularised-leader (FTRL-proximal)
updates: each weight has a learning rate of its own, and the L1 term keeps most weights at
zero, so that the trained model is a short list of features which every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tagsmith.llm.textbatch import find_words, gram_hashes, hash_spans, per_text, sliced, utf8

# Size of the feature space; also bounds what is sent to the executors.
FEATURE_BITS = 20

# Words of the features are runs of ASCII letters and of all characters beyond ASCII.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[128:] = False
_NO_LETTER[65:91] = False
_NO_LETTER[97:123] = False

STEM_BYTES = (4, 5)

_SKIP = np.uint64(0xA24BAED4963EE407)
_STEM = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate terms ``alpha`` and ``beta``, penalties ``l1`` and ``l2``, passes over the sample."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    passes: int = 4


@dataclass(frozen=True)
class SparseModel:
    """Features with a weight other than zero, ascending, and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the bounds of each text's features.

    A text has a feature for each word, each pair of neighbours and each pair with one
    word between them. The first bytes of a word are features too: a crude stem that
    inflected and compound forms share. Letter case does not count.
    """
    data, offsets = utf8(texts)
    words = find_words(data, offsets, _NO_LETTER)
    single = hash_spans(data, words.start, words.end, fold_case=True)
    stems = [hash_spans(data, words.start, np.minimum(words.end, words.start + n), fold_case=True) ^ _STEM for n in STEM_BYTES]
    n = len(single)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    pairs = gram_hashes(single, 2)
    skips = single[: max(n - 2, 0)] * _SKIP + single[2:]
    same = text[: len(pairs)] == text[1:]
    over = text[: len(skips)] == text[2:]
    owner = np.concatenate([text, *[text] * len(stems), text[: len(pairs)][same], text[: len(skips)][over]])
    found = np.concatenate([single, *stems, pairs[same], skips[over]]) >> np.uint64(64 - FEATURE_BITS)
    order = np.argsort(owner, kind="stable")
    return found[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(texts) + 1))


def train(texts: pa.Array, labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> SparseModel:
    """Fit the model to texts with 0/1 labels; without any text every score is one half."""
    rows = []
    for part in sliced(texts):
        found, bounds = text_features(part)
        # 0 is the bias
        rows += [np.append(0, np.unique(found[a:b]) + 1).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:])]
    s = settings
    z = np.zeros((1 << FEATURE_BITS) + 1)
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    order = np.random.default_rng(7)
    for _ in range(s.passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35)))
            g = p - labels[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / s.alpha * w
            n[at] += g * g
    w = weights(slice(None))
    kept = np.flatnonzero(w[1:])
    return SparseModel(kept, w[1:][kept].astype(np.float32), float(w[0]))


def scores(texts: pa.Array, model: SparseModel, dense: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; ``dense`` has the model's weight of every feature."""
    found, bounds = text_features(texts)
    w = dense[found]
    at = np.flatnonzero(w)
    text = np.searchsorted(bounds, at, "right") - 1
    once = np.unique(text << FEATURE_BITS | found[at])  # a feature counts once in a text
    total = np.bincount(once >> FEATURE_BITS, dense[once & ((1 << FEATURE_BITS) - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35)))


def toxicity_score(model: SparseModel) -> Callable[[str], Column]:
    """A column function: the probability that a text, taken whole, is toxic.

    A null or empty text gets the score of a text without features.
    """

    def measure(texts: pa.Array) -> pa.Array:
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[model.features] = model.weights
        return pa.array(scores(texts, model, dense))

    return per_text(measure, "double")
