"""Words, lines and n-grams of Arrow batches of texts, found with numpy on their UTF-8 bytes.

Work inside a task goes over slices of a few megabytes (:func:`text_slices`), so memory
does not depend on the batch size that Spark chooses; a text longer than a slice makes a
slice of its own and is still taken whole. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``SLICE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def sliced(texts: pa.Array) -> Iterator[pa.Array]:
    """A column of texts in slices; see :func:`text_slices`."""
    for part in text_slices(pa.record_batch([texts], ["text"])):
        yield part.column(0)


def per_text(measure: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[str], Column]:
    """A column function that gives ``measure`` slices of a text column.

    Only the texts go to Python; the other columns of a row stay where they are.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [measure(part) for part in sliced(texts)]
            yield pa.concat_arrays(parts) if parts else measure(texts)

    return F.arrow_udf(run, returns)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins and ends in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap.

    ``fold_case`` takes A-Z as a-z. Works in blocks, from prefix sums of a polynomial.
    """
    codes = _FOLDED if fold_case else _EXACT
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        first = start[i]
        j = int(np.searchsorted(end, first + _BLOCK, "right"))
        if j <= i:  # one span longer than a block
            factor, total = 1, 0
            for at in range(first, end[i], _BLOCK):
                part = codes[data[at : min(at + _BLOCK, end[i])]]
                total += factor * int(np.sum(part * _POWERS[: len(part)], dtype=np.uint64))
                factor = factor * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
            out[i] = total % (1 << 64)
            i += 1
            continue
        part = codes[data[first : end[j - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        a, b = start[i:j] - first, end[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * _INVERSES[np.minimum(a, _BLOCK - 1)]
        i = j
    return mix(out)


@dataclass
class Words:
    """Words of a slice: those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> Words:
    """Longest runs of bytes that are no separators, within each text."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = words[:size].copy()
    for i in range(1, n):
        out *= _GRAM_BASE
        out += words[i : i + size]
    return mix(out)
