"""Quality rules on repeated text: how much of a document lies in repeated n-grams and lines.

Clean prose repeats few long word sequences. For each document the share of its word
characters inside n-grams (several lengths) and lines that occurred before in the same
document is measured, next to counts of words, symbols and repeated lines. A document
fails when it is very short, when most of its words repeat, or when one of the shares is
above its threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagsmith.llm.textbatch import find_words, gram_hashes, hash_spans, per_text, utf8

# Largest share of word characters inside n-grams seen before, by n-gram length. One title
# or footer that returns in a short document stays below these.
MAX_REPEATED_SHARE = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
# Largest share of word characters inside lines seen before.
MAX_REPEATED_LINE_SHARE = 0.30
MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "repeated_share": "double",
    "repeated_line_share": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


def _seen_before(hashes: np.ndarray) -> np.ndarray:
    """True where an equal value stands earlier."""
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return first[which] != np.arange(len(hashes))


def _covered(windows: np.ndarray, n: int, words: int) -> np.ndarray:
    """Words inside the marked windows of ``n`` words."""
    steps = np.zeros(words + 1, np.int64)
    at = np.flatnonzero(windows)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps[:-1]) > 0


def measure(texts: pa.Array, limits: Mapping[int, float], max_line_share: float) -> dict[str, np.ndarray]:
    """The columns of ``_FIELDS`` for a column of texts."""
    data, offsets = utf8(texts)
    words = find_words(data, offsets)
    hashes = hash_spans(data, words.start, words.end)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    sizes = chars[words.end] - chars[words.start]

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    line_words = np.searchsorted(words.start, np.stack([line_start, line_end]))
    full = line_words[1] > line_words[0]
    line_start, line_end, line_words = line_start[full], line_end[full], line_words[:, full]
    line_hashes = hash_spans(data, line_start, line_end)
    lines = np.searchsorted(line_start, offsets)

    symbols = np.searchsorted(np.flatnonzero(_SYMBOLS[data]), offsets)
    n = len(texts)
    out = {name: np.zeros(n, {"long": np.int64, "double": np.float64, "boolean": bool}[kind]) for name, kind in _FIELDS.items()}
    out["n_words"] = np.diff(words.bounds)
    out["n_symbols"] = np.diff(symbols)
    for i in range(n):
        a, b = words.bounds[i], words.bounds[i + 1]
        size = sizes[a:b]
        total = int(size.sum())
        out["word_chars"][i] = total
        if b == a:
            continue
        again = _seen_before(line_hashes[lines[i] : lines[i + 1]])
        out["n_dup_lines"][i] = again.sum()
        if again.any():
            ends = np.concatenate([[0], np.cumsum(size)])
            spans = line_words[:, lines[i] : lines[i + 1]][:, again] - a
            out["repeated_line_share"][i] = (ends[spans[1]] - ends[spans[0]]).sum() / total
        own = hashes[a:b]
        threes = gram_hashes(own, 3)
        _, which, count = np.unique(threes, return_inverse=True, return_counts=True)
        twice = count[which] > 1
        over = out["repeated_line_share"][i] > max_line_share
        if twice.any():  # else no longer n-gram repeats either
            out["n_repeat_words"][i] = _covered(twice, 3, b - a).sum()
            for length, limit in limits.items():
                grams = gram_hashes(own, length)
                share = size[_covered(_seen_before(grams), length, b - a)].sum() / total
                out["repeated_share"][i] = max(out["repeated_share"][i], share)
                over |= share > limit
        out["kept"][i] = not over
    # too short, or mostly repeated three-word sequences
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * out["n_words"]
    )
    out["kept"] &= ~out["base_failed"]
    return out


def repetition(
    limits: Mapping[int, float] = MAX_REPEATED_SHARE, max_line_share: float = MAX_REPEATED_LINE_SHARE
) -> Callable[[str], Column]:
    """A column function: repetition measures of a text and the verdict ``kept``, as a struct.

    ``limits`` are for n-grams of three words or more. Words are runs of characters other
    than ASCII white space. ``base_failed`` tells texts that are too short or mostly repeat
    their own three-word sequences. A null or empty text has no words, so it is not kept.
    """
    limits = dict(limits)

    def rows(texts: pa.Array) -> pa.Array:
        found = measure(texts, limits, max_line_share)
        return pa.StructArray.from_arrays([pa.array(x) for x in found.values()], names=list(found))

    return per_text(rows, "struct<" + ",".join(f"{name}:{kind}" for name, kind in _FIELDS.items()) + ">")
