"""Token ids of texts from the ids of their distinct pieces.

Running text repeats its words, and no byte-pair encoding joins tokens across the white
space before a word. Texts are therefore cut into pieces that are encoded on their own,
and each distinct piece is encoded only once in a while.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tagsmith.llm.textbatch import WHITESPACE, hash_spans

# Distinct pieces remembered at a time; beyond it the memory starts afresh.
MAX_PIECES = 300_000

# A piece may start at white space only if none of these follows: more white space (also
# the first bytes of non-ASCII white space), or '<', with which special tokens start.
_NO_START = WHITESPACE.copy()
_NO_START[[0x1C, 0x1D, 0x1E, 0x1F, ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = True

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII punctuation ends a word, but an apostrophe may belong to it and '|' to a special token.
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{}~')] = True


def piece_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and the number of the first piece of each text (and the end).

    A piece is a word with the one white-space character before it and all further white
    space after it; punctuation behind a word is a piece too. Empty texts have no piece.
    """
    cut = np.zeros(len(data), bool)
    cut[:-1] = WHITESPACE[data[:-1]] & ~_NO_START[data[1:]]
    cut[offsets[1:][offsets[1:] > 0] - 1] = False  # the byte after the last is another text's
    cut[1:] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    start = np.flatnonzero(cut)
    return start, np.searchsorted(start, offsets)


class PieceMemory:
    """What ``encode`` returns for distinct pieces, by the number this memory gives them.

    ``encode`` takes the pieces (bytes) that are new and returns one value for each. With
    ``plain`` that value must not depend on white space before a piece nor on the case of
    A-Z, and pieces that only differ in these count as one.
    """

    def __init__(self, encode: Callable[[list[bytes]], list], plain: bool = False):
        self._encode = encode
        self._plain = plain
        self._numbers: dict[int, int] = {}
        self.values: list = []

    def numbers(self, data: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The number of each piece of ``data``; valid until the next call."""
        if len(self.values) > MAX_PIECES:
            self._numbers, self.values = {}, []
        end = np.append(start[1:], len(data))
        if self._plain:
            start = start + WHITESPACE[data[start]]
        hashes = hash_spans(data, start, end, fold_case=self._plain)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        get = self._numbers.get
        found = np.array([get(h, -1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            raw = data.tobytes()
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist())
            found[new] = np.arange(len(self.values), len(self.values) + len(new))
            self.values += self._encode([raw[a:b] for a, b in spans])
            self._numbers.update(zip(distinct[new].tolist(), found[new].tolist()))
        return found[which]
