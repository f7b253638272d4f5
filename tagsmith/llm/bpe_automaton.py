"""Byte-pair encoding and decoding by an automaton compiled from the merge rules.

The automaton reads tokens. Its state is the token read last, and an arc says which tokens
may follow. It starts as all sequences of single bytes; each merge rule ``u v -> uv``, in
order of rank, is a gadget that adds arcs labelled ``uv`` and takes away the arcs on which
``u`` and ``v`` would stay side by side: those from any token that ends with an unmerged
``u`` when the rule applies, to any that begins with an unmerged ``v``. What is left
accepts exactly one token sequence for every string, the one that applying the merges one
by one gives.

The gadgets are kept as two tables, the edges of every token with the ranks up to which
they stay unmerged, from which an arc is decided when a word first needs it: written out, the arcs would number
billions. Encoding follows the only path that reads a word; decoding joins the labels of
the arcs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagsmith.llm.pieces import PieceMemory, piece_bounds
from tagsmith.llm.textbatch import text_slices, utf8

# How byte-level vocabularies split text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NEVER = 1 << 60
# Decided arcs remembered at a time; beyond it the memory starts afresh.
MAX_ARCS = 500_000


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Encoder and decoder for a byte-level vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, self.special = parsed["model"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._split_special = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        byte = _byte_of_character()
        vocabulary = {
            bytes(byte[c] for c in token): number
            for token, number in model["vocab"].items()
            if token not in self.special
        }
        self.labels = {number: label for label, number in vocabulary.items()}
        self.labels |= {number: text.encode() for text, number in self.special.items()}
        self._arcs: dict[int, bool] = {}
        self._rank: dict[tuple[int, int], int] = {}
        # (edge token, rank of the merge that takes it up), from the single byte outwards
        self._right = {t: [(t, _NEVER)] for t in vocabulary.values()}
        self._left = {t: [(t, _NEVER)] for t in vocabulary.values()}
        reached = {label: t for label, t in vocabulary.items() if len(label) == 1}
        for rank, merge in enumerate(model["merges"]):
            u, v = (bytes(byte[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            if u not in reached or v not in reached:
                continue
            a, b, whole = reached[u], reached[v], vocabulary[u + v]
            self._rank[a, b] = rank
            if u + v in reached or self._crossing(a, b) != rank:
                continue  # an earlier merge always takes one of its parts
            reached[u + v] = whole
            self._right[whole] = [*self._right[b][:-1], (b, rank), (whole, _NEVER)]
            self._left[whole] = [*self._left[a][:-1], (a, rank), (whole, _NEVER)]
        self._tokens = reached
        self._reach: dict[bytes, int] = {}  # length of the longest token by its first bytes
        for label in reached:
            self._reach[label[:3]] = max(self._reach.get(label[:3], 3), len(label))

    def _crossing(self, x: int, y: int) -> int:
        """Rank of the first merge that joins the end of ``x`` with the beginning of ``y``.

        Goes through the edges that lie side by side at some time, oldest first.
        """
        ranks, right, left = self._rank, self._right[x], self._left[y]
        i = j = 0
        while True:
            u, until_u = right[i]
            v, until_v = left[j]
            rank = ranks.get((u, v), _NEVER)
            # of equal merges that overlap, the one further left comes first
            if rank < until_u and rank <= until_v:
                return rank
            if until_u == until_v == _NEVER:
                return _NEVER
            i += until_u <= until_v
            j += until_v <= until_u

    def follows(self, x: int, y: int) -> bool:
        """True if the automaton has an arc labelled ``y`` from the state ``x``."""
        key = x << 32 | y
        arc = self._arcs.get(key)
        if arc is None:
            if len(self._arcs) >= MAX_ARCS:
                self._arcs.clear()
            arc = self._arcs[key] = self._crossing(x, y) == _NEVER
        return arc

    def _encode_word(self, word: bytes) -> list[int]:
        """The labels on the only path that reads ``word``, found longest label first.

        Every prefix has one path at most, so a position that leads nowhere once can be
        left out from then on.
        """
        tokens, size = self._tokens.get, len(word)
        whole = tokens(word)
        if whole is not None:
            return [whole]
        path: list[int] = []
        starts = [0]
        dead = set()
        reach = self._reach.get
        end = min(size, reach(word[:3], 3))
        while True:
            start = starts[-1]
            while end > start:
                label = tokens(word[start:end])
                if label is not None and end not in dead and (not path or self.follows(path[-1], label)):
                    break
                end -= 1
            else:  # no arc leads on: go back and try a shorter label
                dead.add(start)
                end = starts.pop() - 1
                path.pop()
                continue
            path.append(label)
            if end == size:
                return path
            starts.append(end)
            end = min(size, end + reach(word[end : end + 3], 3))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, special tokens in the text included."""
        out: list[int] = []
        for part in self._split_special.split(text) if self._split_special else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for word in SPLIT.findall(part):
                    out += self._encode_word(word.encode())
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The labels of the arcs that ``ids`` name, joined: the text's UTF-8 bytes."""
        return b"".join([self.labels[i] for i in ids])


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text) with a vocabulary.

    ``definition`` is the content of the vocabulary's JSON file. Returns for each row the
    number of tokens, the SHA-256 of the ids (decimal, joined by commas) and that of the
    decoded text. A null text counts as empty: no tokens, and the digests of nothing.
    """
    source = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(shared.value)

        def digest_parts(pieces: list[bytes]) -> list[tuple[int, str, bytes]]:
            coded = [automaton.encode(piece.decode()) for piece in pieces]
            return [(len(ids), ",".join(map(str, ids)), automaton.decode(ids)) for ids in coded]

        memory = PieceMemory(digest_parts)
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                start, bounds = piece_bounds(data, offsets)
                numbers = memory.numbers(data, start).tolist()
                rows = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    found = [memory.values[n] for n in numbers[a:b]]
                    counts, ids, labels = zip(*found) if found else ((), (), ())
                    rows.append(
                        (
                            sum(counts),
                            hashlib.sha256(",".join(ids).encode()).hexdigest(),
                            hashlib.sha256(b"".join(labels)).hexdigest(),
                        )
                    )
                n, ids, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.array(n, np.int64)), pa.array(ids), pa.array(decoded)], names
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
