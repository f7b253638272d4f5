"""Token sequences packed from documents by their length histogram.

Documents become token ids with an end mark. What exceeds a sequence is cut into full
sequences and a rest; then shortest-pack-first runs over the histogram of piece lengths,
longest first: pieces of one length go to the packs with the most room, many packs at a
time. The resulting patterns are joined back to the pieces by their rank among pieces of
the same length.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tagsmith.llm.pieces import PieceMemory, piece_bounds
from tagsmith.llm.ranks import with_rank
from tagsmith.llm.textbatch import text_slices, utf8
from tagsmith.session import stored

END_TOKEN = 1

_MARK = "\x00"
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _ignores_case_and_space(tokenizer: Tokenizer) -> bool:
    capitals = tokenizer.encode(" " + " ".join(string.ascii_uppercase), add_special_tokens=False).ids
    return capitals == tokenizer.encode(" ".join(string.ascii_lowercase), add_special_tokens=False).ids


def piece_encoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], list[np.ndarray]]:
    """A function from pieces of text to their token ids.

    Many pieces are encoded at once. Where the vocabulary marks the ends of words, those
    tell the ids of plain words apart; other pieces get a mark between them that no
    vocabulary joins to a word.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        ends_word[[number for token, number in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def words(texts: list[str]) -> list[np.ndarray]:
        ids = ids_of(" ".join(texts))
        return np.split(ids, np.flatnonzero(ends_word[ids])[:-1] + 1)

    def others(texts: list[str]) -> list[np.ndarray]:
        ids = ids_of(f" {_MARK} ".join(texts))
        cuts = np.flatnonzero(ids == mark[0])
        if len(mark) != 1 or len(cuts) != len(texts) - 1:  # a piece holds the mark itself
            return [ids_of(text) for text in texts]
        first, *rest = np.split(ids, cuts)
        return [first, *(part[1:] for part in rest)]

    def encode(pieces: list[bytes]) -> list[np.ndarray]:
        texts = [piece.decode() for piece in pieces]
        plain = [bool(suffix and _LETTERS.fullmatch(text.strip(" \t\n\v\f\r"))) for text in texts]
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        for kind, coder in ((True, words), (False, others)):
            at = [i for i, is_plain in enumerate(plain) if is_plain == kind]
            for start in range(0, len(at), 2000):
                some = at[start : start + 2000]
                for i, ids in zip(some, coder([texts[i] for i in some]), strict=True):
                    found[i] = ids
        return found

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Each document's token ids, an end mark behind them, cut into pieces of at most ``length``.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file whose vocabulary never joins
    words across white space. Returns doc_id, ``start`` (ids before the piece), ``length``,
    ``ids_crc32`` (ids as little-endian 32-bit numbers) and ``doc_tokens``. A null or empty
    text is the end mark alone.
    """
    source = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizer.from_str(shared.value)
        coder.no_truncation()
        coder.no_padding()
        memory = PieceMemory(piece_encoder(coder), plain=_ignores_case_and_space(coder))
        end = np.array([END_TOKEN], "<u4")
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = utf8(part.column("text"))
                start, bounds = piece_bounds(data, offsets)
                numbers = memory.numbers(data, start).tolist()
                values = memory.values
                rows = []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    ids = np.concatenate([*[values[n] for n in numbers[a:b]], end]).astype("<u4", copy=False)
                    for at in range(0, len(ids), length):
                        piece = ids[at : at + length]
                        rows.append((row, at, len(piece), zlib.crc32(piece), len(ids)))
                row, *columns = (np.array(column, np.int64) for column in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), *map(pa.array, columns)], names
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_lengths(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Packing patterns (number of packs, pieces of each length in one) for a length histogram.

    Lengths go longest first, each to the packs with the most room left. At most two
    patterns are added for a length, so there are never more than ``2 * capacity``.
    """
    by_room: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((room for room, packs in by_room.items() if packs), default=0)
            if room < length:
                by_room[capacity - length].append((left, {length: 1}))
                break
            packs, pattern = by_room[room].pop()
            taken = min(packs, left)
            if packs > taken:
                by_room[room].append((packs - taken, pattern))
            by_room[room - length].append((taken, pattern | {length: pattern.get(length, 0) + 1}))
            left -= taken
    return [pack for packs in by_room.values() for pack in packs]


_PLACES = StructType(
    [StructField(name, LongType(), False) for name in ("length", "low", "high", "each", "first_sequence", "first_offset")]
)


def _places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, ...]]:
    """For each length and pattern: the ranks it takes, pieces in a pack, first sequence, offset."""
    out, next_rank, sequence = [], defaultdict(int), 0
    for packs, pattern in patterns:
        offset = 0
        for length, each in pattern.items():
            low = next_rank[length]
            next_rank[length] = low + packs * each
            out.append((length, low, next_rank[length], each, sequence, offset))
            offset += length * each
        sequence += packs
    return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and the piece's
    ``offset`` in its sequence; every token id lies in exactly one piece.
    """
    pieces = stored(token_pieces(docs, tokenizer, length).withColumn("key", F.xxhash64("doc_id", "start")), "token-pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.createDataFrame(_places(pack_lengths(histogram, length)), _PLACES)
    ranked = with_rank(pieces, "length", "key", max(histogram.values(), default=0))
    inside = F.col("rank") - F.col("low")
    return (
        ranked.join(F.broadcast(places), "length")
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            (F.col("first_sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + F.col("length") * (inside % F.col("each"))).alias("offset"),
        )
    )
